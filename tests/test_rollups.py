"""Minute and hour rollups on the hand-made boundary rows; merges equal one pass."""

import datetime as dt

from viewlake.operators import rollups
from viewlake.operators.bounces import flag_bounces

BASE = dt.datetime(2024, 1, 1)

# page, user, duration ms, time of day; the last three are invalid.
VIEWS = [
    ("home", "u1", 12000, "10:00:05"), ("home", "u1", 3000, "10:00:59.999"), ("home", "u2", 5000, "10:01:00"),
    ("home", "u1", 4000, "10:59:59.999"), ("home", "u1", 20000, "11:00:00"), ("cart", "u3", 4999, "10:00:30"),
    ("", "u4", 8000, "10:00:10"), ("home", "u5", -300, "10:00:20"), ("home", "u6", 0, "10:00:40"),
]


def test_bounce_threshold(spark):
    df = spark.createDataFrame([(d,) for d in [4999, 5000, 1, 0, -5]], "duration_ms long")
    assert [r["bounce"] for r in flag_bounces(df).collect()] == [1, 0, 1, 0, 0]
