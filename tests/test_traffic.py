"""The producer's job on an invented load profile."""

import datetime as dt

from pyspark.sql import functions as F

from viewlake.operators.decode import decode_messages
from viewlake.operators.validate import with_reason
from viewlake.plans.traffic import produce_traffic
from viewlake.sources.lanes import read_published

REASONS = {None: None, "empty_page": "empty_page_id", "negative_duration": "non_positive_duration", "broken_json": "malformed_json"}


def test_traffic_has_its_defects_copies_and_positions(spark, tmp_path):
    at = lambda minute: dt.datetime(2026, 2, 1, 10, minute)
    periods = spark.createDataFrame([(1, at(0), at(10), "pick"), (2, at(10), at(20), "regular"), (3, at(20), None, "night")],
                                    "period_id long, starts_at timestamp, ends_at timestamp, mode string")
    topic = str(tmp_path / "topic")
    sent = produce_traffic(spark, periods, topic, 7).cache()
    n = sent.filter("not is_copy").count()
    assert n > 100_000 and abs(sent.count() - 1.01 * n) <= 1
    sizes = [tuple(r) for r in sent.groupBy("partition").agg(F.count("*"), F.count_distinct("offset"), F.max("offset")).collect()]
    assert len(sizes) == 5 and all(c == d == top + 1 for _, c, d, top in sizes) and max(s[1] for s in sizes) - min(s[1] for s in sizes) <= 1
    checked = with_reason(decode_messages(read_published(spark, topic))).join(sent.select("partition", "offset", "defect", "event_time"), ["partition", "offset"])
    got = {(r.defect, r.reason): r["count"] for r in checked.groupBy("defect", "reason").count().collect()}
    assert set(got) == set(REASONS.items())
    assert all(abs(count / sent.count() - 0.05 / 3) < 0.01 for (defect, _), count in got.items() if defect)
    valid = checked.filter("reason is null")
    share = valid.filter("view_duration_ms < 5000").count() / valid.count()
    assert abs(share - 0.1) < 0.01 and valid.filter("is_bounce != (view_duration_ms < 5000)").count() == 0
    assert valid.agg(F.max("view_duration_ms")).first()[0] <= 600_000
    labels = ["msg_key", "payload", "period_id", "defect"]
    copies = sent.filter("is_copy").select(*labels)
    assert copies.exceptAll(sent.filter("not is_copy").select(*labels)).count() == 0
    assert spark.read.parquet(f"{topic}_period_problems").count() == 1
