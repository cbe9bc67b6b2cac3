"""The hot path on invented messages: several micro-batches, late and repeated messages, a restart."""

import datetime as dt

import pytest

from viewlake.operators import rollups

TOPIC = "partition int, offset long, msg_key string, payload string, broker_time timestamp"
SENT = dt.datetime(2026, 2, 1)


def _view(page, user, duration, time, bounce="false"):
    return (f'{{"page_id":"{page}","user_id":"{user}","view_duration_ms":{duration},"timestamp":"{time}",'
            f'"is_bounce":{bounce}}}')


def _land(spark, folder, messages):
    rows = [(p, o, "k", payload, SENT) for p, o, payload in messages]
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted((r[0].strftime("%d %H:%M"), *r[1:]) for r in df.collect())


def test_minute_users_are_exact_beyond_the_range_of_sketches(spark):
    users = spark.range(70_000).selectExpr("timestamp'2026-03-01 10:00:00' AS event_time", "'a' AS page_id",
                                           "concat('u', id) AS user_id", "1L AS duration_ms", "0 AS is_bounce")
    stored = rollups.minute_user_rows(users).unionByName(rollups.minute_user_rows(users.limit(100)))
    assert rollups.minute_values(stored).collect()[0]["unique_users"] == 70_000
