"""Tables that several loads and publishes write to, with messages made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewlake.plans import loads
from viewlake.plans.warehouse import Warehouse
from viewlake.schemas import DEAD_LETTER_SCHEMA, RAW_SCHEMA, TOPIC_SCHEMA
from viewlake.sources import lanes, sinks
from viewlake.sources.tables import topic_stream
from viewlake.streaming.publish import stream_publish

NOW, EARLIER = "2026-03-03T00:00:00Z", "2026-03-01T00:00:00Z"
SENT = dt.datetime(2026, 2, 1)


def view(user, time="2026-02-01T10:07:00Z", page="a"):
    return f'{{"page_id":"{page}","user_id":"{user}","view_duration_ms":5,"timestamp":"{time}"}}'


def messages(spark, payloads, first=0, partition=0):
    rows = [(partition, first + k, f"k{k}", p, SENT) for k, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_commits_count_in_the_order_they_are_made(spark):
    wh = Warehouse.fresh(spark, "test-clock")
    for end, now in ((10, NOW), (20, EARLIER), (20, NOW)):
        loads.ingest(spark, messages(spark, [view(k) for k in range(end)]), wh, now)
    assert loads.committed(spark, wh, wh.raw).count() == 20


def test_replayed_letters_are_stored_once(spark):
    wh = Warehouse.fresh(spark, "test-replay")
    loads.ingest(spark, messages(spark, [view(k) for k in range(5)]), wh, NOW)
    letters = spark.createDataFrame([(SENT, p, "validation_error", k, 1) for k, p in enumerate([view(1), view(2), view(3), "broken"])], DEAD_LETTER_SCHEMA)
    none = spark.createDataFrame([], RAW_SCHEMA)
    assert [loads.replay_dead_letters(spark, letters, none, wh, NOW).count() for _ in range(2)] == [3, 0]
    assert loads.committed(spark, wh, wh.raw).count() == 8


def dense(topic):
    ends = topic.groupBy("partition").agg(F.min("offset"), F.max("offset") + 1, F.count("*"), F.count_distinct("offset")).collect()
    return all(low == 0 and end == n == distinct for _, low, end, n, distinct in ends)


def test_publishes_continue_each_lane(spark, tmp_path, monkeypatch):
    topic = str(tmp_path / "topic")
    publish = lambda n, tag: sinks.write_topic(messages(spark, [f"{tag}{k}" for k in range(n)]), topic, 3, NOW, ["offset"])
    before = {(r.partition, r.offset): r.payload for r in publish(50, "x").collect()}

    def stop(*args):
        raise RuntimeError("stopped before the record")

    monkeypatch.setattr(lanes, "_record", stop)
    with pytest.raises(RuntimeError):
        publish(30, "lost")
    monkeypatch.undo()
    assert spark.read.parquet(topic).filter("payload LIKE 'lost%'").count() == 30
    after = publish(20, "y")
    got = {(r.partition, r.offset): r.payload for r in after.collect()}
    assert dense(after) and len(got) == 70 and before.items() <= got.items()


def test_a_stream_is_published_once_over_stops_and_repeats(spark, tmp_path):
    landing, topic, totals = str(tmp_path / "landing"), str(tmp_path / "topic"), []
    stream = lambda: topic_stream(spark, landing, max_files_per_trigger=1)
    land = lambda df: df.coalesce(1).write.mode("append").parquet(landing)
    run = lambda: stream_publish(spark, stream(), topic, 3, listener=totals.append, sleep=lambda s: None)
    land(messages(spark, [None, "", *map(str, range(38))]))
    first = {tuple(r) for r in run().collect()}
    land(messages(spark, [None, "", *map(str, range(38))]))
    land(messages(spark, list("abc"), first=40))
    second = run()
    assert first < {tuple(r) for r in second.collect()} and second.count() == 43 and dense(second)
    assert run().count() == 43
    assert totals == [0, 40, 40, 40, 43, 43]  # at each start, and after each micro-batch
    per_key = second.orderBy("partition", "offset").groupBy("msg_key").agg(F.collect_list("source_offset").alias("o")).collect()
    assert all(r.o == sorted(r.o) for r in per_key)
