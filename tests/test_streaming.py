"""Streams over a landing folder cut into several files, with replays, sink failures and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewlake.operators.batching import batch_by_size, batch_by_time, batch_hybrid
from viewlake.plans.warehouse import Warehouse
from viewlake.sources.tables import read_topic, topic_stream
from viewlake.sources.topic import distinct_positions
from viewlake.streaming import batches


def _land(spark, folder, df):
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def landing(spark, sf0001, tmp_path):
    """A landing folder with two files; the second replays part of the first."""
    topic = read_topic(spark, sf0001)
    folder = str(tmp_path / "landing")
    _land(spark, folder, topic.filter(F.col("broker_time") < F.lit("2026-02-25").cast("timestamp")))
    _land(spark, folder, topic.filter(F.col("broker_time") >= F.lit("2026-02-24").cast("timestamp")))
    return folder, topic


@pytest.mark.parametrize("mode", ["size", "time", "hybrid"])
def test_stream_batches_equal_batch_labels(spark, landing, mode):
    folder, topic = landing
    wh = Warehouse.fresh(spark, f"test-stream-batches-{mode}")
    got = batches.stream_batches(spark, topic_stream(spark, folder, max_files_per_trigger=1), wh, mode, 7,
                                 "10 minutes", "2026-01-01T00:00:00Z")
    pos = distinct_positions(topic).select("partition", "offset", "broker_time")
    if mode == "size":
        want = batch_by_size(pos.select("partition", "offset"), "partition", "offset", 7)
    elif mode == "time":
        want = batch_by_time(pos, "broker_time", "10 minutes", "2026-01-01T00:00:00Z").drop("broker_time")
    else:
        want = batch_hybrid(pos, "partition", "broker_time", "offset", 7, "10 minutes",
                            "2026-01-01T00:00:00Z").select("partition", "offset", "batch_no")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_open_batches_are_carried_over_a_restart(spark, tmp_path):
    """Invented arrivals, cut inside an open batch: size 3 or a tick of 5 seconds."""
    folder, wh = str(tmp_path / "arrivals"), Warehouse(str(tmp_path / "warehouse"))
    rows = [(0, i, "k", "{}", dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s))
            for i, s in enumerate([1, 2, 3, 4, 7, 9, 19, 20, 21, 22])]
    for part in (rows[:5], rows[5:7], rows[7:]):
        _land(spark, folder, spark.createDataFrame(part, "partition int, offset long, msg_key string, payload string, broker_time timestamp"))
        got = batches.stream_batches(spark, topic_stream(spark, folder), wh, "hybrid", 3, "5 seconds")
    assert [r["batch_no"] for r in got.orderBy("offset").collect()] == [0, 0, 0, 1, 1, 2, 3, 3, 3, 4]
