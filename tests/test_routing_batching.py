"""Routing and batching on hand-made rows with known answers, and against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from viewlake.operators.batching import batch_by_size, batch_by_time, batch_hybrid
from viewlake.operators.ordinal import with_ordinal
from viewlake.operators.routing import partition_by_key, partition_random, partition_round_robin

ARRIVALS = [1, 2, 3, 4, 7, 9, 19, 20, 21, 22]
EPOCH = dt.datetime(1970, 1, 1)


def _lane(spark, seconds, lane=0):
    rows = [(lane, i, EPOCH + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "partition int, offset long, broker_time timestamp")


def _labels(df):
    return [r["batch_no"] for r in df.orderBy("partition", "offset").collect()]


def test_fnv1a_known_hashes(spark):
    keys = ["", "a", "foobar", "same-key", "p0", "страница", None]
    df = spark.createDataFrame([(k,) for k in keys], "msg_key string")
    got = {r["msg_key"]: r["target"] for r in partition_by_key(df, "msg_key", 10).collect()}
    assert got == {"": 1, "a": 0, "foobar": 0, "same-key": 5, "p0": 3, "страница": 5, None: 1}
    five = {r["msg_key"]: r["target"] for r in partition_by_key(df, "msg_key", 5).collect()}
    assert five["p0"] == 3 and five["same-key"] == 0


def test_same_key_one_partition_and_range(spark):
    df = spark.createDataFrame([("same-key",)] * 10 + [(str(i),) for i in range(100)], "msg_key string")
    out = partition_by_key(df, "msg_key", 5)
    assert out.filter(F.col("msg_key") == "same-key").select("target").distinct().count() == 1
    assert out.filter((F.col("target") < 0) | (F.col("target") > 4)).count() == 0


@pytest.mark.parametrize("n", [0, -1])
def test_bad_partition_count(spark, n):
    df = spark.createDataFrame([("a",)], "msg_key string")
    with pytest.raises(ValueError):
        partition_by_key(df, "msg_key", n)
    with pytest.raises(ValueError):
        partition_random(df, ["msg_key"], n, 1)


def test_round_robin(spark):
    df = _lane(spark, [0, 1, 2, 3, 4, 5])
    out = partition_round_robin(df, ["broker_time", "partition", "offset"], 3)
    assert [r["target"] for r in out.orderBy("offset").collect()] == [0, 1, 2, 0, 1, 2]


def test_random_is_seeded_and_in_range(spark):
    df = spark.range(20000).withColumnRenamed("id", "offset")
    a = partition_random(df, ["offset"], 5, 7)
    b = partition_random(df.repartition(3), ["offset"], 5, 7)
    assert a.exceptAll(b).count() == 0
    shares = [r["count"] / 20000 for r in a.groupBy("target").count().collect()]
    assert len(shares) == 5 and all(abs(s - 0.2) < 0.01 for s in shares)


def test_size_time_hybrid_examples(spark):
    df = _lane(spark, ARRIVALS)
    assert _labels(batch_by_size(df, "partition", "offset", 3)) == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3]
    assert _labels(batch_by_time(df, "broker_time", 5, EPOCH)) == [0, 0, 0, 0, 1, 1, 3, 4, 4, 4]
    assert _labels(batch_hybrid(df, "partition", "broker_time", "offset", 3, 5, EPOCH)) == [
        0, 0, 0, 1, 1, 2, 3, 3, 3, 4]


def test_time_before_origin_is_negative(spark):
    df = _lane(spark, [1])
    assert _labels(batch_by_time(df, "broker_time", 5, EPOCH + dt.timedelta(seconds=20))) == [-4]


def _hybrid_model(times, size, period, origin=0):
    anchor, deadline, count, batch, out = origin, None, 0, -1, []
    for t in times:
        if deadline is None or t >= deadline:
            batch += 1
            count = 0
            deadline = anchor + ((t - anchor) // period + 1) * period
        count += 1
        out.append(batch)
        if count == size:
            anchor, deadline = t, None
    return out


@pytest.mark.parametrize("chunk_rows", [1_000_000, 37, 5])
def test_hybrid_matches_sequential_model_on_random_lanes(spark, chunk_rows):
    rng = random.Random(5)
    rows, expected = [], {}
    for lane in range(4):
        t, times = 0, []
        for _ in range(300):
            t += rng.choice([0, 0, 1, 2, 3, 7, 15, 40])
            times.append(t)
        labels = _hybrid_model(times, 4, 10)
        for i, (s, b) in enumerate(zip(times, labels)):
            rows.append((lane, i, EPOCH + dt.timedelta(seconds=s)))
            expected[(lane, i)] = b
    df = spark.createDataFrame(rows, "partition int, offset long, broker_time timestamp")
    out = batch_hybrid(df, "partition", "broker_time", "offset", 4, 10, EPOCH, chunk_rows=chunk_rows)
    assert {(r["partition"], r["offset"]): r["batch_no"] for r in out.collect()} == expected


def test_bad_batch_parameters(spark):
    df = _lane(spark, ARRIVALS)
    with pytest.raises(ValueError):
        batch_by_size(df, "partition", "offset", 0)
    with pytest.raises(ValueError):
        batch_by_time(df, "broker_time", 0, EPOCH)


def test_ordinal_equals_row_number(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    got = {r["id"]: r["ordinal"] for r in with_ordinal(df, ["k", "id"]).collect()}
    want = {id_: i for i, (k, id_) in enumerate(sorted((r["k"], r["id"]) for r in df.collect()))}
    assert got == want
