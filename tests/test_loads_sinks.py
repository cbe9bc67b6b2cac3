"""Loads, sinks and retention: round trips, layouts, and reruns that write nothing twice."""

import os

import pytest
from pyspark.sql import functions as F

from viewlake.operators import retention
from viewlake.plans import loads
from viewlake.plans.warehouse import Warehouse
from viewlake.schemas import RAW_COLUMNS
from viewlake.sources import sinks
from viewlake.sources.tables import read_table, read_topic


def test_raw_sink_round_trip_and_month_folders(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_views")
    wh = Warehouse.fresh(spark, "test-sink")
    sinks.write_raw_table(raw, wh.raw)
    back = spark.read.parquet(wh.raw)
    assert back.select(*RAW_COLUMNS).exceptAll(raw.select(*RAW_COLUMNS)).count() == 0
    assert raw.select(*RAW_COLUMNS).exceptAll(back.select(*RAW_COLUMNS)).count() == 0
    local = wh.raw.removeprefix("file:")
    months = sorted(d for d in os.listdir(local) if d.startswith("event_month="))
    assert months == sorted({f"event_month={r[0]}" for r in
                             raw.select(F.date_format("event_date", "yyyyMM")).distinct().collect()})
    plan = back.filter(F.col("event_month") == 202602)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "202602" in plan


def test_loads_store_repeated_positions_once_and_the_sink_keeps_them_unless_told(spark, tmp_path):
    # Messages made up for the test; each stands at its position three times.
    good = '{"page_id":"a","user_id":"u","view_duration_ms":5,"timestamp":"2026-02-01T10:00:00Z"}'
    rows = [(p, o, "k", text) for p in (0, 1) for o, text in enumerate([good, good, "broken", None])]
    topic = spark.createDataFrame(rows * 3, "partition int, offset long, msg_key string, payload string").withColumn(
        "broker_time", F.lit("2026-02-01").cast("timestamp"))
    wh = Warehouse(str(tmp_path / "warehouse"))
    stored = loads.ingest(spark, topic, wh, "2026-03-03T00:00:00Z")
    # Re-sent copies at offsets or in partitions of their own stay.
    assert sorted(tuple(r) for r in stored.select("kafka_partition", "kafka_offset").collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    letters = loads.committed(spark, wh, wh.dead_letters).select("kafka_partition", "kafka_offset", "raw_message")
    assert sorted(tuple(r) for r in letters.collect()) == [(0, 2, "broken"), (0, 3, ""), (1, 2, "broken"), (1, 3, "")]
    twice = stored.unionByName(stored)
    for once, count in ((False, 8), (True, 4)):
        sinks.write_raw_table(twice, f"{tmp_path}/{once}", once=once)
        assert spark.read.parquet(f"{tmp_path}/{once}").count() == count


def test_ingest_rerun_writes_nothing_twice(spark, sf0001):
    wh = Warehouse.fresh(spark, "test-ingest")
    first = loads.ingest(spark, read_topic(spark, sf0001), wh, "2026-03-03T00:00:00Z")
    n = first.count()
    assert n > 0
    second = loads.ingest(spark, read_topic(spark, sf0001), wh, "2026-03-03T01:00:00Z")
    assert second.count() == 0
    stored = spark.read.parquet(wh.raw)
    assert stored.count() == n == stored.select("kafka_partition", "kafka_offset").distinct().count()


def _stop_before_commit(monkeypatch, load):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(loads, "commit_offsets", stop)
    with pytest.raises(RuntimeError):
        load()
    monkeypatch.undo()


def test_stopped_load_is_replaced_by_slices(spark, sf0001, monkeypatch):
    wh = Warehouse.fresh(spark, "test-ingest-stop")
    topic = read_topic(spark, sf0001)
    _stop_before_commit(monkeypatch, lambda: loads.ingest(spark, topic, wh, "2026-03-03T00:00:00Z"))
    middle = {r[0]: r[1] for r in topic.groupBy("partition").agg(F.floor(F.avg("offset"))).collect()}
    rows = [loads.ingest(spark, topic, wh, "2026-03-03T00:05:00Z", end=end).count() for end in (middle, None)]
    stored = loads.committed(spark, wh, wh.raw)
    assert min(rows) > 0 and stored.count() == sum(rows) == stored.select("kafka_partition", "kafka_offset").distinct().count()
    letters = loads.committed(spark, wh, wh.dead_letters)
    positions = topic.select("partition", "offset").distinct().count()
    assert letters.count() + stored.count() == positions


def test_stopped_resume_keeps_stored_rows(spark, sf0001, monkeypatch):
    wh = Warehouse.fresh(spark, "test-resume-stop")
    topic, none = read_topic(spark, sf0001), read_table(spark, sf0001, "raw_views").limit(0)
    commits = read_table(spark, sf0001, "committed_offsets").limit(0)
    first = topic.filter(F.col("offset") % 10 != 3)
    _stop_before_commit(monkeypatch, lambda: loads.resume(spark, first, commits, none, wh, "2026-03-03T00:00:00Z"))
    before = spark.read.parquet(wh.raw).count()
    after = loads.resume(spark, topic, commits, spark.read.parquet(wh.raw), wh, "2026-03-03T00:00:00Z")
    assert before < after.count() == after.select("kafka_partition", "kafka_offset").distinct().count()
    assert spark.read.parquet(wh.raw).count() == after.count()


def test_ttl_boundary(spark):
    rows = [(d,) for d in ["2024-01-01", "2024-01-02", "2024-01-03"]]
    df = spark.createDataFrame(rows, "s string").select(F.to_date("s").alias("event_date"))
    kept = retention.ttl_expire(df, "2024-02-01T00:00:00Z", 30)
    assert sorted(str(r[0]) for r in kept.collect()) == ["2024-01-03"]
    kept = retention.ttl_expire(df, "2024-02-01T00:00:01Z", 30)
    assert sorted(str(r[0]) for r in kept.collect()) == ["2024-01-03"]


def test_expire_table_keeps_rollup_and_detail(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_views")
    wh = Warehouse.fresh(spark, "test-expire")
    sinks.write_raw_table(raw, wh.raw)
    now = "2026-02-15T00:00:00Z"
    kept = retention.expire_raw_table(spark, wh.raw, wh.root + "/retained", wh.rollups, now)
    retention.expire_raw_table(spark, wh.raw, wh.root + "/retained_again", wh.rollups, now)  # a rerun after a stop
    rolled = spark.read.parquet(wh.rollups)
    assert kept.count() + rolled.agg(F.sum("view_count")).collect()[0][0] == raw.count()
    assert kept.filter(F.col("event_date") <= F.lit("2026-01-16").cast("date")).count() == 0


def _month_folders(path):
    local = path.removeprefix("file:")
    return sorted(int(d.split("=")[1]) for d in os.listdir(local) if d.startswith("event_month="))


def test_minute_state_retention_drops_old_months_and_trims_the_boundary(spark, sf0001):
    from viewlake.operators import rollups

    states = rollups.minute_states(read_table(spark, sf0001, "raw_views"))
    wh = Warehouse.fresh(spark, "test-expire-minutes")
    sinks.write_minute_states(states, wh.minute_states)
    assert _month_folders(wh.minute_states)[0] == 202601
    # The rows span January and February: January is dropped whole, February trimmed.
    now = "2026-02-20T00:00:00Z"
    out = wh.root + "/retained"
    kept = retention.retain_minute_states(spark, wh.minute_states, out, now, 7)
    assert _month_folders(out) == [202602]
    want = retention.ttl_expire_states(states, now, 7)
    key = ["window_start", "page_id", "view_count", "total_duration", "bounce_count"]
    assert kept.select(*key).exceptAll(want.select(*key)).count() == 0
    assert want.select(*key).exceptAll(kept.select(*key)).count() == 0
    assert kept.count() > 0
    assert kept.filter(F.col("window_start") <= F.lit("2026-02-13 00:00:00").cast("timestamp")).count() == 0


def test_retention_of_a_fully_expired_table_is_empty(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_views")
    wh = Warehouse.fresh(spark, "test-expire-all")
    sinks.write_raw_table(raw, wh.raw)
    kept = retention.retain_raw_table(spark, wh.raw, wh.root + "/retained", "2030-01-01T00:00:00Z", 30)
    assert kept.count() == 0
    assert set(RAW_COLUMNS) <= set(kept.columns)


def test_split_writes_disjoint_valid_and_rejected_tables(spark, sf0001):
    topic = read_topic(spark, sf0001)
    wh = Warehouse.fresh(spark, "test-split")
    both = loads.split_to_tables(spark, topic, wh.root + "/valid", wh.root + "/rejected")
    valid = spark.read.parquet(wh.root + "/valid")
    rejected = spark.read.parquet(wh.root + "/rejected")
    assert "reason" not in valid.columns
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    assert valid.join(rejected, ["partition", "offset"]).count() == 0
    positions = topic.select("partition", "offset").distinct()
    assert valid.count() + rejected.count() == positions.count() == both.count()


def test_compaction_is_published_only_after_the_write(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_views")
    wh = Warehouse.fresh(spark, "test-compact")
    versions = wh.root + "/versions"
    assert loads.current_version(spark, versions, "page_views_raw") is None
    first = wh.root + "/v1"
    loads.compact_raw(spark, raw, first, versions, "2026-03-01T00:00:00Z")
    assert loads.current_version(spark, versions, "page_views_raw") == first
    second = wh.root + "/v2"
    compacted = loads.compact_raw(spark, raw, second, versions, "2026-03-02T00:00:00Z")
    assert loads.current_version(spark, versions, "page_views_raw") == second
    assert compacted.count() == raw.select("kafka_partition", "kafka_offset").distinct().count()


def test_ingest_in_bounded_slices_equals_one_full_load(spark, sf0001):
    topic = read_topic(spark, sf0001)
    now = "2026-03-03T00:00:00Z"
    middle = {int(r["partition"]): int(r["m"]) for r in
              topic.groupBy("partition").agg(F.percentile_approx("offset", 0.5).alias("m")).collect()}
    sliced = Warehouse.fresh(spark, "test-ingest-slices")
    first = loads.ingest(spark, topic, sliced, now, end=middle)
    assert first.filter(F.col("kafka_offset") >= F.element_at(
        F.create_map(*[F.lit(x) for kv in middle.items() for x in kv]), F.col("kafka_partition"))).count() == 0
    second = loads.ingest(spark, topic, sliced, now)
    assert first.join(second, ["kafka_partition", "kafka_offset"]).count() == 0
    whole = loads.ingest(spark, topic, Warehouse.fresh(spark, "test-ingest-whole"), now)
    both = first.unionByName(second).drop("processed_time")
    assert both.exceptAll(whole.drop("processed_time")).count() == 0
    assert whole.drop("processed_time").exceptAll(both).count() == 0
