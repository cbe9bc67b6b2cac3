"""Every job as a function of ``(spark, tables_root)`` with its default parameters.

``tables_root`` is a folder holding the deployment's tables as
``<name>.parquet`` (topic_messages, raw_views, dead_letters, committed_offsets,
produce_receipts, traffic_periods). Jobs that write tables use a fresh folder
under the cluster's shared ``spark.checkpoint.dir`` and return what they read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sketches
from ..functions.timefmt import utc_date
from ..operators import batching, bounces, dead_letters, metrics, offsets, retention, rollups, routing, synthetic, visitors
from ..operators.decode import decode_messages
from ..operators.dedup import payload_fingerprint
from ..operators.project import encode_messages, project_raw
from ..operators.validate import dead_letter_rows, validation_errors, with_reason
from ..schemas import DAILY_SCHEMA, DEAD_LETTER_SCHEMA, DECODED_COLUMNS, MINUTE_STATE_COLUMNS, MINUTE_STATE_TABLE_SCHEMA, RAW_COLUMNS
from ..sources import sinks
from ..sources.tables import (COMMITTED_OFFSETS, DEAD_LETTERS, PRODUCE_RECEIPTS, RAW_VIEWS, TRAFFIC_PERIODS,
                              read_table, read_topic, table_path, topic_stream)
from ..sources.topic import distinct_positions, topic_source
from ..streaming import batches as stream_batching
from ..streaming import delivery, ingest as stream_ingest_job, live
from . import cycles, loads, reports, traffic
from .warehouse import Warehouse, run_folder

from ..defaults import (BATCH_ORIGIN, BATCH_PERIOD, BATCH_SIZE, LOAD_SLICES, NOW, PARTITIONS, SEED,
                        TOP_K, UNDO_SINCE)


def _positions(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One topic row per (partition, offset), with only ``columns`` when given.

    Rows at one position are copies, so projecting first (keeping partition and
    offset) dedups the same positions while the shuffle carries only what the
    job reads, never the payload unless it is asked for.
    """
    topic = read_topic(spark, root)
    return distinct_positions(topic.select(*columns) if columns else topic)


def _tagged(spark: SparkSession, root: str) -> DataFrame:
    return with_reason(decode_messages(_positions(spark, root)))


def _arrivals(spark: SparkSession, root: str, *columns) -> DataFrame:
    """``columns`` of each decoded, tagged position once: decoded first, so the shuffle carries no payload."""
    tagged = with_reason(decode_messages(read_topic(spark, root)))
    return tagged.select("partition", "offset", "broker_time", "reason", *columns).distinct()


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return _tagged(spark, root).filter(F.col("reason").isNull())


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_VIEWS)


# Decoding, validation and projection -------------------------------------------------------------

def run_decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return decode_messages(_positions(spark, root)).select(*DECODED_COLUMNS)


def run_validate_split(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "validate_split")
    return loads.split_to_tables(spark, read_topic(spark, root), f"{wh.root}/valid_messages",
                                 f"{wh.root}/rejected_messages")


def run_project_raw(spark: SparkSession, root: str) -> DataFrame:
    return project_raw(_valid(spark, root), NOW)


def run_validation_errors(spark: SparkSession, root: str) -> DataFrame:
    return validation_errors(decode_messages(_positions(spark, root, "partition", "offset", "payload")), NOW)


def run_encode_messages(spark: SparkSession, root: str) -> DataFrame:
    return encode_messages(_raw(spark, root))


def run_flag_bounces(spark: SparkSession, root: str) -> DataFrame:
    return bounces.flag_bounces(_raw(spark, root)).select("kafka_partition", "kafka_offset", "duration_ms", "bounce")


def run_bounce_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    return bounces.bounce_flag_audit(_raw(spark, root))


def run_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    return reports.unique_valid_messages(read_topic(spark, root)).select("partition", "offset", "payload")


# Sources and sinks ------------------------------------------------------------------------------

def run_topic_source(spark: SparkSession, root: str) -> DataFrame:
    return topic_source(read_topic(spark, root)).select("partition", "offset", "msg_key", "payload", "broker_time")


def run_raw_table_sink(spark: SparkSession, root: str) -> DataFrame:
    path = run_folder(spark, "raw_table_sink")
    sinks.write_raw_table(_raw(spark, root), path)
    return sinks.read_raw_table(spark, path)


def run_agg_table_sink(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "agg_table_sink")
    states = rollups.minute_states(_raw(spark, root))
    sinks.write_minute_states(states, wh.minute_states)
    stored = spark.read.schema(MINUTE_STATE_TABLE_SCHEMA).parquet(wh.minute_states)
    sinks.write_hour_table(rollups.hour_rollup(stored.select(*MINUTE_STATE_COLUMNS)), wh.hour_table)
    return stored.select("window_start", "page_id", "view_count", "total_duration", "unique_users",
                         sketches.estimate("unique_users").alias("user_estimate"), "bounce_count", "event_month")


def run_dlq_table_sink(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "dlq_table_sink")
    rejected = _tagged(spark, root).filter(F.col("reason").isNotNull())
    sinks.write_dead_letters(dead_letter_rows(rejected, NOW), wh.dead_letters)
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(wh.dead_letters)


# Routing and batching ----------------------------------------------------------------------------

def run_partition_by_key(spark: SparkSession, root: str) -> DataFrame:
    return routing.partition_by_key(_positions(spark, root, "partition", "offset", "msg_key"), "msg_key", PARTITIONS).select(
        "partition", "offset", "msg_key", "target")


def run_partition_round_robin(spark: SparkSession, root: str) -> DataFrame:
    return routing.partition_round_robin(_positions(spark, root, "partition", "offset", "broker_time"),
                                         ["broker_time", "partition", "offset"], PARTITIONS).select(
        "partition", "offset", "target")


def run_partition_random(spark: SparkSession, root: str) -> DataFrame:
    return routing.partition_random(_positions(spark, root, "partition", "offset"), ["partition", "offset"], PARTITIONS, SEED).select(
        "partition", "offset", "target")


def run_key_routing_skew(spark: SparkSession, root: str) -> DataFrame:
    return routing.key_routing_skew(spark, _positions(spark, root, "partition", "offset", "msg_key"), PARTITIONS)


def run_batch_by_size(spark: SparkSession, root: str) -> DataFrame:
    return batching.batch_by_size(_positions(spark, root, "partition", "offset"), "partition", "offset",
                                  BATCH_SIZE)


def run_batch_by_time(spark: SparkSession, root: str) -> DataFrame:
    return batching.batch_by_time(_positions(spark, root, "partition", "offset", "broker_time"), "broker_time", BATCH_PERIOD, BATCH_ORIGIN).select(
        "partition", "offset", "batch_no")


def run_batch_hybrid(spark: SparkSession, root: str) -> DataFrame:
    return batching.batch_hybrid(_positions(spark, root, "partition", "offset", "broker_time"),
                                 "partition", "broker_time", "offset", BATCH_SIZE, BATCH_PERIOD,
                                 BATCH_ORIGIN).select("partition", "offset", "batch_no")


# Rollups -------------------------------------------------------------------------------------------

def run_minute_states(spark: SparkSession, root: str) -> DataFrame:
    return rollups.minute_states(_raw(spark, root))


def run_merge_minute_states(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    # One partial state per load (UTC day of processed_time), computed in one aggregation.
    per_load = (raw.groupBy(utc_date("processed_time").alias("load_day"),
                            F.col("page_id"), rollups.minute_start("event_time").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("view_count"),
                     F.sum("duration_ms").cast("long").alias("total_duration"),
                     sketches.user_state("user_id").alias("unique_users"),
                     F.sum("is_bounce").cast("long").alias("bounce_count")))
    merged = rollups.merge_minute_states(per_load.drop("load_day"))
    return merged.select("window_start", "page_id", "view_count", "total_duration",
                         sketches.estimate("unique_users").alias("user_estimate"), "bounce_count")


def run_unique_users(spark: SparkSession, root: str) -> DataFrame:
    return rollups.unique_users(rollups.minute_states(_raw(spark, root)), "hour")


def run_hour_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.hour_rollup(rollups.minute_states(_raw(spark, root)))


def run_merge_hour_states(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "merge_hour_states")
    # The existing hour table holds states (sums and user sketch) built once from the raw history.
    sinks.write_hour_states(rollups.hour_states(rollups.minute_states(_raw(spark, root))), wh.hour_states)
    new_minutes = rollups.minute_states(project_raw(_valid(spark, root), NOW))
    return rollups.state_view(reports.fold_hours(spark, wh.hour_states, new_minutes, f"{wh.root}/hour_states_merged"))


def run_ttl_expire(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "ttl_expire")
    sinks.write_raw_table(_raw(spark, root), wh.raw)
    return retention.retain_raw_table(spark, wh.raw, f"{wh.root}/page_views_raw_retained", NOW).select(*RAW_COLUMNS)


def run_expire_minute_states(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "expire_minute_states")
    sinks.write_minute_states(rollups.minute_states(_raw(spark, root)), wh.minute_states)
    kept = retention.retain_minute_states(spark, wh.minute_states, f"{wh.root}/page_views_agg_minute_retained", NOW)
    return kept.select("window_start", "page_id", "view_count", "total_duration",
                       sketches.estimate("unique_users").alias("user_estimate"), "bounce_count")


def run_ttl_rollup(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "ttl_rollup")
    sinks.write_raw_table(_raw(spark, root), wh.raw)
    retention.expire_raw_table(spark, wh.raw, f"{wh.root}/page_views_raw_retained", wh.rollups, NOW)
    return spark.read.schema(DAILY_SCHEMA).parquet(wh.rollups).select(*DAILY_SCHEMA.names)


def run_daily_page_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_page_report(_raw(spark, root))


def run_top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_pages_daily(_raw(spark, root), TOP_K)


# Visitors --------------------------------------------------------------------------------------------

def run_visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return visitors.visitor_sessions(_raw(spark, root))


def run_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    return visitors.active_visitors(_raw(spark, root))


def run_visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    return visitors.visitor_retention(_raw(spark, root))


# Whole jobs ----------------------------------------------------------------------------------------

def run_hourly_page_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_page_report(spark, read_topic(spark, root), Warehouse.fresh(spark, "hourly"), NOW)


def run_minute_page_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.minute_page_report(spark, read_topic(spark, root), Warehouse.fresh(spark, "minutely"), NOW)


def run_ingest_topic(spark: SparkSession, root: str) -> DataFrame:
    return loads.ingest(spark, read_topic(spark, root), Warehouse.fresh(spark, "ingest"), NOW)


def run_ingest_slices(spark: SparkSession, root: str) -> DataFrame:
    return loads.ingest_slices(spark, read_topic(spark, root), Warehouse.fresh(spark, "ingest_slices"), NOW, LOAD_SLICES)


def run_resume_ingest(spark: SparkSession, root: str) -> DataFrame:
    return loads.resume(spark, read_topic(spark, root), read_table(spark, root, COMMITTED_OFFSETS),
                        _raw(spark, root), Warehouse.fresh(spark, "resume"), NOW)


def run_read_from_commit(spark: SparkSession, root: str) -> DataFrame:
    return loads.read_from_commit(spark, read_topic(spark, root), read_table(spark, root, COMMITTED_OFFSETS),
                                  Warehouse.fresh(spark, "read_from_commit"), NOW)


def run_nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    return cycles.nightly_refresh(spark, read_topic(spark, root), _raw(spark, root), read_table(spark, root, COMMITTED_OFFSETS),
                                  Warehouse.fresh(spark, "nightly_refresh"), NOW)


def run_undo_loads(spark: SparkSession, root: str) -> DataFrame:
    return cycles.undo_loads(spark, _raw(spark, root), read_table(spark, root, DEAD_LETTERS),
                             read_table(spark, root, COMMITTED_OFFSETS), Warehouse.fresh(spark, "undo_loads"), UNDO_SINCE)


def run_raw_compaction(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "raw_compaction")
    loads.compact_raw(spark, _raw(spark, root), f"{wh.root}/page_views_raw_compacted", wh.versions, NOW)
    return sinks.read_raw_table(spark, loads.current_version(spark, wh.versions, "page_views_raw")).select(*RAW_COLUMNS)


def run_history_backfill_hourly(spark: SparkSession, root: str) -> DataFrame:
    return reports.history_backfill_hourly(_raw(spark, root), read_topic(spark, root), NOW)


def run_dead_letter_replay(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "dead_letter_replay")
    return loads.replay_dead_letters(spark, read_table(spark, root, DEAD_LETTERS), _raw(spark, root), wh, NOW)


# Offsets and metrics --------------------------------------------------------------------------------

def run_offset_ledger(spark: SparkSession, root: str) -> DataFrame:
    return offsets.offset_ledger(_raw(spark, root), read_table(spark, root, DEAD_LETTERS))


def run_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    return offsets.consumer_lag(read_table(spark, root, COMMITTED_OFFSETS), _positions(spark, root, "partition", "offset"))


def run_commit_resets(spark: SparkSession, root: str) -> DataFrame:
    return offsets.commit_resets(read_table(spark, root, COMMITTED_OFFSETS))


def run_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return offsets.load_reconciliation(_positions(spark, root, "partition", "offset", "payload"), _raw(spark, root),
                                       read_table(spark, root, DEAD_LETTERS),
                                       read_table(spark, root, COMMITTED_OFFSETS))


def run_generated_count(spark: SparkSession, root: str) -> DataFrame:
    return metrics.generated_count(_positions(spark, root, "partition", "offset", "broker_time"), "1 minute")


def run_delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.delivery_metrics(read_table(spark, root, PRODUCE_RECEIPTS))


def run_send_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return metrics.send_outcomes(read_table(spark, root, PRODUCE_RECEIPTS))


def run_partition_throughput(spark: SparkSession, root: str) -> DataFrame:
    return metrics.partition_throughput(read_topic(spark, root))


def run_late_event_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.late_event_report(_arrivals(spark, root, "event_time").filter("reason IS NULL"), "1 minute")


def run_duplicate_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.duplicate_rate(_arrivals(spark, root, payload_fingerprint("payload").alias("fingerprint"))
                                  .filter("reason IS NULL"))


def run_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.reject_summary(_arrivals(spark, root))


# Dead letters ----------------------------------------------------------------------------------------

def run_reclassify_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return dead_letters.reclassify_dead_letters(read_table(spark, root, DEAD_LETTERS))


def run_dead_letter_trend(spark: SparkSession, root: str) -> DataFrame:
    return dead_letters.dead_letter_trend(read_table(spark, root, DEAD_LETTERS))


# Synthetic data -----------------------------------------------------------------------------------------

def run_inject_defects(spark: SparkSession, root: str) -> DataFrame:
    return synthetic.inject_defects(_raw(spark, root), ["kafka_partition", "kafka_offset", "processed_time"],
                                    0.05, SEED).select(
        "kafka_partition", "kafka_offset", "page_id", "duration_ms", "user_agent", "is_bounce", "is_invalid",
        "defect")


def run_inject_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return synthetic.inject_duplicates(_positions(spark, root, "partition", "offset", "msg_key", "payload"), ["partition", "offset"], 0.01, SEED)


def run_gen_traffic_profile(spark: SparkSession, root: str) -> DataFrame:
    periods = read_table(spark, root, TRAFFIC_PERIODS)
    # Periods that yield nothing (unknown mode, open or inverted bounds) are reported beside the events.
    synthetic.period_problems(periods).write.parquet(f"{run_folder(spark, 'gen_traffic_profile')}/period_problems")
    return synthetic.gen_traffic_profile(periods, SEED)


def run_gen_page_views(spark: SparkSession, root: str) -> DataFrame:
    events = synthetic.traffic_events(read_table(spark, root, TRAFFIC_PERIODS), SEED)
    return synthetic.gen_page_views(events, ["period_id", "tick", "event_index"], SEED)


def run_topic_sink(spark: SparkSession, root: str) -> DataFrame:
    messages = encode_messages(_raw(spark, root), keep=("event_time",))
    return sinks.write_topic(messages, run_folder(spark, "topic_sink"), PARTITIONS, NOW,
                             ["event_time", "kafka_partition", "kafka_offset"])


def run_produce_traffic(spark: SparkSession, root: str) -> DataFrame:
    return traffic.produce_traffic(spark, read_table(spark, root, TRAFFIC_PERIODS), run_folder(spark, "produce_traffic"), SEED, PARTITIONS)


# Streams ---------------------------------------------------------------------------------------------------

def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return topic_stream(spark, root, file_glob="topic_messages.parquet")


def run_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return stream_ingest_job.stream_ingest(spark, _topic_stream(spark, root), Warehouse.fresh(spark, "stream_ingest"))


def run_stream_minute_agg(spark: SparkSession, root: str) -> DataFrame:
    return live.stream_minute_agg(spark, _topic_stream(spark, root), Warehouse.fresh(spark, "stream_minutes"))


def run_stream_hour_rollup(spark: SparkSession, root: str) -> DataFrame:
    return live.stream_hour_rollup(spark, _topic_stream(spark, root), Warehouse.fresh(spark, "stream_hours"))


def run_stream_batches(spark: SparkSession, root: str) -> DataFrame:
    return stream_batching.stream_batches(spark, _topic_stream(spark, root), Warehouse.fresh(spark, "stream_batches"),
                                          "hybrid", BATCH_SIZE, BATCH_PERIOD, BATCH_ORIGIN)


def run_stream_at_least_once(spark: SparkSession, root: str) -> DataFrame:
    return delivery.stream_at_least_once(spark, _topic_stream(spark, root), run_folder(spark, "at_least_once"))


def run_stream_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    return delivery.stream_exactly_once(spark, _topic_stream(spark, root), run_folder(spark, "exactly_once"))


__all__ = [n for n in dir() if n.startswith("run_")] + ["table_path"]
