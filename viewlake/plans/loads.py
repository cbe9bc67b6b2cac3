"""Cold-path loads from the topic into the raw and dead-letter tables.

A load reads the topic from the group's last commit, decodes and validates
every position once, writes valid rows to the raw table and rejects to the
dead-letter table, and only then commits the next offset per partition. Every
attempt writes under an id of its own, which its commit record names; readers
(:func:`committed`) see only rows of committed loads. What a stopped attempt
wrote is never seen, mixed with later rows or overwritten, however the rerun
cuts its offsets.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..operators.dead_letters import replayable_rows
from ..operators.decode import decode_messages
from ..operators.dedup import earliest_load
from ..operators.project import project_raw
from ..operators.validate import dead_letter_rows, with_reason
from ..schemas import RAW_COLUMNS, RAW_TABLE_SCHEMA
from ..sources import sinks
from ..sources.topic import distinct_positions, offset_range_filter, topic_source
from ..functions.timefmt import ts_literal
from .warehouse import Warehouse, commit_offsets, committed, is_committed, latest_commits, read_commits, read_table_or_empty
from ..defaults import NOW_SQL
from ..operators.decode import TOPIC_DECODE_SQL
from ..operators.dedup import COMPACTED_RAW_CTE
from ..operators.project import RAW_PROJECTION_SQL
from ..operators.validate import TOPIC_REASON_SQL

LOADER_GROUP = "raw-loader"
REPLAY_GROUP = "dead-letter-replay"


def start_offsets(commits: DataFrame, group_id: str) -> dict[int, int]:
    """Next offset per partition from the group's latest commits.

    One row per topic partition reaches the driver: bounded by the topic's
    partition count, not by the data.
    """
    rows = latest_commits(commits, group_id).select("partition", "next_offset").collect()
    return {int(r["partition"]): int(r["next_offset"]) for r in rows}


def new_load_id() -> str:
    """An id for one attempt at a load."""
    return "L" + uuid.uuid4().hex


def decode_and_tag(messages: DataFrame) -> DataFrame:
    """Each position once, decoded, with the first failing rule (or null) in ``reason``."""
    return with_reason(decode_messages(distinct_positions(messages)))


def load_rows(tagged: DataFrame) -> DataFrame:
    """What a load writes from each decoded message; it is cached, so it is kept lean.

    The payload text is kept only for rejected rows (as their dead-letter
    ``raw_message``); valid rows carry just their decoded fields.
    """
    keep = [c for c in tagged.columns if c not in ("payload", "raw_message", "msg_key", "broker_time", "malformed")]
    return tagged.select(*keep, F.when(F.col("reason").isNotNull(), F.col("raw_message")).alias("raw_message"))


def decoded_load(messages: DataFrame) -> DataFrame:
    """What a load writes from ``messages``, spread evenly whichever files hold them.

    Rows repeated at one position are still there. The writes remove them, when rows carry no payload any more.
    """
    spread = messages.select("partition", "offset", "payload").repartition("partition", "offset")
    return load_rows(with_reason(decode_messages(spread)))


def ingest(spark: SparkSession, messages: DataFrame, wh: Warehouse, now,
           group_id: str = LOADER_GROUP, end: dict[int, int] | None = None) -> DataFrame:
    """Load new topic messages into ``wh``; returns the raw rows of this load.

    Valid rows go to the month-partitioned raw table, rejects to the dead-letter
    table; then the next offset per partition is committed. ``end`` (offset per
    partition, exclusive) bounds one run, so a large backlog can be loaded in
    slices of a chosen size; the next run starts where this one committed.
    """
    starts = start_offsets(read_commits(spark, wh), group_id)
    load_id = new_load_id()
    fresh = messages.filter(offset_range_filter(start=starts, end=end))
    tagged = decoded_load(fresh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = tagged.filter(F.col("reason").isNull())
        rejected = tagged.filter(F.col("reason").isNotNull())
        sinks.write_raw_table(project_raw(valid, now), wh.raw, load_id=load_id, once=True)
        sinks.write_dead_letters(dead_letter_rows(rejected, now).distinct(), wh.dead_letters, load_id=load_id)
        next_offsets = tagged.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
        commit_offsets(next_offsets, wh, group_id, now, load_id)
    finally:
        tagged.unpersist()
    return sinks.read_raw_load(spark, wh.raw, load_id)


def ingest_slices(spark: SparkSession, messages: DataFrame, wh: Warehouse, now, slices: int,
                  group_id: str = LOADER_GROUP) -> DataFrame:
    """Load the topic in ``slices`` parts of equal offset ranges, each committed before the next; returns the raw table.

    After a stop, a rerun goes on behind the last commit. One row per topic partition reaches the driver.
    """
    spans = messages.groupBy("partition").agg(F.min("offset").alias("low"), (F.max("offset") + 1).alias("end")).collect()
    for k in range(1, slices + 1):
        ingest(spark, messages, wh, now, group_id, {r["partition"]: r["low"] + (r["end"] - r["low"]) * k // slices for r in spans})
    return committed(spark, wh, wh.raw).select(*RAW_COLUMNS)


def resume(spark: SparkSession, messages: DataFrame, commits: DataFrame, stored_raw: DataFrame,
           wh: Warehouse, now, group_id: str = LOADER_GROUP, end: dict[int, int] | None = None,
           load_id: str | None = None) -> DataFrame:
    """Restart a loader from its last commit and upsert into the stored raw table.

    Returns the raw table after the upsert: stored rows reduced to one per
    position (earliest load kept, never replaced) plus each new valid message
    whose position is not stored yet. New rows and rejects are written as one
    load; the commit follows the write. ``end`` bounds the run as in :func:`ingest`.
    A run under the ``load_id`` of a committed load only reads it back.
    """
    load_id = load_id or new_load_id()
    stored = earliest_load(stored_raw.select(*RAW_COLUMNS))
    if not is_committed(spark, wh, load_id):
        starts = start_offsets(commits, group_id)
        tagged = decoded_load(messages.filter(offset_range_filter(start=starts, end=end))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = tagged.filter(F.col("reason").isNull())
            rejected = tagged.filter(F.col("reason").isNotNull())
            # Only stored rows at or after a start offset can collide with new ones.
            maybe_stored = stored.filter(_at_or_after(starts))
            new_rows = (project_raw(valid, now)
                        .join(maybe_stored.select("kafka_partition", "kafka_offset"),
                              ["kafka_partition", "kafka_offset"], "left_anti"))
            sinks.write_raw_table(new_rows, wh.raw, load_id=load_id, once=True)
            sinks.write_dead_letters(dead_letter_rows(rejected, now).distinct(), wh.dead_letters, load_id=load_id)
            commit_offsets(tagged.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")),
                           wh, group_id, now, load_id)
        finally:
            tagged.unpersist()
    return stored.unionByName(sinks.read_raw_load(spark, wh.raw, load_id))


def read_from_commit(spark: SparkSession, messages: DataFrame, commits: DataFrame, wh: Warehouse, now,
                     group_id: str = LOADER_GROUP) -> DataFrame:
    """Deliver what the topic holds from the group's last commit on, then commit; returns the messages delivered.

    ``commits`` is the log the group comes with; once it has committed to ``wh``, that counts. Nothing is validated or
    left out but rows repeated at one position. The end is fixed when the job begins, so later messages wait for the
    next run. A partition without a commit starts at the first offset it holds.
    """
    past = commits.filter(F.col("group_id") == group_id).groupBy("partition").agg(
        F.max_by("next_offset", F.struct("committed_at", -F.col("next_offset")))).collect()
    starts = {r[0]: r[1] for r in past} | start_offsets(read_commits(spark, wh), group_id)
    ends = {r[0]: r[1] for r in messages.groupBy("partition").agg(F.max("offset") + 1).collect()}
    load_id = new_load_id()
    delivered = f"{wh.root}/delivered/{load_id}"
    topic_source(messages, starts, ends).write.parquet(delivered)
    rows = spark.read.schema(messages.schema).parquet(delivered)
    commit_offsets(rows.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")), wh, group_id, now, load_id)
    return rows


def _at_or_after(starts: dict[int, int]):
    """Stored rows whose position is at or after the start offset of their partition."""
    if not starts:
        return F.lit(True)
    cond = ~F.col("kafka_partition").isin(list(starts))
    for p, o in starts.items():
        cond = cond | ((F.col("kafka_partition") == p) & (F.col("kafka_offset") >= o))
    return cond


def replay_dead_letters(spark: SparkSession, letters: DataFrame, stored_raw: DataFrame, wh: Warehouse,
                        now) -> DataFrame:
    """Load dead letters that pass the current rules into the raw table, once per position.

    The new rows are one committed load. The positions it replayed are marked, so
    a later replay leaves them out. Returns the new raw rows (empty when none passes).
    """
    position = ["kafka_partition", "kafka_offset"]
    open_letters = letters.join(committed(spark, wh, wh.replayed_letters).select(*position), position, "left_anti")
    rows = replayable_rows(open_letters, stored_raw.select(*RAW_COLUMNS), now).persist(StorageLevel.MEMORY_AND_DISK)
    load_id = new_load_id()
    try:
        sinks.write_raw_table(rows, wh.raw, load_id=load_id)
        (rows.select(*position, F.col("processed_time").alias("replayed_at"), F.lit(load_id).alias("load_id"))
         .write.mode("append").parquet(wh.replayed_letters))
        commit_offsets(None, wh, REPLAY_GROUP, now, load_id, spark)
    finally:
        rows.unpersist()
    return sinks.read_raw_load(spark, wh.raw, load_id)


VERSION_SCHEMA = StructType([StructField("table", StringType()), StructField("path", StringType()),
                             StructField("published_at", TimestampType()), StructField("seq", LongType())])


def _versions(spark: SparkSession, versions_path: str) -> DataFrame:
    return read_table_or_empty(spark, versions_path, VERSION_SCHEMA)


def publish_version(spark: SparkSession, versions_path: str, table: str, version_path: str, at) -> None:
    """Record ``version_path`` as the current folder of ``table``: one appended row per swap.

    The record is written only after the version is complete, so readers that
    resolve the table through :func:`current_version` never see a partial one.
    """
    last = _versions(spark, versions_path).agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    spark.createDataFrame([(table, version_path, last + 1)], "table string, path string, seq long").select(
        "table", "path", ts_literal(at).alias("published_at"), "seq").coalesce(1).write.mode("append").parquet(
        versions_path)


def current_version(spark: SparkSession, versions_path: str, table: str) -> str | None:
    """The folder last published for ``table`` (one row reaches the driver), or None."""
    return _versions(spark, versions_path).filter(F.col("table") == table).agg(F.max_by("path", "seq")).first()[0]


def compact_raw(spark: SparkSession, raw: DataFrame, out_path: str, versions_path: str | None = None,
                now=None) -> DataFrame:
    """Rewrite raw rows with one row per topic position (earliest load) into ``out_path``.

    The new copy is written completely first; only then, when ``versions_path``
    is given, is it published as the current raw table (the swap). The old
    version is left in place for readers still using it.
    """
    sinks.write_raw_table(earliest_load(raw.select(*RAW_COLUMNS)), out_path)
    if versions_path is not None:
        publish_version(spark, versions_path, "page_views_raw", out_path, now)
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(out_path).select(*RAW_COLUMNS)


def split_to_tables(spark: SparkSession, messages: DataFrame, valid_path: str, rejected_path: str) -> DataFrame:
    """Validate each topic position once and write the valid and rejected sides as separate tables.

    Returns ``(partition, offset, reason)`` for every position, read back from
    both tables (reason null on the valid side).
    """
    # ``raw_message`` is the payload, which is stored once.
    tagged = decode_and_tag(messages).drop("payload").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged.filter(F.col("reason").isNull()).drop("reason").write.parquet(valid_path)
        tagged.filter(F.col("reason").isNotNull()).write.parquet(rejected_path)
    finally:
        tagged.unpersist()
    valid = spark.read.schema(tagged.drop("reason").schema).parquet(valid_path)
    rejected = spark.read.schema(tagged.schema).parquet(rejected_path)
    return (valid.select("partition", "offset", F.lit(None).cast("string").alias("reason"))
            .unionByName(rejected.select("partition", "offset", "reason")))


__all__ = ["ingest", "ingest_slices", "resume", "read_from_commit", "compact_raw", "publish_version", "current_version", "split_to_tables", "replay_dead_letters", "decode_and_tag", "start_offsets", "new_load_id", "committed",
           "LOADER_GROUP"]


# Reference SQL (DuckDB) with processed_time = the default run time.
INGEST_TOPIC_SQL = TOPIC_DECODE_SQL + TOPIC_REASON_SQL + "\n" + RAW_PROJECTION_SQL.replace("{processed_time}", NOW_SQL)

READ_FROM_COMMIT_SQL = """
WITH starts AS (SELECT partition, arg_max(next_offset, (committed_at, -next_offset)) AS start_offset
                FROM committed_offsets WHERE group_id = 'raw-loader' GROUP BY partition)
SELECT partition, "offset", any_value(msg_key) AS msg_key, any_value(payload) AS payload,
       timezone('UTC', any_value(broker_time)) AS broker_time
FROM topic_messages LEFT JOIN starts USING (partition)
WHERE start_offset IS NULL OR "offset" >= start_offset
GROUP BY partition, "offset\""""

RESUME_INGEST_SQL = TOPIC_DECODE_SQL + TOPIC_REASON_SQL + ", " + COMPACTED_RAW_CTE + """
, starts AS (SELECT partition, arg_max(next_offset, (committed_at, next_offset)) AS start_offset
             FROM committed_offsets WHERE group_id = 'raw-loader' GROUP BY partition)
, fresh AS (""" + RAW_PROJECTION_SQL.replace("{processed_time}", NOW_SQL) + """)
SELECT event_date, event_time, page_id, user_id, duration_ms, user_agent, ip_address, region, is_bounce,
       kafka_offset, kafka_partition, processed_time FROM compacted
UNION ALL
SELECT f.* FROM fresh f LEFT JOIN starts s ON s.partition = f.kafka_partition
WHERE (s.start_offset IS NULL OR f.kafka_offset >= s.start_offset)
  AND NOT EXISTS (SELECT 1 FROM compacted c WHERE c.kafka_partition = f.kafka_partition
                                              AND c.kafka_offset = f.kafka_offset)"""
