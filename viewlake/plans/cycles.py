"""Jobs of several writes that can stop anywhere and run again: the nightly refresh, and taking loads back.

A journal names the result of each finished step. Every attempt at a step writes to a folder of its own, and the step
is finished once the journal lists that folder; a rerun reads what is listed and does only the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..defaults import NOW_SQL, UNDO_SINCE_SQL
from ..functions.timefmt import to_micros, ts_literal
from ..operators import rollups
from ..operators.dedup import COMPACTED_RAW_CTE, earliest_load
from ..operators.retention import RAW_RETENTION_DAYS, kept_condition
from ..schemas import DEAD_LETTER_COLUMNS, MINUTE_STATE_COLUMNS, MINUTE_STATE_TABLE_SCHEMA, RAW_COLUMNS, RAW_TABLE_SCHEMA
from ..sources import sinks
from .loads import LOADER_GROUP, RESUME_INGEST_SQL, resume
from .warehouse import Warehouse, commit_offsets, is_committed, latest_commits, read_commits, read_table_or_empty

JOURNAL_SCHEMA = StructType([StructField("job", StringType()), StructField("step", StringType()),
                             StructField("folder", StringType()), StructField("seq", LongType())])
_SUMS = ("view_count", "total_duration", "bounce_count")
_POSITION = ("kafka_partition", "kafka_offset")


class Journal:
    """The finished steps of one job; few rows, one per step and job."""

    def __init__(self, spark: SparkSession, wh: Warehouse, job: str):
        self.spark, self.path, self.root, self.job = spark, f"{wh.root}/journal", f"{wh.root}/steps", job

    def _rows(self) -> list:
        return sorted(read_table_or_empty(self.spark, self.path, JOURNAL_SCHEMA).collect(), key=lambda r: r["seq"])

    def once(self, step: str, write: Callable[[str], None]) -> str:
        """The folder with the step's result, written by ``write`` unless an earlier run finished it."""
        rows = self._rows()
        done = [r["folder"] for r in rows if (r["job"], r["step"]) == (self.job, step)]
        if done:
            return done[-1]
        folder = f"{self.root}/{step}-{uuid.uuid4().hex}"
        write(folder)
        self.spark.createDataFrame([(self.job, step, folder, len(rows) + 1)], JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        return folder

    def before(self, kind: str, step: str) -> str | None:
        """The folder that ``step`` of the last other job of this ``kind`` wrote before this one began, or None."""
        found = None
        for r in self._rows():
            if r["job"] == self.job:
                break
            if r["job"].startswith(kind) and r["step"] == step:
                found = r["folder"]
        return found


def _daily_users(rows: DataFrame) -> DataFrame:
    """Views, view time and bounces per day, page and visitor: they add up, and exact visitor counts follow from them."""
    return (rows.groupBy("event_date", "page_id", F.coalesce("user_id", F.lit("")).alias("user_id"))
            .agg(*[F.sum(c).cast("long").alias(c) for c in _SUMS]))


def _per_view(raw: DataFrame) -> DataFrame:
    return raw.select("event_date", "page_id", "user_id", F.lit(1).alias("view_count"),
                      F.col("duration_ms").alias("total_duration"), F.col("is_bounce").alias("bounce_count"))


def nightly_refresh(spark: SparkSession, messages: DataFrame, stored_raw: DataFrame, commits: DataFrame, wh: Warehouse,
                    now, days: int = RAW_RETENTION_DAYS) -> DataFrame:
    """Load what is new, replace detail past retention by daily aggregates, and report the whole history per day and page.

    ``stored_raw`` and ``commits`` are where the first night starts from; later ones go on from what the night before
    left in ``wh``. New messages for days past retention count in those days' aggregates and leave no detail. The
    aggregates are stored before the detail without those days. A rerun for the same ``now`` changes nothing.
    """
    journal = Journal(spark, wh, f"refresh-{to_micros(now)}-{days}")
    detail, daily = (journal.before("refresh-", step) for step in ("detail", "daily"))
    if detail:
        stored_raw = spark.read.schema(RAW_TABLE_SCHEMA).parquet(detail)
        own = read_commits(spark, wh).filter(F.col("load_id") != journal.job)
        given = latest_commits(commits).withColumns({"load_id": F.lit(None).cast("string"), "seq": F.lit(0).cast("long")})
        commits = given.unionByName(own)
    rows = resume(spark, messages, commits, stored_raw, wh, now, load_id=journal.job)
    keep = kept_condition(now, days)
    expired = _daily_users(_per_view(rows.filter(~keep)))
    if daily:
        expired = _daily_users(spark.read.schema(expired.schema).parquet(daily).unionByName(expired))
    folder = journal.once("daily", lambda path: expired.sortWithinPartitions("event_date", "page_id").write.parquet(path))
    old = spark.read.schema(expired.schema).parquet(folder)
    folder = journal.once("detail", lambda path: sinks.write_raw_table(rows.filter(keep), path))
    recent = _daily_users(_per_view(spark.read.schema(RAW_TABLE_SCHEMA).parquet(folder)))
    both = old.withColumn("expired", F.lit(True)).unionByName(recent.withColumn("expired", F.lit(False)))
    sums = {c: F.sum(c).alias(c) for c in _SUMS}
    return (both.groupBy("event_date", "page_id", "expired")
            .agg(sums["view_count"], sums["total_duration"], F.count(F.lit(1)).alias("unique_users"), sums["bounce_count"])
            .select("event_date", "page_id", "view_count", "total_duration", "unique_users", "bounce_count", "expired"))


def undo_loads(spark: SparkSession, stored_raw: DataFrame, letters: DataFrame, commits: DataFrame, wh: Warehouse, since,
               group_id: str = LOADER_GROUP) -> DataFrame:
    """Set the loader back to its commits as of ``since`` and take back all it stored beyond; returns the hour table.

    A partition's bound is the next offset of its latest commit at or before ``since``, the lowest one at equal times;
    a partition without one loses all its rows. The raw and dead-letter tables without the rows taken back, the minute
    states and the hour table are written as new versions, and the new commits last.
    """
    journal = Journal(spark, wh, f"undo-{to_micros(since)}-{group_id}")
    past = commits.filter((F.col("group_id") == group_id) & (F.col("committed_at") <= ts_literal(since)))
    order = F.struct("committed_at", -F.col("next_offset"))
    # One row per topic partition.
    bounds = past.groupBy(F.col("partition").alias("kafka_partition")).agg(F.max_by("next_offset", order).alias("bound"))

    def stays(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(bounds), "kafka_partition").filter(F.col("kafka_offset") < F.col("bound"))

    raw = journal.once("raw", lambda path: sinks.write_raw_table(stays(stored_raw).select(*RAW_COLUMNS), path))
    journal.once("letters", lambda path: sinks.write_dead_letters(stays(letters).select(*DEAD_LETTER_COLUMNS), path))
    views = earliest_load(spark.read.schema(RAW_TABLE_SCHEMA).parquet(raw).select(*RAW_COLUMNS))
    minutes = journal.once("minutes", lambda path: sinks.write_minute_states(rollups.minute_states(views), path))
    hours = rollups.hour_rollup(spark.read.schema(MINUTE_STATE_TABLE_SCHEMA).parquet(minutes).select(*MINUTE_STATE_COLUMNS))
    table = journal.once("hours", lambda path: sinks.write_hour_table(hours, path))
    if not is_committed(spark, wh, journal.job):
        gone = stored_raw.select(*_POSITION).union(letters.select(*_POSITION)).groupBy("kafka_partition").agg(F.min("kafka_offset").alias("first"))
        back = gone.join(bounds, "kafka_partition", "full").select(
            F.col("kafka_partition").alias("partition"), F.coalesce("bound", "first").alias("next_offset"))
        commit_offsets(back, wh, group_id, since, journal.job)
    return spark.read.schema(hours.schema).parquet(table)


# Reference SQL (DuckDB) with the default run time and 30 days of retention.
NIGHTLY_REFRESH_SQL = """
SELECT event_date, page_id, count(*) AS view_count, sum(duration_ms) AS total_duration,
       count(DISTINCT coalesce(user_id, '')) AS unique_users, sum(is_bounce) AS bounce_count,
       NOT (CAST(event_date AS TIMESTAMP) + INTERVAL 30 DAY > """ + NOW_SQL + """) AS expired
FROM (""" + RESUME_INGEST_SQL + """) GROUP BY event_date, page_id"""

# Loads are taken back as of UNDO_SINCE.
UNDO_LOADS_SQL = "WITH " + COMPACTED_RAW_CTE + """
, bounds AS (SELECT partition AS kafka_partition, arg_max(next_offset, (committed_at, -next_offset)) AS bound
             FROM committed_offsets
             WHERE group_id = 'raw-loader' AND timezone('UTC', committed_at) <= """ + UNDO_SINCE_SQL + """ GROUP BY partition)
SELECT date_trunc('hour', event_time) AS window_start, page_id, count(*) AS view_count,
       sum(duration_ms)::DOUBLE / count(*) AS avg_duration, count(DISTINCT user_id) AS unique_users,
       100.0 * sum(is_bounce) / count(*) AS bounce_rate
FROM compacted JOIN bounds USING (kafka_partition) WHERE kafka_offset < bound GROUP BY ALL"""
