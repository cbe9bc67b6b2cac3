"""Consumer-group offsets: ledgers, lag, rewinds and unaccounted messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000
#: Offsets that are counted together.
OFFSET_BLOCK = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows; else leave it to a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def latest_commit_per_partition(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """(group_id, partition, committed): next_offset of the commit with the greatest committed_at."""
    if group_id is not None:
        commits = commits.filter(F.col("group_id") == group_id)
    return (commits.groupBy("group_id", "partition")
            .agg(F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("committed")))


def offset_ledger(raw: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Per partition: stored offset range, distinct stored offsets, gaps and where to resume."""
    positions = (raw.select("kafka_partition", "kafka_offset")
                 .unionByName(dead_letters.select("kafka_partition", "kafka_offset"))
                 .distinct())
    return (positions.groupBy(F.col("kafka_partition").alias("partition"))
            .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("stored"))
            .withColumn("gaps", F.col("last_offset") - F.col("first_offset") + 1 - F.col("stored"))
            .withColumn("resume_from", F.col("last_offset") + 1))


def consumer_lag(commits: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group and partition: latest committed offset, topic end offset and lag in messages.

    Topic positions are counted once per block of offsets, whatever the number of
    groups. A group's lag is the sum of the blocks behind the one its commit falls
    in, and of that block's offsets from the commit on; only those are compared.
    """
    latest = latest_commit_per_partition(commits).withColumn("block", F.floor(F.col("committed") / OFFSET_BLOCK))
    blocked = positions.select("partition", "offset", F.floor(F.col("offset") / OFFSET_BLOCK).alias("block"))
    counts = blocked.groupBy("partition", "block").agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("last"))
    ends = counts.groupBy("partition").agg((F.max("last") + 1).alias("end_offset"))
    # Both sides hold one row per block or group: a group meets each later block of its partition.
    behind = (latest.select("group_id", "partition", F.col("block").alias("own")).join(counts, "partition")
              .filter(F.col("block") > F.col("own")).groupBy("group_id", "partition").agg(F.sum("n").alias("later")))
    within = (blocked.join(latest.select("group_id", "partition", "block", "committed"), ["partition", "block"])
              .filter(F.col("offset") >= F.col("committed"))
              .groupBy("group_id", "partition").agg(F.count(F.lit(1)).alias("here")))
    lag = F.coalesce("later", F.lit(0)) + F.coalesce("here", F.lit(0))
    return (latest.join(ends, "partition", "left").join(behind, ["group_id", "partition"], "left")
            .join(within, ["group_id", "partition"], "left")
            .select("group_id", "partition", "committed", "end_offset", lag.cast("long").alias("lag")))


def commit_resets(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position on a partition backwards.

    Each commit is compared with the one before it in (committed_at,
    next_offset) order. So that no task orders a partition's whole commit
    history, the previous commit is found per UTC day: inside a day by a
    window over that day's commits, and for a day's first commit from the last
    offset of the previous day that has commits (one row per group, partition
    and day).
    """
    key = ["group_id", "partition"]
    order = ["committed_at", "next_offset"]
    dated = commits.withColumn("__day", F.date_trunc("day", F.col("committed_at")))
    in_day = Window.partitionBy(*key, "__day").orderBy(*order)
    day_last = (dated.groupBy(*key, "__day")
                .agg(F.max_by("next_offset", F.struct(*order)).alias("__last")))
    day_before = (day_last.withColumn("__before", F.lag("__last").over(Window.partitionBy(*key).orderBy("__day")))
                  .select(*key, "__day", "__before"))
    previous = F.coalesce(F.lag("next_offset").over(in_day), F.col("__before"))
    return (dated.join(day_before, [*key, "__day"])
            .withColumn("previous_offset", previous)
            .filter(F.col("next_offset") < F.col("previous_offset"))
            .select("group_id", "partition", "committed_at", "previous_offset", "next_offset",
                    (F.col("previous_offset") - F.col("next_offset")).alias("rewind")))


def load_reconciliation(positions: DataFrame, raw: DataFrame, dead_letters: DataFrame, commits: DataFrame,
                        group_id: str = "raw-loader") -> DataFrame:
    """Topic positions below the loader's commit that reached neither the raw nor the dead-letter table."""
    bound = latest_commit_per_partition(commits, group_id).select("partition", "committed")
    below = (positions.join(broadcast_if_small(bound), "partition")
             .filter(F.col("offset") < F.col("committed"))
             .select("partition", "offset", "payload"))
    stored = (raw.select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
              .unionByName(dead_letters.select(F.col("kafka_partition").alias("partition"),
                                               F.col("kafka_offset").alias("offset"))))
    return below.join(stored, ["partition", "offset"], "left_anti")


# Reference SQL (DuckDB).
OFFSET_LEDGER_SQL = """
WITH pos AS (SELECT DISTINCT kafka_partition, kafka_offset FROM
             (SELECT kafka_partition, kafka_offset FROM raw_views
              UNION ALL SELECT kafka_partition, kafka_offset FROM dead_letters))
SELECT kafka_partition AS partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS stored, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS gaps,
       max(kafka_offset) + 1 AS resume_from
FROM pos GROUP BY kafka_partition"""

_LATEST_COMMITS = """latest AS (
    SELECT group_id, partition, arg_max(next_offset, (committed_at, next_offset)) AS committed
    FROM committed_offsets GROUP BY group_id, partition
)"""

CONSUMER_LAG_SQL = "WITH " + _LATEST_COMMITS + """,
pos AS (SELECT DISTINCT partition, "offset" FROM topic_messages)
SELECT l.group_id, l.partition, l.committed,
       (SELECT max("offset") + 1 FROM pos p WHERE p.partition = l.partition) AS end_offset,
       (SELECT count(*) FROM pos p WHERE p.partition = l.partition AND p."offset" >= l.committed) AS lag
FROM latest l"""

COMMIT_RESETS_SQL = """
SELECT group_id, partition, timezone('UTC', committed_at) AS committed_at, previous_offset, next_offset,
       previous_offset - next_offset AS rewind
FROM (SELECT *, lag(next_offset) OVER (PARTITION BY group_id, partition ORDER BY committed_at, next_offset)
                AS previous_offset FROM committed_offsets)
WHERE next_offset < previous_offset"""

LOAD_RECONCILIATION_SQL = "WITH " + _LATEST_COMMITS + """,
pos AS (SELECT partition, "offset", any_value(payload) AS payload FROM topic_messages GROUP BY ALL)
SELECT p.partition, p."offset", p.payload
FROM pos p JOIN latest l ON l.group_id = 'raw-loader' AND l.partition = p.partition
WHERE p."offset" < l.committed
  AND NOT EXISTS (SELECT 1 FROM raw_views r WHERE r.kafka_partition = p.partition AND r.kafka_offset = p."offset")
  AND NOT EXISTS (SELECT 1 FROM dead_letters d WHERE d.kafka_partition = p.partition AND d.kafka_offset = p."offset")"""
