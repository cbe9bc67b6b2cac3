"""The bounce rule: a view shorter than the threshold (5 s) is a bounce; exactly 5 s is not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date

BOUNCE_THRESHOLD_MS = 5000


def bounce_rule(duration_ms: Column | str = "duration_ms", threshold_ms: int = BOUNCE_THRESHOLD_MS) -> Column:
    d = F.col(duration_ms) if isinstance(duration_ms, str) else duration_ms
    return (d > 0) & (d < F.lit(int(threshold_ms)))


def flag_bounces(raw: DataFrame, threshold_ms: int = BOUNCE_THRESHOLD_MS) -> DataFrame:
    """Add ``bounce`` (1 or 0) from the duration alone; the stored flag plays no part."""
    return raw.withColumn("bounce", F.when(bounce_rule("duration_ms", threshold_ms), 1).otherwise(0).cast("int"))


def bounce_flag_audit(raw: DataFrame, threshold_ms: int = BOUNCE_THRESHOLD_MS) -> DataFrame:
    """Per event_date: rows, flagged, by rule, false bounces and missed bounces."""
    flagged = F.col("is_bounce") == 1
    rule = F.coalesce(bounce_rule("duration_ms", threshold_ms), F.lit(False))
    return (raw.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(flagged).alias("flagged"),
                 F.count_if(rule).alias("by_rule"),
                 F.count_if(flagged & ~rule).alias("false_bounce"),
                 F.count_if(~flagged & rule).alias("missed_bounce")))


__all__ = ["flag_bounces", "bounce_flag_audit", "bounce_rule", "utc_date"]


# Reference SQL (DuckDB) with the 5,000 ms threshold.
FLAG_BOUNCES_SQL = """
SELECT kafka_partition, kafka_offset, duration_ms,
       CASE WHEN duration_ms > 0 AND duration_ms < 5000 THEN 1 ELSE 0 END AS bounce
FROM raw_views"""

BOUNCE_FLAG_AUDIT_SQL = """
SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE is_bounce = 1) AS flagged,
       count(*) FILTER (WHERE duration_ms > 0 AND duration_ms < 5000) AS by_rule,
       count(*) FILTER (WHERE is_bounce = 1 AND NOT (duration_ms > 0 AND duration_ms < 5000)) AS false_bounce,
       count(*) FILTER (WHERE is_bounce <> 1 AND duration_ms > 0 AND duration_ms < 5000) AS missed_bounce
FROM raw_views GROUP BY event_date"""
