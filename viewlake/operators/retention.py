"""Retention: expire raw rows and minute states, and roll expired detail up.

A raw row is kept while its event_date at 00:00 UTC plus the retention period
is after ``now``; that is exactly ``event_date > date(now - days)``, a plain date
comparison that reaches the Parquet scan and, with the month column, prunes
whole month folders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import month_key, to_micros, ts_literal
from ..schemas import MINUTE_STATE_SCHEMA, RAW_SCHEMA
from ..sources import parts, sinks
from ..defaults import NOW_SQL

RAW_RETENTION_DAYS = 30
MINUTE_RETENTION_DAYS = 7


def _utc(now) -> _dt.datetime:
    return _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=to_micros(now))


def last_expired_date(now, days: int) -> _dt.date:
    """Rows dated on or before this date are expired."""
    return (_utc(now) - _dt.timedelta(days=int(days))).date()


def kept_condition(now, days: int = RAW_RETENTION_DAYS, date_col: str = "event_date"):
    return F.col(date_col) > F.lit(last_expired_date(now, days))


def ttl_expire(raw: DataFrame, now, days: int = RAW_RETENTION_DAYS) -> DataFrame:
    """Raw rows still inside retention (repeats kept, columns unchanged)."""
    return raw.filter(kept_condition(now, days))


def ttl_expire_states(states: DataFrame, now, days: int = MINUTE_RETENTION_DAYS) -> DataFrame:
    """Minute states whose window_start plus the period is after ``now``."""
    cutoff = _utc(now) - _dt.timedelta(days=int(days))
    return states.filter(F.col("window_start") > ts_literal(cutoff))


def ttl_rollup(raw: DataFrame, now, days: int = RAW_RETENTION_DAYS) -> tuple[DataFrame, DataFrame]:
    """``(rolled_up, kept)``: per-day, per-page aggregates of expired rows, and the kept detail."""
    keep = kept_condition(now, days)
    expired = raw.filter(~keep)
    rolled = (expired.groupBy("event_date", "page_id")
              .agg(F.count(F.lit(1)).alias("view_count"),
                   F.sum("duration_ms").cast("long").alias("total_duration"),
                   F.count_distinct("user_id").alias("unique_users"),
                   F.sum("is_bounce").cast("long").alias("bounce_count")))
    return rolled, raw.filter(keep)


def _month_of(day: _dt.date) -> int:
    return day.year * 100 + day.month


def _retain(spark: SparkSession, table_path: str, out_path: str, boundary: int, schema, keep, write) -> DataFrame:
    """A version of the table at ``out_path`` that rewrites the boundary month and shares the later ones."""
    months = parts.parts_of(spark, table_path, "event_month")
    write(keep(parts.read_parts(spark, {m: f for m, f in months.items() if m == boundary}, schema)), out_path)
    kept = {m: f for m, f in months.items() if m > boundary} | parts.own_parts(spark, out_path, "event_month")
    parts.list_parts(spark, out_path, kept)
    return parts.read_parts(spark, kept, schema)


def retain_raw_table(spark: SparkSession, table_path: str, out_path: str, now,
                     days: int = RAW_RETENTION_DAYS) -> DataFrame:
    """Write the retained version of a month-partitioned raw table to ``out_path``.

    Months wholly past retention are left out and never read. Only the boundary
    month is read and rewritten without its expired days; later months stay in
    the folders they are in, which the new version lists.
    """
    return _retain(spark, table_path, out_path, _month_of(last_expired_date(now, days)), RAW_SCHEMA,
                   lambda rows: ttl_expire(rows, now, days), sinks.write_raw_table)


def retain_minute_states(spark: SparkSession, table_path: str, out_path: str, now,
                         days: int = MINUTE_RETENTION_DAYS) -> DataFrame:
    """Write the retained version of the month-partitioned minute-state table to ``out_path``.

    A state is kept while window_start plus ``days`` is after ``now``. Months are
    treated as in :func:`retain_raw_table`.
    """
    cutoff = _utc(now) - _dt.timedelta(days=int(days))
    return _retain(spark, table_path, out_path, _month_of(cutoff.date()), MINUTE_STATE_SCHEMA,
                   lambda rows: ttl_expire_states(rows, now, days), sinks.write_minute_states)


def expire_raw_table(spark: SparkSession, table_path: str, out_path: str, rollup_path: str, now,
                     days: int = RAW_RETENTION_DAYS) -> DataFrame:
    """Apply retention to a month-partitioned raw table, writing the retained version to ``out_path``.

    Expired rows (only months up to the boundary are read) are rolled up per
    day and page and stored at ``rollup_path`` before the new detail version is
    written, so no row is lost if the job stops in between. They replace what an
    earlier run up to the same day stored there, so a rerun adds nothing twice.
    """
    boundary = _month_of(last_expired_date(now, days))
    months = parts.parts_of(spark, table_path, "event_month")
    rolled, _ = ttl_rollup(parts.read_parts(spark, {m: f for m, f in months.items() if m <= boundary}, RAW_SCHEMA),
                           now, days)
    (rolled.withColumn("expired_through", F.lit(str(last_expired_date(now, days)))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("expired_through").parquet(rollup_path))
    return retain_raw_table(spark, table_path, out_path, now, days)


__all__ = ["ttl_expire", "ttl_expire_states", "ttl_rollup", "expire_raw_table", "retain_raw_table",
           "retain_minute_states", "last_expired_date",
           "month_key"]


# Reference SQL (DuckDB) with now = the default run time and 30 days of retention.
TTL_EXPIRE_SQL = """
SELECT event_date, timezone('UTC', event_time) AS event_time, page_id, user_id, duration_ms, user_agent,
       ip_address, region, is_bounce, kafka_offset, kafka_partition, timezone('UTC', processed_time) AS processed_time
FROM raw_views
WHERE CAST(event_date AS TIMESTAMP) + INTERVAL 30 DAY > """ + NOW_SQL

TTL_ROLLUP_SQL = """
SELECT event_date, page_id, count(*) AS view_count, sum(duration_ms) AS total_duration,
       count(DISTINCT user_id) AS unique_users, sum(is_bounce) AS bounce_count
FROM raw_views
WHERE NOT (CAST(event_date AS TIMESTAMP) + INTERVAL 30 DAY > """ + NOW_SQL + """)
GROUP BY ALL"""

EXPIRE_MINUTE_STATES_SQL = """
WITH raw AS (SELECT timezone('UTC', event_time) AS event_time, page_id, user_id, duration_ms, is_bounce
             FROM raw_views)
SELECT date_trunc('minute', event_time) AS window_start, page_id, count(*) AS view_count,
       sum(duration_ms) AS total_duration, count(DISTINCT user_id) AS user_estimate,
       sum(is_bounce) AS bounce_count
FROM raw
GROUP BY ALL
HAVING date_trunc('minute', event_time) + INTERVAL 7 DAY > """ + NOW_SQL + "\n"
