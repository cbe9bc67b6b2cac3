"""Minute states, hour rows and coarser rollups.

A minute state holds sums and a user sketch, so states from separate loads
merge by summing and unioning; every ratio is computed last, from merged sums.
Each grain is one hash aggregate with a map-side partial step, so a page that
carries a third of all views is combined per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sketches
from ..functions.timefmt import day_start, hour_start, minute_start

KEY = ["window_start", "page_id"]


def minute_states(raw: DataFrame, lg_nom_entries: int = sketches.LG_NOM_ENTRIES) -> DataFrame:
    """Per UTC minute and page: views, total duration, user state, bounces (every row counts)."""
    return (raw.groupBy(minute_start("event_time").alias("window_start"), F.col("page_id"))
            .agg(F.count(F.lit(1)).alias("view_count"),
                 F.sum("duration_ms").cast("long").alias("total_duration"),
                 sketches.user_state("user_id", lg_nom_entries).alias("unique_users"),
                 F.sum("is_bounce").cast("long").alias("bounce_count")))


def merge_minute_states(*states: DataFrame, lg_nom_entries: int = sketches.LG_NOM_ENTRIES) -> DataFrame:
    """Fold minute states from separate loads into one row per (window_start, page_id)."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return _merge(union, F.col("window_start"), lg_nom_entries)


def _merge(states: DataFrame, window: "F.Column", lg_nom_entries: int) -> DataFrame:
    return (states.groupBy(window.alias("window_start"), F.col("page_id"))
            .agg(F.sum("view_count").cast("long").alias("view_count"),
                 F.sum("total_duration").cast("long").alias("total_duration"),
                 sketches.merge_states("unique_users", lg_nom_entries).alias("unique_users"),
                 F.sum("bounce_count").cast("long").alias("bounce_count")))


def with_user_estimate(states: DataFrame, name: str = "user_estimate") -> DataFrame:
    return states.withColumn(name, sketches.estimate("unique_users"))


def unique_users(states: DataFrame, grain: str = "hour") -> DataFrame:
    """Distinct users per page at ``grain`` ('hour', 'day' or 'all') from stored states alone."""
    if grain == "hour":
        period = hour_start("window_start")
    elif grain == "day":
        period = day_start("window_start")
    elif grain == "all":
        period = F.lit(None).cast("timestamp")
    else:
        raise ValueError(f"grain must be 'hour', 'day' or 'all', not {grain!r}")
    return (states.groupBy(period.alias("period_start"), F.col("page_id"))
            .agg(sketches.estimate(sketches.merge_states("unique_users")).alias("users")))


def hour_states(minutes: DataFrame, lg_nom_entries: int = sketches.LG_NOM_ENTRIES) -> DataFrame:
    """Stored hour state: merged sums and user sketch per UTC hour and page."""
    return _merge(minutes, hour_start("window_start"), lg_nom_entries)


def state_view(states: DataFrame) -> DataFrame:
    """The reader-facing rollup: views, mean duration, unique users, bounce percentage."""
    views = F.col("view_count")
    return states.select(
        F.col("window_start"), F.col("page_id"), views.alias("view_count"),
        F.try_divide(F.col("total_duration").cast("double"), views.cast("double")).alias("avg_duration"),
        sketches.estimate("unique_users").alias("unique_users"),
        F.try_divide(F.col("bounce_count").cast("double") * F.lit(100.0), views.cast("double")).alias("bounce_rate"),
    )


def hour_rollup(minutes: DataFrame) -> DataFrame:
    """Hour rows from minute states: merge first, divide last."""
    return state_view(hour_states(minutes))


def merge_hour_states(existing: DataFrame, new_minutes: DataFrame) -> DataFrame:
    """Fold new (possibly late) minute states into stored hour states; returns merged hour states."""
    return _merge(existing.unionByName(hour_states(new_minutes)), F.col("window_start"),
                  sketches.LG_NOM_ENTRIES)


def _sums() -> list:
    return [F.sum(c).cast("long").alias(c) for c in ("view_count", "total_duration", "bounce_count")]


def minute_user_rows(rows: DataFrame) -> DataFrame:
    """Views, view time and bounces per UTC minute, page and user; rows of several loads add up.

    Exact counts of users and mergeable states both follow from these rows.
    """
    return (rows.groupBy(minute_start("event_time").alias("window_start"), "page_id", "user_id")
            .agg(F.count(F.lit(1)).alias("view_count"), F.sum("duration_ms").cast("long").alias("total_duration"),
                 F.sum("is_bounce").cast("long").alias("bounce_count")))


def merge_minute_users(minute_users: DataFrame) -> DataFrame:
    """One row per minute, page and user."""
    return minute_users.groupBy("window_start", "page_id", "user_id").agg(*_sums())


def minute_values(minute_users: DataFrame) -> DataFrame:
    """Per minute and page: views, view time, exact distinct users and bounces."""
    return (merge_minute_users(minute_users).groupBy("window_start", "page_id")
            .agg(*_sums(), F.count("user_id").alias("unique_users"))
            .select("window_start", "page_id", "view_count", "total_duration", "unique_users", "bounce_count"))


def user_row_states(minute_users: DataFrame, window: "F.Column") -> DataFrame:
    """Mergeable states per ``window`` (of ``window_start``) and page."""
    return (minute_users.groupBy(window.alias("window_start"), "page_id")
            .agg(*_sums(), sketches.user_state("user_id").alias("unique_users")))


# Reference SQL (DuckDB) over raw_views, in UTC; distinct users are exact.
_RAW_UTC = """raw AS (SELECT * EXCLUDE (event_time, processed_time), timezone('UTC', event_time) AS event_time,
                          timezone('UTC', processed_time) AS processed_time FROM raw_views)"""

MERGE_MINUTE_STATES_SQL = "WITH " + _RAW_UTC + """
SELECT date_trunc('minute', event_time) AS window_start, page_id, count(*) AS view_count,
       sum(duration_ms) AS total_duration, count(DISTINCT user_id) AS user_estimate,
       sum(is_bounce) AS bounce_count
FROM raw GROUP BY ALL"""

UNIQUE_USERS_HOURLY_SQL = "WITH " + _RAW_UTC + """
SELECT date_trunc('hour', event_time) AS period_start, page_id, count(DISTINCT user_id) AS users
FROM raw GROUP BY ALL"""

HOUR_ROLLUP_SQL = "WITH " + _RAW_UTC + """
SELECT date_trunc('hour', event_time) AS window_start, page_id, count(*) AS view_count,
       sum(duration_ms)::DOUBLE / count(*) AS avg_duration, count(DISTINCT user_id) AS unique_users,
       100.0 * sum(is_bounce) / count(*) AS bounce_rate
FROM raw GROUP BY ALL"""
