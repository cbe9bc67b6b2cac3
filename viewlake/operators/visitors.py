"""What visitors do over time: visits, active visitors over several periods, and how many come back.

The anonymous visitor alone may hold a tenth of all views. No step orders or gathers all views of a visitor: visits are
found hour by hour and joined at the borders, and visitors are counted from their distinct days or weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import MICROS_PER_HOUR, duration_micros
from ..schemas import RAW_COLUMNS
from .dedup import COMPACTED_RAW_CTE, earliest_load

GAP = "30 minutes"
LOADING = ("kafka_partition", "kafka_offset", "processed_time")
PERIODS = (1, 7, 30)


def visitor_sessions(raw: DataFrame, gap=GAP) -> DataFrame:
    """One row per visit: a view more than ``gap`` after the visitor's previous one starts the next visit.

    Positions loaded twice and re-sent copies count once. Each visitor's views are ordered within an hour. The first
    view of an hour is compared with the last one of the visitor's hour before, and views of an hour without a start
    belong to the latest visit started earlier, so a visit may span any number of hours.
    """
    views = earliest_load(raw.select(*RAW_COLUMNS)).select(*[c for c in RAW_COLUMNS if c not in LOADING]).distinct()
    views = views.select("user_id", "event_time", "page_id", "duration_ms",
                         F.floor(F.unix_micros("event_time") / F.lit(MICROS_PER_HOUR)).alias("hour"))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("event_time")
    earlier = Window.partitionBy("user_id").orderBy("hour")  # one row per hour
    ends = (views.groupBy("user_id", "hour").agg(F.max("event_time").alias("end"))
            .withColumn("before", F.lag("end").over(earlier)).drop("end"))
    apart = F.unix_micros("event_time") - F.unix_micros(F.coalesce(F.lag("event_time").over(in_hour), F.col("before")))
    starts = views.join(ends, ["user_id", "hour"]).withColumn(
        "start", F.when(F.coalesce(apart > duration_micros(gap), F.lit(True)), F.col("event_time")))
    latest = (starts.groupBy("user_id", "hour").agg(F.max("start").alias("start"))
              .select("user_id", "hour", F.max("start").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("open")))
    running = F.max("start").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (starts.withColumn("running", running).join(latest, ["user_id", "hour"])
              .withColumn("session_start", F.coalesce("running", "open")))
    return (placed.groupBy("user_id", "session_start")
            .agg(F.max("event_time").alias("last_view"), F.count(F.lit(1)).alias("views"),
                 F.count_distinct("page_id").alias("pages"), F.sum("duration_ms").alias("total_duration"),
                 F.min(F.struct("event_time", "page_id")).alias("entry"))
            .select("user_id", "session_start", "last_view", "views", "pages", "total_duration",
                    F.col("entry.page_id").alias("entry_page")))


def active_visitors(raw: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Per day, the distinct visitors of each page, and of all pages (page_id null), over the last days of each period.

    A visitor counts from a day with a view until the period is over or the next such day takes over. So each such
    day adds one and takes one away later, and the counts are running sums over days: nothing is expanded per period.
    Days without views have rows while the longest period still reaches back to a view.
    """
    days = raw.select(F.col("event_date").alias("day"), "page_id", "user_id").distinct()
    newest = days.agg(F.max("day")).first()[0]
    site = days.select("day", F.lit(None).cast("string").alias("page_id"), "user_id").distinct()
    seen = days.withColumn("site", F.lit(False)).union(site.withColumn("site", F.lit(True)))
    after = F.lead("day").over(Window.partitionBy("site", "page_id", "user_id").orderBy("day"))  # one row per day
    names = [f"users_{p}" for p in periods]
    steps = [F.struct(F.col("day"), *[F.lit(1).alias(n) for n in names])]
    for period, name in zip(periods, names):
        end = F.least(F.date_add("day", period), F.coalesce("after", F.date_add("day", period)))
        steps.append(F.struct(end.alias("day"), *[F.lit(-1 if n == name else 0).alias(n) for n in names]))
    changes = seen.withColumn("after", after).select("site", "page_id", F.explode(F.array(*steps)).alias("step"))
    changes = (changes.select("site", "page_id", "step.*").groupBy("site", "page_id", "day")
               .agg(*[F.sum(n).alias(n) for n in names]))
    in_order = Window.partitionBy("site", "page_id").orderBy("day")  # one row per day
    counts = changes.select("page_id", "day", *[F.sum(n).over(in_order).alias(n) for n in names],
                            F.date_sub(F.lead("day").over(in_order), 1).alias("until"))
    until = F.least("until", F.lit(newest))
    held = counts.filter((F.col(names[-1]) > 0) & (F.col("day") <= until))
    return held.select(F.explode(F.sequence("day", until)).alias("day"), "page_id", *names)


def visitor_retention(raw: DataFrame) -> DataFrame:
    """Of the visitors first seen in each week (from Monday), how many have a view in each later week."""
    week = F.to_date(F.date_trunc("week", "event_date"))
    weeks = raw.select("user_id", week.alias("week")).distinct()
    newest = weeks.agg(F.max("week")).first()[0]
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    number = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = (weeks.join(first, "user_id").groupBy("cohort_week", number.alias("week_no")).agg(F.count(F.lit(1)).alias("active")))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = (F.date_diff(F.lit(newest), "cohort_week") / 7).cast("int")
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), last)).alias("week_no"))
    return (grid.join(active, ["cohort_week", "week_no"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
            .select("cohort_week", "week_no", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share")))


# Reference SQL (DuckDB).
VISITOR_SESSIONS_SQL = "WITH " + COMPACTED_RAW_CTE + """
, views AS (SELECT DISTINCT * EXCLUDE (kafka_partition, kafka_offset, processed_time) FROM compacted)
, marked AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS starts
             FROM views WINDOW w AS (PARTITION BY user_id ORDER BY event_time))
, numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM marked)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS last_view, count(*) AS views,
       count(DISTINCT page_id) AS pages, sum(duration_ms) AS total_duration,
       arg_min(page_id, (event_time, encode(page_id))) AS entry_page
FROM numbered GROUP BY user_id, visit"""

ACTIVE_VISITORS_SQL = """
WITH seen AS (SELECT DISTINCT event_date, page_id, user_id FROM raw_views
              UNION SELECT DISTINCT event_date, NULL, user_id FROM raw_views)
, spread AS (SELECT event_date + CAST(back AS INTEGER) AS day, back, page_id, user_id FROM seen, range(30) AS r(back))
SELECT day, page_id, count(DISTINCT user_id) FILTER (WHERE back < 1) AS users_1,
       count(DISTINCT user_id) FILTER (WHERE back < 7) AS users_7, count(DISTINCT user_id) AS users_30
FROM spread WHERE day <= (SELECT max(event_date) FROM raw_views) GROUP BY day, page_id"""

VISITOR_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM raw_views)
, firsts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id)
, sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
, grid AS (SELECT *, CAST(unnest(range(0, (SELECT max(week) FROM weeks) - cohort_week + 1, 7)) // 7 AS INTEGER) AS week_no FROM sizes)
, active AS (SELECT cohort_week, (week - cohort_week) // 7 AS week_no, count(*) AS active
             FROM weeks JOIN firsts USING (user_id) GROUP BY ALL)
SELECT cohort_week, week_no, cohort_size, coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS share
FROM grid LEFT JOIN active USING (cohort_week, week_no)"""
