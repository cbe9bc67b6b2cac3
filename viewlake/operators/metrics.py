"""Operational metrics over the topic and the producer's receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import duration_micros, floor_micros, hour_start, utc_date
from .decode import TOPIC_DECODE_SQL
from .validate import TOPIC_REASON_SQL


RUNNING_BLOCK = 1024


def generated_count(messages: DataFrame, interval="1 minute", block: int = RUNNING_BLOCK) -> DataFrame:
    """Messages per interval of broker time (epoch-aligned) and the running total.

    Messages are counted per interval first. The running total is a blocked
    prefix sum, so no task orders the whole series: intervals fall into blocks
    of ``block`` consecutive intervals; a window over the block totals
    (one row per block) gives each block's starting count, and a window inside
    each block adds the running count within it.
    """
    unit = duration_micros(interval)
    per = (messages.groupBy(floor_micros("broker_time", unit).alias("window_start"))
           .agg(F.count(F.lit(1)).alias("generated"))
           .withColumn("__block", F.floor(F.unix_micros("window_start") / F.lit(unit * int(block)))))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (per.groupBy("__block").agg(F.sum("generated").alias("__n"))
              .select("__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    inside = Window.partitionBy("__block").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return (per.join(starts, "__block")
            .select("window_start", "generated",
                    (F.col("__before") + F.sum("generated").over(inside)).cast("long").alias("running_total")))


def _distinct_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.dropDuplicates(["receipt_id"])


def delivery_metrics(receipts: DataFrame) -> DataFrame:
    """Per partition: attempts, messages, delivered, errors and latency statistics.

    The 95th percentile is the smallest latency with at least 95% of known
    latencies at or below it (``percentile_disc``, which keeps one counter per
    distinct latency value).
    """
    r = _distinct_receipts(receipts)
    return (r.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct("msg_seq").alias("messages"),
                 F.count_distinct(F.when(F.col("ok"), F.col("msg_seq"))).alias("delivered"),
                 F.count_if(~F.col("ok")).alias("errors"),
                 F.avg("latency_ms").alias("avg_latency_ms"),
                 F.max("latency_ms").alias("max_latency_ms"),
                 F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").alias("p95_latency_ms"))
            .withColumn("p95_latency_ms", F.col("p95_latency_ms").cast("long")))


def send_outcomes(receipts: DataFrame) -> DataFrame:
    """One final outcome per produced message from all its attempts."""
    r = _distinct_receipts(receipts)
    first_key = F.struct(F.col("attempt"), F.col("sent_at"), F.col("receipt_id"))
    last_key = F.struct(F.col("attempt"), F.col("sent_at"), F.col("receipt_id"))
    out = (r.groupBy("msg_seq")
           .agg(F.min_by("partition", first_key).alias("partition"),
                F.count_distinct("attempt").cast("int").alias("attempts"),
                F.bool_or("ok").alias("delivered"),
                F.max_by("error", last_key).alias("__last_error"),
                F.min("sent_at").alias("first_sent"),
                F.max("sent_at").alias("last_sent")))
    return out.select("msg_seq", "partition", "attempts", "delivered",
                      F.when(~F.col("delivered"), F.col("__last_error")).alias("last_error"),
                      "first_sent", "last_sent")


def partition_throughput(messages: DataFrame) -> DataFrame:
    """Per topic partition and UTC hour of arrival: messages, payload bytes, empty payloads; each position once.

    Payloads are measured where they are read; only their sizes are shuffled.
    """
    size = F.coalesce(F.octet_length("payload"), F.lit(0)).alias("bytes")
    return (messages.select("partition", "offset", "broker_time", size).distinct()
            .groupBy("partition", hour_start("broker_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum("bytes").cast("long").alias("payload_bytes"),
                 F.count_if(F.col("bytes") == 0).alias("empty_payloads")))


def late_event_report(valid: DataFrame, threshold="1 minute") -> DataFrame:
    """Per UTC hour of arrival: valid messages, late ones, future ones and the largest lateness."""
    limit = duration_micros(threshold)
    lateness = F.unix_micros(F.col("broker_time")) - F.unix_micros(F.col("event_time"))
    return (valid.withColumn("__late_us", lateness)
            .groupBy(hour_start("broker_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("__late_us") > F.lit(limit)).alias("late"),
                 F.count_if(F.col("__late_us") < 0).alias("future"),
                 (F.max("__late_us") / F.lit(1e6)).alias("max_lateness_s")))


def duplicate_rate(valid: DataFrame) -> DataFrame:
    """Per UTC day of arrival: valid messages, re-sent copies and their share.

    ``valid`` holds each position's ``broker_time`` and payload ``fingerprint``. Arrivals are
    counted per fingerprint and day; all are copies but one, on the fingerprint's first day.
    """
    per = (valid.groupBy("fingerprint", utc_date("broker_time").alias("day"))
           .agg(F.count(F.lit(1)).alias("arrivals")))
    earlier = F.lag(F.lit(1)).over(Window.partitionBy("fingerprint").orderBy("day"))
    messages, firsts = F.sum("arrivals"), F.count_if(F.col("earlier").isNull())
    return (per.withColumn("earlier", earlier).groupBy("day")
            .agg(messages.alias("messages"), (messages - firsts).alias("copies"))
            .withColumn("copy_share", F.col("copies").cast("double") / F.col("messages")))


def reject_summary(tagged: DataFrame) -> DataFrame:
    """Per UTC day of arrival and reason: rejected messages and their share of the day's messages."""
    per = tagged.groupBy(utc_date("broker_time").alias("day"), F.col("reason")).agg(
        F.count(F.lit(1)).alias("rejected"))
    day_total = F.sum("rejected").over(Window.partitionBy("day"))
    return (per.withColumn("share", F.col("rejected").cast("double") / day_total)
            .filter(F.col("reason").isNotNull())
            .select("day", "reason", "rejected", "share"))


# Reference SQL (DuckDB), with the default interval (1 minute) and threshold (1 minute).
GENERATED_COUNT_SQL = """
WITH pos AS (SELECT DISTINCT partition, "offset", timezone('UTC', broker_time) AS broker_time FROM topic_messages),
per AS (SELECT date_trunc('minute', broker_time) AS window_start, count(*) AS generated FROM pos GROUP BY 1)
SELECT window_start, generated, sum(generated) OVER (ORDER BY window_start) AS running_total FROM per"""

DELIVERY_METRICS_SQL = """
WITH r AS (SELECT DISTINCT * FROM produce_receipts)
SELECT partition, count(*) AS attempts, count(DISTINCT msg_seq) AS messages,
       count(DISTINCT msg_seq) FILTER (WHERE ok) AS delivered, count(*) FILTER (WHERE NOT ok) AS errors,
       avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms,
       quantile_disc(latency_ms, 0.95) AS p95_latency_ms
FROM r GROUP BY partition"""

SEND_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM produce_receipts)
SELECT msg_seq, arg_min(partition, (attempt, sent_at, receipt_id)) AS partition,
       count(DISTINCT attempt)::INTEGER AS attempts, bool_or(ok) AS delivered,
       CASE WHEN NOT bool_or(ok) THEN arg_max(error, (attempt, sent_at, receipt_id)) END AS last_error,
       timezone('UTC', min(sent_at)) AS first_sent, timezone('UTC', max(sent_at)) AS last_sent
FROM r GROUP BY msg_seq"""

PARTITION_THROUGHPUT_SQL = """
WITH pos AS (SELECT partition, "offset", any_value(payload) AS payload,
                    timezone('UTC', any_value(broker_time)) AS broker_time FROM topic_messages GROUP BY ALL)
SELECT partition, date_trunc('hour', broker_time) AS hour, count(*) AS messages,
       sum(coalesce(octet_length(encode(payload)), 0)) AS payload_bytes,
       count(*) FILTER (WHERE payload IS NULL OR payload = '') AS empty_payloads
FROM pos GROUP BY ALL"""

LATE_EVENT_REPORT_SQL = TOPIC_DECODE_SQL + TOPIC_REASON_SQL + """
, v AS (SELECT broker_time, epoch_us(broker_time) - epoch_us(event_time) AS late_us FROM tagged WHERE reason IS NULL)
SELECT date_trunc('hour', broker_time) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE late_us > 60000000) AS late, count(*) FILTER (WHERE late_us < 0) AS future,
       max(late_us) / 1e6 AS max_lateness_s
FROM v GROUP BY ALL"""

DUPLICATE_RATE_SQL = TOPIC_DECODE_SQL + TOPIC_REASON_SQL + """
, v AS (SELECT *, row_number() OVER (PARTITION BY payload ORDER BY broker_time, partition, "offset") AS rn
        FROM tagged WHERE reason IS NULL)
SELECT CAST(broker_time AS DATE) AS day, count(*) AS messages, count(*) FILTER (WHERE rn > 1) AS copies,
       count(*) FILTER (WHERE rn > 1) / count(*) AS copy_share
FROM v GROUP BY ALL"""

REJECT_SUMMARY_SQL = TOPIC_DECODE_SQL + TOPIC_REASON_SQL + """
, per AS (SELECT CAST(broker_time AS DATE) AS day, reason, count(*) AS rejected FROM tagged GROUP BY ALL)
SELECT day, reason, rejected, rejected / sum(rejected) OVER (PARTITION BY day) AS share
FROM per QUALIFY reason IS NOT NULL"""
