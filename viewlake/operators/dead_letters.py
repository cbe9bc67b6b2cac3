"""Working with the stored dead-letter table: re-checking, replaying and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date
from .decode import decode_payload
from .project import project_raw
from .validate import with_reason
from ..defaults import NOW_SQL
from .decode import PAYLOAD_DECODE_CTES
from .project import RAW_PROJECTION_SQL
from .validate import TOPIC_REASON_SQL


def letters_as_messages(dead_letters: DataFrame) -> DataFrame:
    """One row per stored position, its payload decoded and checked against the current rules."""
    letters = dead_letters.dropDuplicates(["kafka_partition", "kafka_offset"])
    as_msgs = letters.select(F.col("kafka_partition").alias("partition"),
                             F.col("kafka_offset").alias("offset"),
                             F.col("error_reason").alias("stored_reason"),
                             F.col("raw_message").alias("payload"))
    return with_reason(decode_payload(as_msgs, "payload"))


def reclassify_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Per stored position: its stored reason and its reason under the current rules (null if it passes)."""
    return letters_as_messages(dead_letters).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        "stored_reason", F.col("reason").alias("current_reason"))


def replayable_rows(dead_letters: DataFrame, stored_raw: DataFrame, now) -> DataFrame:
    """Raw rows for dead letters that now pass, once per position, minus positions already stored."""
    passing = letters_as_messages(dead_letters).filter(F.col("reason").isNull())
    rows = project_raw(passing, now)
    return rows.join(stored_raw.select("kafka_partition", "kafka_offset"),
                     ["kafka_partition", "kafka_offset"], "left_anti")


def dead_letter_trend(dead_letters: DataFrame) -> DataFrame:
    """Per UTC day of error_time and reason: letters (exact copies once) and distinct partitions."""
    letters = dead_letters.distinct()
    return (letters.groupBy(utc_date("error_time").alias("day"), F.col("error_reason"))
            .agg(F.count(F.lit(1)).alias("letters"),
                 F.count_distinct("kafka_partition").alias("partitions")))


# Reference SQL (DuckDB): dead letters decoded like topic payloads.
_LETTER_POSITIONS = """
WITH positions AS (
    SELECT kafka_partition AS partition, kafka_offset AS "offset", NULL::VARCHAR AS msg_key,
           any_value(raw_message) AS payload, NULL::TIMESTAMP AS broker_time,
           any_value(error_reason) AS stored_reason
    FROM dead_letters GROUP BY kafka_partition, kafka_offset
), """

RECLASSIFY_DEAD_LETTERS_SQL = _LETTER_POSITIONS + PAYLOAD_DECODE_CTES + TOPIC_REASON_SQL + """
SELECT t.partition AS kafka_partition, t."offset" AS kafka_offset, p.stored_reason, t.reason AS current_reason
FROM tagged t JOIN positions p USING (partition, "offset")"""

DEAD_LETTER_REPLAY_SQL = _LETTER_POSITIONS + PAYLOAD_DECODE_CTES + TOPIC_REASON_SQL + """
, replay AS (""" + RAW_PROJECTION_SQL.replace("{processed_time}", NOW_SQL) + """)
SELECT * FROM replay r
WHERE NOT EXISTS (SELECT 1 FROM raw_views v WHERE v.kafka_partition = r.kafka_partition
                                              AND v.kafka_offset = r.kafka_offset)"""

DEAD_LETTER_TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM dead_letters)
SELECT CAST(timezone('UTC', error_time) AS DATE) AS day, error_reason, count(*) AS letters,
       count(DISTINCT kafka_partition) AS partitions
FROM d GROUP BY ALL"""
