"""Ordered validation rules and the valid/rejected split.

A rule is a ``(reason, predicate)`` pair whose predicate is true when a row
breaks it. A row's reason is the first rule it breaks; rows that break none are
valid. Rules are plain Column predicates, so the whole split is one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..defaults import NOW_SQL as _NOW
from ..functions.timefmt import ts_literal
from .decode import TOPIC_DECODE_SQL as _DECODE

MAX_DURATION_MS = 4294967295
REPLACEMENT_CHAR = "\ufffd"

Rule = tuple[str, Column]


def default_rules() -> list[Rule]:
    """The loader's rules, in order, over decoded fields."""
    dur = F.col("view_duration_ms")
    page = F.col("page_id")
    return [
        ("malformed_json", F.col("malformed")),
        ("empty_page_id", page.isNull() | (page == "")),
        ("non_positive_duration", dur.isNull() | (dur <= 0)),
        ("invalid_encoding", F.coalesce(F.col("user_agent").contains(REPLACEMENT_CHAR), F.lit(False))),
        ("missing_timestamp", F.col("event_time").isNull()),
        ("duration_overflow", F.coalesce(dur > F.lit(MAX_DURATION_MS), F.lit(False))),
    ]


def first_failure(rules: Sequence[Rule] | None = None) -> Column:
    """The reason of the first rule broken, or null."""
    rules = list(rules) if rules is not None else default_rules()
    return F.coalesce(*[F.when(pred, F.lit(reason)) for reason, pred in rules], F.lit(None).cast("string"))


def with_reason(decoded: DataFrame, rules: Sequence[Rule] | None = None, name: str = "reason") -> DataFrame:
    return decoded.withColumn(name, first_failure(rules))


def validate_split(decoded: DataFrame, rules: Sequence[Rule] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: each row lands in exactly one side; rejected rows carry ``reason``."""
    tagged = with_reason(decoded, rules)
    return tagged.filter(F.col("reason").isNull()), tagged.filter(F.col("reason").isNotNull())


def valid_only(decoded: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows that break no rule (a single filter, no extra column)."""
    return decoded.filter(first_failure(rules).isNull())


def validation_errors(decoded: DataFrame, now) -> DataFrame:
    """The fixed error view over readable messages: empty page or non-positive duration.

    Every such row is reported with reason ``validation_error``.
    """
    page = F.col("page_id")
    dur = F.col("view_duration_ms")
    bad = ~F.col("malformed") & (page.isNull() | (page == "") | dur.isNull() | (dur <= 0))
    return decoded.filter(bad).select(
        ts_literal(now).alias("error_time"),
        F.col("raw_message"),
        F.lit("validation_error").alias("error_reason"),
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
    )


def dead_letter_rows(rejected: DataFrame, now) -> DataFrame:
    """Rejected messages in the dead-letter schema; a null payload is stored as ''."""
    return rejected.select(
        ts_literal(now).alias("error_time"),
        F.coalesce(F.col("raw_message"), F.lit("")).alias("raw_message"),
        F.col("reason").alias("error_reason"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("partition").cast("int").alias("kafka_partition"),
    )


# Reference SQL (DuckDB): continues the decoder's WITH list with the ordered rules.
TOPIC_REASON_SQL = r""", tagged AS (
    SELECT *, CASE
        WHEN malformed THEN 'malformed_json'
        WHEN page_id IS NULL OR page_id = '' THEN 'empty_page_id'
        WHEN view_duration_ms IS NULL OR view_duration_ms <= 0 THEN 'non_positive_duration'
        WHEN coalesce(contains(user_agent, chr(65533)), false) THEN 'invalid_encoding'
        WHEN event_time IS NULL THEN 'missing_timestamp'
        WHEN view_duration_ms > 4294967295 THEN 'duration_overflow'
    END AS reason
    FROM decoded
)"""

VALIDATE_SPLIT_SQL = _DECODE + TOPIC_REASON_SQL + """
SELECT partition, "offset", reason FROM tagged"""

VALIDATION_ERRORS_SQL = _DECODE + """
SELECT """ + _NOW + """ AS error_time, raw_message, 'validation_error' AS error_reason,
       "offset" AS kafka_offset, partition AS kafka_partition
FROM decoded
WHERE NOT malformed AND (page_id IS NULL OR page_id = '' OR view_duration_ms IS NULL OR view_duration_ms <= 0)"""

DLQ_TABLE_SINK_SQL = _DECODE + TOPIC_REASON_SQL + """
SELECT """ + _NOW + """ AS error_time, coalesce(raw_message, '') AS raw_message, reason AS error_reason,
       "offset" AS kafka_offset, partition AS kafka_partition
FROM tagged WHERE reason IS NOT NULL"""
