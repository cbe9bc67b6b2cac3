"""Bounded reads of the topic: one row per position, optional offset ranges."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = ["partition", "offset"]


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Rows at one position are identical copies (a replayed landing folder), so a
    plain ``distinct`` removes them. It plans as a hash aggregate with map-side
    combining; grouping on every column keeps the shuffle even whatever the
    skew of pages or visitors, and avoids the sort that ``first()`` over a
    string would force.
    """
    return messages.distinct()


def offset_range_filter(start: Mapping[int, int] | None = None,
                        end: Mapping[int, int] | None = None) -> Column:
    """Predicate for ``start[p] <= offset < end[p]``; partitions not named pass whole.

    Written as plain comparisons so that Parquet row groups are skipped.
    """
    start = dict(start or {})
    end = dict(end or {})
    named = sorted(set(start) | set(end))
    if not named:
        return F.lit(True)
    branches = []
    for p in named:
        cond = F.col("partition") == F.lit(int(p))
        if p in start and start[p] is not None:
            cond = cond & (F.col("offset") >= F.lit(int(start[p])))
        if p in end and end[p] is not None:
            cond = cond & (F.col("offset") < F.lit(int(end[p])))
        branches.append(cond)
    others = ~F.col("partition").isin([int(p) for p in named])
    return reduce(lambda a, b: a | b, branches, others)


def topic_source(messages: DataFrame, start: Mapping[int, int] | None = None,
                 end: Mapping[int, int] | None = None) -> DataFrame:
    """Messages with ``start <= offset < end`` per named partition, one row per position."""
    return distinct_positions(messages.filter(offset_range_filter(start, end)))


# Reference SQL (DuckDB) for reading the whole topic, one row per position.
TOPIC_SOURCE_SQL = """
SELECT partition, "offset", any_value(msg_key) AS msg_key, any_value(payload) AS payload,
       timezone('UTC', any_value(broker_time)) AS broker_time
FROM topic_messages GROUP BY partition, "offset\""""
