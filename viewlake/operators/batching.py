"""Numbering rows of each lane (topic partition) into count and time batches.

Size batches need a dense row number per lane; it comes from a distributed
ordinal, not a window over the whole lane. Time batches are arithmetic on the
arrival time. Hybrid batches follow a sequential rule (a size close restarts
the timer): one light pass over the times finds the state before each chunk of
a lane, and the chunks are then labelled in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..defaults import BATCH_ORIGIN_SQL, BATCH_PERIOD_US
from ..functions.timefmt import duration_micros, to_micros
from .ordinal import with_ordinal

MIN_SIZE, MAX_SIZE = 1, 10_000


def _check_size(size: int) -> int:
    if not MIN_SIZE <= int(size) <= MAX_SIZE:
        raise ValueError(f"batch size must be within {MIN_SIZE} to {MAX_SIZE}, got {size!r}")
    return int(size)


def _check_period(period) -> int:
    us = duration_micros(period)
    if us <= 0:
        raise ValueError(f"period must be positive, got {period!r}")
    return us


def batch_by_size(df: DataFrame, lane: str, order: str, size: int) -> DataFrame:
    """batch_no = k div size for the k-th row (from 0) of each lane in ``order``."""
    size = _check_size(size)
    ranked = with_ordinal(df, [lane, order], "__g")
    firsts = ranked.groupBy(lane).agg(F.min("__g").alias("__lane_base"))
    # One row per lane (topic partition): bounded by the topic's partition count.
    return (ranked.join(F.broadcast(firsts), lane)
            .withColumn("batch_no", F.floor((F.col("__g") - F.col("__lane_base")) / F.lit(size)).cast("long"))
            .drop("__g", "__lane_base"))


def batch_by_time(df: DataFrame, time_col: str, period, origin) -> DataFrame:
    """batch_no = floor((time - origin) / period); a row on a tick opens the next batch."""
    period_us = _check_period(period)
    origin_us = to_micros(origin)
    offset = F.unix_micros(F.col(time_col)) - F.lit(origin_us)
    return df.withColumn("batch_no", F.floor(offset / F.lit(period_us)).cast("long"))


def hybrid_labels(times_us: np.ndarray, size: int, period_us: int, state: tuple) -> tuple[np.ndarray, tuple]:
    """Hybrid batch numbers of one lane's rows, sorted by time, stepping from batch to batch.

    ``state`` is (anchor, deadline or None when no batch is open, rows in the open batch, its number);
    the state after the last row is returned with the labels.
    """
    anchor, deadline, count, batch = state
    out = np.empty(len(times_us), dtype=np.int64)
    i = 0
    while i < len(times_us):
        t = int(times_us[i])
        if deadline is None or t >= deadline:
            batch += 1
            count = 0
            deadline = anchor + ((t - anchor) // period_us + 1) * period_us
        end = i + int(np.searchsorted(times_us[i:i + size - count], deadline))
        out[i:end] = batch
        count += end - i
        i = end
        if count >= size:
            anchor, deadline, count = int(times_us[end - 1]), None, 0
    return out, (anchor, deadline, count, batch)


CHUNK_ROWS = 1_000_000
NO_DEADLINE = -(1 << 62)


def batch_hybrid(df: DataFrame, lane: str, time_col: str, order: str, size: int, period, origin,
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Close a batch at ``size`` rows or at the next tick; a size close restarts the timer.

    The rule is sequential within a lane: where a batch ends depends on all before it. So a first pass runs through
    the arrival times of each lane, stepping from batch to batch, and notes the state before every chunk of
    ``chunk_rows`` rows. A second pass labels the chunks in parallel from those states. The first pass reads one number
    per row and holds a few thousand at a time; the number of jobs is the same for any number of chunks.
    """
    size = _check_size(size)
    period_us = _check_period(period)
    origin_us = to_micros(origin)
    rows = with_ordinal(df.withColumn("__t", F.unix_micros(F.col(time_col))), [lane, "__t", order], "__g")
    rows = rows.withColumn("__chunk", F.floor(F.col("__g") / F.lit(int(chunk_rows))).cast("long"))
    lane_field = rows.schema[lane]
    states_schema = T.StructType([lane_field] + [T.StructField(c, T.LongType()) for c in (
        "__chunk", "__anchor", "__deadline", "__count", "__batch")])

    def states(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, chunk, state = object(), None, None
        for part in parts:
            found = []
            for (key, number), times in part.groupby([lane, "__chunk"], sort=False, dropna=False)["__t"]:
                if key != current:
                    current, chunk, state = key, None, (origin_us, None, 0, -1)
                if number != chunk:
                    chunk = number
                    anchor, deadline, count, batch = state
                    found.append((key, number, anchor, NO_DEADLINE if deadline is None else deadline, count, batch))
                _, state = hybrid_labels(times.to_numpy(), size, period_us, state)
            yield pd.DataFrame(found, columns=states_schema.names)

    by_lane = rows.select(lane, "__g", "__chunk", "__t").repartition(lane).sortWithinPartitions(lane, "__g")
    # One row per chunk, so the table is a millionth of the rows.
    entry = F.broadcast(by_lane.mapInPandas(states, states_schema))
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField("batch_no", T.LongType())])
    columns = df.columns

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__g", kind="stable")
        anchor, deadline, count, batch = (int(pdf[c].iloc[0]) for c in ("__anchor", "__deadline", "__count", "__batch"))
        labels, _ = hybrid_labels(pdf["__t"].to_numpy(), size, period_us,
                                  (anchor, None if deadline == NO_DEADLINE else deadline, count, batch))
        return pdf[columns].assign(batch_no=labels)

    return rows.join(entry, [lane, "__chunk"]).groupBy(lane, "__chunk").applyInPandas(label, out_schema)


# Reference SQL (DuckDB) with the default size (10), period (5 minutes) and origin.
BATCH_BY_SIZE_SQL = """
WITH pos AS (SELECT DISTINCT partition, "offset" FROM topic_messages)
SELECT partition, "offset", (row_number() OVER (PARTITION BY partition ORDER BY "offset") - 1) // 10 AS batch_no
FROM pos"""

BATCH_BY_TIME_SQL = """
WITH pos AS (SELECT DISTINCT partition, "offset", broker_time FROM topic_messages)
SELECT partition, "offset",
       CAST(floor((epoch_us(broker_time) - epoch_us(""" + BATCH_ORIGIN_SQL + """)) / """ + str(BATCH_PERIOD_US) + """)
            AS BIGINT) AS batch_no
FROM pos"""
