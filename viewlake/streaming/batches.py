"""Size, time and hybrid batch numbering on a live stream.

Lanes (topic partitions) are grouped with ``applyInPandasWithState``; the state
per lane is the last offset seen, the running count and the open batch
(anchor, deadline, rows, number). Rows are labelled as they arrive, never
buffered, so open batches carry across micro-batches and restarts through the
checkpointed state store. Each lane is assumed to arrive in offset order, so
an offset at or below the last one seen is a replayed copy and is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.timefmt import duration_micros, to_micros
from ..operators.batching import _check_size, hybrid_labels
from ..plans.warehouse import Warehouse, read_table_or_empty
from .common import run_available

OUTPUT_SCHEMA = "partition int, offset long, batch_no long"
STATE_SCHEMA = ("last_offset long, seen long, anchor long, deadline long, rows long, batch long")
NO_DEADLINE = -(1 << 62)


def label_lane(mode: str, size: int, period_us: int, origin_us: int):
    def fn(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        lane = int(key[0])
        if state.exists:
            last_offset, seen, anchor, deadline, rows, batch = state.get
        else:
            last_offset, seen, anchor, deadline, rows, batch = -1, 0, origin_us, NO_DEADLINE, 0, -1
        parts = [p for p in pdfs if len(p)]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True).sort_values(["offset"]).drop_duplicates(["offset"])
        pdf = pdf[pdf["offset"] > last_offset].reset_index(drop=True)
        if len(pdf):
            times = pdf["t"].to_numpy()
            if mode == "size":
                labels = (seen + pd.RangeIndex(len(pdf)).to_numpy()) // size
            elif mode == "time":
                labels = (times - origin_us) // period_us
            else:
                order = np.argsort(times, kind="stable")
                labels = np.empty(len(times), dtype=np.int64)
                labels[order], (anchor, dl, rows, batch) = hybrid_labels(
                    times[order], size, period_us, (anchor, None if deadline == NO_DEADLINE else deadline, rows, batch))
                deadline = NO_DEADLINE if dl is None else dl
            seen += len(pdf)
            last_offset = int(pdf["offset"].iloc[-1])
            state.update((last_offset, seen, anchor, deadline, rows, batch))
            yield pd.DataFrame({"partition": np.full(len(pdf), lane, dtype="int32"),
                                "offset": pdf["offset"].to_numpy(dtype="int64"),
                                "batch_no": np.asarray(labels, dtype="int64")})
    return fn


def stream_batches(spark: SparkSession, messages: DataFrame, wh: Warehouse, mode: str, size: int = 10,
                   period="5 minutes", origin="1970-01-01T00:00:00Z") -> DataFrame:
    """Number every message's batch on the live stream; returns the labels once drained."""
    if mode not in ("size", "time", "hybrid"):
        raise ValueError(f"mode must be 'size', 'time' or 'hybrid', not {mode!r}")
    size = _check_size(size)
    period_us = duration_micros(period)
    if period_us <= 0:
        raise ValueError("period must be positive")
    lanes = (messages.select("partition", "offset", F.unix_micros("broker_time").alias("t"))
             .groupBy("partition")
             .applyInPandasWithState(label_lane(mode, size, period_us, to_micros(origin)), OUTPUT_SCHEMA,
                                     STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))
    out = f"{wh.root}/batches_{mode}"
    run_available(lanes.writeStream.format("parquet").option("path", out).outputMode("append"),
                  f"{wh.root}/_checkpoints/batches_{mode}")
    return read_table_or_empty(spark, out, T._parse_datatype_string(OUTPUT_SCHEMA))
