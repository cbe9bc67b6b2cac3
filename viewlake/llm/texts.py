"""Shared pieces of the text operators: word splitting on UTF-8 bytes, per-row annotation, stored intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from ..plans.warehouse import run_folder

#: A-Z become a-z, every other byte stays.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Lower-cased ASCII letters and digits and all non-ASCII bytes stay, the rest becomes a space.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)
#: Rows turned into Python objects at a time.
SLICE_ROWS = 1000


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for a null text."""
    return text.translate(WORD_BYTES).split() if text else []


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotate(df: DataFrame, inputs: list[str], schema: str, start: Callable[[], Callable[..., Iterable[tuple]]],
             into: str = "found") -> DataFrame:
    """``df`` with a struct column ``into`` of the fields in ``schema``, computed in Arrow batches on the executors.

    ``start`` runs once per task and returns the function of some rows: it gets the ``inputs`` as lists (strings as
    UTF-8 bytes, nulls as None) and returns each row's field values. Rows stay in their partitions, in their order.
    """
    fields = _parse_datatype_string(schema)
    kinds = [f.type for f in to_arrow_schema(fields)]
    names = [f.name for f in fields]
    out = StructType([*df.schema.fields, StructField(into, fields)])
    at = [df.columns.index(c) for c in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_rows = start()
        for whole in batches:
            for k in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(k, SLICE_ROWS)
                columns = [plain(batch.column(i)) for i in at]
                values = list(zip(*of_rows(*columns)))
                found = pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(values, kinds)], names)
                yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, into])

    return df.mapInArrow(run, out)


def stream(df: DataFrame, schema: StructType, run: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """The rows that ``run`` makes from the rows of each partition, taken in their order; few rows are held at a time."""
    kinds = to_arrow_schema(schema)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (whole.slice(k, SLICE_ROWS) for whole in batches for k in range(0, whole.num_rows, SLICE_ROWS))
        made = run(row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
        while rows := list(islice(made, SLICE_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), kinds.types)], names=kinds.names)

    return df.mapInArrow(of, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 10_000) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` (integers) in tables of about ``least`` rows or one group; no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        done = np.append(0, np.flatnonzero(keys != keys[-1]) + 1)[-1]
        new_group = bool(held) and held[-1].column(key)[-1].as_py() != keys[0]
        if (done or new_group) and sum(b.num_rows for b in held) + done >= least:
            yield pa.Table.from_batches([*held, batch.slice(0, done)])
            held = []
            batch = batch.slice(done)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def plain(column: pa.Array) -> list:
    """An Arrow column as Python values; strings as UTF-8 bytes."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    return column.to_pylist()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: cuts the lineage, survives lost executors."""
    spark = df.sparkSession
    path = run_folder(spark, re.sub(r"\W+", "-", label))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_enough(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else unmarked, so that the join shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
