"""Benchmark decontamination: exact passages of benchmark items found in documents by a prefix-filtered set join.

Each run of ``window`` consecutive item words is a set of word shingles. A document can only contain a run if it
contains the run's rarest shingle, so that one shingle is the necessary prefix that is joined; where it matches,
its place in the run gives the only possible alignment, the document's length bounds it, and the words are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import SLICE_ROWS, annotate, free_name, plain, stored, words

WINDOW, SHINGLE = 10, 3
#: Benchmark runs held by one pass over the documents; more are handled in further passes.
RUNS_PER_PASS = 250_000


@dataclass
class Runs:
    """Some items' runs of words: which items have a run, and the shingle sizes by first word."""

    items: dict[bytes, list[str]] = field(default_factory=dict)

    def add(self, item_id: str, text: str, window: int) -> None:
        found = words(text.encode())
        for k in range(max(1, len(found) - window + 1) if found else 0):
            ids = self.items.setdefault(b" ".join(found[k:k + window]), [])
            if item_id not in ids:
                ids.append(item_id)


def shingles(run: bytes, size: int) -> list[bytes]:
    parts = run.split()
    size = min(size, len(parts))
    return [b" ".join(parts[k:k + size]) for k in range(len(parts) - size + 1)]


def sizes_by_first_word(parts: Iterable[bytes]) -> dict[bytes, tuple[int, ...]]:
    sizes: dict[bytes, set[int]] = {}
    for part in parts:
        sizes.setdefault(part.split(b" ", 1)[0], set()).add(part.count(b" ") + 1)
    return {w: tuple(s) for w, s in sizes.items()}


def benchmark_passes(benchmark: DataFrame, window: int, most: int) -> Iterator[Runs]:
    """The benchmark's runs in blocks of about ``most``; one empty block if it has no words."""
    runs, any_yet = Runs(), False
    for row in benchmark.toLocalIterator():
        runs.add(row[0] or "", row[1] or "", window)
        if len(runs.items) >= most:
            yield runs
            runs, any_yet = Runs(), True
    if runs.items or not any_yet:
        yield runs


def shingle_counts(docs: DataFrame, text: str, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each wanted shingle occurs in all documents."""
    sizes = docs.sparkSession.sparkContext.broadcast((wanted, sizes_by_first_word(wanted)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, by_word = sizes.value
        counts: Counter[bytes] = Counter()
        for whole in batches:
            for k in range(0, whole.num_rows, SLICE_ROWS):
                for content in plain(whole.column(0).slice(k, SLICE_ROWS)):
                    found = words(content)
                    for at in [i for i, w in enumerate(found) if w in by_word]:
                        for size in by_word[found[at]]:
                            if (part := b" ".join(found[at:at + size])) in known:
                                counts[part] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())],
                                         names=["shingle", "n"])

    partial = docs.select(text).mapInArrow(count, "shingle binary, n long")
    return {bytes(r[0]): r[1] for r in partial.groupBy("shingle").agg(F.sum("n")).collect()}


def prefix_index(runs: Runs, counts: dict[bytes, int], size: int) -> dict[bytes, list[tuple[int, int]]]:
    """For each run's rarest shingle: (words before it in the run, words in the run), without repeats."""
    index: dict[bytes, set[tuple[int, int]]] = {}
    for run in runs.items:
        parts = shingles(run, size)
        rarest = min(range(len(parts)), key=lambda k: (counts.get(parts[k], 0), parts[k]))
        if parts[rarest] in counts:  # else no document has it, and so none has the run
            index.setdefault(parts[rarest], set()).add((rarest, run.count(b" ") + 1))
    return {k: sorted(v) for k, v in index.items()}


def matcher(runs: dict[bytes, list[str]], index: dict[bytes, list[tuple[int, int]]]) -> Callable[..., Iterable[tuple]]:
    """The function that finds the runs in some texts, adding to what earlier passes found."""
    by_word = sizes_by_first_word(index)

    def match(text: bytes | None, starts: list[int], lengths: list[int], items: list[str]) -> tuple:
        found = words(text)
        spans, ids = set(zip(starts, lengths)), set(items)
        for at in [i for i, w in enumerate(found) if w in by_word]:
            for size in by_word[found[at]]:
                for before, length in index.get(b" ".join(found[at:at + size]), ()):
                    start = at - before
                    if start >= 0 and start + length <= len(found):
                        if hit := runs.get(b" ".join(found[start:start + length])):
                            spans.add((start, length))
                            ids.update(hit)
        merged: list[list[int]] = []
        for start, length in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], start + length)
            else:
                merged.append([start, start + length])
        return (len(found), sum(b - a for a, b in merged), [a for a, _ in merged], [b - a for a, b in merged],
                sorted(ids))

    return lambda *columns: map(match, *columns)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", into: str = "leaked", window: int = WINDOW, shingle: int = SHINGLE,
                  runs_per_pass: int = RUNS_PER_PASS) -> DataFrame:
    """``docs`` with a struct ``into`` that tells which words stand in a run of ``window`` words of a benchmark item.

    An item of fewer words is one run. Fields: n_words; n_hit (words in runs); starts and lengths of the hit
    stretches, in words; items (ids as strings, sorted). Null and empty texts have no words and are never hit. A null
    item id counts as an empty one. A benchmark too large for one pass is matched in blocks, each against all rows.
    """
    spark = docs.sparkSession
    schema = "n_words long, n_hit long, starts array<long>, lengths array<long>, items array<string>"
    none = {"starts": "array<long>", "lengths": "array<long>", "items": "array<string>"}
    names = {c: free_name(docs, f"{into}_{c}") for c in none}
    chosen = benchmark.select(F.col(item_id).cast("string"), F.col(item_text))
    out = docs.withColumns({names[c]: F.array().cast(t) for c, t in none.items()})
    for k, runs in enumerate(benchmark_passes(chosen, window, runs_per_pass)):
        if k:
            out = stored(out.withColumns({names[c]: F.col(into)[c] for c in none}).drop(into), "benchmark-pass")
        counts = shingle_counts(docs, text, {s for run in runs.items for s in shingles(run, shingle)})
        index = spark.sparkContext.broadcast((runs.items, prefix_index(runs, counts, shingle)))
        out = annotate(out, [text, *names.values()], schema, lambda index=index: matcher(*index.value), into)
    return out.drop(*names.values())


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, how much of them, and of which items (as a digest)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "leaked.n_words", "leaked.n_hit",
                        F.size("leaked.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "leaked.items"), 256).alias("items_sha256"),
                        (F.col("leaked.n_hit") > 0).alias("contaminated"))


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that repeat a passage of a benchmark item."""
    into = free_name(docs, "leaked")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into=into)
    return found.where(F.col(into)["n_hit"] == 0).select(*docs.columns)
