"""Line deduplication with a sharded minimal perfect hash instead of a join.

Lines found in several documents are gathered by hash and split into shards. Each shard maps its line hashes to
0..n-1 without collisions, which indexes arrays of fingerprints, document counts and last documents. Documents then
look their lines up in those arrays, and no line leaves its document. Where the arrays are too large to hold at once,
each pass over the documents only notes which lines go, and the texts are cut once at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import LOWER, annotate, free_name, stored

MIN_CHARS, MIN_DOCUMENTS = 20, 3
#: Lines in a shard, and shards that one pass over the documents holds; more shards take more passes.
SHARD_LINES, SHARDS_PER_PASS = 200_000, 20
#: Slots per line in each level of the hash.
SLOTS = 1.6
_WHITE = b" \t\n\r\x0b\x0c"


def line_keys(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """Each line's key, stripped and lower-cased; None for lines that are too short to count."""
    keys = [line.strip(_WHITE) for line in (text or b"").translate(LOWER).split(b"\n")]
    return [k if len(k) >= min_chars and len(k.decode("utf-8", "replace")) >= min_chars else None for k in keys]


def hashes(keys: list[bytes]) -> np.ndarray:
    """128 bits per key, as rows of two unsigned integers."""
    from xxhash import xxh3_128_digest

    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def slots(hashed: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of ``size`` slots puts each hash."""
    mixed = (hashed ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def levels_of(hashed: np.ndarray) -> list[bytes]:
    """A minimal perfect hash of distinct values: per level, the slots that exactly one remaining value takes."""
    levels = []
    while len(hashed):
        size = max(8, int(len(hashed) * SLOTS))
        at = slots(hashed, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes() + size.to_bytes(8, "little"))
        hashed = hashed[~alone[at]]
    return levels


class Shard:
    """A shard's minimal perfect hash, ready for lookups: each value's index, arbitrary for values not in it."""

    def __init__(self, levels: list[bytes]):
        self.levels, base = [], 0
        for level in levels:
            size = int.from_bytes(level[-8:], "little")
            alone = np.unpackbits(np.frombuffer(level[:-8], np.uint8), count=size).astype(bool)
            rank = np.cumsum(alone, dtype=np.int32) - 1 + base
            base = int(rank[-1]) + 1
            self.levels.append((size, np.where(alone, rank, -1).astype(np.int32)))

    def index(self, hashed: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashed), np.int64)
        left = np.arange(len(hashed))
        for level, (size, rank) in enumerate(self.levels):
            at = rank[slots(hashed[left], level, size)]
            found[left[at >= 0]] = at[at >= 0]
            left = left[at < 0]
        return found


def repeated_lines(docs: DataFrame, text: str, doc_id: str, min_chars: int, min_documents: int) -> DataFrame:
    """Hashes of the lines in at least ``min_documents`` rows, with that number and the largest document id."""
    def start() -> Callable[..., Iterator[tuple]]:
        def of_texts(texts: list[bytes | None]) -> Iterator[tuple]:
            for content in texts:
                pair = hashes(list({k for k in line_keys(content, min_chars) if k is not None})).view(np.int64)
                yield pair[:, 0].tolist(), pair[:, 1].tolist()
        return of_texts

    narrow = docs.select(docs[doc_id].cast("long").alias("doc"), docs[text].alias("text"))
    lines = annotate(narrow, ["text"], "a array<long>, b array<long>", start)
    lines = lines.select("doc", F.explode(F.arrays_zip("found.a", "found.b")).alias("x")).select("doc", "x.*")
    return (lines.groupBy("a", "b").agg(F.count("*").alias("documents"), F.max("doc").alias("last"))
            .where(F.col("documents") >= min_documents))


def build_shards(lines: DataFrame, n_shards: int) -> DataFrame:
    """One row per shard: the levels of its minimal perfect hash and its arrays in the hash's order."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        hashed = rows["a"].to_numpy().view(np.uint64)
        first = np.unique(hashed, return_index=True)[1]  # lines whose first half repeats get a table of their own
        out = []
        for part in (rows.iloc[first], rows.drop(rows.index[first])):
            if len(part):
                own = part["a"].to_numpy().view(np.uint64)
                levels = levels_of(own)
                order = np.argsort(Shard(levels).index(own))
                last = part["last"].fillna(-2**63).astype("int64").to_numpy()
                out.append({"shard": int(part["shard"].iloc[0]), "levels": levels,
                            "prints": part["b"].to_numpy()[order].tobytes(),
                            "documents": part["documents"].to_numpy()[order].tobytes(), "last": last[order].tobytes()})
        return pd.DataFrame(out)

    return (lines.withColumn("shard", F.pmod("b", F.lit(n_shards))).groupBy("shard")
            .applyInPandas(build, "shard long, levels array<binary>, prints binary, documents binary, last binary"))


def finder(shards: list[dict], n_shards: int, min_chars: int, min_documents: int) -> Callable[..., Iterator[list[int]]]:
    """The function that finds the places of the repeated lines in some texts, by the shards at hand."""
    ready = [(r["shard"], Shard(r["levels"]), *(np.frombuffer(r[c], np.int64) for c in ("prints", "documents", "last")))
             for r in shards]

    def find(texts: list[bytes | None], docs: list[int | None]) -> Iterator[list[int]]:
        keys = [line_keys(t, min_chars) for t in texts]
        pairs = hashes([k for doc in keys for k in doc if k is not None])
        prints = pairs[:, 1].copy().view(np.int64)
        shard_of = prints % n_shards
        repeated, last = np.zeros(len(pairs), bool), np.zeros(len(pairs), np.int64)
        for shard, table, known, documents, last_doc in ready:
            mine = np.flatnonzero(shard_of == shard)
            at = table.index(pairs[mine, 0])
            hit = (known[at] == prints[mine]) & (documents[at] >= min_documents)
            repeated[mine[hit]] = True
            last[mine[hit]] = last_doc[at[hit]]
        probes = zip(repeated.tolist(), last.tolist())
        for doc, own in zip(docs, keys):
            found = [(k, *next(probes)) for k, key in enumerate(own) if key is not None]
            yield [k for k, gone, holder in found if gone and holder != doc]

    return find


def without(text: bytes | None, places: list[int]) -> tuple[str, int, int]:
    """``text`` without the lines at ``places``, its number of lines before, and how many went."""
    lines, gone = (text or b"").split(b"\n"), set(places)
    kept = [line for k, line in enumerate(lines) if k not in gone] if gone else lines
    return b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(gone)


def row_key(text: bytes | None, doc: int | None) -> tuple[int, int]:
    """128 bits that tell rows apart by text and document id, all that decides which lines go."""
    first, second = hashes([b"%s %s" % (str(doc).encode(), text or b"")])[0].view(np.int64).tolist()
    return first, second


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", into: str = "lines",
                        min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        shard_lines: int = SHARD_LINES, shards_per_pass: int = SHARDS_PER_PASS) -> DataFrame:
    """``docs`` with a struct ``into``: text without repeated lines, n_lines before, n_dropped.

    Lines are compared without white space at their ends and with A-Z lower-cased. One of at least ``min_chars``
    characters in ``min_documents`` rows or more stays only in the row with the largest document id (an integer).
    A null or empty text is one empty line. Repeated rows count one by one; all rows with the largest id keep the
    line. Rows without an id never keep one.
    """
    spark = docs.sparkSession
    lines = stored(repeated_lines(docs, text, doc_id, min_chars, min_documents), "repeated-lines")
    n_shards = max(1, -(-lines.count() // shard_lines))
    shards = stored(build_shards(lines, n_shards), "line-shards")
    schema = "text string, n_lines long, n_dropped long"

    def held(first: int) -> Callable[[], Callable[..., Iterator[list[int]]]]:
        rows = shards.where(F.col("shard").between(first, first + shards_per_pass - 1)).collect()
        table = spark.sparkContext.broadcast([r.asDict() for r in rows])
        return lambda: finder(table.value, n_shards, min_chars, min_documents)

    if n_shards <= shards_per_pass:
        start = held(0)

        def cut() -> Callable[..., Iterator[tuple]]:
            find = start()
            return lambda texts, ids: map(without, texts, find(texts, ids))
        return annotate(docs, [text, doc_id], schema, cut, into)

    def noted(start: Callable) -> Callable[[], Callable[..., Iterator[tuple]]]:
        def note() -> Callable[..., Iterator[tuple]]:
            find = start()
            return lambda texts, ids: ((*row_key(t, d), places) for t, d, places in zip(texts, ids, find(texts, ids)))
        return note

    narrow = docs.select(docs[text].alias("text"), docs[doc_id].alias("doc"))
    passes = [stored(annotate(narrow, ["text", "doc"], "k1 long, k2 long, places array<int>", noted(held(first)))
                     .select("found.*").where(F.size("places") > 0).distinct(), "dropped-lines")
              for first in range(0, n_shards, shards_per_pass)]
    places, key = free_name(docs, "places"), free_name(docs, "row_key")
    gone = (reduce(DataFrame.union, passes).groupBy(F.struct("k1", "k2").alias(f"{key}_of"))
            .agg(F.flatten(F.collect_list("places")).alias(places)))
    keyed = annotate(docs, [text, doc_id], "k1 long, k2 long", lambda: lambda *columns: map(row_key, *columns), key)
    joined = keyed.join(gone, F.col(key) == F.col(f"{key}_of"), "left")
    out = annotate(joined, [text, places], schema, lambda: lambda texts, gone: (without(t, g or []) for t, g in zip(texts, gone)), into)
    return out.select(*docs.columns, into)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's lines before and after removal of those that other documents repeat, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "lines.n_lines", "lines.n_dropped",
                                            F.sha2(F.col("lines.text"), 256).alias("kept_sha256"))


def with_unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with repeated lines removed from their texts, and n_chars to match."""
    into = free_name(docs, "lines")
    out = drop_repeated_lines(docs, into=into).withColumn("text", F.col(into)["text"])
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
