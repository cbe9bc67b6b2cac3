"""Repeated passages: every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

Each such string has an anchor, the byte run in it with the smallest hash, so equal strings have equal anchors at equal
places. Spark gathers the texts around equal anchors. If a whole surrounding repeats, so does all in it. The others are
put in suffix order by induction: sorted from the anchor on, with the common prefix of neighbours, then taken one byte
to the left at a time, where the order follows from that byte and the order before, and common prefixes from minima.

An anchor with very many different surroundings is split first. Strings that start at similar distances before it share
more bytes than the anchor, so each half of the distances is grouped anew by those bytes, until no group is large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import annotate, free_name, small_enough, stored, whole_groups

LENGTH, GRAM = 400, 100
#: Long texts are hashed in parts of so many bytes; a place in a part fits in as many bits as PLACE_BITS.
PART_BYTES, PLACE_BITS = 1 << 20, 21
#: Places in texts (under 64 bytes each) and pairs of hashes that are sent to every executor; more are joined by a shuffle.
BROADCAST_PLACES, BROADCAST_HASHES = 1_000_000, 2_000_000
#: Different surroundings of an anchor that one task may sort; an anchor with more is split.
GROUP_KINDS = 1000
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 2**64))])
    return out[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values)
    rows = np.append(values, np.full(-n % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


class Anchors:
    """Finds the anchors of a text's strings of ``length`` bytes."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram = length, gram
        size = PART_BYTES + 2 * length
        self.up, self.down = powers(_BASE, size), powers(pow(_BASE, -1, 2**64), size)

    def __call__(self, text: bytes) -> tuple[np.ndarray, ...]:
        """For each run of strings with one anchor: hashes of the anchor and of all the run covers, the first
        string's start, the number of strings, and the anchor's distance from the first start."""
        parts = [self.part(text[k:k + PART_BYTES + self.length - 1], k) for k in range(0, max(1, len(text) - self.length + 1), PART_BYTES)]
        return tuple(np.concatenate(c) for c in zip(*parts))

    def part(self, text: bytes, start: int) -> tuple[np.ndarray, ...]:
        data = np.frombuffer(text, np.uint8)
        if len(data) < self.length:
            return tuple(np.zeros(0, np.int64) for _ in range(5))
        sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * self.up[:len(data)], dtype=np.uint64))
        grams = len(data) - self.gram + 1
        hashed = mixed((sums[self.gram:] - sums[:grams]) * self.down[:grams])
        places = np.uint64((1 << PLACE_BITS) - 1)
        least = window_minima(hashed & ~places | np.arange(grams, dtype=np.uint64), self.length - self.gram + 1)
        anchor = (least & places).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        n = np.diff(np.append(first, len(anchor)))
        whole = mixed((sums[first + n + self.length - 1] - sums[first]) * self.down[first]) + n.astype(np.uint64)
        at = anchor[first]
        return hashed[at].view(np.int64), whole.view(np.int64), first + start, n, at - first


def text_hash(text: bytes) -> tuple[int, int]:
    from xxhash import xxh3_128_digest

    digest = xxh3_128_digest(text)
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def anchor_rows(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """One row for each anchor of each text: gram, whole, start, n, before, and the text's hash (t1, t2)."""
    def start() -> Callable[..., Iterator[tuple]]:
        anchors = Anchors(length, gram)
        return lambda texts: ((*text_hash(t or b""), *anchors(t or b"")) for t in texts)

    names = ("gram", "whole", "start", "n", "before")
    found = annotate(texts, ["text"], "t1 long, t2 long, " + ", ".join(f"{c} array<long>" for c in names), start)
    return found.select("found.t1", "found.t2", F.explode(F.arrays_zip(*[F.col(f"found.{c}").alias(c) for c in names])).alias("x")).select("t1", "t2", "x.*")


def repeated_starts(texts: np.ndarray, before: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """Which strings of each surrounding also start in another one, by induced suffix sorting.

    ``texts`` has a surrounding per row with its anchor at column ``length``; bytes outside are 255, which UTF-8 never
    has. The result has a row per surrounding and a column per distance from the anchor to a string's start.
    """
    right = np.ascontiguousarray(texts[:, length:])
    order = np.argsort(right.view(f"S{right.shape[1]}").ravel(), kind="stable")
    common = np.zeros(len(order) + 1, np.int64)  # with the neighbour before; the last entry ends the array
    for k in range(1, len(order), 4096):
        here = order[k:k + 4096]
        differ = right[here] != right[order[k - 1:k - 1 + len(here)]]
        common[k:k + len(here)] = np.where(differ.any(axis=1), differ.argmax(axis=1), right.shape[1])
    found = np.zeros((len(texts), int(before.max(initial=0)) + 1), bool)
    for back in range(found.shape[1]):
        hit = order[np.maximum(common[:-1], common[1:]) >= length]
        found[hit, back] = (before[hit] >= back) & (before[hit] - n[hit] < back)
        active = np.flatnonzero(before[order] > back)
        left = texts[order[active], length - back - 1]
        by_byte = np.argsort(left, kind="stable")
        at, left = active[by_byte], left[by_byte]
        between = np.column_stack([at[:-1] + 1, at[1:] + 1]).ravel()
        least = np.minimum.reduceat(common, between)[::2] if len(between) else np.zeros(0, np.int64)
        common = np.zeros(len(at) + 1, np.int64)
        common[1:-1] = np.where(left[1:] == left[:-1], least + 1, 0)
        order = order[at]
    return found


def narrowed(pieces: DataFrame, length: int) -> DataFrame:
    """Each surrounding cut to the strings of the lower and of the upper half of its range (``low`` to ``high``) of
    distances to the anchor. ``core`` is a hash of what all strings of a half share, ``whole`` one of all they cover."""
    halves = "array(struct(low, (low + high) div 2 AS high), struct((low + high) div 2 + 1 AS low, high))"
    return (pieces.selectExpr("t1", "t2", "start", "n", "before", "times", "content", f"explode({halves}) AS half")
            .selectExpr("*", "least(before, half.high) AS last", "greatest(before - n + 1, half.low) AS first")
            .where("last >= first")
            .selectExpr("t1", "t2", "start + before - last AS start", "last - first + 1 AS n", "last AS before", "times", "half.low",
                        "half.high", f"substring(content, int(before - last + 1), int(last - first + {length})) AS content")
            .selectExpr("*", f"xxhash64(low, substring(content, int(before - low + 1), int(low + {length} - high))) AS core",
                        "xxhash64(before, content) AS whole"))


def split_groups(pieces: DataFrame, length: int, most: int) -> tuple[DataFrame, DataFrame]:
    """``pieces`` in groups of at most ``most`` per ``core``, and the runs (t1, t2, start, n) found repeated on the way.

    A half whose text repeats as a whole is one such run and goes on as one piece; one that shares its core with no
    other is dropped. Ranges halve each time, so the number of rounds is the logarithm of ``length``.
    """
    columns = ["t1", "t2", "start", "n", "before", "times", "low", "high", "content"]
    small, hot, runs = pieces.where(F.col("kinds") <= most), pieces.where(F.col("kinds") > most), None
    while not hot.isEmpty():
        halves = stored(narrowed(hot, length), "anchor-halves")
        classes = halves.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.sum("times").alias("all"), F.min(F.struct(*columns)).alias("x"))
        classes = stored(classes.select("core", "whole", "copies", "x.*", "all").drop("times").withColumnRenamed("all", "times"), "anchor-classes")
        again = small_enough(classes.where("copies > 1").select("core", "whole"), BROADCAST_HASHES)
        found = halves.where("times = 1").join(again, ["core", "whole"], "left_semi").select("t1", "t2", "start", "n")
        runs = found if runs is None else runs.union(found)
        sized = classes.join(classes.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1"), "core")
        small = small.unionByName(sized.where(F.col("kinds") <= most).select(*small.columns))
        hot = sized.where((F.col("kinds") > most) & (F.col("low") < F.col("high")))
    return small, pieces.select("t1", "t2", "start", "n").limit(0) if runs is None else runs


def partly_repeated(pieces: DataFrame, length: int) -> DataFrame:
    """(t1, t2, start, n): runs of repeated strings in the surroundings that stand only once as a whole.

    ``pieces`` has the text of each different surrounding; those with equal cores meet in one task, group by group.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "core"):
            before, n, start, times, t1, t2 = (table[c].to_numpy() for c in ("before", "n", "start", "times", "t1", "t2"))
            texts = np.full((len(before), 2 * length), 255, np.uint8)
            for row, own, content in zip(texts, before.tolist(), table["content"].to_pylist()):
                row[length - own:length - own + len(content)] = np.frombuffer(content, np.uint8)
            found = np.pad(repeated_starts(texts, before, n, length) & (times == 1)[:, None], ((0, 0), (1, 1)))
            change = np.flatnonzero(found[:, 1:].ravel() != found[:, :-1].ravel())
            row, back = np.divmod(change, found.shape[1] - 1)
            row, last, first = row[::2], back[::2], back[1::2] - 1  # distances to the anchor fall as starts grow
            columns = [t1[row], t2[row], start[row] + before[row] - first, first - last + 1]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["t1", "t2", "start", "n"])

    return pieces.repartition("core").sortWithinPartitions("core").mapInArrow(sort, "t1 long, t2 long, start long, n long")


def few_places(df: DataFrame, places: str) -> DataFrame:
    """``df`` marked for broadcast if its arrays ``places`` are small in all, else unmarked, so that the join shuffles."""
    return F.broadcast(df) if (df.agg(F.sum(F.size(places))).first()[0] or 0) <= BROADCAST_PLACES else df


def joined_runs(length: int) -> Callable[..., Iterator[tuple]]:
    """The function that turns the runs of repeated strings in some texts into the stretches of bytes that they cover."""
    def join(runs: list[list[dict]]) -> Iterator[tuple]:
        for own in runs:
            starts, ends = [], []
            for start, end in sorted((r["start"], r["start"] + r["n"] - 1 + length) for r in own):
                if not ends or start > ends[-1]:
                    starts.append(start)
                    ends.append(end)
                ends[-1] = max(ends[-1], end)
            yield starts, ends

    return join


def cut(texts: list[bytes | None], gone: list[dict | None]) -> Iterator[tuple]:
    """Each text without the stretches ``gone``, its length, how many bytes went, and the number of stretches."""
    for text, own in zip(texts, gone):
        text, starts, ends = text or b"", own["starts"] if own else [], own["ends"] if own else []
        left = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        yield left, len(text), len(text) - len(left), len(starts)


def remove_repeats(docs: DataFrame, text: str = "text", into: str = "cut", length: int = LENGTH, gram: int = GRAM,
                   group_kinds: int = GROUP_KINDS) -> DataFrame:
    """``docs`` with a struct ``into``: kept (bytes), n_bytes, n_removed, n_spans (maximal removed runs).

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in the same text or another, as the
    input stands. No string crosses texts. Null texts are empty; texts under ``length`` bytes stay whole. Repeated
    rows repeat each other's text, so all of it goes from ``length`` bytes on.
    """
    texts = docs.select(F.col(text).alias("text"))
    anchors = stored(anchor_rows(texts, length, gram), "anchors")
    classes = anchors.groupBy("gram", "whole").agg(F.count("*").alias("times"), F.min(F.struct("t1", "t2", "start", "n", "before")).alias("x"))
    kinds = anchors.select("gram", "whole").distinct().groupBy("gram").agg(F.count("*").alias("kinds"))
    around = stored(classes.join(kinds, "gram").where("times > 1 or kinds > 1").select("gram", "whole", "times", "kinds", "x.*"), "repeated-anchors")
    whole = small_enough(around.where("times > 1").select("gram", "whole"), BROADCAST_HASHES)
    runs = anchors.join(whole, ["gram", "whole"], "left_semi").select("t1", "t2", "start", "n").distinct()

    sought = (around.where("kinds > 1").groupBy("t1", "t2")
              .agg(F.collect_list(F.struct(F.col("gram").alias("core"), "start", "n", "before", "times", "kinds")).alias("places")))
    sought = few_places(stored(sought, "sought-texts"), "places")
    hashed = lambda df, name: annotate(df, [name], "t1 long, t2 long", lambda: lambda texts: (text_hash(t or b"") for t in texts), free_name(df, "hash"))
    once = hashed(texts, "text").select("text", "hash.*").join(sought, ["t1", "t2"]).dropDuplicates(["t1", "t2"])
    place = F.explode("places").alias("x")
    content = F.substring(F.col("text").cast("binary"), F.col("x.start").cast("int") + 1, (F.col("x.n") + length - 1).cast("int"))
    pieces = once.select("t1", "t2", "text", place).select("t1", "t2", "x.*", content.alias("content"))
    pieces = stored(pieces.withColumns({"low": F.lit(0).cast("long"), "high": F.lit(length - gram).cast("long")}), "surroundings")
    small, found = split_groups(pieces, length, group_kinds)
    runs = runs.unionByName(found).unionByName(partly_repeated(small, length))

    name = free_name(docs, "hash")
    runs = runs.groupBy("t1", "t2").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    gone = annotate(runs, ["runs"], "starts array<long>, ends array<long>", lambda: joined_runs(length), "gone").drop("runs")
    gone = few_places(stored(gone, "repeated-stretches"), "gone.starts")
    own, listed = hashed(docs, text), free_name(docs, "gone")
    gone = gone.select(F.struct("t1", "t2").alias(f"{name}_of"), F.col("gone").alias(listed))
    joined = own.join(gone, F.col(name) == F.col(f"{name}_of"), "left")
    out = annotate(joined, [text, listed], "kept binary, n_bytes long, n_removed long, n_spans long", lambda: cut, into)
    return out.select(*docs.columns, into)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, in passages of 400 bytes or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
