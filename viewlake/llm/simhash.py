"""Near-duplicate documents by SimHash and a generalised pigeonhole search of the fingerprints.

Two fingerprints within ``distance`` bits agree closely in at least one group of bits: if the groups' thresholds plus
one add up to ``distance`` + 1, some group differs in no more bits than its threshold. Correlated bits share a group,
and dynamic programming gives each group its threshold by the candidates it is expected to bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .texts import LOWER, annotate, free_name, small_enough, stored, whole_groups

SHINGLE, DISTANCE, SEED = 3, 3, 42
BITS = 64
#: Numbers of bit groups to choose from, and pairs that compare in the time that one more probe row takes.
GROUPS, PAIRS_PER_ROW = (2, 3, 4), 50
#: Buckets up to this size compare all their members; larger ones are split once more by blocks of bits, and what is
#: still larger is searched outwards from each member.
SMALL_BUCKET = 32
#: Ids of dropped documents sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The 64 majority bits of the hashes of all runs of ``shingle`` words; 0 without words."""
    from xxhash import xxh64_intdigest

    found = text.translate(LOWER).split() if text else []
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[k:] for k in range(shingle)))) if len(found) >= shingle else [b" ".join(found)]
    hashed = np.fromiter((xxh64_intdigest(r, SEED) for r in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashed), 65_536):
        part = hashed[k:k + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view("<i8")[0])


@dataclass
class BitGroup:
    """Bits that are probed together, and how many of them may differ."""

    bits: list[int]
    threshold: int

    def masks(self) -> np.ndarray:
        """What to flip so that two values within the threshold meet: each side covers half of the way."""
        return np.array([sum(1 << b for b in flipped) for n in range((self.threshold + 1) // 2 + 1)
                         for flipped in combinations(self.bits, n)], np.uint64)


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j set, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            both += bits.T.astype(np.float32) @ bits.astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.ravel())], names=["at", "n"])

    total = np.zeros(BITS * BITS)
    for at, n in prints.select("print").mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n")).collect():
        total[at] = n
    return total.reshape(BITS, BITS)


def correlated_groups(both: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Bits in ``groups`` groups of equal size; each takes the bits that correlate most with those it has."""
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for k in range(groups, 0, -1):
        group = [left.pop(int(np.argmax(tie[np.ix_(left, left)].sum(axis=1))))]
        while len(group) < (len(left) + len(group)) / k:
            group.append(left.pop(int(np.argmax(tie[np.ix_(group, left)].sum(axis=0)))))
        out.append(group)
    return out


def expected_cost(bits: list[int], share: np.ndarray, n: int, threshold: int) -> float:
    """Probe rows and compared pairs of a group of bits, in rows, from the bits' shares of ones."""
    if threshold < 0:
        return 0.0
    differ = np.array([1.0])  # the chance that so many of the bits differ between two fingerprints
    for b in bits:
        apart = 2 * share[b] * (1 - share[b])
        differ = np.append(differ, 0) * (1 - apart) + np.insert(differ, 0, 0) * apart
    radius = (threshold + 1) // 2
    rows = sum(comb(len(bits), k) for k in range(radius + 1))
    meetings = [rows, *[comb(2 * radius, radius)] * (2 * radius)]  # buckets that two values share, by their distance
    pairs = n * n / 2 * sum(p * m for p, m in zip(differ, meetings))
    return n * rows + pairs / PAIRS_PER_ROW


def allot(both: np.ndarray, n: int, distance: int) -> list[BitGroup]:
    """The cheapest groups and thresholds, over the numbers of groups in GROUPS."""
    share = np.diag(both) / n
    best: tuple[float, list[BitGroup]] = (float("inf"), [])
    for groups in GROUPS:
        costs: dict[int, tuple[float, list[BitGroup]]] = {0: (0.0, [])}  # by thresholds plus one so far
        for bits in correlated_groups(both, n, groups):
            after: dict[int, tuple[float, list[BitGroup]]] = {}
            for spent, (cost, chosen) in costs.items():
                for threshold in range(-1, distance - spent + 1):
                    option = (cost + expected_cost(bits, share, n, threshold), [*chosen, BitGroup(bits, threshold)])
                    if option[0] < after.get(spent + threshold + 1, (float("inf"),))[0]:
                        after[spent + threshold + 1] = option
            costs = after
        best = min(best, costs[distance + 1], key=lambda x: x[0])
    return [g for g in best[1] if g.threshold >= 0]


def links_in_buckets(keys: np.ndarray, prints: np.ndarray, distance: int, split: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``distance`` bits that connect what is connected in each bucket of equal keys.

    Values that differ in ``distance`` bits are equal in one of ``distance`` + 1 blocks of bits, so a large bucket is
    searched as smaller ones, one set for each block.
    """
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.array([], int)
    sizes = np.diff(np.append(starts, len(keys)))
    a, b = [np.array([], np.uint64)], [np.array([], np.uint64)]
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    few_keys, few = keys[small], prints[small]
    for step in range(1, min(SMALL_BUCKET, int(sizes.max(initial=0)))):
        near = (few_keys[step:] == few_keys[:-step]) & (np.bitwise_count(few[step:] ^ few[:-step]) <= distance)
        a.append(few[step:][near])
        b.append(few[:-step][near])
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        left = np.unique(prints[start:start + size])
        if split:
            for block in np.array_split(np.arange(BITS), distance + 1):
                links = links_in_buckets(left & np.uint64(sum(1 << int(b) for b in block)), left, distance, False)
                a.append(links[0])
                b.append(links[1])
            continue
        reached = []
        while len(left) or reached:
            if not reached:
                reached, left = [left[0]], left[1:]
            here = reached.pop()
            near = np.bitwise_count(left ^ here) <= distance
            found, left = left[near], left[~near]
            a.append(found)
            b.append(np.full(len(found), here))
            reached.extend(found)
    return np.concatenate(a), np.concatenate(b)


def link(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) among distinct fingerprints (``print``) that connect all within ``distance`` bits of each other."""
    n = prints.count()
    groups = allot(bit_counts(prints), n, distance) if n > 1 else []

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for group in groups:
                own = values & np.uint64(sum(1 << b for b in group.bits))
                for flipped in group.masks():
                    yield pa.RecordBatch.from_arrays([pa.array((own ^ flipped).view(np.int64)), batch.column(0)], names=["key", "print"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            a, b = links_in_buckets(table["key"].to_numpy(), table["print"].to_numpy().view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    # Groups have no bit in common, so only keys without any bit meet across groups, which does no harm.
    buckets = prints.select("print").mapInArrow(probe, "key long, print long").repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """(doc_id, print, component_id) for each row: its fingerprint, and the smallest id reachable over links.

    Fingerprints link at ``distance`` or fewer differing bits; equal ones belong together. Null, empty and blank
    texts have fingerprint 0 and link like any other. Rows without an id join a component but never name it.
    """
    narrow = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    hashed = annotate(narrow, ["text"], "print long", lambda: lambda texts: ((fingerprint(t, shingle),) for t in texts))
    hashed = stored(hashed.select("doc_id", "found.print"), "fingerprints")
    classes = stored(hashed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(link(classes, distance)).withColumnRenamed("node", "print")
    grouped = classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(first, "root").select("print", "component_id")
    return hashed.join(component, "print").select("doc_id", "print", "component_id")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Of rows that share an id, one stays; rows without an id all stay.
    """
    found = stored(near_duplicates(docs).select("doc_id", "component_id"), "near-duplicates").where("doc_id is not null")
    gone = free_name(docs, "gone")
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias(gone)).distinct()
    out = docs.join(small_enough(dropped, BROADCAST_IDS), docs["doc_id"] == F.col(gone), "left_anti")
    if found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").limit(1).count():
        out = out.where("doc_id is not null").dropDuplicates(["doc_id"]).union(out.where("doc_id is null"))
    return out
