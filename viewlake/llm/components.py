"""Connected components of a link table, by alternating stars: every node ends up linked to its component's minimum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b: integers): root is the smallest node of its component.

    Each round links neighbours to the smallest node around them, first the larger ones, then the smaller ones, so
    the number of rounds grows with the logarithm of a component's size. Self-links and repeated links do no harm.
    """
    edges = stored(larger_first(links), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = larger_first(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        edges = stored(larger_first(small.select("x.*")), "links")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            roots = edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
            return roots.union(roots.select("root", "root").distinct())


def larger_first(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, without self-links."""
    pair = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pair.where("a > b").distinct()
