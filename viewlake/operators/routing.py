"""Routing messages to topic partitions: by key hash, round-robin, or seeded random."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import fnv1a_32, seeded_int
from .ordinal import with_ordinal


def _check_count(n: int) -> int:
    if n is None or int(n) <= 0:
        raise ValueError(f"partition count must be positive, got {n!r}")
    return int(n)


def partition_by_key(df: DataFrame, key: str = "msg_key", n: int = 5, name: str = "target") -> DataFrame:
    """Target = FNV-1a (32-bit) of the key's UTF-8 bytes modulo n; a null key hashes as ''."""
    n = _check_count(n)
    return df.withColumn(name, F.pmod(fnv1a_32(F.col(key)), F.lit(n)).cast("int"))


def partition_round_robin(df: DataFrame, order: list[str], n: int, name: str = "target") -> DataFrame:
    """The i-th row in ``order`` (from 0) goes to i mod n."""
    n = _check_count(n)
    return (with_ordinal(df, order, "__i")
            .withColumn(name, F.pmod(F.col("__i"), F.lit(n)).cast("int")).drop("__i"))


def partition_random(df: DataFrame, ids: list[str], n: int, seed: int, name: str = "target") -> DataFrame:
    """A uniform target per row, drawn from a hash of (seed, row ids): same on any layout or retry."""
    n = _check_count(n)
    return df.withColumn(name, seeded_int(seed, "partition", n, *ids).cast("int"))


def key_routing_skew(spark: SparkSession, messages: DataFrame, n: int = 5, key: str = "msg_key") -> DataFrame:
    """Per target partition: messages, share, the key that loads it most and that key's count.

    Messages are counted per key first (map-side combined), so a visitor key
    behind a third of all messages becomes one row before hashing and ranking.
    Every target gets a zero row in a union rather than a join, so no
    null-check on the target is inferred and hashed again on every message.
    """
    n = _check_count(n)
    per_key = (messages.groupBy(F.coalesce(F.col(key), F.lit("")).alias("k"))
               .agg(F.count(F.lit(1)).alias("cnt")))
    routed = partition_by_key(per_key, "k", n).select("target", "k", "cnt")
    zeros = spark.range(n).select(F.col("id").cast("int").alias("target"), F.lit(None).cast("string").alias("k"),
                                  F.lit(0).cast("long").alias("cnt"))
    # A zero row ranks after any real key, whose count is at least 1.
    rank_key = F.struct((-F.col("cnt")).alias("c"), F.col("k").cast("binary").alias("b"))
    per_target = (routed.unionByName(zeros).groupBy("target")
                  .agg(F.sum("cnt").cast("long").alias("messages"),
                       F.min_by(F.col("k"), rank_key).alias("top_key"),
                       F.max(F.when(F.col("cnt") > 0, F.col("cnt"))).cast("long").alias("top_key_messages")))
    # One row per target: the window over all of them holds n rows.
    total = F.sum("messages").over(Window.partitionBy())
    return per_target.select("target", "messages",
                             F.coalesce(F.try_divide(F.col("messages").cast("double"), total.cast("double")),
                                        F.lit(0.0)).alias("share"),
                             "top_key", "top_key_messages")


# Reference SQL (DuckDB) with 5 target partitions; FNV-1a folds over the key's UTF-8 bytes.
PARTITION_BY_KEY_SQL = """
WITH pos AS (SELECT partition, "offset", any_value(msg_key) AS msg_key FROM topic_messages GROUP BY ALL),
hexed AS (SELECT *, hex(encode(coalesce(msg_key, ''))) AS h FROM pos),
bytes AS (SELECT *, list_transform(range(length(h) // 2), lambda i: ('0x' || substr(h, 2 * i + 1, 2))::BIGINT) AS b
          FROM hexed)
SELECT partition, "offset", msg_key,
       CAST(list_reduce(list_prepend(2166136261::BIGINT, b), lambda acc, x: (xor(acc, x) * 16777619) & 4294967295) % 5
            AS INTEGER) AS target
FROM bytes"""

PARTITION_ROUND_ROBIN_SQL = """
WITH pos AS (SELECT DISTINCT partition, "offset", broker_time FROM topic_messages)
SELECT partition, "offset",
       CAST((row_number() OVER (ORDER BY broker_time, partition, "offset") - 1) % 5 AS INTEGER) AS target
FROM pos"""

KEY_ROUTING_SKEW_SQL = """
WITH pos AS (SELECT partition, "offset", any_value(msg_key) AS msg_key FROM topic_messages GROUP BY ALL),
per_key AS (SELECT coalesce(msg_key, '') AS k, count(*) AS cnt FROM pos GROUP BY 1),
hexed AS (SELECT *, hex(encode(k)) AS h FROM per_key),
bytes AS (SELECT *, list_transform(range(length(h) // 2), lambda i: ('0x' || substr(h, 2 * i + 1, 2))::BIGINT) AS b
          FROM hexed),
routed AS (SELECT k, cnt,
                  CAST(list_reduce(list_prepend(2166136261::BIGINT, b),
                                   lambda acc, x: (xor(acc, x) * 16777619) & 4294967295) % 5 AS INTEGER) AS target
           FROM bytes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY cnt DESC, encode(k)) AS rn FROM routed),
per_target AS (SELECT target, sum(cnt) AS messages FROM routed GROUP BY target),
targets AS (SELECT CAST(range AS INTEGER) AS target FROM range(5))
SELECT t.target, CAST(coalesce(p.messages, 0) AS BIGINT) AS messages,
       coalesce(CAST(coalesce(p.messages, 0) AS DOUBLE) / nullif((SELECT sum(cnt) FROM routed), 0), 0.0) AS share,
       r.k AS top_key, CAST(r.cnt AS BIGINT) AS top_key_messages
FROM targets t LEFT JOIN per_target p USING (target) LEFT JOIN ranked r ON r.target = t.target AND r.rn = 1"""
