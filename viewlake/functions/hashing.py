"""Deterministic hashes and seeded draws as built-in column expressions.

Routing uses the producer's 32-bit FNV-1a so that a key lands on the same
partition as the producer would send it to. Seeded draws use ``xxhash64`` over
``(seed, field, id)`` so that a row gets the same draw on any cluster layout
and on task retries; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 32-bit FNV-1a parameters (offset basis and prime).
FNV32_OFFSET_BASIS = 2166136261
FNV32_PRIME = 16777619
_MASK32 = 0xFFFFFFFF


def fnv1a_32(key: Column | str) -> Column:
    """Unsigned 32-bit FNV-1a of the UTF-8 bytes of ``key`` as a bigint; null hashes as ''.

    The bytes are walked as hex pairs with ``aggregate``; the running value stays
    below 2^32, so the product with the prime fits in a signed long.
    """
    k = F.col(key) if isinstance(key, str) else key
    hex_pairs = F.regexp_extract_all(F.hex(F.encode(F.coalesce(k, F.lit("")), "UTF-8")), F.lit("(..)"), 1)
    return F.aggregate(
        hex_pairs,
        F.lit(FNV32_OFFSET_BASIS).cast("long"),
        lambda acc, h: ((acc.bitwiseXOR(F.conv(h, 16, 10).cast("long")) * F.lit(FNV32_PRIME))
                        .bitwiseAND(F.lit(_MASK32))),
    )


def seeded_hash(seed: int, field: str, *ids: Column | str) -> Column:
    """A 64-bit hash of the seed, a field name and the row's identifying columns."""
    cols = [F.col(c) if isinstance(c, str) else c for c in ids]
    return F.xxhash64(F.lit(int(seed)), F.lit(field), *cols)


def seeded_unit(seed: int, field: str, *ids: Column | str) -> Column:
    """A uniform draw in [0, 1) that depends only on the seed, the field and the row ids."""
    h = seeded_hash(seed, field, *ids)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def seeded_int(seed: int, field: str, n: int | Column, *ids: Column | str) -> Column:
    """A uniform integer in [0, n) that depends only on the seed, the field and the row ids."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(seeded_hash(seed, field, *ids), n_col.cast("long"))
