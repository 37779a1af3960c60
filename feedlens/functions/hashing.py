"""Salted hash buckets and reproducible random draws as column expressions.

Spark's ``rand(seed)`` depends on how rows are split into partitions, so a rerun after
a lost executor or a different cluster size would draw differently. Draws here are
pure functions of (seed, keys): a 64-bit ``xxhash64`` of the seed and the row's keys
mapped to [0, 1). They are the same in every run, on every partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import col


def hash_bucket(user_id: str | Column, salt: str | Column, buckets: int = 50) -> Column:
    """Bucket of a user: the MD5 digest of ``"<id>-<salt>"`` as a 128-bit unsigned integer, modulo ``buckets``.

    A 128-bit value does not fit Spark's integers, so the 32 hex digits are folded in four
    pieces of 32 bits, keeping the remainder after each: ``r = (r * 2^32 + piece) mod n``.
    Every intermediate stays below 2^63 for ``buckets`` < 2^31.
    """
    if not 0 < buckets < 2 ** 31:
        raise ValueError("buckets must be in 1 .. 2^31 - 1")
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    digest = F.md5(F.concat(col(user_id).cast("string"), F.lit("-"), salt_col))
    n = F.lit(buckets).cast("long")
    r = F.lit(0).cast("long")
    for i in range(4):
        piece = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        r = F.pmod(r * F.lit(2 ** 32).cast("long") + piece, n)
    return r.cast("int")


def uniform(seed: int, *keys: str | Column) -> Column:
    """A draw from U[0, 1) fixed by ``seed`` and the key columns (53 random bits)."""
    h = F.xxhash64(F.lit(int(seed)).cast("long"), *[col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0 ** -53)


def _poisson_cdf(mean: float = 1.0) -> list[float]:
    """Cumulative Poisson probabilities P(X <= k) until they reach 1 in double precision."""
    out, term, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        if total >= 1.0 or k > 60:
            break
        out.append(total)
        k += 1
        term *= mean / k
    return out


_POISSON1_CDF = _poisson_cdf(1.0)


def poisson1(u: Column) -> Column:
    """Inverse-CDF Poisson(1) draw from a uniform ``u``: the number of CDF steps at or below it."""
    draw = F.lit(0)
    for p in _POISSON1_CDF:
        draw = draw + (u >= F.lit(p)).cast("int")
    return draw
