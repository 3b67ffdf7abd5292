"""Deterministic pseudorandom values derived from a seed and a row's key.

Unlike ``rand()``, the values are stable across task retries and repartitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PRECISION_BITS = 53


def uniform(seed: int, *keys: str) -> Column:
    """Return a uniformly distributed value in ``[0, 1)``."""
    return F.shiftrightunsigned(
        _seeded_hash(seed, *keys), 64 - _DOUBLE_PRECISION_BITS
    ) / float(1 << _DOUBLE_PRECISION_BITS)


def random_bucket(n_buckets: int | Column, seed: int, *keys: str) -> Column:
    """Return a hash bucket index from 0 to ``n_buckets - 1``."""
    return F.pmod(_seeded_hash(seed, *keys), F.lit(n_buckets)).cast("int")


def _seeded_hash(seed: int, *keys: str) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), *keys)
