"""Deterministic sampling based only on a seed and each row's key.

Unlike ``rand`` and ``randomSplit``, results are stable across retries, repartitioning and new rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, xxhash64


def seeded_hash(seed: Column | int, *key: str) -> Column:
    """Return a uniformly distributed 64-bit hash. Sorting by it gives a pseudorandom row order."""
    return xxhash64(lit(seed).cast("bigint"), *key)


def is_sampled(percent: int, seed: int, *key: str) -> Column:
    """Return true with the given percent probability, independently for each key."""
    return pmod(seeded_hash(seed, *key), lit(100)) < percent


def ceil_percent_of(n_rows: Column, percent: Column | int) -> Column:
    """Compute ``ceil(n_rows * percent / 100)`` using integer arithmetic."""
    return call_function("div", n_rows * percent + 99, lit(100))
