"""Deterministic pseudo-random numbers.

Each value is a hash of the row's key, so unlike ``rand()`` it is stable across reordering, repartitioning
and task retries. ``purpose`` salts the hash, so different purposes give independent values for the same seed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(key: Sequence[str | Column], seed: int, purpose: str) -> Column:
    """Return 64 pseudo-random bits per key."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *key)


def uniform(key: Sequence[str | Column], seed: int, purpose: str) -> Column:
    """Return a uniformly distributed double in [0, 1) per key."""
    return F.shiftrightunsigned(random_bits(key, seed, purpose), 11) / float(2**53)
