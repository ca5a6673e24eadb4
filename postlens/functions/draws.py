"""Deterministic pseudo-random values derived from a row key and a seed.

Unlike `rand` and `randomSplit`, the results are stable across row orderings, file layouts and
task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def seeded_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Hash a key to a pseudo-random 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def uniform_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Hash a key to a uniformly distributed value in [0, 1)."""
    bits = F.shiftrightunsigned(seeded_hash(key, seed, salt), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)
