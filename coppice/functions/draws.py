"""Deterministic pseudorandom values generated by hashing a row's key.

Each value depends only on the key, seed and salt. Unlike ``rand()``, it is therefore stable across row
orderings, partitionings and task retries. Values generated with different salts are independent, so each
use case has its own salt.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def random_bits(salt: str, seed: int, *key_columns: str) -> Column:
    """Return 64 pseudorandom bits. The hash is collision-free for a single integer key column."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_columns)


def uniform(salt: str, seed: int, *key_columns: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return (
        shiftrightunsigned(random_bits(salt, seed, *key_columns), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )
