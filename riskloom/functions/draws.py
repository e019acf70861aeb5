"""Deterministic pseudo-random values computed by hashing a row's key.

Unlike ``rand()``, they don't depend on row order, partitioning or task retries. ``salt`` keeps
values that share a seed independent, e.g. a row's holdout assignment and its cross-validation fold.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_long(key: Column, seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit integer. Distinct ``bigint`` keys never collide."""
    return xxhash64(xxhash64(lit(f"{salt}:{seed}"), key))


def random_uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return shiftrightunsigned(random_long(key, seed, salt), 11) / float(2**53)


def random_index(key: Column, size: Column | int, seed: int, salt: str) -> Column:
    """Return a uniformly distributed integer in ``[0, size)``."""
    return pmod(random_long(key, seed, salt), lit(size))
