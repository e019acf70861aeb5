"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

BROADCAST_LIMIT_BYTES = 32 * 2**20


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the broadcast limit; otherwise return ``df`` unchanged."""
    return broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe key equality.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise
    splits skewed partitions. Splitting requires both sides to be shuffled for the join itself, and a
    table just grouped by ``keys`` would skip that shuffle. Packing the join keys into a struct forces it.
    """
    join_key = struct(*keys).alias("_lookup_key")
    return (
        df.select("*", join_key)
        .join(lookup.select("*", join_key).drop(*keys), "_lookup_key", how)
        .drop("_lookup_key")
    )
