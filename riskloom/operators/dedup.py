"""Deduplicate rows and drop superseded versions.

Everything is implemented as an aggregation, so duplicates are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, first, lit, max_by, struct

from riskloom.operators.joins import BROADCAST_LIMIT_BYTES
from riskloom.sources.workspace import materialize_with_count

_MAX_BROADCAST_IDS = BROADCAST_LIMIT_BYTES // 16


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def deduplicate_sparse_with_counts(
    df: DataFrame,
    key: str,
    within: Sequence[str] = (),
    max_broadcast_ids: int = _MAX_BROADCAST_IDS,
) -> DataFrame:
    """Like ``deduplicate_with_counts``, for wide rows whose integer ``key`` rarely repeats in a ``within`` group.

    Rows with a unique key cannot be duplicates and skip the shuffle, at the cost of three passes over ``df``.
    Falls back to a full shuffle if more than ``max_broadcast_ids`` keys are duplicated.
    """
    duplicate_keys = (
        df.groupBy(key, *within).count().where(col("count") > 1).select(key).distinct()
    )
    key_lookup, num_keys = materialize_with_count(
        duplicate_keys.withColumn("_repeats", lit(True)), "repeated_keys"
    )
    if num_keys > max_broadcast_ids:
        return deduplicate_with_counts(df)
    flagged = df.join(broadcast(key_lookup), key, "left")
    is_unique = col("_repeats").isNull() & col(key).isNotNull()
    unique_rows, candidates = (
        flagged.where(condition).select(*df.columns)
        for condition in (is_unique, ~is_unique)
    )
    return deduplicate_with_counts(candidates).unionByName(
        unique_rows.withColumn("copies", lit(1).cast("long"))
    )


def distinct_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return ``row_id`` and ``columns`` for each distinct payment.

    Stored rows with the same ``row_id`` are duplicates, so the other columns are neither read nor compared.
    """
    return payments.select("row_id", *columns).distinct()


def keep_latest(df: DataFrame, keys: Sequence[str], version_column: str) -> DataFrame:
    """Return the row with the highest ``version_column`` per key, with the distinct version count in ``versions``."""
    row = first(struct(*df.columns)).alias("_row")
    by_key = (
        df.groupBy(struct(*keys).alias("_key"), version_column).agg(row).groupBy("_key")
    )
    latest = by_key.agg(
        max_by("_row", version_column).alias("_row"),
        count(version_column).alias("versions"),
    )
    return latest.select("_row.*", "versions")
