"""Ranks and running totals for groups that are too large for one task.

A plain window sorts each group in a single task. These operators split the rows into range
partitions of about equal size, compute within each, and add an offset from the preceding ones.
Range boundaries are sampled, so the partitioned rows are checkpointed before any downstream use.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


class Numbered(NamedTuple):
    rows: DataFrame
    size: int


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, top_n: int, rank_col: str
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies the rank limit map-side, so a hot key shuffles at most ``top_n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= top_n)


def number_rows(df: DataFrame, order_by: Order, index_col: str) -> Numbered:
    """Assign consecutive 0-based row numbers across all rows in the given order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    checkpointed_df = checkpoint(
        sorted_df.withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _POSITION_BITS).cast("int")
    sizes = dict(checkpointed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return Numbered(
        checkpointed_df.withColumn(
            index_col, offset + col(index_col) % 2**_POSITION_BITS
        ),
        offsets[-1],
    )


def number_within(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, index_col: str
) -> DataFrame:
    """Assign 0-based row numbers within each group in the given order."""
    numbered_df = number_rows(df, [*group_keys, *order_by], index_col).rows
    offsets_df = numbered_df.groupBy(*group_keys).agg(F.min(index_col).alias("_first"))
    return (
        lookup_join(numbered_df, offsets_df, group_keys)
        .withColumn(index_col, col(index_col) - col("_first"))
        .drop("_first")
    )


def running_totals(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, totals: Mapping[str, str]
) -> DataFrame:
    """For each ``name: column`` in ``totals``, add the column's per-group cumulative sum, including the current row.

    Also adds the sum over the whole group as ``<name>_total``.
    """
    segment_key = struct(
        spark_partition_id().alias("slice"), struct(*group_keys).alias("group")
    )
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_keys, *order_by).withColumn("_piece", segment_key)
    )

    group_window = Window.partitionBy("_piece.group").orderBy("_piece.slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = partitioned_df.groupBy("_piece").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    offsets_df = subtotals_df.select(
        "_piece",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_{name}_before"
            )
            for name in totals
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in totals),
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = partitioned_df.withColumns(
        {name: F.sum(column).over(running_window) for name, column in totals.items()}
    )
    return (
        local_sums_df.join(offsets_df, "_piece")
        .withColumns({name: col(name) + col(f"_{name}_before") for name in totals})
        .drop("_piece", *(f"_{name}_before" for name in totals))
    )
