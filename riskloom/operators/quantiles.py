"""Approximate and exact quantiles of numeric columns. Null and NaN are ignored.

Spark's exact percentile collects every distinct value in one task. Here a sketch brackets each
target rank instead, and a counting pass finds the value inside the bracket. A bracket too wide to
enumerate is bracketed again, which narrows it a thousandfold each time. Only counts are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    rand,
    when,
)

from riskloom.functions.numbers import as_double

Quantiles = dict[str, list[float | None]]


class _QuantileSearch(NamedTuple):
    """Search state for a quantile at relative rank ``share`` among at most ``size`` values in ``[low, high]``."""

    column: str
    probability: float
    share: float
    size: int
    low: float = -math.inf
    high: float = math.inf


class _Bracket(NamedTuple):
    low: float
    high: float
    listed: bool


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.005,
) -> Quantiles:
    """Estimate each column's quantiles in a single pass, with a relative rank error of at most ``rank_error``."""
    quantiles = _select_as_numeric(rows, columns).approxQuantile(
        list(columns), list(probabilities), rank_error
    )
    return {
        name: values or [None] * len(probabilities)
        for name, values in zip(columns, quantiles)
    }


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    sketch_error: float = 0.00025,
    list_limit: int = 200_000,
    most_rows: int | None = None,
) -> Quantiles:
    """Return the value at rank ``ceil(p * n)`` among each column's ``n`` values, for each probability ``p``.

    ``sketch_error`` and ``list_limit`` trade the number of passes against the data volume of each
    pass. They never change the result, which depends only on exact counts. Pass ``most_rows``, an
    upper bound on the row count, to skip counting the table.
    """
    numeric_df = _select_as_numeric(rows, columns)
    row_count = numeric_df.count() if most_rows is None else most_rows
    searches = [
        _QuantileSearch(name, p, share=p, size=row_count)
        for name in columns
        for p in probabilities
        if row_count
    ]
    quantiles = {}
    while searches:
        narrowed = _narrow_searches(
            searches,
            _count_buckets(
                numeric_df,
                _estimate_brackets(numeric_df, searches, sketch_error, list_limit),
            ),
        )
        quantiles.update(
            {(search.column, search.probability): search.low for search in narrowed}
        )
        searches = [search for search in narrowed if search.low != search.high]
    return {name: [quantiles.get((name, p)) for p in probabilities] for name in columns}


def _select_as_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*(as_double(name).alias(name) for name in columns))


def _estimate_brackets(
    numeric_df: DataFrame,
    searches: Sequence[_QuantileSearch],
    error: float,
    list_limit: int,
) -> dict[str, list[_Bracket]]:
    """Estimate lower and upper bounds for each target rank from a quantile sketch of its search range.

    All sketches of a range are merged in one task, so the input is sampled down to the size their
    precision requires. A bracket that misses its rank only costs another pass.
    """
    rank_bounds = {
        search: (max(search.share - 2 * error, 0.0), min(search.share + 2 * error, 1.0))
        for search in searches
    }
    ranks = sorted({rank for pair in rank_bounds.values() for rank in pair})
    range_sizes = {
        (search.column, search.low, search.high): search.size for search in searches
    }
    sampled_df = numeric_df.withColumn("_draw", rand(0)).select(
        *(
            when(
                col(name).between(low, high) & (col("_draw") < error**-2 / size),
                col(name),
            ).alias(f"_{index}")
            for index, ((name, low, high), size) in enumerate(range_sizes.items())
        )
    )
    sketches = dict(
        zip(range_sizes, sampled_df.approxQuantile(sampled_df.columns, ranks, error))
    )
    brackets = defaultdict(list)
    for search in searches:
        sketch = sketches[search.column, search.low, search.high]
        low, high = (
            (sketch[ranks.index(rank)] for rank in rank_bounds[search])
            if sketch
            else (search.low, search.low)
        )
        brackets[search.column].append(
            _Bracket(low, high, listed=4 * error * search.size <= list_limit)
        )
    return brackets


def _count_buckets(
    numeric_df: DataFrame, brackets: dict[str, list[_Bracket]]
) -> DataFrame:
    """Build a histogram with a bucket per bracket bound, per value in a ``listed`` bracket, and per range between."""
    names = list(brackets)
    column_index = col("column")
    value = col("value")
    range_id, is_singleton = lit(0), lit(False)
    # Look up bounds by column index, so that the generated code doesn't grow with the number of columns.
    for index in range(max(map(len, brackets.values()))):
        current_brackets = [
            col_brackets[index % len(col_brackets)]
            for col_brackets in brackets.values()
        ]
        low, high, is_listed = (
            lit(list(per_column))[column_index] for per_column in zip(*current_brackets)
        )
        range_id += (value > low).cast("int") + (value > high).cast("int")
        is_singleton |= (
            (value == low) | (value == high) | (is_listed & value.between(low, high))
        )
    return (
        numeric_df.select(posexplode(array(*names)).alias("column", "value"))
        .where(value.isNotNull())
        .groupBy(
            column_index,
            range_id.alias("stretch"),
            when(is_singleton, value).alias("single"),
        )
        .agg(
            count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumn("column", lit(names)[column_index])
    )


def _narrow_searches(
    searches: Sequence[_QuantileSearch], buckets_df: DataFrame
) -> list[_QuantileSearch]:
    """Narrow each search to the bucket containing its target rank. Searches on all-null columns are dropped."""
    targets = {(search.column, search.probability) for search in searches}
    window = Window.partitionBy("column").orderBy("low")
    preceding_count = F.sum("size").over(window) - col("size")
    total_count = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rank_in_bucket = greatest(ceil(col("probability") * col("total")), lit(1)) - col(
        "below"
    )
    matched_df = (
        buckets_df.withColumns({"below": preceding_count, "total": total_count})
        .withColumn(
            "probability",
            explode(lit(sorted({float(probability) for _, probability in targets}))),
        )
        .where(rank_in_bucket.between(1, col("size")))
        .select(
            "column", "probability", rank_in_bucket / col("size"), "size", "low", "high"
        )
    )
    return [
        _QuantileSearch(*bucket)
        for bucket in matched_df.collect()
        if bucket[:2] in targets
    ]
