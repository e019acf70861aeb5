"""Compute count, mean, standard deviation, min and max for multiple columns in a single pass."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.numbers import as_double


class Moments(NamedTuple):
    value_count: int
    mean: float | None
    std: float | None
    min_value: float | None
    max_value: float | None


def fit_moments(
    df: DataFrame, columns: Sequence[str], population: bool = False
) -> dict[str, Moments]:
    """Compute summary statistics for each column, ignoring nulls and NaNs.

    ``std`` is the sample standard deviation unless ``population`` is true.
    """
    stddev_fn = "stddev_pop" if population else "stddev_samp"
    agg_exprs = [
        f"struct(count(`{name}`), avg(`{name}`), {stddev_fn}(`{name}`), min(`{name}`), max(`{name}`))"
        for name in columns
    ]
    stats_row = (
        df.select(*(as_double(name).alias(name) for name in columns))
        .selectExpr(*agg_exprs)
        .first()
    )
    return {
        name: _zero_std_if_constant(Moments(*stats))
        for name, stats in zip(columns, stats_row)
    }


def _zero_std_if_constant(moments: Moments) -> Moments:
    """Use the exact mean and a zero standard deviation for a constant column.

    Floating-point error can leave a tiny nonzero standard deviation, which scaling would amplify.
    """
    if moments.value_count > 1 and moments.min_value == moments.max_value:
        return moments._replace(mean=moments.min_value, std=0.0)
    return moments
