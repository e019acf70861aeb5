"""Outlier detection, capping and removal, based on interquartile range (IQR) or standard deviation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, log1p, struct, when

from riskloom.functions.numbers import sum_columns, as_double, flag
from riskloom.operators.moments import Moments, fit_moments
from riskloom.operators.quantiles import exact_quantiles

IQR_FACTOR = 1.5
SIGMA_FACTOR = 3.0


class Bounds(NamedTuple):
    """Inclusive range of non-outlier values. If the bounds are unset, no value is an outlier."""

    lower: float | None = None
    upper: float | None = None


def iqr_bounds(
    q1: float | None, q3: float | None, factor: float = IQR_FACTOR
) -> Bounds:
    if q1 is None or q3 is None:
        return Bounds()
    return Bounds(q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))


def sigma_bounds(moments: Moments, factor: float = SIGMA_FACTOR) -> Bounds:
    if moments.std is None:
        return Bounds()
    return Bounds(
        moments.mean - factor * moments.std, moments.mean + factor * moments.std
    )


def fit_iqr_bounds(
    rows: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> dict[str, Bounds]:
    """Compute outlier bounds from each column's exact quartiles."""
    quartiles = exact_quantiles(rows, columns, [0.25, 0.75])
    return {name: iqr_bounds(q1, q3, factor) for name, (q1, q3) in quartiles.items()}


def fit_sigma_bounds(
    rows: DataFrame, columns: Sequence[str], factor: float = SIGMA_FACTOR
) -> dict[str, Bounds]:
    """Compute outlier bounds from each column's mean and sample standard deviation."""
    return {
        name: sigma_bounds(moments, factor)
        for name, moments in fit_moments(rows, columns).items()
    }


def flag_outliers(rows: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Add a ``<column>_outlier`` flag, which is null where the value is missing."""
    return rows.withColumns(
        {
            f"{name}_outlier": _is_outside(name, col_bounds)
            for name, col_bounds in bounds.items()
        }
    )


def count_outliers(rows: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Add ``outlier_count``, the number of out-of-bounds values in each row."""
    return rows.withColumn(
        "outlier_count",
        sum_columns(flag(_is_outside(*item)) for item in bounds.items()),
    )


def remove_outliers(
    rows: DataFrame, bounds: Mapping[str, Bounds], min_outliers: int = 2
) -> DataFrame:
    """Drop rows with at least ``min_outliers`` outliers; a single outlier is weak evidence of a bad record."""
    return count_outliers(rows, bounds).where(col("outlier_count") < min_outliers)


def cap_outliers(
    rows: DataFrame, bounds: Mapping[str, Bounds], suffix: str = ""
) -> DataFrame:
    """Clip values to their bounds, in place or into ``<column><suffix>``. The result is a double."""
    capped_cols = {}
    for name, (lower, upper) in bounds.items():
        value = as_double(name)
        capped_cols[name + suffix] = (
            when(value < lit(lower), lower)
            .when(value > lit(upper), upper)
            .otherwise(value)
        )
    return rows.withColumns(capped_cols)


def capped_counts(bounds: Mapping[str, Bounds]) -> dict[str, Column]:
    """Return ``<column>_low`` and ``<column>_high`` aggregates that count values below and above the bounds."""
    counts = {}
    for name, (lower, upper) in bounds.items():
        counts[f"{name}_low"] = count_if(as_double(name) < lit(lower))
        counts[f"{name}_high"] = count_if(as_double(name) > lit(upper))
    return counts


def box_plots(
    rows: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Compute each column's exact quartiles, whiskers (min and max within the IQR bounds) and outlier counts."""
    box_structs = []
    for name, quartiles in exact_quantiles(rows, columns, [0.25, 0.5, 0.75]).items():
        value = as_double(name)
        lower, upper = map(lit, iqr_bounds(quartiles[0], quartiles[2], factor))
        box_struct = struct(
            lit(name).alias("column_name"),
            F.min(when(value >= lower, value)).alias("lower_whisker"),
            *(
                lit(quartile).cast("double").alias(label)
                for label, quartile in zip(("q1", "median", "q3"), quartiles)
            ),
            F.max(when(value <= upper, value)).alias("upper_whisker"),
            count_if(value < lower).alias("outliers_below"),
            count_if(value > upper).alias("outliers_above"),
        )
        box_structs.append(box_struct)
    return rows.agg(array(*box_structs).alias("boxes")).select(inline("boxes"))


def with_logarithms(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_log``: ln(1 + x), null where x is missing or at most -1."""
    return rows.withColumns({f"{name}_log": log1p(as_double(name)) for name in columns})


def _is_outside(name: str, bounds: Bounds) -> Column:
    value = as_double(name)
    if bounds.lower is None:
        return when(value.isNotNull(), False)
    return (value < bounds.lower) | (value > bounds.upper)
