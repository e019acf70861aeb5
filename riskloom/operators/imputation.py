"""Missing value handling: filter incomplete rows, or impute from statistics, constants or a lookup table.

Each ``fit_*`` function returns ``{column: fill_value}`` for ``fill_missing``, with ``None`` for a
column whose values are all missing.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, when
from pyspark.sql.types import IntegralType

from riskloom.functions.missing import is_floating, missing_to_null
from riskloom.functions.numbers import sum_columns
from riskloom.operators.joins import lookup_join
from riskloom.operators.moments import fit_moments
from riskloom.operators.ordering import top_per_group
from riskloom.operators.quantiles import approximate_quantiles, exact_quantiles
from riskloom.operators.shaping import numeric_columns

FillValues = dict[str, Any]


def is_complete(rows: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate that none of ``columns`` (default: all) is null or NaN. Empty strings count as present."""
    conditions = [
        f"`{name}` IS NOT NULL"
        + (
            f" AND NOT isnan(`{name}`)"
            if is_floating(rows.schema[name].dataType)
            else ""
        )
        for name in columns or rows.columns
    ]
    return expr(" AND ".join(conditions))


def fit_means(rows: DataFrame, columns: Sequence[str] | None = None) -> FillValues:
    """Compute the mean of each column (default: all numeric columns)."""
    return {
        name: moments.mean
        for name, moments in fit_moments(rows, columns or numeric_columns(rows)).items()
    }


def fit_medians(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    exact: bool = True,
    most_rows: int | None = None,
) -> FillValues:
    """Compute the lower median of each column (default: all numeric columns).

    See ``exact_quantiles`` for ``most_rows``.
    """
    quantile_fn = (
        partial(exact_quantiles, most_rows=most_rows)
        if exact
        else approximate_quantiles
    )
    medians = {}
    for name, (median,) in quantile_fn(
        rows, columns or numeric_columns(rows), [0.5]
    ).items():
        is_integral = median is not None and isinstance(
            rows.schema[name].dataType, IntegralType
        )
        medians[name] = int(median) if is_integral else median
    return medians


def fit_modes(rows: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the modes of all ``columns`` in one shuffle, ignoring missing values. Ties go to the smallest value."""
    normalized = rows.select(
        *(_value_or_null(rows, name).alias(name) for name in columns)
    )
    value_counts = normalized.groupingSets([[name] for name in columns], *columns).agg(
        count("*").alias("_votes")
    )
    mode_exprs = [
        f"min_by(`{name}`, struct(-_votes, `{name}`)) FILTER (WHERE `{name}` IS NOT NULL)"
        for name in columns
    ]
    return dict(zip(columns, value_counts.selectExpr(*mode_exprs).first()))


def fill_missing(
    rows: DataFrame, fill_values: Mapping[str, Any], count_col: str | None = None
) -> DataFrame:
    """Replace nulls, NaNs and empty strings. A floating-point fill value widens an integer column.

    If ``count_col`` is set, add a column of that name with the number of values imputed in each row.
    """
    normalized = {name: _value_or_null(rows, name) for name in fill_values}
    updates = {
        name: coalesce(normalized[name], lit(value))
        for name, value in fill_values.items()
    }
    if count_col:
        updates[count_col] = sum_columns(
            normalized[name].isNull().cast("int")
            for name in fill_values
            if fill_values[name] is not None
        )
    return rows.withColumns(updates)


def build_latest_value_lookup(
    rows: DataFrame, keys: Sequence[str], column: str, timestamp_col: str
) -> DataFrame:
    """Build a lookup table of the latest non-missing value per key. Ties go to the smallest value."""
    latest = top_per_group(
        _filter_valid_rows(rows, keys, column),
        keys,
        [desc(timestamp_col), column],
        1,
        "_rank",
    )
    return latest.select(*keys, column)


def build_mode_lookup(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a lookup table of the most frequent non-missing value per key. Ties go to the smallest value."""
    value_counts = (
        _filter_valid_rows(rows, keys, column)
        .groupBy(*keys, column)
        .agg(count("*").alias("_votes"))
    )
    return top_per_group(
        value_counts, keys, [desc("_votes"), column], 1, "_rank"
    ).select(*keys, column)


def fill_from_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], column: str, source: str
) -> DataFrame:
    """Impute ``column`` from a lookup table with one row per key. Only rows with a missing value are joined.

    ``<column>_source`` records each value's provenance: ``"given"``, the ``source`` argument or ``"unknown"``.
    """
    source_col = f"{column}_source"
    has_value = _value_or_null(rows, column).isNotNull()
    non_missing = rows.where(has_value).withColumn(source_col, lit("given"))
    imputed = lookup_join(rows.where(~has_value).drop(column), lookup, keys)
    is_imputed = col(column).isNotNull()
    return non_missing.unionByName(
        imputed.withColumn(source_col, when(is_imputed, source).otherwise("unknown"))
    )


def _value_or_null(rows: DataFrame, name: str) -> Column:
    return missing_to_null(col(name), rows.schema[name].dataType)


def _filter_valid_rows(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return rows.where(
        is_complete(rows, keys) & _value_or_null(rows, column).isNotNull()
    )
