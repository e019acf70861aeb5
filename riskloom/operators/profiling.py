"""Data profiling and data quality checks. Each operator shares its scans across all columns."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from riskloom.functions.missing import is_floating
from riskloom.functions.numbers import as_double
from riskloom.functions.times import parse_date, parse_time
from riskloom.operators.features import FEATURE_INPUTS
from riskloom.operators.imputation import is_complete
from riskloom.operators.moments import fit_moments
from riskloom.operators.ordering import top_per_group
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.shaping import (
    numeric_columns,
    require_columns,
    text_columns,
    with_pushdown_barrier,
)
from riskloom.schemas import COORDINATES, GENDERS, LABEL, MERCHANT_CATEGORIES
from riskloom.session import run_concurrently
from riskloom.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_NUMERIC_PROFILE = (
    "column_name string, row_count bigint, missing_count bigint, missing_percent double, mean double,"
    " std double, min_value double, q1 double, median double, q3 double, max_value double"
)

# 2 ** 14 registers give a HyperLogLog sketch a standard error below 1%.
_SKETCH_BITS = 14

# Per-task sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def describe_table(df: DataFrame) -> dict[str, Any]:
    """Return a table's row count, file count and column types, plus summary statistics per numeric column."""
    numeric_cols = numeric_columns(df)
    moments = fit_moments(df, numeric_cols) if numeric_cols else {}
    return {
        "rows": df.count(),
        "files": len(df.inputFiles()),
        "columns": dict(df.dtypes),
        "numeric_columns": {name: stats._asdict() for name, stats in moments.items()},
    }


def missing_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``null_count``, ``nan_count``, ``empty_count`` and their sum, ``missing_count``."""
    count_exprs = []
    for field in df.schema:
        quoted_name = f"`{field.name}`"
        nan_expr = (
            f"count_if(isnan({quoted_name}))" if is_floating(field.dataType) else "0L"
        )
        empty_expr = (
            f"count_if({quoted_name} = '')"
            if isinstance(field.dataType, StringType)
            else "0L"
        )
        count_exprs.append(
            f"struct('{field.name}' AS column_name, count_if({quoted_name} IS NULL) AS null_count,"
            f" {nan_expr} AS nan_count, {empty_expr} AS empty_count)"
        )
    counts_df = df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
        inline("counts")
    )
    return counts_df.withColumn(
        "missing_count", col("null_count") + col("nan_count") + col("empty_count")
    )


def numeric_profile(df: DataFrame) -> DataFrame:
    """Profile each numeric column: missing values, mean, sample standard deviation, range and exact quartiles."""
    columns = numeric_columns(df)
    row_count, moments, quartiles = run_concurrently(
        df.sparkSession,
        [
            df.count,
            lambda: fit_moments(df, columns),
            lambda: exact_quantiles(df, columns, [0.25, 0.5, 0.75]),
        ],
    )
    profile = []
    for name, (value_count, mean, std, min_value, max_value) in moments.items():
        missing_count = row_count - value_count
        missing_pct = 100 * missing_count / row_count if row_count else None
        profile.append(
            (
                name,
                row_count,
                missing_count,
                missing_pct,
                mean,
                std,
                min_value,
                *quartiles[name],
                max_value,
            )
        )
    return create_small_dataframe(df.sparkSession, profile, _NUMERIC_PROFILE)


def top_values(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each string column's most frequent values and exact distinct count. Null counts as a value."""
    columns = text_columns(df)
    unpivoted_df = df.select(*columns).unpivot(
        [], columns, "column_name", "column_value"
    )
    counts_df = unpivoted_df.groupBy("column_name", "column_value").agg(
        count("*").alias("value_count")
    )
    top_df = top_per_group(
        counts_df,
        ["column_name"],
        [desc("value_count"), "column_value"],
        top_n,
        "value_rank",
    )
    # Referencing value_count here too lets both sides of the join reuse the same shuffle.
    distinct_df = counts_df.groupBy("column_name").agg(
        count_if(col("value_count") > 0).alias("distinct_count")
    )
    return top_df.join(distinct_df, "column_name").select(
        "column_name", "value_rank", "column_value", "value_count", "distinct_count"
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return each column's exact ``present_count`` and HyperLogLog ``distinct_estimate``, excluding null and NaN."""
    # Hashing converts every type to one the sketch supports, and prevents it from skipping empty strings.
    hashes = array(
        *(when(is_complete(df, [name]), xxhash64(name)) for name in df.columns)
    )
    sketch_exprs = [
        f"struct(count(hashes[{index}]) AS present, hll_sketch_agg(hashes[{index}], {_SKETCH_BITS}) AS sketch)"
        for index in range(len(df.columns))
    ]
    grouped = with_pushdown_barrier(df, "hashes", hashes).groupBy(
        spark_partition_id() % _MERGE_GROUPS
    )
    partial_df = grouped.agg(expr(f"array({', '.join(sketch_exprs)}) AS columns"))
    merge_exprs = [
        f"struct('{name}' AS column_name, coalesce(sum(columns[{index}].present), 0) AS present_count,"
        f" hll_sketch_estimate(hll_union_agg(columns[{index}].sketch)) AS distinct_estimate)"
        for index, name in enumerate(df.columns)
    ]
    return partial_df.selectExpr(f"array({', '.join(merge_exprs)}) AS merged").select(
        inline("merged")
    )


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that fail each rule. A null result is a failure, and an empty table fails every rule."""
    row_count = count("*")
    results = [
        struct(
            lit(name).alias("rule_name"),
            row_count.alias("checked_rows"),
            (row_count - count_if(condition)).alias("failed_rows"),
        )
        for name, condition in rules.items()
    ]
    results_df = df.agg(array(*results).alias("results")).select(inline("results"))
    return results_df.withColumn(
        "passed", (col("checked_rows") > 0) & (col("failed_rows") == 0)
    )


def check_training_input(payments: DataFrame) -> DataFrame:
    """Count the raw payments with a missing or invalid label or feature input, per validation rule."""
    require_columns(payments, [LABEL, *FEATURE_INPUTS])
    if payments.isEmpty():
        log.warning("the training input is empty")
    rules = {
        "label": col(LABEL).isin(0, 1),
        "card_time": is_complete(payments, ["cc_num", "unix_time"]),
        "time_text": parse_time(col("trans_date_trans_time")).isNotNull(),
        "birth_date": parse_date(col("dob")).isNotNull(),
        "amount": as_double("amt") > -1,
        "coordinates": is_complete(payments, COORDINATES),
        "gender": col("gender").isin(*GENDERS),
        "category": col("category").isin(*MERCHANT_CATEGORIES),
    }
    return check_rules(payments, rules)
