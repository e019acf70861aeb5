"""Column-level utilities: schema checks, renames, casts and projections."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import NumericType, StringType

from riskloom.functions.text import canonical_category, canonical_gender
from riskloom.functions.times import parse_date, parse_time
from riskloom.schemas import LABEL

log = logging.getLogger(__name__)

# Maps raw column names to the canonical names exposed to analysts.
CANONICAL_NAMES = {
    "trans_date_trans_time": "transaction_time",
    "unix_time": "transaction_unix_time",
    "amt": "amount",
    "category": "merchant_category",
    "dob": "birth_date",
    "city": "customer_city",
    "state": "customer_state",
    "lat": "customer_latitude",
    "long": "customer_longitude",
    "city_pop": "city_population",
    "job": "occupation",
    "merch_lat": "merchant_latitude",
    "merch_long": "merchant_longitude",
}

# Schema of a standardized payment, in column order.
CANONICAL_TYPES = {
    "row_id": "bigint",
    "trans_num": "string",
    "cc_num": "bigint",
    "transaction_time": "timestamp_ntz",
    "transaction_unix_time": "bigint",
    "amount": "double",
    "merchant_category": "string",
    "gender": "string",
    "birth_date": "date",
    "customer_city": "string",
    "customer_state": "string",
    "customer_latitude": "double",
    "customer_longitude": "double",
    "city_population": "int",
    "occupation": "string",
    "merchant_latitude": "double",
    "merchant_longitude": "double",
    LABEL: "int",
}

_TEXT_CLEANERS = {
    "transaction_time": parse_time,
    "birth_date": parse_date,
    "merchant_category": canonical_category,
    "gender": canonical_gender,
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"the input lacks required columns: {', '.join(missing)}")


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(
        {name: new_names[name] for name in _existing_columns(df, new_names, "rename")}
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; values that can't be cast become null."""
    return df.withColumns(
        {
            name: col(name).try_cast(types[name])
            for name in _existing_columns(df, types, "cast")
        }
    )


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*(name for name in columns if name in df.columns))


def drop_columns(
    df: DataFrame, columns: Iterable[str] = (), suffixes: tuple[str, ...] = ()
) -> DataFrame:
    """Drop the named columns and those with one of the suffixes, such as ``_outlier``."""
    return df.drop(*columns, *(name for name in df.columns if name.endswith(suffixes)))


def standardize(payments: DataFrame) -> DataFrame:
    """Convert raw payments to canonical column names, types and values. Missing columns are skipped with a warning."""
    renamed_df = rename_columns(payments, CANONICAL_NAMES)
    cleaned_df = renamed_df.withColumns(
        {
            name: clean(col(name).cast("string"))
            for name, clean in _TEXT_CLEANERS.items()
            if name in renamed_df.columns
        }
    )
    return select_existing(cast_columns(cleaned_df, CANONICAL_TYPES), CANONICAL_TYPES)


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into the double array ``features``, dropping rows where any of them is null or NaN."""
    elements_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return df.dropna(subset=list(columns)).withColumn(
        "features", F.expr(f"array({elements_sql})")
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed payload, so that downstream filters don't recompute it.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    but Spark does not push down filters on the output of a generator such as ``explode``.
    """
    return df.withColumn(name, explode(array(expr)))


def _existing_columns(
    df: DataFrame, columns: Iterable[str], operation: str
) -> list[str]:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        log.warning(
            "skipping the %s of absent columns: %s", operation, ", ".join(missing)
        )
    return [name for name in columns if name not in missing]
