"""Helpers for missing values: nulls, NaN in floating-point columns, and empty strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None))


def missing_to_null(value: Column, data_type: DataType) -> Column:
    if is_floating(data_type):
        return nan_to_null(value)
    if isinstance(data_type, StringType):
        return when(value != "", value)
    return value


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))
