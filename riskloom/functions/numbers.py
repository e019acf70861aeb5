"""Arithmetic helpers that handle edge cases such as NaN, nulls and zero denominators."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, when


def as_double(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return expr(f"nanvl(double(`{name}`), NULL)")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or null."""
    return when(denominator != 0, numerator / denominator).otherwise(0.0)


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns, lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")
