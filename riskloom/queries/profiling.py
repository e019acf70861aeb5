"""Data profiling and training input validation for stored payments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profiling
from riskloom.schemas import TRANSACTION_SCHEMA
from riskloom.sources.tables import load_payments, create_small_dataframe

log = logging.getLogger(__name__)


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, mean, standard deviation, range and exact quartiles of each numeric column."""
    return profiling.numeric_profile(load_payments(spark, data_dir))


def count_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and empty values in each column."""
    return profiling.missing_counts(load_payments(spark, data_dir))


def top_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values and the exact distinct count of each string column."""
    return profiling.top_values(load_payments(spark, data_dir))


def approximate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count in a single pass that shuffles only sketches."""
    return profiling.distinct_estimates(load_payments(spark, data_dir))


def validate_training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that fail each label or feature rule. Missing input logs a warning and fails every rule."""
    try:
        payments = load_payments(spark, data_dir)
    except FileNotFoundError as exc:
        log.warning("%s", exc)
        payments = create_small_dataframe(spark, [], TRANSACTION_SCHEMA.toDDL())
    return profiling.check_training_input(payments)
