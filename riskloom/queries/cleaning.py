"""Deduplication, missing value handling and standardization jobs for stored payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from riskloom.operators import imputation
from riskloom.operators.dedup import deduplicate_with_counts, keep_latest
from riskloom.operators.shaping import standardize
from riskloom.plans.cleaning import write_cleaned
from riskloom.schemas import LABEL, PAYMENT_DEFAULTS, RAW_MEASURES
from riskloom.sources.files import write_metrics_report
from riskloom.sources.tables import load, load_payments, observe_metrics, save_parquet
from riskloom.sources.workspace import new_workspace

CRITICAL_COLUMNS = ("cc_num", "unix_time", "amt", LABEL)
HOLDER_NAME = ("first", "last")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments and record each row's occurrence count in ``copies``."""
    output_dir = new_workspace(spark, "drop_duplicate_rows")
    metrics = {
        "rows_kept": count("*"),
        "rows_dropped": coalesce(F.sum(col("copies") - 1), lit(0)),
    }
    deduplicated_df, observation = observe_metrics(
        deduplicate_with_counts(load_payments(spark, data_dir)), metrics
    )
    saved_df = save_parquet(deduplicated_df, output_dir / "distinct.parquet")
    write_metrics_report(output_dir, "duplicates", observation.get)
    return saved_df


def keep_latest_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each transaction id, with its version count in ``versions``."""
    return keep_latest(load_payments(spark, data_dir), ["trans_num"], "row_id")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that pass each ``policy``: no missing values in any column, or none in critical columns."""
    payments = load_payments(spark, data_dir)
    policies = {
        "any_column": imputation.is_complete(payments),
        "critical_columns": imputation.is_complete(payments, CRITICAL_COLUMNS),
    }
    observed_df, observation = observe_metrics(
        payments, {name: count_if(~passes) for name, passes in policies.items()}
    )
    passed_policy = explode(
        array(*(when(passes, name) for name, passes in policies.items()))
    )
    complete_df = observed_df.select(
        passed_policy.alias("policy"), "row_id", "trans_num", *CRITICAL_COLUMNS
    ).dropna(subset="policy")
    output_dir = new_workspace(spark, "drop_incomplete_rows")
    saved_df = save_parquet(complete_df, output_dir / "complete.parquet")
    write_metrics_report(output_dir, "rows_dropped", observation.get)
    return saved_df


def fill_missing_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric measures with the column mean and add a per-row ``filled_count``."""
    measures = _load_raw_measures(spark, data_dir)
    return imputation.fill_missing(
        measures, imputation.fit_means(measures, RAW_MEASURES), "filled_count"
    )


def fill_missing_with_approximate_median(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Impute missing numeric measures with an approximate median from a single-pass sketch."""
    measures = _load_raw_measures(spark, data_dir)
    medians = imputation.fit_medians(measures, RAW_MEASURES, exact=False)
    return imputation.fill_missing(measures, medians, "filled_count")


def fill_missing_with_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring input columns with missing values replaced by the scoring defaults."""
    return imputation.fill_missing(
        load_payments(spark, data_dir).select("row_id", *PAYMENT_DEFAULTS),
        PAYMENT_DEFAULTS,
    )


def impute_gender_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing genders with the latest lookup table value for the cardholder's name."""
    cardholders = load_payments(spark, data_dir).select(
        "row_id", *HOLDER_NAME, "gender"
    )
    lookup_df = imputation.build_latest_value_lookup(
        load(spark, data_dir, "name_genders"), HOLDER_NAME, "gender", "looked_up_at"
    )
    return imputation.fill_from_lookup(
        cardholders, lookup_df, HOLDER_NAME, "gender", "lookup"
    ).drop(*HOLDER_NAME)


def impute_gender_by_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing genders with the mode among payments with the same cardholder name."""
    cardholders = load_payments(spark, data_dir).select(
        "row_id", *HOLDER_NAME, "gender"
    )
    lookup_df = imputation.build_mode_lookup(cardholders, HOLDER_NAME, "gender")
    return imputation.fill_from_lookup(
        cardholders, lookup_df, HOLDER_NAME, "gender", "group"
    ).drop(*HOLDER_NAME)


def standardize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with standardized column names, data types and string values."""
    return standardize(load_payments(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated payments with the 13 recommended columns, imputing missing values with medians and modes."""
    return write_cleaned(
        load_payments(spark, data_dir), new_workspace(spark, "clean_transactions")
    )


def _load_raw_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_payments(spark, data_dir).select(
        "row_id", *(col(name).cast("double") for name in RAW_MEASURES)
    )
