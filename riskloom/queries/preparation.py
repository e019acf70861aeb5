"""Queries for the data preparation job and the downstream steps that run before model training."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from riskloom.functions.binning import COHORTS, bins_from_settings
from riskloom.operators.features import NUMERIC_BASE_FEATURES
from riskloom.operators.imputation import fill_from_lookup, build_latest_value_lookup
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.splits import FRAUD, with_random_split
from riskloom.plans.configured import (
    DEFAULT_FILL_STRATEGIES,
    ConfiguredRun,
    FeatureSettings,
    FillStrategy,
    prepare_configured,
)
from riskloom.plans.preparation import (
    PreparationSettings,
    PreparedRun,
    complete_model_rows,
    prepare,
)
from riskloom.plans.resampling import split_and_oversample
from riskloom.queries.cleaning import HOLDER_NAME
from riskloom.queries.features import REPORT_AGE_CODES, REPORT_AGE_RANGES
from riskloom.schemas import LABEL, LOG_COLUMNS, NOMINAL_COLUMNS
from riskloom.sources.files import Location
from riskloom.sources.tables import load, load_payments, save_parquet, table_location
from riskloom.sources.workspace import checkpoint, new_workspace

# Minimum fraction of fraud rows for which the approximate neighbour search is exact.
EXACT_FRACTION = 0.92

REPORT_SETTINGS = FeatureSettings(
    fills=DEFAULT_FILL_STRATEGIES
    | dict.fromkeys(NUMERIC_BASE_FEATURES, FillStrategy("mean"))
    | {"merchant_category": FillStrategy("constant", "misc_pos")},
    outlier_rule="iqr",
    bins=COHORTS
    | {"customer_age": bins_from_settings(REPORT_AGE_RANGES, REPORT_AGE_CODES)},
    with_mean=False,
)


def prepare_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 29 model features, label and split for deduplicated payments, and save them as a run."""
    root = new_workspace(spark, "prepare_model_data")
    return prepare(
        load_payments(spark, data_dir),
        root,
        build_preparation_settings(spark, data_dir),
    ).rows()


def prepare_model_data_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare data as in ``prepare_model_data``, but fit all statistics on the train split only to avoid leakage."""
    root = new_workspace(spark, "prepare_model_data_fit_on_train")
    return prepare(
        load_payments(spark, data_dir),
        root,
        build_preparation_settings(spark, data_dir, fit_on="train"),
    ).rows()


def prepare_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with mean imputation, a gender lookup, IQR capping, custom age bins and fitted encoders."""
    return _configured_run(
        data_dir, new_workspace(spark, "prepare_from_settings")
    ).rows()


def serve_from_saved_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for logged requests using only the saved artifacts of a run like ``prepare_from_settings``."""
    root = new_workspace(spark, "serve_from_saved_settings")
    _configured_run(data_dir, root)
    return ConfiguredRun.newest(root).serve(
        load(spark, data_dir, "inference_log").select("request_id", "input_data.*")
    )


def preparation_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column, null and fraud counts saved with the run for each preparation stage."""
    return prepared_run(
        data_dir, new_workspace(spark, "preparation_stage_metrics")
    ).stage_metrics()


def prepare_oversampled_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stratified split, then add synthetic fraud rows to the train split to reach a 1:10 ratio."""
    oversampled = oversampled_rows(
        data_dir, new_workspace(spark, "prepare_oversampled_data")
    )
    return oversampled.select(
        col("synthetic_no").isNotNull().alias("is_synthetic"),
        coalesce("synthetic_no", "row_id").alias("row_no"),
        "split",
        LABEL,
        "base_row_id",
        "neighbour_row_id",
        "gap",
        *LOG_COLUMNS,
        array(*NOMINAL_COLUMNS).alias("nominal"),
    )


def nearest_fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud row's five exact nearest fraud neighbours over the continuous and nominal model features."""
    return nearest_neighbours(
        _load_fraud_features(spark, data_dir), "row_id", LOG_COLUMNS, NOMINAL_COLUMNS
    )


def approximate_fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest fraud neighbours per fraud row, skipping wide searches for the most isolated."""
    return nearest_neighbours(
        _load_fraud_features(spark, data_dir),
        "row_id",
        LOG_COLUMNS,
        NOMINAL_COLUMNS,
        exact_share=EXACT_FRACTION,
    )


def build_preparation_settings(
    spark: SparkSession, data_dir: str, **choices: Any
) -> PreparationSettings:
    return PreparationSettings(
        source=table_location(spark, data_dir, "card_transactions").fingerprint(),
        **choices,
    )


def prepared_run(data_dir: str, root: Location) -> PreparedRun:
    """Return the latest stored run for these payments, preparing one if none exists."""
    return prepare(
        load_payments(root.spark, data_dir),
        root,
        build_preparation_settings(root.spark, data_dir),
    )


def build_experiment_rows(data_dir: str, root: Location) -> DataFrame:
    """Build the same complete rows and split as a prepared run, for experiments that do not need a stored run."""
    model_rows = with_random_split(
        complete_model_rows(load_payments(root.spark, data_dir))
    )
    return save_parquet(model_rows, root / "model_rows.parquet")


def oversampled_rows(data_dir: str, root: Location) -> DataFrame:
    return split_and_oversample(
        complete_model_rows(load_payments(root.spark, data_dir)), root / "oversampled"
    )


def _configured_run(data_dir: str, root: Location) -> ConfiguredRun:
    lookup = build_latest_value_lookup(
        load(root.spark, data_dir, "name_genders"),
        HOLDER_NAME,
        "gender",
        "looked_up_at",
    )
    impute = partial(
        fill_from_lookup,
        lookup=lookup,
        keys=HOLDER_NAME,
        column="gender",
        source="lookup",
    )
    return prepare_configured(
        load_payments(root.spark, data_dir), root, REPORT_SETTINGS, impute
    )


def _load_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    model_rows = complete_model_rows(load_payments(spark, data_dir))
    return checkpoint(
        model_rows.where(col(LABEL) == FRAUD).select(
            "row_id", *LOG_COLUMNS, *NOMINAL_COLUMNS
        )
    )
