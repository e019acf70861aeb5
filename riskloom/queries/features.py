"""Feature engineering, binning, encoding and scaling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from riskloom.functions.binning import COHORTS, bin_code, bin_name, bins_from_settings
from riskloom.functions.geo import (
    EARTH_RADIUS_KM,
    EARTH_RADIUS_MILES,
    central_angle,
    distance_flags,
)
from riskloom.operators.encoding import (
    bin_columns,
    fit_encoders,
    one_hot_encode,
    save_encoders,
)
from riskloom.operators.features import build_all_features, with_base_features
from riskloom.operators.imputation import fill_missing, fit_medians
from riskloom.operators.outliers import with_logarithms
from riskloom.operators.scaling import Scaler, fit_scaler
from riskloom.operators.shaping import assemble_features
from riskloom.operators.velocity import VELOCITY, with_card_history, with_velocity
from riskloom.plans.cleaning import clean, fit_caps, apply_outlier_transforms
from riskloom.schemas import (
    COORDINATES,
    LABEL,
    LOG_COLUMNS,
    RAW_MEASURES,
    SKEWED_COLUMNS,
)
from riskloom.sources.files import write_metrics_report
from riskloom.sources.tables import (
    load_payments,
    observe_metrics,
    save_parquet,
    create_small_dataframe,
)
from riskloom.sources.workspace import materialize, new_workspace

# Age groups for customer reports. These are coarser than the model's cohorts.
REPORT_AGE_RANGES = {
    "Youth": [0, 25],
    "Adult": [25, 50],
    "Senior": [50, 75],
    "Elderly": [75, 100],
}
REPORT_AGE_CODES = {"Youth": 0, "Adult": 1, "Senior": 2, "Elderly": 3}


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, calendar, age and per-card velocity features for deduplicated payments."""
    return build_all_features(load_payments(spark, data_dir)).select(
        "row_id",
        "amount",
        "merchant_category",
        "city_population",
        "gender",
        LABEL,
        "distance_to_merchant",
        "transaction_hour",
        "day_of_week",
        "transaction_month",
        "customer_age",
        "is_weekend",
        "night_transaction",
        "location_mismatch",
        "foreign_transaction",
        "amount_log",
        VELOCITY,
        "transaction_frequency",
    )


def merchant_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardholder-to-merchant great-circle distance in kilometres and miles, and both distance flags."""
    angles = load_payments(spark, data_dir).select(
        "row_id", central_angle(*COORDINATES).alias("angle")
    )
    distances = angles.select(
        "row_id",
        (col("angle") * EARTH_RADIUS_KM).alias("distance_km"),
        (col("angle") * EARTH_RADIUS_MILES).alias("distance_miles"),
    )
    return distances.withColumns(distance_flags(col("distance_km")))


def card_velocity_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior payments per card: in total, and over a 24-hour window with and without same-second ties."""
    payments = (
        load_payments(spark, data_dir).select("row_id", "cc_num", "unix_time").dropna()
    )
    return with_card_history(payments).select(
        "row_id",
        "cc_num",
        "prior_count",
        "velocity_by_position",
        col(VELOCITY).alias("velocity_strict"),
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numeric feature vector and label per payment, skipping rows with missing features."""
    return assemble_features(load_payments(spark, data_dir), RAW_MEASURES).select(
        "row_id", "features", LABEL
    )


def bin_age_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardholder's age at payment time, with the configured bin name and code."""
    bins = bins_from_settings(REPORT_AGE_RANGES, REPORT_AGE_CODES)
    age = col("customer_age")
    features = with_base_features(load_payments(spark, data_dir))
    return features.select(
        "row_id",
        age,
        bin_name(age, bins).alias("age_bin"),
        bin_code(age, bins).alias("age_code"),
    )


def bin_feature_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the age, hour and distance of cleaned payments, and save the cohort names, codes and row counts."""
    cleaned = clean(load_payments(spark, data_dir))
    binned = bin_columns(
        apply_outlier_transforms(cleaned, fit_caps(cleaned)).select("row_id", *COHORTS)
    )
    count_exprs = {
        f"{name}: {cohort.name}": count_if(col(f"{name}_code") == cohort.code)
        for name, cohorts in COHORTS.items()
        for cohort in cohorts
    }
    binned, observation = observe_metrics(binned, count_exprs)
    output = new_workspace(spark, "bin_feature_cohorts")
    saved = save_parquet(binned, output / "binned.parquet")
    write_metrics_report(output, "rows_per_cohort", observation.get)
    return saved


def fit_category_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save label-to-index mappings for merchant category and gender."""
    labels = load_payments(spark, data_dir).select(
        col("category").alias("merchant_category"), "gender"
    )
    encoders = fit_encoders(labels, labels.columns)
    return save_encoders(
        encoders, new_workspace(spark, "fit_category_encoders") / "encoders.parquet"
    )


def one_hot_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot encode category and gender, reserving a vector slot for unknown values."""
    columns = ["category", "gender"]
    labels = load_payments(spark, data_dir).select("row_id", *columns)
    encoders = materialize(fit_encoders(labels, columns), "encoders")
    return one_hot_encode(labels, encoders, columns).drop(*columns)


def fit_scaler_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler used for scoring directly on raw payments, save it, and return its reloaded statistics."""
    output = new_workspace(spark, "fit_scaler_from_raw")
    fit_scaler(
        with_logarithms(_load_skewed_measures(spark, data_dir), SKEWED_COLUMNS),
        LOG_COLUMNS,
    ).save(output)
    return create_small_dataframe(
        spark,
        [(name, *moments) for name, moments in Scaler.load(output).moments.items()],
        "column_name string, value_count bigint, mean double, std double, min_value double, max_value double",
    )


def minmax_scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the three log features of deduplicated payments to [0, 1] using a saved scaler."""
    output = new_workspace(spark, "minmax_scale_columns")
    log_features = with_logarithms(
        _load_skewed_measures(spark, data_dir), SKEWED_COLUMNS
    ).select("row_id", *LOG_COLUMNS)
    log_features = materialize(log_features, "logarithms")
    fit_scaler(log_features, LOG_COLUMNS, "minmax").save(output)
    return Scaler.load(output).apply(log_features)


def standard_scale_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize amount, velocity, city population and their logs using the population standard deviation."""
    measures = materialize(_load_skewed_measures(spark, data_dir), "measures")
    imputed = fill_missing(
        measures, fit_medians(measures, ["amount", "city_population"])
    )
    columns = [name for pair in zip(SKEWED_COLUMNS, LOG_COLUMNS) for name in pair]
    features = with_logarithms(imputed, SKEWED_COLUMNS).select("row_id", *columns)
    scaled = fit_scaler(features, columns, population=True).apply(features)
    return save_parquet(
        scaled, new_workspace(spark, "standard_scale_population") / "scaled.parquet"
    )


def _load_skewed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = load_payments(spark, data_dir).select(
        "row_id", "cc_num", "unix_time", "amt", "city_pop"
    )
    return with_velocity(payments).selectExpr(
        "row_id", "amt AS amount", VELOCITY, "city_pop AS city_population"
    )
