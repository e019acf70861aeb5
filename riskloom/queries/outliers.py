"""Outlier detection and handling for amount, city population, customer age and distance to the merchant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import outliers
from riskloom.operators.features import NUMERIC_BASE_FEATURES, with_base_features
from riskloom.operators.moments import fit_moments
from riskloom.operators.quantiles import approximate_quantiles
from riskloom.operators.scaling import fit_scaler
from riskloom.plans.cleaning import (
    CAPPED_COLUMNS,
    clean,
    fit_caps,
    apply_outlier_transforms,
)
from riskloom.schemas import LABEL, LOG_COLUMNS, SKEWED_COLUMNS
from riskloom.session import run_concurrently
from riskloom.sources.files import write_metrics_report
from riskloom.sources.tables import (
    load_payments,
    observe_metrics,
    save_parquet,
    create_small_dataframe,
)
from riskloom.sources.workspace import materialize, new_workspace


def approximate_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR outlier bounds for each measure."""
    measures = _load_measures(spark, data_dir)
    counts, quartiles = run_concurrently(
        spark,
        [
            measures.agg(
                *(F.count(name).alias(name) for name in NUMERIC_BASE_FEATURES)
            ).first,
            lambda: approximate_quantiles(
                measures, NUMERIC_BASE_FEATURES, [0.25, 0.5, 0.75]
            ),
        ],
    )
    return create_small_dataframe(
        spark,
        [
            (name, counts[name], q1, q2, q3, *outliers.iqr_bounds(q1, q3))
            for name, (q1, q2, q3) in quartiles.items()
        ],
        "measure string, value_count bigint, q1 double, median double, q3 double,"
        " lower_bound double, upper_bound double",
    )


def flag_and_cap_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an IQR outlier flag and a capped value for each payment and measure."""
    measures = materialize(_load_measures(spark, data_dir), "measures")
    bounds = outliers.fit_iqr_bounds(measures, NUMERIC_BASE_FEATURES)
    return outliers.cap_outliers(
        outliers.flag_outliers(measures, bounds), bounds, "_capped"
    ).drop(*NUMERIC_BASE_FEATURES)


def remove_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop payments that are IQR outliers in two or more measures."""
    measures = materialize(
        _load_measures(spark, data_dir, "trans_num", LABEL), "measures"
    )
    filtered = outliers.remove_outliers(
        measures, outliers.fit_iqr_bounds(measures, NUMERIC_BASE_FEATURES)
    )
    input_count, output_count = run_concurrently(
        spark, [measures.count, filtered.count]
    )
    output = new_workspace(spark, "remove_outlier_rows")
    write_metrics_report(
        output,
        "outliers",
        {"rows_kept": output_count, "rows_removed": input_count - output_count},
    )
    return filtered.drop(*NUMERIC_BASE_FEATURES)


def flag_sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a z-score for each payment and measure, and flag values beyond three standard deviations."""
    measures = _load_measures(spark, data_dir)
    z_scores = (
        fit_scaler(measures, NUMERIC_BASE_FEATURES)
        .apply(measures, "_zscore")
        .drop(*NUMERIC_BASE_FEATURES)
    )
    return z_scores.withColumns(
        {
            f"{name}_outlier": F.abs(f"{name}_zscore") > outliers.SIGMA_FACTOR
            for name in NUMERIC_BASE_FEATURES
        }
    )


def sigma_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each measure's three-sigma bounds and the number of values that would be capped."""
    measures = _load_measures(spark, data_dir)
    moments = fit_moments(measures, NUMERIC_BASE_FEATURES)
    bounds = {
        name: outliers.sigma_bounds(moments[name]) for name in NUMERIC_BASE_FEATURES
    }
    capped_counts = measures.agg(
        *(count.alias(name) for name, count in outliers.capped_counts(bounds).items())
    ).first()
    report_rows = []
    for name, stats in moments.items():
        low_count = capped_counts[f"{name}_low"]
        high_count = capped_counts[f"{name}_high"]
        report_rows.append(
            (
                name,
                stats.value_count,
                stats.mean,
                stats.std,
                *bounds[name],
                low_count,
                high_count,
                low_count + high_count,
            )
        )
    return create_small_dataframe(
        spark,
        report_rows,
        "measure string, value_count bigint, mean double, std double, lower_bound double, upper_bound double,"
        " capped_low bigint, capped_high bigint, capped_total bigint",
    )


def log_and_cap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the skewed measures of cleaned payments, and cap age and distance at three sigma."""
    cleaned = clean(load_payments(spark, data_dir))
    caps = fit_caps(cleaned)
    cleaned, observation = observe_metrics(cleaned, outliers.capped_counts(caps))
    output = new_workspace(spark, "log_and_cap_features")
    saved = save_parquet(
        apply_outlier_transforms(cleaned, caps).drop("copies", "row_key"),
        output / "outliers_handled.parquet",
    )
    write_metrics_report(output, "capping", {"limits": caps, "capped": observation.get})
    return saved.select("row_id", *LOG_COLUMNS, *CAPPED_COLUMNS)


def feature_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for cleaned measures and log features to show how log transforms reduce skew."""
    features = outliers.with_logarithms(
        clean(load_payments(spark, data_dir)), SKEWED_COLUMNS
    )
    return outliers.box_plots(
        features, [*SKEWED_COLUMNS, *LOG_COLUMNS, *CAPPED_COLUMNS]
    )


def _load_measures(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    return with_base_features(load_payments(spark, data_dir)).select(
        "row_id", *also, *NUMERIC_BASE_FEATURES
    )
