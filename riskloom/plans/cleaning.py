"""Clean raw payments: deduplicate, derive features and impute missing values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, struct, to_json

from riskloom.functions.missing import count_nulls
from riskloom.operators.dedup import deduplicate_with_counts
from riskloom.operators.features import (
    FEATURE_INPUTS,
    NUMERIC_BASE_FEATURES,
    with_flags,
    with_base_features,
)
from riskloom.operators.imputation import (
    FillValues,
    fill_missing,
    fit_medians,
    fit_modes,
)
from riskloom.operators.outliers import (
    Bounds,
    cap_outliers,
    fit_sigma_bounds,
    with_logarithms,
)
from riskloom.operators.shaping import require_columns
from riskloom.operators.velocity import with_velocity
from riskloom.schemas import CLEAN_COLUMNS, LABEL, SKEWED_COLUMNS
from riskloom.session import run_concurrently
from riskloom.sources.files import Location, write_metrics_report
from riskloom.sources.tables import observe_metrics, save_parquet
from riskloom.sources.workspace import (
    MaterializedResult,
    materialize_with_count,
    temporary_intermediates,
)

# These columns are imputed with the mode; numeric features are imputed with the median.
MODE_FILLED_COLUMNS = (
    "transaction_hour",
    "day_of_week",
    "merchant_category",
    "gender",
    LABEL,
)
CAPPED_COLUMNS = ("customer_age", "distance_to_merchant")


def engineer_features(
    payments: DataFrame, use_row_id_as_key: bool = True, audit: bool = False
) -> MaterializedResult:
    """Deduplicate payments, derive ``CLEAN_COLUMNS`` and materialize the unimputed result for later fitting passes.

    Input that already has those columns is only deduplicated. Each row also gets ``copies`` and
    a unique ``row_key``. With ``audit``, ``raw_nulls`` holds the input row's null count.

    ``use_row_id_as_key`` assumes that rows with the same ``row_id`` are exact duplicates, so unused
    columns are never compared. When false, the key is a hash of the whole row.
    """
    already_derived = set(CLEAN_COLUMNS) <= set(payments.columns)
    require_columns(
        payments,
        ["row_id", *(CLEAN_COLUMNS if already_derived else (*FEATURE_INPUTS, LABEL))],
    )
    metadata_cols = {
        "row_key": col("row_id") if use_row_id_as_key else md5(to_json(struct("*")))
    }
    if audit:
        metadata_cols["raw_nulls"] = count_nulls(payments.columns)
    keyed_df = payments.withColumns(metadata_cols)
    if already_derived:
        derived_df = deduplicate_with_counts(
            keyed_df.select("row_id", *CLEAN_COLUMNS, *metadata_cols)
        )
    else:
        base_df = with_base_features(keyed_df).select(
            "row_id",
            "cc_num",
            "unix_time",
            *NUMERIC_BASE_FEATURES,
            *MODE_FILLED_COLUMNS,
            *metadata_cols
        )
        derived_df = with_flags(with_velocity(base_df, key="row_key"))
    return materialize_with_count(
        derived_df.select("row_id", *CLEAN_COLUMNS, *metadata_cols, "copies"),
        "engineered",
    )


def fit_fill_values(features_df: DataFrame, most_rows: int | None = None) -> FillValues:
    fit_tasks = [
        lambda: fit_medians(features_df, NUMERIC_BASE_FEATURES, most_rows=most_rows),
        lambda: fit_modes(features_df, MODE_FILLED_COLUMNS),
    ]
    medians, modes = run_concurrently(features_df.sparkSession, fit_tasks)
    return medians | modes


def clean(payments: DataFrame) -> DataFrame:
    """Run ``engineer_features`` and impute missing values."""
    features_df, row_count = engineer_features(payments)
    return fill_missing(features_df, fit_fill_values(features_df, row_count))


@temporary_intermediates()
def write_cleaned(payments: DataFrame, output: Location) -> DataFrame:
    """Write the cleaned table and report the number of dropped duplicates and remaining missing values."""
    metric_exprs = {
        "rows": count("*"),
        "repeats_dropped": coalesce(F.sum(col("copies") - 1), lit(0)),
        "values_still_missing": coalesce(F.sum(count_nulls(CLEAN_COLUMNS)), lit(0)),
    }
    cleaned_df, observation = observe_metrics(clean(payments), metric_exprs)
    saved_df = save_parquet(
        cleaned_df.select("row_id", *CLEAN_COLUMNS), output / "cleaned.parquet"
    )
    write_metrics_report(output, "cleaning", observation.get)
    return saved_df


def fit_caps(cleaned_df: DataFrame) -> dict[str, Bounds]:
    return fit_sigma_bounds(cleaned_df, CAPPED_COLUMNS)


def apply_outlier_transforms(
    cleaned_df: DataFrame, caps: Mapping[str, Bounds]
) -> DataFrame:
    """Add log transforms of the skewed features and clip outliers to ``caps``."""
    return cap_outliers(with_logarithms(cleaned_df, SKEWED_COLUMNS), caps)
