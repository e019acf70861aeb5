"""Config-driven feature preparation, and serving of the same features from a run's saved artifacts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size

from riskloom.functions.binning import COHORTS, Bin
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.functions.numbers import as_double
from riskloom.operators.encoding import (
    cohort_code_columns,
    fit_encoders,
    load_encoders,
    one_hot_encode,
    save_encoders,
)
from riskloom.operators.features import (
    NUMERIC_BASE_FEATURES,
    with_flags,
    with_base_features,
)
from riskloom.operators.imputation import (
    FillValues,
    fill_missing,
    fit_means,
    fit_medians,
    fit_modes,
)
from riskloom.operators.moments import fit_moments
from riskloom.operators.outliers import Bounds, fit_iqr_bounds, fit_sigma_bounds
from riskloom.operators.scaling import Scaler
from riskloom.operators.serving import FEATURES_FILE
from riskloom.operators.splits import TEST_FRACTION, require_fraction, with_random_split
from riskloom.operators.velocity import VELOCITY
from riskloom.plans.cleaning import (
    CAPPED_COLUMNS,
    MODE_FILLED_COLUMNS,
    engineer_features,
    apply_outlier_transforms,
)
from riskloom.plans.preparation import export_splits, save_by_split
from riskloom.schemas import CLEAN_COLUMNS, LABEL, LOG_COLUMNS
from riskloom.session import run_concurrently
from riskloom.sources.files import Location
from riskloom.sources.run_store import RunStore
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import temporary_intermediates

CONFIGURED_AREA = "configured_data_artifacts"

_FILL_STRATEGIES = {"mean": fit_means, "median": fit_medians, "mode": fit_modes}
_OUTLIER_RULES = {"sigma": fit_sigma_bounds, "iqr": fit_iqr_bounds}
_PASSTHROUGH_FEATURES = (
    "day_of_week",
    "is_weekend",
    "location_mismatch",
    VELOCITY,
    "foreign_transaction",
)

_ROWS_TABLE = "model_rows.parquet"
_LABELS_TABLE = "labels.parquet"
_FITTED_FILE = "fitted.json"
# Written last, so it also marks the run as finished.
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class FillStrategy:
    """Imputation strategy for a column: its ``mean``, ``median`` or ``mode``, or a ``constant`` value."""

    method: str
    value: Any = None

    def __post_init__(self):
        if self.method not in (*_FILL_STRATEGIES, "constant"):
            raise ValueError(
                f"unknown fill method {self.method!r}; use one of {[*_FILL_STRATEGIES, 'constant']}"
            )
        if self.method == "constant" and self.value is None:
            raise ValueError("a constant fill needs a value")


DEFAULT_FILL_STRATEGIES = dict.fromkeys(
    NUMERIC_BASE_FEATURES, FillStrategy("median")
) | dict.fromkeys(MODE_FILLED_COLUMNS, FillStrategy("mode"))
DEFAULT_INDICATOR_COLUMNS = {
    "merchant_category": "category_indicators",
    "gender": "gender_indicators",
}


@dataclass(frozen=True)
class FeatureSettings:
    """Preprocessing settings, in the order they are applied. The defaults match the standard preparation job.

    ``encoded`` maps each categorical column to its one-hot array column, with one indicator per observed category.
    """

    fills: Mapping[str, FillStrategy] = field(
        default_factory=DEFAULT_FILL_STRATEGIES.copy
    )
    outlier_rule: str = "sigma"
    capped: Sequence[str] = CAPPED_COLUMNS
    bins: Mapping[str, Sequence[Bin]] = field(default_factory=COHORTS.copy)
    scaling_type: str = "standard"
    with_mean: bool = True
    with_std: bool = True
    encoded: Mapping[str, str] = field(default_factory=DEFAULT_INDICATOR_COLUMNS.copy)
    test_share: float = TEST_FRACTION
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        require_fraction("the test share", self.test_share)
        Scaler({}, self.scaling_type)
        if self.outlier_rule not in _OUTLIER_RULES:
            raise ValueError(
                f"unknown outlier rule {self.outlier_rule!r}; use one of {list(_OUTLIER_RULES)}"
            )
        if unknown := {*self.fills, *self.capped, *self.bins, *self.encoded} - set(
            CLEAN_COLUMNS
        ):
            raise ValueError(
                f"the settings name unknown columns: {', '.join(sorted(unknown))}"
            )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "FeatureSettings":
        """Parse settings from the JSON format saved by a run. Omitted settings use their defaults."""
        if unknown := set(document) - {setting.name for setting in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        merged = {**asdict(cls()), **document}
        strategies = {
            name: FillStrategy(**strategy) for name, strategy in merged["fills"].items()
        }
        bins = {
            name: [Bin(**entry) for entry in entries]
            for name, entries in merged["bins"].items()
        }
        return cls(**merged | {"fills": strategies, "bins": bins})

    @property
    def features(self) -> list[str]:
        binned_cols = (f"{name}_binned" for name in self.bins)
        return [
            *_PASSTHROUGH_FEATURES,
            *NUMERIC_BASE_FEATURES,
            *LOG_COLUMNS,
            *binned_cols,
            *self.encoded.values(),
        ]


@dataclass(frozen=True)
class ConfiguredRun:
    folder: Location

    @classmethod
    def newest(cls, root: Location) -> "ConfiguredRun":
        run_store = RunStore(root, CONFIGURED_AREA)
        if (run_id := run_store.latest(having=[_SETTINGS_FILE])) is None:
            raise FileNotFoundError(f"no finished run in {run_store.location}")
        return cls(run_store.folder(run_id))

    def rows(self) -> DataFrame:
        """Read the prepared dataset: ``row_id``, the features, the label and ``split``."""
        return read_table(self.folder / _ROWS_TABLE)

    def serve(
        self, requests: DataFrame, keep: Sequence[str] = ("request_id",)
    ) -> DataFrame:
        """Compute the run's features for each request without refitting. Unseen categories encode as all zeros."""
        settings = FeatureSettings.from_document(
            (self.folder / _SETTINGS_FILE).read_json()
        )
        derived_df = with_flags(with_base_features(requests)).withColumn(
            VELOCITY, coalesce(as_double(VELOCITY), lit(0.0))
        )
        return _with_features(derived_df, settings, self.folder).select(
            *keep, *settings.features
        )


@temporary_intermediates()
def prepare_configured(
    payments: DataFrame,
    root: Location,
    settings: FeatureSettings = FeatureSettings(),
    impute: Callable[[DataFrame], DataFrame] | None = None,
) -> ConfiguredRun:
    """Prepare ``payments`` as a new run. ``impute`` is an optional transform applied to the raw payments first."""
    features_df = engineer_features(
        payments.transform(impute) if impute else payments
    ).rows
    run_store = RunStore(root, CONFIGURED_AREA)
    folder = run_store.folder(run_store.new_run_id())
    _fit_preprocessors(features_df, settings, folder)

    split_df = with_random_split(
        features_df, settings.test_share, "row_key", settings.seed
    )
    prepared_df = _with_features(split_df, settings, folder).select(
        "row_id", *settings.features, LABEL, "split"
    )
    export_splits(
        save_by_split(prepared_df, folder / _ROWS_TABLE),
        ["row_id"],
        settings.features,
        ["parquet"],
        folder,
    )
    (folder / FEATURES_FILE).write_json(settings.features)
    (folder / _SETTINGS_FILE).write_json(asdict(settings))
    return ConfiguredRun(folder)


def _fit_preprocessors(
    features_df: DataFrame, settings: FeatureSettings, folder: Location
) -> None:
    fill_values = _fit_fill_values(features_df, settings.fills)
    imputed_df = fill_missing(features_df, fill_values)
    caps = (
        _OUTLIER_RULES[settings.outlier_rule](imputed_df, settings.capped)
        if settings.capped
        else {}
    )
    (folder / _FITTED_FILE).write_json({"fills": fill_values, "caps": caps})
    moments = fit_moments(apply_outlier_transforms(imputed_df, caps), LOG_COLUMNS)
    Scaler(moments, settings.scaling_type, settings.with_mean, settings.with_std).save(
        folder
    )
    if settings.encoded:
        save_encoders(
            fit_encoders(imputed_df, list(settings.encoded)), folder / _LABELS_TABLE
        )


def _fit_fill_values(
    features_df: DataFrame, strategies: Mapping[str, FillStrategy]
) -> FillValues:
    cols_by_method = {
        method: [name for name in strategies if strategies[name].method == method]
        for method in _FILL_STRATEGIES
    }
    fit_tasks = [
        partial(_FILL_STRATEGIES[method], features_df, names)
        for method, names in cols_by_method.items()
        if names
    ]
    fill_values = {name: strategy.value for name, strategy in strategies.items()}
    for fitted_values in run_concurrently(features_df.sparkSession, fit_tasks):
        fill_values |= fitted_values
    return fill_values


def _with_features(
    derived_df: DataFrame, settings: FeatureSettings, folder: Location
) -> DataFrame:
    """Apply the saved preprocessors. Training and serving share this path, so both use the same artifacts."""
    fitted_params = (folder / _FITTED_FILE).read_json()
    df = derived_df.withColumns(
        {name: as_double(name) for name in NUMERIC_BASE_FEATURES}
    )
    df = fill_missing(
        df,
        {
            name: value
            for name, value in fitted_params["fills"].items()
            if name in df.columns
        },
    )
    df = apply_outlier_transforms(
        df, {name: Bounds(*limits) for name, limits in fitted_params["caps"].items()}
    )
    df = Scaler.load(folder).apply(df).withColumns(cohort_code_columns(settings.bins))
    if not settings.encoded:
        return df
    df = one_hot_encode(
        df, load_encoders(folder / _LABELS_TABLE), list(settings.encoded)
    )
    vectors = {
        output_col: col(f"{name}_vector")
        for name, output_col in settings.encoded.items()
    }
    return df.withColumns(
        {
            output_col: F.slice(vector, 1, size(vector) - 1)
            for output_col, vector in vectors.items()
        }
    )
