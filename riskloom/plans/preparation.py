"""Data preparation job: transform raw payments into the 29 model features, split them and save the run.

The raw table is scanned once and materialized as a narrow intermediate table. A few column-pruned
passes fit the statistics, and a final pass applies them while collecting metrics for every stage.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from riskloom.functions.binning import COHORTS
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.functions.missing import count_nulls
from riskloom.operators.encoding import cohort_code_columns, indicator_columns
from riskloom.operators.imputation import FillValues, fill_missing
from riskloom.operators.moments import fit_moments
from riskloom.operators.outliers import Bounds, sigma_bounds, with_logarithms
from riskloom.operators.scaling import Scaler
from riskloom.operators.serving import FeatureRecipe
from riskloom.operators.splits import (
    TEST_FRACTION,
    require_fraction,
    split_class_counts,
    with_random_split,
)
from riskloom.plans.cleaning import (
    CAPPED_COLUMNS,
    engineer_features,
    fit_fill_values,
    apply_outlier_transforms,
)
from riskloom.schemas import (
    CLEAN_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    LABEL,
    LOG_COLUMNS,
    SKEWED_COLUMNS,
    VOCABULARY,
)
from riskloom.session import run_concurrently
from riskloom.sources.deliveries import ingest_deliveries
from riskloom.sources.files import Location, write_metrics_report
from riskloom.sources.run_store import (
    DATA_ARTIFACTS_DIR,
    MAX_RETAINED_RUNS,
    SPLIT_TABLES,
    RunStore,
    require_outputs,
    find_incomplete_outputs,
)
from riskloom.sources.tables import (
    FAST_GZIP,
    infer_format,
    observe_metrics,
    read_table,
    save_parquet,
    create_small_dataframe,
    write_table,
)
from riskloom.sources.workspace import temporary_intermediates

log = logging.getLogger(__name__)

EXPORT_FORMATS = ("parquet", "csv")

_MODEL_COLUMNS = (*FEATURE_COLUMNS, LABEL)

_ROWS_TABLE = "model_rows.parquet"
_STATISTICS_FILE = "statistics.json"
_METRICS = "preparation_metrics"
# Written last, so it also serves as the run's completion marker.
_SETTINGS_FILE = "settings.json"

_STAGE_SCHEMA = "stage string, row_count bigint, column_count int, null_cells bigint, fraud_rows bigint"


@dataclass(frozen=True)
class PreparationSettings:
    """Settings for the preparation job. A completed run is reused only if its settings match.

    ``source`` identifies the input, e.g. by ``Location.fingerprint``; without it, runs are not matched to the input.
    ``fit_on`` is ``all``, or ``train`` to exclude test rows from all fitted statistics. ``formats`` lists the
    file formats for each split's separate feature and label exports. For ``ids_name_rows``, see
    ``cleaning.engineer_features``. ``gzip_csv`` only compresses the CSV exports, so it does not affect reuse.
    """

    source: str = ""
    test_share: float = TEST_FRACTION
    seed: int = DEFAULT_SEED
    fit_on: str = "all"
    formats: tuple[str, ...] = EXPORT_FORMATS
    ids_name_rows: bool = True
    gzip_csv: bool = field(default=False, compare=False)

    def __post_init__(self):
        require_fraction("the test share", self.test_share)
        if self.fit_on not in ("all", "train"):
            raise ValueError(
                f"statistics are fitted on 'all' or 'train' rows, not {self.fit_on!r}"
            )
        if not set(self.formats) <= set(EXPORT_FORMATS):
            raise ValueError(
                f"export formats must be among {EXPORT_FORMATS}, not {self.formats}"
            )

    @property
    def outputs(self) -> list[str]:
        exports = [
            f"{table}.{file_format}"
            for table in SPLIT_TABLES
            for file_format in self.formats
        ]
        return [
            _ROWS_TABLE,
            *exports,
            *FeatureRecipe.FILES,
            _STATISTICS_FILE,
            f"{_METRICS}.json",
        ]


@dataclass(frozen=True)
class Statistics:
    """Fitted preprocessing parameters: imputation values, outlier bounds and the scaler."""

    fills: FillValues
    caps: Mapping[str, Bounds]
    scaler: Scaler

    @classmethod
    def fit(
        cls, engineered_df: DataFrame, most_rows: int | None = None
    ) -> "Statistics":
        fill_values = fit_fill_values(engineered_df, most_rows)
        log_transformed_df = with_logarithms(
            fill_missing(engineered_df, fill_values), SKEWED_COLUMNS
        )
        moments = fit_moments(log_transformed_df, [*CAPPED_COLUMNS, *LOG_COLUMNS])
        caps = {name: sigma_bounds(moments[name]) for name in CAPPED_COLUMNS}
        return cls(
            fill_values, caps, Scaler({name: moments[name] for name in LOG_COLUMNS})
        )

    def encode(self, cleaned_df: DataFrame) -> DataFrame:
        """Add the model feature columns to an already imputed DataFrame."""
        indicators = {
            name.lower(): value for name, value in indicator_columns(VOCABULARY).items()
        }
        return self.scaler.apply(
            apply_outlier_transforms(cleaned_df, self.caps)
        ).withColumns(cohort_code_columns() | indicators)

    def save(self, run_dir: Location) -> None:
        (run_dir / _STATISTICS_FILE).write_json(
            {"fills": self.fills, "caps": self.caps}
        )
        FeatureRecipe(FEATURE_NAMES, VOCABULARY, self.scaler).save(run_dir)

    @classmethod
    def load(cls, run_dir: Location) -> "Statistics":
        document = (run_dir / _STATISTICS_FILE).read_json()
        caps = {name: Bounds(*limits) for name, limits in document["caps"].items()}
        return cls(document["fills"], caps, Scaler.load(run_dir))


@dataclass(frozen=True)
class PreparedRun:
    folder: Location

    @property
    def run_id(self) -> str:
        return self.folder.name

    def settings(self) -> PreparationSettings | None:
        """Return the run's settings, or ``None`` if it did not finish or is missing an output."""
        if find_incomplete_outputs(self.folder, [_SETTINGS_FILE]):
            return None
        document = (self.folder / _SETTINGS_FILE).read_json()
        settings = PreparationSettings(
            **{**document, "formats": tuple(document["formats"])}
        )
        return (
            None if find_incomplete_outputs(self.folder, settings.outputs) else settings
        )

    def rows(self) -> DataFrame:
        """Read the prepared rows: ``row_id``, the 29 features, the label and ``split``."""
        return read_table(self.folder / _ROWS_TABLE).drop("row_key")

    def complete_rows(self) -> DataFrame:
        """Return rows with no null feature or label. The log transform yields null for amounts of -1 or less."""
        return self.rows().dropna(subset=_MODEL_COLUMNS)

    def recipe(self) -> FeatureRecipe:
        return FeatureRecipe.load(self.folder)

    def stage_metrics(self) -> DataFrame:
        """Return the row, column, null and fraud counts after each stage."""
        stages = (self.folder / f"{_METRICS}.json").read_json()["stages"]
        return create_small_dataframe(
            self.folder.spark, [stage.values() for stage in stages], _STAGE_SCHEMA
        )


def complete_model_rows(payments: DataFrame) -> DataFrame:
    """Return prepared rows with no null feature or label, unsplit and unsaved, for jobs that write their own output."""
    engineered_df, row_count = engineer_features(payments)
    statistics = Statistics.fit(engineered_df, row_count)
    log_transformed_df = with_logarithms(
        fill_missing(engineered_df, statistics.fills), SKEWED_COLUMNS
    )
    # Only these columns can produce null features. Filtering on the features themselves would compute them all twice.
    complete_df = log_transformed_df.dropna(
        subset=[*LOG_COLUMNS, *COHORTS, "day_of_week", LABEL]
    )
    return statistics.encode(complete_df).select("row_id", *_MODEL_COLUMNS)


def find_latest_prepared_run(root: Location) -> PreparedRun | None:
    store = RunStore(root, DATA_ARTIFACTS_DIR)
    runs = (PreparedRun(store.folder(run_id)) for run_id in store.runs())
    return next((run for run in runs if run.settings()), None)


def find_reusable_run(
    root: Location, settings: PreparationSettings, run_id: str | None = None
) -> PreparedRun | None:
    """Return run ``run_id`` (by default the latest completed run, if the source is known) if its settings match."""
    if not (run_id or settings.source):
        return None
    run = (
        PreparedRun(RunStore(root, DATA_ARTIFACTS_DIR).folder(run_id))
        if run_id
        else find_latest_prepared_run(root)
    )
    if run is None or run.settings() != settings:
        return None
    log.info("reusing the prepared run %s", run.run_id)
    return run


@temporary_intermediates()
def prepare(
    payments: DataFrame,
    root: Location,
    settings: PreparationSettings = PreparationSettings(),
    run_id: str | None = None,
    force: bool = False,
) -> PreparedRun:
    """Prepare ``payments`` and save the run under ``root``, reusing a completed run unless ``force`` is set."""
    if not force and (existing_run := find_reusable_run(root, settings, run_id)):
        return existing_run
    engineered_df, row_count = engineer_features(
        payments, settings.ids_name_rows, audit=True
    )
    engineered_df = with_random_split(
        engineered_df, settings.test_share, "row_key", settings.seed
    )

    store = RunStore(root, DATA_ARTIFACTS_DIR)
    run_dir = store.folder(run_id or store.new_run_id())
    (run_dir / _SETTINGS_FILE).write_text("")
    fit_df = (
        engineered_df.where(col("split") == "train")
        if settings.fit_on == "train"
        else engineered_df
    )
    Statistics.fit(fit_df, row_count).save(run_dir)

    keys = ["row_id"] if settings.ids_name_rows else ["row_id", "row_key"]
    prepared_df = _write_rows(
        engineered_df, Statistics.load(run_dir), keys, len(payments.columns), run_dir
    )
    export_splits(
        prepared_df, keys, FEATURE_COLUMNS, settings.formats, run_dir, settings.gzip_csv
    )
    require_outputs(run_dir, settings.outputs)
    (run_dir / _SETTINGS_FILE).write_json(asdict(settings))
    return PreparedRun(run_dir)


def prepare_csv_files(
    source: Location, root: Location, force: bool = False, **settings: Any
) -> PreparedRun:
    """Prepare the valid records in the input CSV files and quarantine corrupt records under the same run id."""
    run_settings = PreparationSettings(
        source=source.fingerprint(), ids_name_rows=False, **settings
    )
    if not force and (existing_run := find_reusable_run(root, run_settings)):
        return existing_run
    store = RunStore(root, DATA_ARTIFACTS_DIR)
    run_id = store.new_run_id()
    return prepare(
        ingest_deliveries(source, store.folder(run_id)).sound,
        root,
        run_settings,
        run_id,
    )


def prepare_source(
    source: Location, root: Location, force: bool = False, **settings: Any
) -> PreparedRun:
    """Prepare the payments at ``source``, which may be CSV files or a typed table."""
    if infer_format(source.require()) == "csv":
        return prepare_csv_files(source, root, force, **settings)
    return prepare(
        read_table(source),
        root,
        PreparationSettings(source=source.fingerprint(), **settings),
        force=force,
    )


class RefreshResult(NamedTuple):
    """Result of a refresh. Run ids are in ascending order."""

    run: PreparedRun
    reused: bool
    kept: list[str]
    newly_expired: list[str]


def refresh(
    source: Location, root: Location, keep: int = MAX_RETAINED_RUNS, force: bool = False
) -> RefreshResult:
    """Run a scheduled refresh: prepare ``source`` if it has changed and expire all but the latest ``keep`` runs.

    Each run stores a full copy of the history, so the CSV exports, which account for most of its size, are compressed.
    """
    if not any(file.size for file in source.require().data_files()):
        raise ValueError(f"the input is empty: {source}")
    store = RunStore(root, DATA_ARTIFACTS_DIR)
    previous_run_ids = store.runs()
    already_expired = store.expired()
    run = prepare_source(source, root, force, gzip_csv=True)
    newly_expired = [
        run_id for run_id in store.expire(keep) if run_id not in already_expired
    ]
    return RefreshResult(
        run, run.run_id in previous_run_ids, sorted(store.runs()[:keep]), newly_expired
    )


def _write_rows(
    engineered_df: DataFrame,
    statistics: Statistics,
    keys: list[str],
    raw_column_count: int,
    run_dir: Location,
) -> DataFrame:
    staged_df = engineered_df.withColumns(
        {"engineered_nulls": count_nulls(CLEAN_COLUMNS), "raw_label": col(LABEL)}
    )
    staged_df = fill_missing(staged_df, statistics.fills).withColumn(
        "filled_nulls", count_nulls(CLEAN_COLUMNS)
    )
    staged_df = statistics.encode(staged_df).withColumn(
        "encoded_nulls", count_nulls(_MODEL_COLUMNS)
    )
    stages = array(
        _stage_aggregates(
            "raw", raw_column_count, "raw_nulls", "raw_label", rows="copies"
        ),
        _stage_aggregates("deduplicated", raw_column_count, "raw_nulls", "raw_label"),
        _stage_aggregates(
            "engineered", len(CLEAN_COLUMNS), "engineered_nulls", "raw_label"
        ),
        _stage_aggregates("missing_handled", len(CLEAN_COLUMNS), "filled_nulls", LABEL),
        _stage_aggregates("encoded", len(_MODEL_COLUMNS), "encoded_nulls", LABEL),
    )
    staged_df, observation = observe_metrics(
        staged_df, {"stages": stages, **split_class_counts(["train", "test"])}
    )
    saved_df = save_by_split(
        staged_df.select(*keys, *_MODEL_COLUMNS, "split"),
        run_dir / _ROWS_TABLE,
        mode="overwrite",
    )
    metrics = observation.get
    write_metrics_report(
        run_dir,
        _METRICS,
        {**metrics, "stages": [stage.asDict() for stage in metrics["stages"]]},
    )
    return saved_df


def _stage_aggregates(
    stage: str, column_count: int, null_count_col: str, label_col: str, rows: str = "1"
) -> Column:
    """Aggregate a stage's metrics over the final rows, each of which represents ``rows`` rows of that stage."""
    return expr(
        f"struct('{stage}' AS stage, coalesce(sum({rows}), 0) AS row_count, {column_count} AS column_count,"
        f" coalesce(sum({rows} * {null_count_col}), 0) AS null_cells,"
        f" coalesce(sum(IF({label_col} = 1, {rows}, 0)), 0) AS fraud_rows)"
    )


def save_by_split(
    rows: DataFrame, location: Location, mode: str = "error"
) -> DataFrame:
    """Write rows partitioned by ``split``, so that reading a single split benefits from partition pruning."""
    saved_df = save_parquet(rows, location, ["split"], mode)
    if not any(location.data_files()):
        # An empty partitioned write creates no data files, so readers could not infer the schema.
        saved_df.drop("split").write.parquet((location / "split=train").path)
    return saved_df


def export_splits(
    rows: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    formats: Sequence[str],
    output_dir: Location,
    gzip_csv: bool = False,
) -> None:
    """Export each split's features and labels separately. Both include the join keys; row order is not guaranteed."""
    write_tasks = []
    for table in SPLIT_TABLES:
        prefix, split = table.split("_")
        export_df = rows.where(col("split") == split).select(
            *keys, *(feature_cols if prefix == "X" else [LABEL])
        )
        for fmt in formats:
            options = FAST_GZIP if gzip_csv and fmt == "csv" else {}
            write_tasks.append(
                partial(
                    write_table,
                    export_df,
                    output_dir / f"{table}.{fmt}",
                    "overwrite",
                    **options,
                )
            )
    run_concurrently(rows.sparkSession, write_tasks)
