"""Training jobs that fit a model, tune its thresholds, evaluate it and save it for scoring."""

import itertools
import random
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from riskloom.functions.decisions import TARGET_PRECISION, Thresholds
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.models.bundle import BUNDLE_FILES, THRESHOLDS_FILE
from riskloom.models.families import BoostedTrees, ModelSpec
from riskloom.models.fitting import FittedModel, TrainingSet, fit_model
from riskloom.models.validation import CrossValidation, best_candidate, cross_validate
from riskloom.operators.evaluation import choose_thresholds, evaluate, score_curve
from riskloom.operators.splits import (
    stratified_split,
    undersample_mask,
    with_validation_rows,
)
from riskloom.plans.preparation import PreparedRun
from riskloom.schemas import FEATURE_COLUMNS, LABEL
from riskloom.sources.files import Location, write_metrics_report
from riskloom.sources.run_store import MODEL_ARTIFACTS_DIR, RunStore, require_outputs
from riskloom.sources.tables import observe_metrics, save_parquet

PRODUCTION_MODEL = BoostedTrees(trees=20, max_depth=8)

# Boosted-tree hyperparameter grid for random search.
SEARCH_SPACE = {
    "max_depth": (4, 6, 8),
    "learning_rate": (0.05, 0.1, 0.2),
    "min_leaf_weight": (1.0, 5.0, 10.0),
    "min_split_gain": (0.0, 0.1, 0.2),
    "fraud_weight": (5.0, 10.0, 20.0),
}
SEARCH_CANDIDATES = 5
SEARCH_FOLDS = 3

_SUMMARY = "training_summary"
TRAINING_OUTPUTS = (*BUNDLE_FILES, "model", f"{_SUMMARY}.json")


@dataclass(frozen=True)
class TrainedRun:
    """Result of a training run.

    ``scores`` contains ``row_id``, the label, ``split``, ``used_in_fit``, ``probability`` and ``predicted``.
    """

    folder: Location
    thresholds: Thresholds
    scores: DataFrame


def train(
    prepared_run: PreparedRun,
    root: Location,
    spec: ModelSpec = PRODUCTION_MODEL,
    target_precision: float = TARGET_PRECISION,
    run_id: str | None = None,
) -> TrainedRun:
    """Hold out a validation set from the train split, undersample the rest, then fit and publish the model."""
    df = _with_fit_flag(with_validation_rows(prepared_run.complete_rows()))
    model = TrainingSet.of(df.where("used_in_fit"), FEATURE_COLUMNS).fit_by_mllib(spec)
    return _publish_model(
        model, df, prepared_run, _run_folder(root, run_id), target_precision
    )


def train_with_random_search(
    prepared_run: PreparedRun,
    root: Location,
    candidates: list[ModelSpec] | None = None,
    num_folds: int = SEARCH_FOLDS,
    target_precision: float = TARGET_PRECISION,
) -> tuple[TrainedRun, CrossValidation]:
    """Like ``train``, but use a stratified split and the candidate with the best mean F1 across folds.

    Return the trained run and that candidate's cross-validation result.
    """
    df = prepared_run.complete_rows()
    df = _with_fit_flag(df.withColumn("split", stratified_split(df)))
    fit_df = df.where("used_in_fit")
    cv_results = cross_validate(
        candidates or sample_candidates(), fit_df, FEATURE_COLUMNS, num_folds
    )
    best_result = best_candidate(cv_results)
    run_dir = _run_folder(root)
    write_metrics_report(
        run_dir,
        "search",
        {
            "winner": best_result.summary(),
            "candidates": [result.summary() for result in cv_results],
        },
    )
    model = fit_model(best_result.spec, fit_df, FEATURE_COLUMNS)
    return (
        _publish_model(model, df, prepared_run, run_dir, target_precision),
        best_result,
    )


def sample_candidates(
    num_candidates: int = SEARCH_CANDIDATES,
    trees: int = BoostedTrees.trees,
    seed: int = DEFAULT_SEED,
) -> list[ModelSpec]:
    """Sample ``num_candidates`` distinct hyperparameter combinations from ``SEARCH_SPACE``."""
    sampled_params = random.Random(seed).sample(
        list(itertools.product(*SEARCH_SPACE.values())), num_candidates
    )
    return [
        BoostedTrees(trees=trees, **dict(zip(SEARCH_SPACE, values)))
        for values in sampled_params
    ]


def _run_folder(root: Location, run_id: str | None = None) -> Location:
    store = RunStore(root, MODEL_ARTIFACTS_DIR)
    return store.folder(run_id or store.new_run_id())


def _with_fit_flag(df: DataFrame) -> DataFrame:
    is_train = col("split") == "train"
    return df.withColumn("used_in_fit", is_train & undersample_mask(df.where(is_train)))


def _publish_model(
    model: FittedModel,
    df: DataFrame,
    prepared_run: PreparedRun,
    run_dir: Location,
    target_precision: float,
) -> TrainedRun:
    """Save the model and its scoring artifacts. Thresholds are written last; scorers skip the run until then."""
    (run_dir / THRESHOLDS_FILE).write_text("")
    prepared_run.recipe().save(run_dir)
    model.save(run_dir)
    scores = _score_with_reloaded_model(model, df, run_dir)

    curve_df = score_curve(scores.where(col("split") == "validation"), ["split"])
    curve_df = save_parquet(
        curve_df, run_dir / "validation_curve.parquet", mode="overwrite"
    )
    threshold_row = choose_thresholds(curve_df, ["split"], target_precision).first()
    thresholds = Thresholds.from_document(
        threshold_row.asDict() if threshold_row else {}
    )

    test_metrics = evaluate(
        scores.where(col("split") == "test"), ["split"], thresholds.decision
    ).first()
    summary = {
        "prepared_run": prepared_run.run_id,
        "model": model.spec.settings(),
        "fit_seconds": model.fit_seconds,
        "validation": threshold_row and threshold_row.asDict(),
        "test": test_metrics and test_metrics.asDict(),
    }
    write_metrics_report(run_dir, _SUMMARY, summary)
    (run_dir / THRESHOLDS_FILE).write_json(thresholds.to_document(target_precision))
    require_outputs(run_dir, TRAINING_OUTPUTS)
    predicted = (col("probability") >= thresholds.decision).cast("int")
    return TrainedRun(run_dir, thresholds, scores.withColumn("predicted", predicted))


def _score_with_reloaded_model(
    model: FittedModel, df: DataFrame, run_dir: Location
) -> DataFrame:
    """Save the reloaded model's scores and verify that they match the original model's on the rows used for fitting."""
    scored_df = model.with_probability(
        FittedModel.load(run_dir).with_probability(df), "original"
    )
    is_mismatch = col("used_in_fit") & (col("probability") != col("original"))
    compared_df = scored_df.select(
        "row_id",
        LABEL,
        "split",
        "used_in_fit",
        "probability",
        is_mismatch.alias("differs"),
    )
    compared_df, observation = observe_metrics(
        compared_df, {"differing": count_if("differs")}
    )
    scores = save_parquet(
        compared_df.drop("differs"), run_dir / "scores.parquet", mode="overwrite"
    )
    if observation.get["differing"]:
        raise RuntimeError(
            f"the model saved in {run_dir} scores {observation.get['differing']} rows unlike the fitted one"
        )
    return scores
