"""Batch scoring of stored payments and logged requests with the latest saved model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from riskloom.functions.decisions import decision_columns
from riskloom.models.bundle import NoTrainedModel, ScoringBundle
from riskloom.operators.evaluation import is_scored
from riskloom.plans.backtest import backtest
from riskloom.plans.scoring import score_and_track, score_history
from riskloom.sources.tables import load, load_payments, create_small_dataframe
from riskloom.sources.workspace import new_workspace

log = logging.getLogger(__name__)

_DECISION_SCHEMA = (
    "request_id bigint, run_id string, probability double, prediction int, status string, action string,"
    " confidence double"
)


def build_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each logged request's feature vector using the saved feature order, encoders and scaler."""
    preprocessor = load_saved_bundle(spark, data_dir).recipe
    features = array(*preprocessor.columns).cast("array<double>")
    return preprocessor.apply(_load_requests(spark, data_dir)).select(
        "request_id", features.alias("features")
    )


def decide_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each holdout score to an action (approve, review or block) and confidence using the default thresholds."""
    decision_cols = decision_columns(col("probability"))
    scores_df = load(spark, data_dir, "holdout_scores").where(is_scored())
    return scores_df.withColumns(decision_cols).select(
        "model_name", "row_id", *decision_cols
    )


def score_and_track_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore logged requests and track them in batches of 100. Skip the run if no trained model exists."""
    try:
        bundle = load_saved_bundle(spark, data_dir)
    except NoTrainedModel as exc:
        log.warning("skipping the run: %s", exc)
        return create_small_dataframe(spark, [], _DECISION_SCHEMA)
    return score_and_track(
        _load_requests(spark, data_dir),
        bundle,
        new_workspace(spark, "score_and_track_requests"),
    )


def score_stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct stored payment using card velocity computed from the payment history."""
    bundle = load_saved_bundle(spark, data_dir)
    return score_history(
        load_payments(spark, data_dir),
        bundle,
        new_workspace(spark, "score_stored_transactions"),
    )


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report workload and quality for each saved model version on the full payment history, and identify the best."""
    output_dir = new_workspace(spark, "backtest_saved_models")
    return backtest(
        load_payments(spark, data_dir),
        load(spark, data_dir, "saved_artifacts"),
        output_dir,
    )


def load_saved_bundle(spark: SparkSession, data_dir: str) -> ScoringBundle:
    return ScoringBundle.from_table(load(spark, data_dir, "saved_artifacts"))


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "inference_log").select("request_id", "input_data.*")
