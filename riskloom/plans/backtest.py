"""Backtest every saved model version on historical payments to choose which one to serve."""

import logging
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit

from riskloom.models.bundle import ScoringBundle
from riskloom.models.fitting import MODEL_FILE
from riskloom.operators.evaluation import CONFUSION_COLUMNS, METRIC_NAMES, evaluate
from riskloom.operators.features import FEATURE_INPUTS
from riskloom.operators.velocity import with_velocity
from riskloom.schemas import LABEL
from riskloom.sources.files import Location, write_metrics_report
from riskloom.sources.tables import save_parquet, create_small_dataframe
from riskloom.sources.workspace import materialize

log = logging.getLogger(__name__)

_ACTION_COUNTS = {
    "blocked_count": "Auto-Block",
    "review_count": "Manual Review",
    "approved_count": "Auto-Approve",
}
_COLUMNS = {
    "run_id": "string",
    **dict.fromkeys(("decision_threshold", "review_threshold"), "double"),
    **dict.fromkeys((*_ACTION_COUNTS, *CONFUSION_COLUMNS), "bigint"),
    **dict.fromkeys((*METRIC_NAMES, "roc_auc", "average_precision"), "double"),
    "is_best": "boolean",
}


def backtest(payments: DataFrame, artifacts: DataFrame, output: Location) -> DataFrame:
    """Return action counts and evaluation metrics for each run in a table of JSON artifacts.

    ``is_best`` marks the run with the highest F1, with ties going to the latest run.
    Each run's metrics are also written as a report. Runs without a model are skipped and listed.
    """
    runs = sorted(
        artifacts.groupBy("run_id")
        .agg(bool_or(col("file_name") == MODEL_FILE))
        .collect()
    )
    if skipped := [run_id for run_id, has_model in runs if not has_model]:
        log.warning("skipping runs without a model: %s", ", ".join(skipped))
    bundles = [
        ScoringBundle.from_table(artifacts, run_id)
        for run_id, has_model in runs
        if has_model
    ]
    results = _evaluate_bundles(payments, bundles, output) if bundles else []

    best = max(
        results, key=lambda result: (result["f1"], result["run_id"]), default=None
    )
    for result in results:
        result["is_best"] = result is best
        confusion_matrix = [[result["tn"], result["fp"]], [result["fn"], result["tp"]]]
        write_metrics_report(
            output,
            f"run_{quote(result['run_id'], safe='')}",
            result | {"confusion_matrix": confusion_matrix},
        )
    write_metrics_report(
        output,
        "backtest",
        {"best_run": best and best["run_id"], "runs_without_model": skipped},
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    return create_small_dataframe(
        output.spark, [list(map(result.get, _COLUMNS)) for result in results], schema
    )


def _evaluate_bundles(
    payments: DataFrame, bundles: list[ScoringBundle], output: Location
) -> list[dict]:
    """Score and evaluate all model versions in shared passes, computing velocity only once."""
    requests = materialize(
        with_velocity(payments.select("row_id", LABEL, *FEATURE_INPUTS)), "requests"
    )

    def score_requests(bundle: ScoringBundle) -> DataFrame:
        run_cols = lit(bundle.run_id).alias("run_id"), lit(
            float(bundle.thresholds.decision)
        ).alias("blocks_from")
        return bundle.score(requests).select(
            *run_cols, "row_id", LABEL, "probability", "action"
        )

    scores_df = save_parquet(
        reduce(DataFrame.union, map(score_requests, bundles)), output / "scores.parquet"
    )
    action_aggs = (
        count_if(col("action") == action).alias(name)
        for name, action in _ACTION_COUNTS.items()
    )
    action_counts_df = scores_df.groupBy("run_id").agg(*action_aggs)
    metrics_df = evaluate(
        scores_df, ["run_id", "blocks_from"], col("blocks_from")
    ).drop("blocks_from")

    results = {
        bundle.run_id: {
            "run_id": bundle.run_id,
            "decision_threshold": bundle.thresholds.decision,
            "review_threshold": bundle.thresholds.review,
            **dict.fromkeys((*_ACTION_COUNTS, *CONFUSION_COLUMNS, *METRIC_NAMES), 0),
        }
        for bundle in bundles
    }
    for row in action_counts_df.collect() + metrics_df.collect():
        results[row.run_id] |= row.asDict()
    return list(results.values())
