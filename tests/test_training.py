"""Test training and model experiments by checking holdout performance and recomputing reported results.

Experiments that fit dozens of models use small ensembles, which follow the same code paths as large ones.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from riskloom.models.families import BoostedTrees, model_spec
from riskloom.models.fitting import TrainingSet
from riskloom.operators.splits import undersample_mask
from riskloom.plans import training
from riskloom.queries.streams import retrain_and_score_stream
from riskloom.schemas import FEATURE_COLUMNS
from riskloom.session import run_concurrently
from riskloom.sources.tables import read_table
from tests.support import f1, to_pandas, roc_auc

REDUCED_TREE_COUNT = 3


@pytest.fixture(scope="module")
def model_rows(prepared) -> pd.DataFrame:
    return to_pandas(prepared.complete_rows()).set_index("row_id").sort_index()


def with_fewer_trees(build_classifier):
    return lambda spec, total_weight: build_classifier(
        replace(spec, trees=REDUCED_TREE_COUNT), total_weight
    )


def index_scores_by_row_id(
    scores_df: DataFrame, model_rows: pd.DataFrame
) -> pd.DataFrame:
    """Index scores by ``row_id``, asserting that each payment appears once with its original label."""
    scores_pdf = to_pandas(scores_df).set_index("row_id").sort_index()
    assert scores_pdf.is_fraud.equals(model_rows.is_fraud)
    return scores_pdf


def compute_holdout_auc(scores_pdf: pd.DataFrame, column: str = "probability") -> float:
    assert scores_pdf[column].between(0, 1).all()
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    return roc_auc(test_pdf.is_fraud, test_pdf[column])


def find_best_threshold(scores_pdf: pd.DataFrame) -> float:
    """Return the lowest threshold that maximizes validation recall at precision >= 70%, falling back to best F1."""
    validation_pdf = scores_pdf[scores_pdf.split == "validation"]

    def evaluate_threshold(threshold: float) -> tuple:
        is_flagged = validation_pdf.probability >= threshold
        flagged_labels = validation_pdf.is_fraud[is_flagged]
        return (
            (True, flagged_labels.sum())
            if flagged_labels.mean() >= 0.7
            else (False, f1(validation_pdf.is_fraud, is_flagged))
        )

    return max(sorted(set(validation_pdf.probability)), key=evaluate_threshold)


def assert_undersampled(pdf: pd.DataFrame) -> None:
    fraud_count = pdf.is_fraud[pdf.split == "train"].sum()
    sampled_pdf = pdf[pdf.used_in_fit]
    assert set(sampled_pdf.split) == {"train"}
    assert dict(sampled_pdf.is_fraud.value_counts()) == {
        1: fraud_count,
        0: 20 * fraud_count,
    }


def test_retrained_model_meets_minimum_auc_on_streamed_payments(spark, data_root):
    scores_pdf = to_pandas(retrain_and_score_stream(spark, str(data_root / "sf0.1")))
    labelled_pdf = scores_pdf.dropna(subset="true_fraud_label")
    assert list(scores_pdf)[3:] == [
        "true_fraud_label",
        "probability",
        "decision_threshold",
        "action",
    ]
    assert (
        (scores_pdf.action == "Auto-Block")
        == (scores_pdf.probability >= scores_pdf.decision_threshold)
    ).all()
    assert roc_auc(labelled_pdf.true_fraud_label, labelled_pdf.probability) >= 0.8


def test_all_search_candidates_grow_nontrivial_trees(prepared):
    df = prepared.complete_rows()
    training_set = TrainingSet.of(df.where(undersample_mask(df)), FEATURE_COLUMNS)
    fit_tasks = [
        partial(training_set.fit, spec) for spec in training.sample_candidates(trees=8)
    ]
    for fitted in run_concurrently(df.sparkSession, fit_tasks):
        assert min(tree.numNodes for tree in fitted.model.trees) > 15


def test_rejects_min_leaf_weight_that_prevents_splits():
    with pytest.raises(ValueError, match="too few"):
        BoostedTrees(min_leaf_weight=10).classifier(total_weight=20)


@pytest.mark.parametrize(
    "settings", [{"family": "crystal_ball"}, {"family": "decision_tree", "trees": 3}]
)
def test_rejects_unknown_model_families_and_hyperparameters(settings):
    with pytest.raises(ValueError):
        model_spec(**settings)
