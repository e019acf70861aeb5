"""Compare random forests and decision trees trained in shared data passes with MLlib's implementation."""

from dataclasses import dataclass, replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from riskloom.models.families import DecisionTree, RandomForest
from riskloom.models.fitting import FittedModel, TrainingSet
from tests.test_boosting import (
    FEATURES,
    make_training_data,
    capture_job_ids,
    probabilities,
)


@dataclass(frozen=True, kw_only=True)
class LowMemoryForest(RandomForest):
    """Random forest with too little memory to aggregate a whole tree level's histograms in one pass."""

    def classifier(self, total_weight: float) -> Estimator:
        return super().classifier(total_weight).setMaxMemoryInMB(1)


def assert_same_trees(
    actual: FittedModel, expected: FittedModel, df: DataFrame
) -> None:
    assert (
        actual.model.toDebugString.splitlines()[1:]
        == expected.model.toDebugString.splitlines()[1:]
    )
    assert actual.importances() == expected.importances()
    assert np.array_equal(probabilities(actual, df), probabilities(expected, df))


def test_trees_match_mllib_for_each_fold(spark):
    df = make_training_data(spark, 3_000)
    fold_filters = [col("row_id") % 3 != fold for fold in range(2)]
    training = TrainingSet.of(df, FEATURES, keep=["row_id"])
    training = replace(
        training, vectors=training.vectors.repartition(3).localCheckpoint()
    )
    specs = [
        DecisionTree(),
        RandomForest(trees=3, max_depth=3, seed=7),
        LowMemoryForest(trees=40, max_depth=6),
    ]
    for (spec, fold), fitted in training.fit_each(specs, fold_filters).items():
        assert_same_trees(
            fitted, training.where(fold_filters[fold]).fit_by_mllib(spec), df
        )


@pytest.mark.parametrize(
    "label, depth", [("0", 3), ("int(row_id % 2)", 3), ("int(row_id % 2)", 0)]
)
def test_reloaded_trees_match_mllib_with_mostly_empty_partitions(
    spark, folder, label, depth
):
    df = make_training_data(spark, 3).withColumn("is_fraud", expr(label))
    training = TrainingSet.of(df, FEATURES)
    training = replace(
        training, vectors=training.vectors.repartition(5).localCheckpoint()
    )
    specs = [DecisionTree(max_depth=depth), RandomForest(trees=40, max_depth=depth)]
    for (spec, _), fitted in training.fit_each(specs, [lit(True)]).items():
        fitted.save(folder / spec.family)
        assert_same_trees(
            FittedModel.load(folder / spec.family), training.fit_by_mllib(spec), df
        )


def test_forests_and_trees_share_one_pass_per_level_across_folds(spark):
    training = TrainingSet.of(make_training_data(spark, 600), FEATURES, keep=["row_id"])
    fold_filters = [col("row_id") % 3 != fold for fold in range(3)]

    def count_jobs(depth: int) -> int:
        specs = [DecisionTree(max_depth=depth), RandomForest(trees=3, max_depth=depth)]
        return len(
            capture_job_ids(spark, lambda: training.fit_each(specs, fold_filters))
        )

    assert count_jobs(depth=4) - count_jobs(depth=1) < 2 * 3


def test_single_forest_matches_mllib_and_delegates_only_when_weighted(spark):
    df = make_training_data(spark, 600)
    spec = RandomForest(trees=5, max_depth=4)
    training = TrainingSet.of(df, FEATURES)
    with patch.object(TrainingSet, "fit_by_mllib") as mock_mllib_fit:
        fitted = training.fit(spec)
        training.fit(replace(spec, fraud_weight=2.5))
    mock_mllib_fit.assert_called_once_with(replace(spec, fraud_weight=2.5))
    assert_same_trees(fitted, training.fit_by_mllib(spec), df)
