"""Compare gradient-boosted trees trained in shared data passes with MLlib's implementation."""

import uuid
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from riskloom.models.families import BoostedTrees, DecisionTree, ModelSpec
from riskloom.models.fitting import FittedModel, TrainingSet
from riskloom.operators.splits import with_class_weights
from riskloom.plans.training import train
from riskloom.sources.files import Location
from riskloom.sources.tables import read_table

FEATURES = ["amount", "amount_log", "size", "hour", "is_far", "constant"]


def make_training_data(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate synthetic rows whose label is a noisy function of several features."""
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS row_id",
        "round(exp(3 * rand(1)), 2) AS amount",
        "randn(2) AS size",
        "int(24 * rand(3)) AS hour",
        "int(rand(4) < 0.3) AS is_far",
        "0 AS constant",
        "IF(id % 5 = 0, 'test', 'train') AS split",
    )
    risk_expr = "amount / 60 + is_far * hour / 80 + abs(size) / 10"
    return df.selectExpr(
        "*", "ln(amount) AS amount_log", f"int(rand(5) < {risk_expr}) AS is_fraud"
    ).localCheckpoint()


def probabilities(model: FittedModel, df: DataFrame) -> np.ndarray:
    return (
        model.with_probability(df)
        .select("probability")
        .toArrow()["probability"]
        .to_numpy()
    )


def fit_with_mllib(training: TrainingSet, spec: ModelSpec) -> FittedModel:
    weighted_df = with_class_weights(training.vectors, spec.fraud_weight).withColumn(
        "label", col("is_fraud")
    )
    classifier = spec.classifier(
        weighted_df.agg(F.sum("weight")).first()[0]
    ).setWeightCol("weight")
    return FittedModel(spec, FEATURES, classifier.fit(weighted_df), 0)


def load_first_tree(model: FittedModel, folder: Location) -> dict[int, Row]:
    model.save(folder)
    nodes = (
        read_table(folder / "model" / "data").where("treeID = 0").select("nodeData.*")
    )
    return {node.id: node for node in nodes.collect()}


def capture_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return sc.statusTracker().getJobIdsForGroup(job_group)


@pytest.mark.parametrize(
    "count, spec",
    [
        (45_000, BoostedTrees(trees=3, max_depth=4)),
        (
            900,
            BoostedTrees(
                trees=3,
                max_depth=4,
                fraud_weight=7.3,
                min_leaf_weight=12.5,
                min_split_gain=20,
            ),
        ),
        (50, BoostedTrees(trees=2, max_depth=0)),
    ],
)
def test_probabilities_on_training_data_match_mllib(spark, count, spec):
    df = make_training_data(spark, count)
    training = TrainingSet.of(df, FEATURES)
    expected = probabilities(fit_with_mllib(training, spec), df)
    assert np.allclose(
        probabilities(training.fit(spec), df), expected, rtol=0, atol=1e-9
    )


def test_deep_tree_differs_from_mllib_only_on_tied_splits(spark, folder):
    df = make_training_data(spark, 6_000)
    spec = BoostedTrees(trees=2, max_depth=10, learning_rate=0.2)
    training = TrainingSet.of(df, FEATURES)
    fitted = training.fit(spec)
    nodes = load_first_tree(fitted, folder / "ours")
    mllib_nodes = load_first_tree(fit_with_mllib(training, spec), folder / "theirs")

    def count_matching_nodes(node: Row, mllib_node: Row) -> int:
        assert (node.prediction, node.gain) == pytest.approx(
            (mllib_node.prediction, mllib_node.gain), abs=1e-12
        )
        if node.split != mllib_node.split or node.leftChild < 0:
            return 1
        return 1 + sum(
            count_matching_nodes(nodes[node[side]], mllib_nodes[mllib_node[side]])
            for side in ("leftChild", "rightChild")
        )

    assert count_matching_nodes(nodes[0], mllib_nodes[0]) > 0.8 * len(mllib_nodes) > 256

    first_tree, second_tree = fitted.model.trees
    scored_df = first_tree.transform(training.vectors).withColumnRenamed(
        "prediction", "margin"
    )
    residual = expr(
        "4 * (2 * is_fraud - 1) / (1 + exp(2 * (2 * is_fraud - 1) * margin))"
    )
    leaf_values, mean_residuals = zip(
        *second_tree.transform(scored_df)
        .groupBy("prediction")
        .agg(avg(residual))
        .collect()
    )
    assert np.allclose(leaf_values, mean_residuals, rtol=0, atol=1e-9)


def test_boosting_without_positive_labels_predicts_no_fraud(spark):
    df = make_training_data(spark, 20).withColumn("is_fraud", lit(0))
    assert (
        probabilities(TrainingSet.of(df, FEATURES).fit(BoostedTrees(trees=2)), df).max()
        < 0.5
    )


def test_default_training_delegates_to_mllib(prepared, folder, monkeypatch):
    monkeypatch.delattr("riskloom.models.fitting.boost")
    assert (
        train(prepared, folder, BoostedTrees(trees=1, max_depth=2)).scores.count() > 0
    )


def test_boosting_shares_passes_when_fitted_with_another_model_family(spark):
    training = TrainingSet.of(make_training_data(spark, 600), FEATURES)
    filters = [col("is_fraud") == label for label in (0, 1)]
    tree_spec = DecisionTree(max_depth=1)
    boosted_spec = BoostedTrees(trees=1, max_depth=1)
    models = training.fit_each([tree_spec, boosted_spec], filters)

    assert models[boosted_spec, 0].fit_seconds == models[boosted_spec, 1].fit_seconds
    for (spec, label), fitted in models.items():
        assert isinstance(fitted.model, spec.fitted_type)
        assert set(probabilities(fitted, make_training_data(spark, 9)).round()) == {
            label
        }


def test_batched_fit_of_different_specs_matches_individual_fits(spark):
    df = make_training_data(spark, 600)
    training = TrainingSet.of(df, FEATURES)
    specs = [
        BoostedTrees(trees=3, max_depth=1, learning_rate=0.2),
        BoostedTrees(trees=2, max_depth=3),
        BoostedTrees(trees=1, max_depth=2, fraud_weight=5, min_leaf_weight=10),
    ]
    models = training.fit_each(specs, [lit(True)])
    for spec in specs:
        assert np.array_equal(
            probabilities(models[spec, 0], df), probabilities(training.fit(spec), df)
        )


def test_class_weighted_fit_is_independent_of_partitioning(spark):
    df = make_training_data(spark, 900)
    spec = BoostedTrees(trees=3, max_depth=3, fraud_weight=53.27)
    training = TrainingSet.of(df, FEATURES)
    repartitioned = replace(
        training, vectors=training.vectors.repartition(5).localCheckpoint()
    )
    assert np.array_equal(
        probabilities(training.fit(spec), df),
        probabilities(repartitioned.fit(spec), df),
    )


def test_large_ensemble_avoids_per_level_shuffles_and_matches_mllib_importances(spark):
    training = TrainingSet.of(make_training_data(spark, 900), FEATURES[1:])
    spec = BoostedTrees(trees=27, max_depth=1)
    models = []
    job_ids = capture_job_ids(spark, lambda: models.append(training.fit(spec)))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds
    }
    stages = filter(
        None, map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    )

    assert sum(stage.numCompletedTasks > 0 for stage in stages) < 2 * spec.trees
    assert dict(models[0].importances()) == pytest.approx(
        dict(training.fit_by_mllib(spec).importances())
    )
