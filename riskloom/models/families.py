"""The four classifier families and their hyperparameters."""

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, fields
from typing import Any, ClassVar

from pyspark.ml import Estimator, classification

from riskloom.functions.draws import DEFAULT_SEED

# Fraud lies in the far tail of the amount distribution, where MLlib's default of 32 bins is too coarse.
SPLIT_BINS = 128


@dataclass(frozen=True, kw_only=True)
class ModelSpec(ABC):
    """Classifier hyperparameters. ``fraud_weight`` is the class weight of fraud rows relative to legitimate rows."""

    family: ClassVar[str]
    fitted_type: ClassVar[type]

    fraud_weight: float = 1.0

    @abstractmethod
    def classifier(self, total_weight: float) -> Estimator:
        """Build the MLlib estimator for a training set whose sample weights sum to ``total_weight``."""

    def settings(self) -> dict[str, Any]:
        return {"family": self.family, **asdict(self)}


@dataclass(frozen=True, kw_only=True)
class LogisticRegression(ModelSpec):
    """Minimizes the summed log loss plus half the squared L2 norm of the coefficients, without standardization."""

    family = "logistic_regression"
    fitted_type = classification.LogisticRegressionModel

    max_iterations: int = 1000

    def classifier(self, total_weight: float) -> Estimator:
        # MLlib averages the loss over the rows, so scale the penalty by the same factor.
        return classification.LogisticRegression(
            maxIter=self.max_iterations,
            regParam=1 / total_weight,
            standardization=False,
        )


@dataclass(frozen=True, kw_only=True)
class DecisionTree(ModelSpec):
    family = "decision_tree"
    fitted_type = classification.DecisionTreeClassificationModel

    max_depth: int = 8
    impurity: str = "gini"
    seed: int = DEFAULT_SEED

    def classifier(self, total_weight: float) -> Estimator:
        return classification.DecisionTreeClassifier(
            maxDepth=self.max_depth,
            impurity=self.impurity,
            maxBins=SPLIT_BINS,
            seed=self.seed,
        )


@dataclass(frozen=True, kw_only=True)
class RandomForest(ModelSpec):
    family = "random_forest"
    fitted_type = classification.RandomForestClassificationModel

    trees: int = 100
    max_depth: int = 10
    seed: int = DEFAULT_SEED

    def classifier(self, total_weight: float) -> Estimator:
        return classification.RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=SPLIT_BINS,
            seed=self.seed,
        )


@dataclass(frozen=True, kw_only=True)
class BoostedTrees(ModelSpec):
    """``min_leaf_weight`` and ``min_split_gain`` are sums over rows; MLlib expects both normalized by total weight."""

    family = "boosted_trees"
    fitted_type = classification.GBTClassificationModel

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    min_leaf_weight: float = 0.0
    min_split_gain: float = 0.0
    seed: int = DEFAULT_SEED

    def classifier(self, total_weight: float) -> Estimator:
        if 2 * self.min_leaf_weight >= total_weight:
            raise ValueError(
                f"rows that weigh {total_weight} are too few for leaves of {self.min_leaf_weight}"
            )
        return classification.GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minWeightFractionPerNode=self.min_leaf_weight / total_weight,
            minInfoGain=self.min_split_gain / total_weight,
            maxBins=SPLIT_BINS,
            seed=self.seed,
        )


FAMILIES = {
    spec.family: spec
    for spec in (LogisticRegression, DecisionTree, RandomForest, BoostedTrees)
}


def model_spec(family: str, **settings: Any) -> ModelSpec:
    """Build a spec from a family name and its settings; the inverse of ``ModelSpec.settings``."""
    if family not in FAMILIES:
        raise ValueError(
            f"unknown model family {family!r}; use one of {list(FAMILIES)}"
        )
    known = [field.name for field in fields(FAMILIES[family])]
    if unknown := sorted(set(settings) - set(known)):
        raise ValueError(
            f"{family} has no setting {', '.join(unknown)}; it has {', '.join(known)}"
        )
    return FAMILIES[family](**settings)
