"""Distributed classifier training, scoring and persistence."""

import math
import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, expr, lit

from riskloom.models.binned import BinnedRows, Examples, Fit
from riskloom.models.boosting import boost
from riskloom.models.families import (
    BoostedTrees,
    DecisionTree,
    ModelSpec,
    RandomForest,
    model_spec,
)
from riskloom.models.forests import grow_forests
from riskloom.operators.shaping import require_columns
from riskloom.operators.splits import FRAUD, LEGITIMATE, class_sizes, with_class_weights
from riskloom.schemas import LABEL
from riskloom.session import run_concurrently
from riskloom.sources.files import Location
from riskloom.sources.workspace import checkpoint

MODEL_FILE = "model.json"

# Training makes hundreds of short passes, so each task needs enough rows to amortize its
# startup overhead while still fitting in memory.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 250_000
_MAX_CONCURRENT_FITS = 16
# Task budget shared by all fits on a small table.
_TASKS_TO_SHARE = 8


@dataclass(frozen=True)
class FittedModel:
    spec: ModelSpec
    features: Sequence[str]
    model: Model
    fit_seconds: float

    def with_probability(
        self,
        df: DataFrame,
        output_column: str = "probability",
        features: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add the fraud probability. ``features`` overrides the training column names; nulls are treated as 0."""
        features = features or self.features
        if isinstance(self.model, LogisticRegressionModel):
            # A newly fitted model references its training session, so it can't be serialized to the executors.
            weights = zip(self.model.coefficients.toArray().tolist(), features)
            margin = expr(
                " + ".join(
                    f"{weight!r}D * {_value_sql(feature)}"
                    for weight, feature in weights
                )
            )
            return df.withColumn(
                output_column, 1 / (1 + exp(-self.model.intercept - margin))
            )
        outputs = {
            self.model.rawPredictionCol: "",
            self.model.predictionCol: "",
            self.model.probabilityCol: "_classes",
        }
        scored = self.model.transform(
            df.withColumn("features", _vector(features)), outputs
        )
        return scored.select(
            *df.columns, vector_to_array("_classes")[FRAUD].alias(output_column)
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return a tree model's feature importances (fractions of total split gain) in descending order."""
        feature_importances = zip(
            self.features, self.model.featureImportances.toArray().tolist()
        )
        return sorted(feature_importances, key=lambda entry: (-entry[1], entry[0]))

    def save(self, directory: Location) -> None:
        """Write the model, followed by its metadata in ``model.json``."""
        self.model.write().overwrite().save((directory / "model").path)
        metadata = {
            "settings": self.spec.settings(),
            "features": self.features,
            "fit_seconds": self.fit_seconds,
        }
        (directory / MODEL_FILE).write_json(metadata)

    @classmethod
    def load(cls, directory: Location) -> "FittedModel":
        metadata = (directory / MODEL_FILE).read_json()
        spec = model_spec(**metadata["settings"])
        model = spec.fitted_type.load((directory / "model").path)
        return cls(spec, metadata["features"], model, metadata["fit_seconds"])


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors partitioned for repeated fits. ``fits_at_once`` concurrent fits saturate the cluster."""

    vectors: DataFrame
    features: Sequence[str]
    fits_at_once: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        key: str = "row_id",
        keep: Sequence[str] = (),
        num_fits: int = 1,
    ) -> "TrainingSet":
        """Build a training set from the labelled rows, partitioned by ``key`` for reproducible fits on any cluster.

        ``keep`` lists extra columns to retain for filtering. ``num_fits`` is the number of planned fits.
        Each fit caches its own binned copy of the data, so larger tables run fewer fits concurrently.
        """
        require_columns(df, [key, LABEL, *features])
        labelled = df.where(col(LABEL).isin(LEGITIMATE, FRAUD))
        num_rows = labelled.count()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        tasks_per_fit = math.ceil(_TASKS_TO_SHARE / num_fits)
        num_partitions = max(
            min(num_rows // _MIN_ROWS_PER_TASK, tasks_per_fit),
            num_rows // _MAX_ROWS_PER_TASK + 1,
        )
        partitioned = labelled.repartition(num_partitions, key).sortWithinPartitions(
            key
        )
        # Checkpoint to truncate the lineage, which each training pass would otherwise send to every task.
        vectors = checkpoint(
            partitioned.select(LABEL, *keep, _vector(features).alias("features"))
        )
        return cls(
            vectors,
            list(features),
            min(math.ceil(2 * num_cores / num_partitions), _MAX_CONCURRENT_FITS),
        )

    def where(self, condition: Column) -> "TrainingSet":
        return replace(self, vectors=self.vectors.where(condition))

    @cached_property
    def sizes(self) -> dict[int, int]:
        return class_sizes(self.vectors)

    def fit(self, spec: ModelSpec) -> FittedModel:
        """Fit one model on all rows. A single decision tree gains nothing from batching, so it uses MLlib."""
        if _get_batch_fitter(spec) and not isinstance(spec, DecisionTree):
            return self.fit_each([spec], [lit(True)])[spec, 0]
        return self.fit_by_mllib(spec)

    def fit_by_mllib(
        self, spec: ModelSpec, class_counts: Mapping[int, int] | None = None
    ) -> FittedModel:
        """Fit with MLlib, which needs no Python on the executors.

        For boosted trees, this is best suited to a single fit of a small ensemble.
        """
        total_weight = _total_weight(spec, class_counts or self.sizes)
        # Declare both classes so the output vector has two elements even if the data contains only one class.
        label = (
            col(LABEL)
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
        )
        examples = with_class_weights(self.vectors, spec.fraud_weight).select(
            label, "weight", "features"
        )
        start_time = time.monotonic()
        model = spec.classifier(total_weight).setWeightCol("weight").fit(examples)
        return FittedModel(spec, self.features, model, time.monotonic() - start_time)

    def fit_each(
        self, specs: Sequence[ModelSpec], subsets: Sequence[Column]
    ) -> dict[tuple[ModelSpec, int], FittedModel]:
        """Fit each spec on the rows matching each predicate in ``subsets``, keyed by spec and subset index.

        Boosted trees are trained in shared passes and so report the same fit time, as do forests and decision trees.
        The remaining fits run concurrently with them.
        """
        spark = self.vectors.sparkSession
        class_counts = self._sizes_of(subsets)
        requested = [
            (spec, subset)
            for spec in dict.fromkeys(specs)
            for subset in range(len(subsets))
        ]
        keys = []
        fits = []
        indices_by_fitter = defaultdict(list)
        mllib_jobs = {}
        for spec, subset in requested:
            if fitter := _get_batch_fitter(spec):
                examples = Examples(
                    subset,
                    sum(class_counts[subset].values()),
                    spec.fraud_weight,
                    _total_weight(spec, class_counts[subset]),
                )
                indices_by_fitter[fitter].append(len(fits))
                keys.append((spec, subset))
                fits.append(Fit(spec.classifier(examples.total_weight), examples))
            else:
                mllib_jobs[spec, subset] = partial(
                    self.where(subsets[subset]).fit_by_mllib, spec, class_counts[subset]
                )
        binned = BinnedRows.of(self.vectors, subsets, fits) if fits else None

        def fit_batch(fitter: Callable, indices: Sequence[int]) -> dict:
            start_time = time.monotonic()
            models = fitter(binned, {index: fits[index] for index in indices})
            elapsed = time.monotonic() - start_time
            batch_keys = [keys[index] for index in indices]
            return {
                key: FittedModel(key[0], self.features, model, elapsed)
                for key, model in zip(batch_keys, models)
            }

        def fit_mllib_models() -> dict:
            return dict(
                zip(
                    mllib_jobs,
                    run_concurrently(spark, mllib_jobs.values(), self.fits_at_once),
                )
            )

        jobs = [
            fit_mllib_models,
            *(partial(fit_batch, *group) for group in indices_by_fitter.items()),
        ]
        return {
            key: model
            for fitted in run_concurrently(spark, jobs)
            for key, model in fitted.items()
        }

    def _sizes_of(self, subsets: Sequence[Column]) -> list[dict[int, int]]:
        """Count the rows per class for all subsets in a single pass."""
        labels = LEGITIMATE, FRAUD
        counts = [
            array(*(count_if(subset & (col(LABEL) == label)) for label in labels))
            for subset in subsets
        ]
        return [
            dict(zip(labels, class_counts))
            for class_counts in self.vectors.agg(*counts).first()
        ]


def fit_model(spec: ModelSpec, df: DataFrame, features: Sequence[str]) -> FittedModel:
    return TrainingSet.of(df, features).fit(spec)


def _get_batch_fitter(spec: ModelSpec) -> Callable | None:
    """Return the function that trains multiple models of this type in shared passes, if any.

    Decision trees and forests using class weights or entropy have none, as tie-breaking depends on MLlib's rounding.
    """
    if isinstance(spec, BoostedTrees):
        return boost
    uses_gini = isinstance(spec, RandomForest) or (
        isinstance(spec, DecisionTree) and spec.impurity == "gini"
    )
    return grow_forests if uses_gini and spec.fraud_weight == 1 else None


def _total_weight(spec: ModelSpec, class_counts: Mapping[int, int]) -> float:
    total_weight = class_counts[LEGITIMATE] + spec.fraud_weight * class_counts[FRAUD]
    if not total_weight:
        raise ValueError("the training data is empty")
    return total_weight


def _vector(features: Sequence[str]) -> Column:
    return array_to_vector(expr(f"array({', '.join(map(_value_sql, features))})"))


def _value_sql(feature: str) -> str:
    return f"coalesce(double(`{feature}`), 0D)"
