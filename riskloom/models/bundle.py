"""The artifacts of one training run that are needed for scoring: feature recipe, model and thresholds."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.decisions import Thresholds, decision_columns
from riskloom.functions.trees import Tree, ensemble_probability
from riskloom.models.fitting import MODEL_FILE, FittedModel
from riskloom.operators.serving import FeatureRecipe
from riskloom.sources.files import Location
from riskloom.sources.run_store import (
    MODEL_ARTIFACTS_DIR,
    RunStore,
    find_incomplete_outputs,
)

THRESHOLDS_FILE = "thresholds.json"
BUNDLE_FILES = (*FeatureRecipe.FILES, MODEL_FILE, THRESHOLDS_FILE)


class NoTrainedModel(LookupError):
    """Raised when no trained model is available for scoring."""


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees loaded from JSON, independent of the training framework."""

    features: Sequence[str]
    base_margin: float
    trees: Sequence[Tree]

    def with_probability(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add the fraud ``probability`` column. ``features`` lists the input column for each model feature."""
        feature_columns = dict(zip(self.features, features))
        return df.withColumn(
            "probability",
            ensemble_probability(self.base_margin, self.trees, feature_columns),
        )


@dataclass(frozen=True)
class ScoringBundle:
    run_id: str
    recipe: FeatureRecipe
    model: TreeEnsemble | FittedModel
    thresholds: Thresholds

    def score(self, requests: DataFrame) -> DataFrame:
        """Add ``probability``, ``prediction``, ``status``, ``action`` and ``confidence``. Supports streaming input."""
        features = self.recipe.columns
        scored = self.model.with_probability(
            self.recipe.apply(requests), features=features
        ).drop(*features)
        return scored.withColumns(decision_columns(col("probability"), self.thresholds))

    @classmethod
    def from_table(
        cls, artifacts: DataFrame, run_id: str | None = None
    ) -> "ScoringBundle":
        """Load a bundle from a table of ``run_id``, ``file_name`` and JSON ``content``.

        Defaults to the latest run that has a model.
        """
        run_id = (
            run_id
            or artifacts.where(col("file_name") == MODEL_FILE)
            .agg(F.max("run_id"))
            .first()[0]
        )
        if run_id is None:
            raise NoTrainedModel(
                f"no saved run has a {MODEL_FILE}; train a model first"
            )
        files = artifacts.where(
            (col("run_id") == run_id) & col("file_name").isin(*BUNDLE_FILES)
        )
        documents = {
            name: json.loads(content)
            for name, content in files.select("file_name", "content").collect()
        }
        recipe = FeatureRecipe.from_documents(documents.__getitem__)
        model = TreeEnsemble(
            recipe.names,
            documents[MODEL_FILE]["base_margin"],
            documents[MODEL_FILE]["trees"],
        )
        return cls(
            run_id,
            recipe,
            model,
            Thresholds.from_document(documents.get(THRESHOLDS_FILE, {})),
        )

    @classmethod
    def from_store(cls, root: Location, run_id: str | None = None) -> "ScoringBundle":
        """Load the bundle of a training run, defaulting to the latest completed run."""
        store = RunStore(root, MODEL_ARTIFACTS_DIR)
        run_id = run_id or store.latest(having=BUNDLE_FILES)
        if run_id is None or find_incomplete_outputs(
            store.folder(run_id), BUNDLE_FILES
        ):
            raise NoTrainedModel(
                f"no finished model in {store.location}; train a model first"
            )
        run_dir = store.folder(run_id)
        thresholds = Thresholds.from_document((run_dir / THRESHOLDS_FILE).read_json())
        return cls(
            run_id, FeatureRecipe.load(run_dir), FittedModel.load(run_dir), thresholds
        )
