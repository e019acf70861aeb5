"""Build model inputs for scoring requests from a saved feature list, encoders and scaler."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log1p, struct

from riskloom.functions.text import canonical_category, canonical_gender
from riskloom.operators.encoding import cohort_code_columns, indicator_columns
from riskloom.operators.features import with_flags, with_base_features
from riskloom.operators.scaling import SCALER_FILE, Scaler
from riskloom.schemas import SKEWED_COLUMNS, VOCABULARY
from riskloom.sources.files import Location

FEATURES_FILE = "features.json"
ENCODER_FILES = {column: f"{column}_encoder.json" for column in VOCABULARY}

# Values imputed at scoring time when a feature is missing or can't be derived.
FEATURE_DEFAULTS = {
    "amount": 0.0,
    "city_population": 1000.0,
    "velocity_last_24h": 0.0,
    "merchant_category": "travel",
    "gender": "F",
    "day_of_week": 0,
    "transaction_hour": 12,
    "customer_age": 35,
    "distance_to_merchant": 10.0,
}

_PASSTHROUGH_FEATURES = (
    "day_of_week",
    "is_weekend",
    "location_mismatch",
    "foreign_transaction",
    *SKEWED_COLUMNS,
)


@dataclass(frozen=True)
class FeatureRecipe:
    """Preprocessing state from a training run: feature order, category vocabulary and fitted scaler."""

    names: Sequence[str]
    vocabulary: Mapping[str, Sequence[str]]
    scaler: Scaler

    FILES = (FEATURES_FILE, SCALER_FILE, *ENCODER_FILES.values())

    @property
    def columns(self) -> list[str]:
        """The columns that ``apply`` adds, named by index because categories may differ only in case."""
        return [f"_feature_{index}" for index in range(len(self.names))]

    def apply(self, requests: DataFrame) -> DataFrame:
        """Add one double column per feature without refitting. Unknown features default to 0."""
        # Imputation and normalization apply only to model inputs; the original request columns are returned unchanged.
        imputed_df = with_base_features(
            requests.withColumn("_request", struct(*requests.columns))
        ).fillna(FEATURE_DEFAULTS)
        normalized_df = with_flags(imputed_df).withColumns(
            {
                "merchant_category": canonical_category(col("merchant_category")),
                "gender": canonical_gender(col("gender")),
            }
        )
        exprs = {name: col(name) for name in _PASSTHROUGH_FEATURES}
        exprs |= {f"{name}_log": log1p(name) for name in SKEWED_COLUMNS}
        exprs |= cohort_code_columns() | indicator_columns(self.vocabulary)
        exprs |= {
            name: self.scaler.scaled(name, exprs[name])
            for name in self.scaler.moments
            if name in exprs
        }
        features = [
            exprs.get(name, lit(0)).cast("double").alias(column)
            for name, column in zip(self.names, self.columns)
        ]
        return normalized_df.select("_request.*", *features)

    def save(self, directory: Location) -> None:
        (directory / FEATURES_FILE).write_json(list(self.names))
        self.scaler.save(directory)
        for column, categories in self.vocabulary.items():
            mappings = {category: index for index, category in enumerate(categories)}
            (directory / ENCODER_FILES[column]).write_json(
                {"categories": list(categories), "mappings": mappings}
            )

    @classmethod
    def load(cls, directory: Location) -> "FeatureRecipe":
        return cls.from_documents(lambda name: (directory / name).read_json())

    @classmethod
    def from_documents(cls, read_json: Callable[[str], Any]) -> "FeatureRecipe":
        """Build a recipe using ``read_json``, which returns the parsed JSON for a given file name."""
        vocabulary = {
            column: read_json(file)["categories"]
            for column, file in ENCODER_FILES.items()
        }
        return cls(
            read_json(FEATURES_FILE),
            vocabulary,
            Scaler.from_document(read_json(SCALER_FILE)),
        )
