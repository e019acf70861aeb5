"""A quality classifier: random-indexing word vectors, pooled per document and scored by a small neural network."""

import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from riskloom.llm.batches import Ragged, map_arrow_columns
from riskloom.llm.columns import quoted_col, text_or_empty
from riskloom.llm.network import Network
from riskloom.llm.random_indexing import (
    POOLED_SIZE,
    context_sums,
    pool_word_vectors,
    word_vectors,
)
from riskloom.sources.files import Location
from riskloom.sources.shipping import ship_library
from riskloom.sources.workspace import materialize

MAX_EXAMPLES = 20_000

# Each training task returns one matrix of context sums (11 MB uncompressed) to the driver.
_FITTING_TASKS = 6


@dataclass(frozen=True)
class QualityModel:
    """A binary document quality classifier. The model is about 5 MB regardless of training set size."""

    vectors: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "QualityModel":
        """Train on at most ``max_examples`` labelled documents, sampled by id hash.

        Texts are processed on the executors; only context sums and pooled vectors are collected. Labels
        other than 0 and 1, null ids and ids with conflicting labels are ignored, and examples are
        deduplicated by id. If either class is missing, all scores are equal (0.5 for an empty training set).
        """
        ship_library(docs.sparkSession)
        texts = docs.select(
            quoted_col(id_column).alias("id"), _to_utf8_bytes(text_column).alias("text")
        )
        targets = labels.select(
            quoted_col(id_column).alias("id"),
            quoted_col(label_column).cast("double").alias("label"),
        )
        examples = _sample_texts(texts, targets, max_examples)

        sums = context_sums([])
        for partial_sums in (
            examples.select("text")
            .mapInArrow(_sum_context_vectors, "sums binary")
            .toArrow()["sums"]
        ):
            sums += np.frombuffer(
                zlib.decompress(partial_sums.as_py()), np.int64
            ).reshape(sums.shape)
        vectors = word_vectors(sums)

        def extract_features(column: pa.Array) -> tuple:
            return (
                [
                    pool_word_vectors(text, vectors).tobytes()
                    for text in column.to_pylist()
                ],
            )

        rows = (
            map_arrow_columns(
                examples,
                [col("text")],
                extract_features,
                "inputs binary",
                ["draw", "label"],
            )
            .toArrow()
            .sort_by("draw")
        )
        features = Ragged.of_binary(
            rows["inputs"].combine_chunks(), np.float64
        ).values.reshape(-1, POOLED_SIZE)
        return cls(vectors, Network.fit(features, rows["label"].to_numpy()))

    def score(
        self,
        docs: DataFrame,
        keep: Iterable[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Return the ``keep`` columns and ``score``, the probability of label 1, for each row without a shuffle.

        Each score depends only on the document's full text. A null or empty text is scored as an
        all-zero feature vector.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(column: pa.Array) -> tuple:
            features = np.array(
                [
                    pool_word_vectors(text, broadcast_model.value.vectors)
                    for text in column.to_pylist()
                ]
            )
            return (broadcast_model.value.network.probabilities(features).round(12),)

        return map_arrow_columns(
            docs, [_to_utf8_bytes(text_column)], score_batch, "score double", keep
        )

    def save(self, file: Location) -> None:
        """Write the model as one NumPy archive."""
        archive = io.BytesIO()
        np.savez(archive, vectors=self.vectors, **asdict(self.network))
        file.write_bytes(archive.getvalue())

    @classmethod
    def load(cls, file: Location) -> "QualityModel":
        arrays = dict(np.load(io.BytesIO(file.read_bytes())))
        return cls(arrays.pop("vectors"), Network(**arrays))


def _to_utf8_bytes(text_column: str) -> Column:
    return text_or_empty(text_column).cast("binary")


def _sample_texts(texts: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample labelled texts by id so that only sampled texts are shuffled. ``sample_size`` bounds the broadcast."""
    valid_labels = (
        labels.where("label in (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .where("label in (0, 1)")
    )
    candidates = valid_labels.join(texts.select("id").distinct(), "id").withColumn(
        "draw", xxhash64("id")
    )
    sampled = texts.join(broadcast(candidates.orderBy("draw").limit(sample_size)), "id")
    examples = sampled.groupBy("id", "draw", "label").agg(F.min("text").alias("text"))
    return materialize(examples, "quality-examples").coalesce(_FITTING_TASKS)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = context_sums(text.as_py() for batch in batches for text in batch["text"])
    yield pa.record_batch({"sums": [zlib.compress(sums, level=1)]})
