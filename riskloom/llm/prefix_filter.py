"""Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) to split oversized buckets without losing matches.

Shingles are sorted globally by ascending document frequency. If two texts share ``k`` shingles, the first
shared shingle is followed by at least ``k - 1`` others in both texts. A text's last ``k - 1`` shingles, the
most frequent ones, can therefore be skipped when generating candidate pairs.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import Ragged
from riskloom.llm.hashing import label_occurrences
from riskloom.llm.order_minhash import OrderMinHash
from riskloom.sources.workspace import materialize


def select_prefix_shingles(
    texts: DataFrame, minhash: OrderMinHash, overlap_ratio: Fraction
) -> DataFrame:
    """Return each text's prefix shingles as rows of ``node``, ``root``, ``size`` and ``shingle``.

    A match requires an overlap of at least ``overlap_ratio`` times the two texts' combined size. Texts with
    different roots that could match are guaranteed to share a prefix shingle.

    ``texts`` must be materialized and also contain ``words``, ``shortest`` (the size of the text's shortest
    possible match) and ``batch`` (a group that fits in one task's memory). Counts are pre-aggregated, so a
    shingle is shuffled once per batch no matter how many of the batch's texts contain it.
    """

    def extract_shingles(batch: pa.Table) -> list[np.ndarray]:
        words = Ragged.of_binary(batch["words"].combine_chunks(), np.uint32)
        return [
            label_occurrences(minhash.shingles(row)).view(np.int64)
            for row in words.rows()
        ]

    def count_shingles(batch: pa.Table) -> pa.Table:
        grouped = _explode_shingles(
            batch.select(["batch", "root"]), extract_shingles(batch)
        ).group_by(["batch", "shingle"], False)
        return grouped.aggregate([("root", "min"), ("root", "max"), ("root", "count")])

    def select_prefixes(batch: pa.Table, doc_freqs: pa.Table) -> pa.Table:
        by_frequency = doc_freqs.sort_by(
            [("holders", "ascending"), ("shingle", "ascending")]
        )["shingle"].to_numpy()
        values, ranks = np.unique(by_frequency, return_index=True)
        prefixes = []
        for shingles, shortest in zip(
            extract_shingles(batch), batch["shortest"].to_pylist(), strict=True
        ):
            min_overlap = math.ceil(
                max(
                    overlap_ratio * (len(shingles) + shortest),
                    overlap_ratio / (1 - overlap_ratio) * len(shingles),
                )
            )
            starts, ends = (
                np.searchsorted(values, shingles, side) for side in ("left", "right")
            )
            sorted_ranks = np.sort(ranks[starts[starts < ends]])
            prefixes.append(
                by_frequency[
                    sorted_ranks[: max(len(sorted_ranks) - min_overlap + 1, 0)]
                ]
            )
        return _explode_shingles(batch.select(["node", "root", "size"]), prefixes)

    schema = "batch long, shingle long, root_min long, root_max long, root_count long"
    batch_counts = materialize(
        texts.groupBy("batch").applyInArrow(count_shingles, schema), "shingles"
    )
    has_multiple_roots = (F.min("root_min") < F.max("root_max")).alias("mixed")
    cross_root_counts = (
        batch_counts.groupBy("shingle")
        .agg(F.sum("root_count").alias("holders"), has_multiple_roots)
        .where("mixed")
    )
    doc_freqs = (
        batch_counts.select("batch", "shingle")
        .join(cross_root_counts, "shingle")
        .groupBy("batch")
    )
    return (
        texts.groupBy("batch")
        .cogroup(doc_freqs)
        .applyInArrow(select_prefixes, "node long, root long, size long, shingle long")
    )


def _explode_shingles(texts: pa.Table, shingles: list[np.ndarray]) -> pa.Table:
    flat = Ragged.of_lengths(np.concatenate(shingles), list(map(len, shingles)))
    return texts.take(flat.row_numbers()).append_column("shingle", [flat.values])
