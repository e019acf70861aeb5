"""Near-duplicate document clustering with Order MinHash LSH and banded alignment.

Two texts are joined by an edge if they share a bucket and their shingle sequences are similar: if ``m``
shingles of sequences of lengths ``a`` and ``b`` align in order, ``m / (a + b - m)`` must reach the threshold.
This equals the Jaccard similarity unless shingles are reordered, which lowers it. Clusters are the
connected components of the resulting graph.

1. Exact duplicates are collapsed into a single node.
2. Each bucket is assigned to its lowest node, the pivot. The union of a pivot's buckets is its neighbourhood,
   so every candidate pair lies in some neighbourhood without the pairs being materialized.
3. A task finds the edges within a neighbourhood, skipping pairs that are already connected. A hot (oversized)
   neighbourhood is split into blocks of bounded size, and the pivot is replicated to each block.
4. Cross-block pairs matter only if they would merge two clusters. Sufficiently similar texts share one of
   their rarest shingles (prefix filtering), so hot nodes are regrouped by those shingles, which exclude
   common passages and boilerplate. Blocks are compared pairwise within these new neighbourhoods.

Bucket sizes are not capped and no candidate pair is dropped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from riskloom.llm.alignment import has_common_subsequence
from riskloom.llm.batches import Ragged, map_arrow_columns
from riskloom.llm.columns import quoted_col, text_or_empty
from riskloom.llm.components import EDGES_PER_TASK, connected_components
from riskloom.llm.hashing import label_occurrences
from riskloom.llm.order_minhash import OrderMinHash, word_hashes
from riskloom.llm.prefix_filter import select_prefix_shingles
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialize


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity settings and per-task size limits. Only ``threshold`` and ``sketch`` affect the result."""

    threshold: float = 0.8
    sketch: OrderMinHash = OrderMinHash()
    block_texts: int = 1024
    block_shingles: int = 2**20
    links_per_task: int = EDGES_PER_TASK

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def aligned_share(self) -> Fraction:
        """The minimum alignment length as a fraction of the two texts' combined length."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return threshold / (1 + threshold)


def cluster_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id and its ``class_id``, the lowest id in its cluster.

    Texts with no words, including nulls, form one cluster. A text shorter than a shingle matches only texts with
    the same words. Repeated rows are exact duplicates. ``class_id`` is null only if every id in the cluster is null.
    """
    keyed_df = _with_join_key(docs, id_column, text_column)
    sketches = _compute_sketches(keyed_df, config)
    representatives = _find_representatives(keyed_df, sketches, config).select(
        "key.digest", col("leader.id").alias("class_id")
    )
    return lookup_join(sketches.select("key.*"), representatives, ["digest"]).select(
        col("id").alias(id_column), "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per cluster, chosen by lowest id (nulls last), then lowest text digest."""
    keyed_df = _with_join_key(docs, id_column, text_column)
    representatives = _find_representatives(
        keyed_df, _compute_sketches(keyed_df, config), config
    ).where("key = leader")
    return _select_one_row_per_key(representatives.select("key"), keyed_df).select(
        "row.*"
    )


def _with_join_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Key each row by id and text digest. Including the id avoids join skew on heavily duplicated texts."""
    text = text_or_empty(text_column)
    digest = substring(unhex(sha2(text, 256)), 1, 16)
    key = struct(quoted_col(id_column).alias("id"), digest.alias("digest"))
    return docs.select(key.alias("key"), text.alias("text"), struct("*").alias("row"))


def _select_one_row_per_key(selected_keys: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Return one row per selected key. Duplicates are combined map-side before the shuffle, which the join reuses."""
    return keyed_df.dropDuplicates(["key"]).join(selected_keys, "key")


def _compute_sketches(keyed_df: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> tuple:
        shingles = [
            config.sketch.shingles(word_hashes(text)) for text in texts.to_pylist()
        ]
        return list(map(len, shingles)), list(map(config.sketch.keys, shingles))

    sketches = map_arrow_columns(
        keyed_df, [col("text")], sketch_batch, "size long, buckets array<long>", ["key"]
    )
    return materialize(sketches, "sketches")


def _find_representatives(
    keyed_df: DataFrame, sketches: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return each distinct text's lowest-id ``key``, with the key of its cluster representative as ``leader``."""
    aggregations = [
        F.min("key.id").alias("id"),
        first("size").alias("size"),
        first("buckets").alias("buckets"),
    ]
    distinct_texts = sketches.groupBy("key.digest").agg(*aggregations)
    node = monotonically_increasing_id().alias("node")
    key = struct("id", "digest").alias("key")
    nodes = materialize(distinct_texts.select(node, key, "size", "buckets"), "texts")

    roots = _find_cluster_roots(keyed_df, nodes, config)
    clustered_nodes = nodes.join(roots, "node")
    representatives = clustered_nodes.groupBy("root").agg(
        min_by("key", struct(isnull("key.id"), "key")).alias("leader")
    )
    assignments = nodes.join(
        lookup_join(roots, representatives, ["root"]), "node", "left"
    )
    return assignments.select("key", coalesce("leader", "key").alias("leader"))


def _find_cluster_roots(
    keyed_df: DataFrame, nodes: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Map each connected ``node`` to its cluster ``root``, using within-block edges and then cross-block edges."""
    members = _assign_bucket_pivots(
        nodes.select("node", "size", explode("buckets").alias("bucket")),
        differing="node",
    )
    block_counts = members.groupBy("pivot").agg(
        _required_block_count(lit(True), config).alias("blocks")
    )
    members = materialize(lookup_join(members, block_counts, ["pivot"]), "blocks")
    contents = _get_node_contents(
        keyed_df, nodes.join(members.select("node").distinct(), "node")
    )
    pivot_blocks = when(
        col("node") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    )
    tasks = members.withColumn(
        "task", explode(pivot_blocks.otherwise(array(_assign_block("blocks"))))
    )
    edges = _find_duplicate_edges(
        tasks.withColumn("root", col("node")), contents, config
    )
    roots = connected_components(edges, config.links_per_task)

    hot_members = members.where("blocks > 1")
    if n_batches := hot_members.agg(_required_block_count(lit(True), config)).first()[
        0
    ]:
        texts = _get_hot_bucket_texts(hot_members, roots, contents).withColumn(
            "batch", pmod(xxhash64("node"), lit(n_batches))
        )
        prefix_shingles = select_prefix_shingles(
            materialize(texts, "crowded"), config.sketch, config.aligned_share
        )
        candidates = _assign_bucket_pivots(
            materialize(prefix_shingles, "rarest").withColumnRenamed(
                "shingle", "bucket"
            ),
            "root",
        )
        edges = _find_duplicate_edges(
            _build_cross_block_tasks(candidates, config), contents, config
        )
        roots = connected_components(roots.unionByName(edges), config.links_per_task)
    return roots


def _assign_bucket_pivots(entries: DataFrame, differing: str) -> DataFrame:
    """Replace ``bucket`` with its ``pivot`` and deduplicate, keeping buckets where the ``differing`` column varies."""
    is_mixed = (F.min(differing) < F.max(differing)).alias("mixed")
    pivots = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), is_mixed)
        .where("mixed")
        .drop("mixed")
    )
    return materialize(
        lookup_join(entries, pivots, ["bucket"], "inner").drop("bucket").distinct(),
        "neighbourhoods",
    )


def _required_block_count(condition: Column, config: NearDuplicateConfig) -> Column:
    n_texts = count_if(condition)
    n_shingles = F.sum(when(condition, col("size")))
    return ceil(
        greatest(n_texts / config.block_texts, n_shingles / config.block_shingles)
    )


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("pivot", "node"), col(block_count_column))


def _get_node_contents(keyed_df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``buckets`` and hashed ``words`` of the given nodes."""

    def hash_words(texts: pa.Array) -> tuple:
        return ([word_hashes(text).tobytes() for text in texts.to_pylist()],)

    texts = _select_one_row_per_key(nodes, keyed_df)
    return materialize(
        map_arrow_columns(
            texts, [col("text")], hash_words, "words binary", ["node", "buckets"]
        ),
        "words",
    )


def _get_hot_bucket_texts(
    hot_members: DataFrame, roots: DataFrame, contents: DataFrame
) -> DataFrame:
    """Return each hot node with its ``root``, its ``words`` and the size of its ``shortest`` neighbour."""
    min_sizes = hot_members.groupBy("pivot").agg(F.min("size").alias("shortest"))
    nodes = (
        lookup_join(hot_members, min_sizes, ["pivot"])
        .groupBy("node", "size")
        .agg(F.min("shortest").alias("shortest"))
    )
    nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return nodes_with_roots.join(contents.select("node", "words"), "node")


def _build_cross_block_tasks(
    members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Pair each minority block with every other block. Minority nodes are those outside the pivot's largest cluster."""
    cluster_sizes = members.groupBy("pivot", "root").count()
    largest_clusters = cluster_sizes.groupBy("pivot").agg(
        max_by("root", struct("count", "root")).alias("largest")
    )
    flagged_df = lookup_join(members, largest_clusters, ["pivot"]).withColumn(
        "stray", col("root") != col("largest")
    )
    flagged_df = materialize(flagged_df, "strays")
    is_minority = col("stray")
    aggregations = _required_block_count(is_minority, config).alias(
        "stray_blocks"
    ), _required_block_count(~is_minority, config).alias("main_blocks")
    block_counts = (
        flagged_df.groupBy("pivot").agg(*aggregations).where("stray_blocks > 0")
    )

    n_minority_blocks = col("stray_blocks")
    block = when(is_minority, _assign_block("stray_blocks")).otherwise(
        n_minority_blocks + _assign_block("main_blocks")
    )
    paired_blocks = sequence(
        lit(0),
        n_minority_blocks + when(is_minority, col("main_blocks")).otherwise(0) - 1,
    )
    replicated_df = lookup_join(
        flagged_df, block_counts, ["pivot"], "inner"
    ).withColumn("partner", explode(paired_blocks))
    return replicated_df.withColumn("task", sort_array(array(block, "partner")))


def _find_duplicate_edges(
    tasks: DataFrame, contents: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Compare the texts in each (pivot, task) group and return edges between the roots of matching clusters."""

    def find_block_edges(block: pa.Table) -> pa.Table:
        old_roots = block["root"].to_numpy()
        words = Ragged.of_binary(block["words"].combine_chunks(), np.uint32)
        buckets = (
            block["buckets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), -1)
        )
        new_roots = _merge_clusters(
            old_roots,
            [config.sketch.shingles(row) for row in words.rows()],
            buckets,
            config,
        )
        return pa.table(
            list(
                np.unique(
                    [
                        old_roots[old_roots != new_roots],
                        new_roots[old_roots != new_roots],
                    ],
                    axis=1,
                )
            ),
            ["node", "root"],
        )

    blocks = (
        tasks.select("pivot", "task", "node", "root")
        .join(contents, "node")
        .groupBy("pivot", "task")
    )
    return blocks.applyInArrow(find_block_edges, "node long, root long").distinct()


def _merge_clusters(
    roots: np.ndarray,
    texts: list[np.ndarray],
    buckets: np.ndarray,
    config: NearDuplicateConfig,
) -> np.ndarray:
    """Verify a block's candidate pairs and return the updated roots. Two shingle overlap filters run before alignment."""
    roots = roots.copy()
    sizes = np.array(list(map(len, texts)))
    min_fraction = config.aligned_share
    labelled = np.concatenate(list(map(label_occurrences, texts)))
    _, flat_ids, doc_frequencies = np.unique(
        labelled, return_inverse=True, return_counts=True
    )
    shingle_ids = list(Ragged.of_lengths(flat_ids, sizes).rows())
    shared_counts = np.array(
        [np.count_nonzero(doc_frequencies[ids] > 1) for ids in shingle_ids]
    )
    in_current_text = np.zeros(len(doc_frequencies), bool)

    for i in range(1, len(texts)):
        min_overlap = -(
            -(sizes[:i] + sizes[i]) * min_fraction.numerator // min_fraction.denominator
        )
        candidates = np.flatnonzero(
            (roots[:i] != roots[i])
            & (np.minimum(shared_counts[:i], shared_counts[i]) >= min_overlap)
        )
        band_matches = (buckets[candidates] == buckets[i]).sum(axis=1)
        in_current_text[shingle_ids[i]] = True
        for j in candidates[
            np.argsort(-band_matches)[: np.count_nonzero(band_matches)]
        ].tolist():
            if (
                roots[j] != roots[i]
                and np.count_nonzero(in_current_text[shingle_ids[j]]) >= min_overlap[j]
                and has_common_subsequence(texts[i], texts[j], int(min_overlap[j]))
            ):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots[roots == max_root] = min_root
        in_current_text[shingle_ids[i]] = False
    return roots
