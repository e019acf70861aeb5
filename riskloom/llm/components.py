"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from riskloom.operators.joins import lookup_join
from riskloom.sources.shipping import ship_library
from riskloom.sources.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of an edge list (two long columns) with a ``root`` that uniquely identifies its component.

    Each task contracts its partition of the edges, and conflicting roots assigned to the same node become
    the edges of a smaller graph. Nodes are randomly re-ranked each round, so even a path graph shrinks by a
    constant factor until it fits in one task. A high-degree node's edges are split across tasks like any others.
    """
    ship_library(edges.sparkSession)
    return _contract_graph(edges, edges_per_task, seed=0)


def _contract_graph(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    edges = materialize(edges.toDF("node", "root"), "links")
    n_edges = edges.count()
    if not n_edges:
        return edges

    endpoints = [
        struct(xxhash64(lit(seed), c).alias("rank"), col(c).alias("node"))
        for c in edges.columns
    ]
    ranked_edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    if n_edges <= edges_per_task:
        return _compute_partition_roots(ranked_edges.repartition(1))

    local_roots = _compute_partition_roots(
        ranked_edges.repartitionByRange(-(-n_edges // edges_per_task), "high", "low")
    )
    parents = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("parent")), "parents"
    )
    conflicts = (
        lookup_join(local_roots, parents, ["node"])
        .where("root != parent")
        .select("root", "parent")
        .distinct()
    )
    parent_roots = _contract_graph(
        conflicts, edges_per_task, seed + 1
    ).withColumnRenamed("node", "parent")
    roots = lookup_join(parents, parent_roots, ["parent"]).select(
        "node", coalesce("root", "parent").alias("root")
    )
    return materialize(roots, "roots")


def _compute_partition_roots(ranked_edges: DataFrame) -> DataFrame:
    return materialize(
        ranked_edges.mapInArrow(_find_local_roots, "node long, root long"),
        "local-roots",
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its connected component within the partition."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches).flatten()
    ranks, nodes = (
        np.concatenate([edges[f"high.{name}"], edges[f"low.{name}"]])
        for name in ("rank", "node")
    )
    _, unique_indices, inverse = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    endpoints = inverse.reshape(2, -1)
    parents = np.arange(len(unique_indices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    yield pa.record_batch(
        {"node": nodes[unique_indices], "root": nodes[unique_indices][parents]}
    )
