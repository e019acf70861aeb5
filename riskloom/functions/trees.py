"""Compile a JSON boosted-tree ensemble into a single column expression."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

Tree = Sequence[Mapping[str, Any]]


def ensemble_probability(
    base_margin: float, trees: Sequence[Tree], feature_columns: Mapping[str, str]
) -> Column:
    """Return the sigmoid of the sum of ``base_margin`` and the row's leaf value from each tree.

    A tree is a list of nodes, root first: ``{"feature", "threshold", "left", "right"}`` or
    ``{"leaf"}``. A row takes the right branch if its feature is at least the threshold, and the left if it
    is lower or null. ``feature_columns`` maps features to column names; unmapped features default to 0.
    """
    leaves_sql = ", ".join(_subtree_sql(tree, 0, feature_columns) for tree in trees)
    # Summing an array keeps the trees out of whole-stage codegen, whose generated method would grow too
    # large for the JVM to compile.
    margin = expr(
        f"aggregate(array({leaves_sql}), {float(base_margin)!r}D, (total, leaf) -> total + leaf)"
    )
    return 1 / (1 + exp(-margin))


def _subtree_sql(
    tree: Tree, node_index: int, feature_columns: Mapping[str, str]
) -> str:
    node = tree[node_index]
    if "leaf" in node:
        return f"{float(node['leaf'])!r}D"
    feature_sql = (
        f"`{feature_columns[node['feature']]}`"
        if node["feature"] in feature_columns
        else "0D"
    )
    right_sql, left_sql = (
        _subtree_sql(tree, node[branch], feature_columns)
        for branch in ("right", "left")
    )
    return (
        f"IF({feature_sql} >= {float(node['threshold'])!r}D, {right_sql}, {left_sql})"
    )
