"""Connected components of a graph stored as an edge list.

Edges are rewritten, preserving connectivity, until every component is a star rooted at its minimum
node. The two rewrite steps follow Kiveris et al., "Connected components in MapReduce and beyond"
(2014). Each is implemented as an aggregation and a join, so no task collects a node's adjacency list.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from twofold.runtime import materialize_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is the minimum node of its component.

    ``edge_list`` must have two non-null node columns; edge direction and duplicates are ignored. The
    number of iterations is logarithmic in the length of the longest path. Each iteration is materialized.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    )
    edges = materialize_parquet(edges.filter(col("node") != col("lower")).distinct())
    while True:
        min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("least"))

        # Small-star: connect each node and its other lower neighbours to its minimum neighbour.
        is_rewired = col("lower") != col("least")
        small_star = edges.join(min_neighbours, "node").select(
            when(is_rewired, col("lower")).otherwise(col("node")).alias("node"),
            col("least").alias("lower"),
            is_rewired.alias("changed"),
        )
        small_star = materialize_parquet(_merged(small_star))

        # Large-star: redirect each edge to the minimum neighbour of its lower endpoint.
        hops = materialize_parquet(
            small_star.groupBy(col("node").alias("lower")).agg(
                F.min("lower").alias("ahead")
            )
        )
        large_star = small_star.join(hops, "lower", "left").select(
            "node",
            coalesce("ahead", "lower").alias("lower"),
            (col("changed") | col("ahead").isNotNull()).alias("changed"),
        )
        edges = materialize_parquet(large_star)
        if edges.filter("changed").isEmpty():
            return edges.select("node", col("lower").alias("root"))


def _merged(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "lower").agg(F.max("changed").alias("changed"))


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find within a task, updating ``roots`` in place to map each index to its component's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
