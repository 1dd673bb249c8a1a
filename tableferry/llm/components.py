"""Connected components, computed locally within a task or distributed across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from tableferry.llm.frames import join_skewed, materialize


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component. Node ids are zero-based."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component, given ``(node, other)`` edges.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is a star forest. A high-degree
    node's edges are never collected in one task, and each step is materialized, so losing an executor recomputes at
    most one step.
    """
    oriented_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = materialize(oriented_edges.filter("node > other").distinct())
    while not _is_star_forest(
        node_stats := materialize(_compute_neighbourhood_stats(edges))
    ):
        edges = materialize(_small_star(materialize(_large_star(edges, node_stats))))
    return edges.withColumnRenamed("other", "root")


def _compute_neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree``, count of ``larger`` neighbours, and the ``least`` of itself and its neighbours."""
    neighbours = edges.union(edges.select("other", "node")).groupBy("node")
    return neighbours.agg(
        count("*").alias("degree"),
        count_if(col("other") > col("node")).alias("larger"),
        F.min(least("node", "other")).alias("least"),
    )


def _is_star_forest(node_stats: DataFrame) -> bool:
    return node_stats.filter("degree > 1 AND least < node").count() == 0


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    centres = node_stats.filter("larger > 0").select(
        col("node").alias("other"), "least", "larger"
    )
    return join_skewed(edges, centres, "other", "larger").select(
        "node", col("least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    centres = materialize(
        edges.groupBy("node").agg(
            F.min("other").alias("least"), count("*").alias("smaller")
        )
    )
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    joined = join_skewed(edges, centres, "node", "smaller")
    return joined.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()
