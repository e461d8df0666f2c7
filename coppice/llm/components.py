"""Connected components of an edge list, using hooking and pointer jumping (Liu and Tarjan, 2019)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.frames import store
from coppice.operators.joins import salted_join

# At two longs per row, the broadcast hash table is about 30 MB.
MAX_BROADCAST_NODES = 500_000


def connected_components(
    edge_list: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Return ``(node, component)`` for every non-root node. A component is identified by its root, the minimum node.

    ``edge_list`` holds undirected edges as two integer columns. Nulls, duplicate edges and self-loops are ignored.

    Every edge is directed from a node to a smaller *parent*. In each iteration, a node keeps its minimum parent,
    jumps to that parent's minimum parent, and hooks its other parents to it, until every component is a star. The
    number of iterations is logarithmic in the longest path, and each is materialized. To avoid skew, high-degree
    nodes are only shuffled in aggregations or salted joins.
    """
    edges = _canonicalize_edges(edge_list.toDF("one", "other"))
    while True:
        unconverged = store(_find_unconverged_nodes(edges), "unsettled")
        num_unconverged = unconverged.count()
        if num_unconverged == 0:
            return edges.withColumnRenamed("parent", "component")

        for join_key, other_endpoint in (("node", "parent"), ("parent", "node")):
            min_parents = unconverged.toDF(join_key, f"above_{join_key}")
            if num_unconverged <= max_broadcast_nodes:
                edges = edges.join(F.broadcast(min_parents), join_key, "left")
            else:
                edges = salted_join(
                    edges, min_parents, [join_key], [other_endpoint], "left"
                )
        hooked = F.when(
            F.col("above_node") < F.col("parent"), F.col("above_node")
        ).otherwise(F.col("node"))
        edges = _canonicalize_edges(
            edges.select(
                hooked.alias("one"), F.coalesce("above_parent", "parent").alias("other")
            )
        )


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the minimum node in their component, within a single task."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("one", "other").alias("node"), F.least("one", "other").alias(
        "parent"
    )
    return store(edges.filter("one <> other").select(*endpoints).distinct(), "edges")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each node that has multiple parents, or both a parent and a child, with its minimum parent."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", "parent", "parent", F.lit(None)).alias(
            "node", "parent"
        )
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("parent"), F.count("*").alias("edges")
    )
    return nodes.filter("parent IS NOT NULL AND edges > 1").drop("edges")
