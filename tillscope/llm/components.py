"""Connected components of an edge list.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Every batch of edges is first contracted to stars in memory, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.tables import stage_with_shuffle_cleanup
from tillscope.session import checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges as two bigint columns, return each ``node`` and its ``component``, the smallest reachable node id.

    Edges are undirected and may be duplicated; self-loops are ignored. No task has to hold all edges of a node.
    """
    # Materialize first: edges produced directly by Python code would need a second Python worker in every task.
    edges_df = stage_with_shuffle_cleanup(
        edges.toDF("node", "root").where("node != root"), "links"
    )
    while True:
        edges_df = stage_with_shuffle_cleanup(
            edges_df.mapInArrow(_contract_to_stars, "node bigint, root bigint"), "stars"
        )
        components_df, metrics = checkpoint_with_metrics(
            edges_df.groupBy("node").agg(
                F.min("root").alias("component"), F.max("root").alias("highest")
            ),
            open_nodes=F.count_if(F.col("component") != F.col("highest")),
        )
        if not metrics["open_nodes"]:
            return components_df.drop("highest")
        edges_df = _small_star(_large_star(edges_df, components_df))


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node ``0 .. num_nodes - 1`` of an in-memory graph."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch to stars: map every node, including roots, to the smallest node reachable in the batch."""
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate([array.to_numpy() for array in batch.columns]),
            return_inverse=True,
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[local_components(len(nodes), *endpoints.reshape(2, -1))],
            }
        )


def _large_star(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Reconnect each node to the smallest root of its current root."""
    root_components_df = components.select(F.col("node").alias("root"), "component")
    return (
        edges.where("node != root")
        .join(root_components_df, "root")
        .select("node", F.col("component").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its roots to the smallest of those roots."""
    with_min_root_df = edges.join(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_root_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
