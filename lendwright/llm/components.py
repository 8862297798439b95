"""Distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendwright.operators.joins import skew_safe_join
from lendwright.sources.scratch import materialize
from lendwright.workers import Columns, map_partitions

EDGE_SCHEMA = "child long, parent long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node of an undirected graph to the smallest node in its component.

    Input and output use ``EDGE_SCHEMA``, and ``edges_df`` should be materialized. The smallest node
    of a component has no output row. Each task first merges its local edges, then the large-star
    and small-star steps of Kiveris et al. merge the partial components. The number of iterations
    is roughly logarithmic in component size, and each step's result is materialized.
    """
    forest_df = _merge_locally(edges_df, edges_per_task)
    while not _is_star_forest(forest_df):
        forest_df = _merge_locally(_small_star(_large_star(forest_df)), edges_per_task)
    return forest_df


def local_connected_components(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Compute ``connected_components`` in memory for a single task's edges."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return {"child": nodes[has_parent], "parent": nodes[roots[has_parent]]}


def _merge_locally(materialized_df: DataFrame, edges_per_task: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(
                np.stack([batch["child"].to_numpy(), batch["parent"].to_numpy()])
            )
            if (num_edges := num_edges + batch.num_rows) >= edges_per_task:
                yield local_connected_components(*np.hstack(buffer))
                buffer, num_edges = [], 0
        if buffer:
            yield local_connected_components(*np.hstack(buffer))

    coalesced_df = materialized_df.coalesce(
        materialized_df.count() // edges_per_task + 1
    )
    return materialize(map_partitions(coalesced_df, merge_partition, EDGE_SCHEMA))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, child, parent, parent, child) AS (node, neighbour)"
    )


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(forest_df).groupBy("node")
    degrees_df = by_node.agg(
        F.min("neighbour").alias("least"), count("*").alias("degree")
    )
    return degrees_df.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each child to its parent's smallest parent, if the parent has one."""
    min_parent_df = edges_df.groupBy(col("child").alias("node")).agg(
        F.min("parent").alias("least")
    )
    joined_df = skew_safe_join(
        edges_df.toDF("child", "node"),
        materialize(min_parent_df),
        "node",
        "child",
        "left",
    )
    return materialize(
        joined_df.selectExpr("child", "coalesce(least, node) AS parent").distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each child and all its other parents to its smallest parent."""
    min_parent_df = edges_df.groupBy("child").agg(F.min("parent").alias("least"))
    joined_df = skew_safe_join(edges_df, materialize(min_parent_df), "child", "parent")
    relinked_df = joined_df.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    )
    return materialize(relinked_df.distinct())
