"""Connected components of a graph that is too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from shoptrail.storage import materialize

STAR_EDGES_SCHEMA = "node bigint, root bigint"
_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two bigint columns. Self-loops and edges with a null endpoint are ignored.

    In each iteration every node picks its smallest neighbour as parent. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of its endpoints, until only stars remain. Path lengths halve, so
    few iterations are needed. A high-degree node is never collected in one task: parents come from an aggregation,
    and both joins read materialized tables, so Spark can split skewed partitions. Each iteration is materialized in
    the shared folder.
    """
    node, root = col("node"), col("root")
    edges = edges.toDF("node", "root")
    while True:
        edges = (
            edges.filter(node != root)
            .select(greatest(node, root), least(node, root))
            .toDF("node", "root")
        )
        edges = materialize(
            edges.hint("rebalance", "root").mapInArrow(
                _reduce_to_star_edges, STAR_EDGES_SCHEMA
            )
        )
        by_node = edges.union(edges.select(root, root)).groupBy("node")
        parents = materialize(
            by_node.agg(
                F.min(root).alias("parent"),
                (F.min(root) < F.max(root)).alias("is_torn"),
            )
        )
        if parents.filter("is_torn").isEmpty():
            return parents.select("node", col("parent").alias("root"))
        edges = (
            edges.join(parents.select("node", "parent"), "node")
            .join(
                parents.select(node.alias("root"), col("parent").alias("root_parent")),
                "root",
            )
            .select(
                when(root == col("parent"), node).otherwise(col("parent")),
                "root_parent",
            )
            .toDF("node", "root")
        )


def compute_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to star edges, buffering a bounded number of edges at a time."""
    buffered_edges, edge_count = [], 0
    for batch in batches:
        buffered_edges.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += len(batch)
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield compute_star_edges(*np.hstack(buffered_edges))
            buffered_edges, edge_count = [], 0
    if buffered_edges:
        yield compute_star_edges(*np.hstack(buffered_edges))
