"""Partitioning of vectors into small overlapping shards, so that near neighbours almost always share a shard."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    xxhash64,
)

from shoptrail.functions.draws import Draws
from shoptrail.llm.columns import apply_per_group
from shoptrail.llm.vectors import unit_vectors
from shoptrail.storage import materialize

MAX_CLUSTERS = 1024
_SAMPLE_PER_CLUSTER = 16
_ROUTING_BLOCK_ROWS = 8192
_LLOYD_STEPS = 4
_ROUTER_SCHEMA = "shard bigint, blocks bigint, router array<double>"


def assign_overlapping_shards(
    nodes: DataFrame, max_shard_rows: int, overlap: int
) -> DataFrame:
    """Replicate the rows of ``nodes`` across overlapping shards of at most ``max_shard_rows`` rows each.

    ``nodes`` must have ``vector`` (with distinct directions), ``draw`` (a hash of the vector) and an initial
    ``shard`` that separates rows that are never compared. Each oversized shard is split into at most
    ``MAX_CLUSTERS`` clusters, fitted on a sample of 16 rows per cluster, and each row is assigned to its ``overlap``
    nearest clusters. This repeats until no shard is oversized. Rows are routed in blocks, so no task has to hold a
    large shard in memory.
    """
    count = col("count")
    cluster_count = least(
        ceil(count * 2 * overlap / max_shard_rows) + overlap, lit(MAX_CLUSTERS)
    )
    block_count = ceil(count / _ROUTING_BLOCK_ROWS)
    completed_shards = []
    while True:
        oversized = nodes.groupBy("shard").count().filter(count > max_shard_rows)
        oversized = materialize(
            oversized.withColumns({"clusters": cluster_count, "blocks": block_count})
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed_shards, nodes)
        completed_shards.append(nodes.join(oversized, "shard", "left_anti"))

        rows_to_route = nodes.join(oversized, "shard")
        draws = Draws(0, col("draw"), col("shard"))
        sample = rows_to_route.filter(
            draws.fraction("sample") * count < col("clusters") * _SAMPLE_PER_CLUSTER
        )
        routers = apply_per_group(
            sample, ["shard"], partial(_fit_router, overlap), _ROUTER_SCHEMA
        )
        routers = routers.select(
            "shard", explode(sequence(lit(1), "blocks")).alias("block"), "router"
        )
        blocks = rows_to_route.select(
            *nodes.columns,
            (floor(draws.fraction("block") * col("blocks")) + 1).alias("block")
        )
        routed = blocks.groupBy("shard", "block").cogroup(
            routers.groupBy("shard", "block")
        )
        schema = nodes.withColumn("cluster", col("draw")).schema
        routed = routed.applyInArrow(
            lambda block, router: _route_to_clusters(overlap, block, router), schema
        )
        nodes = materialize(
            routed.withColumn("shard", xxhash64("shard", "cluster")).drop("cluster")
        )


def _fit_router(overlap: int, sample: pa.Table) -> pa.Table:
    """Fit a routing matrix with one column of scoring weights per cluster and the biases in the last row.

    In a dense group of near-duplicates, the most central cluster is nearest to every vector and the shard would
    never split. To avoid this, fit both Euclidean and spherical k-means on the median-centred vectors and keep the
    more balanced result.
    """
    vectors = unit_vectors(sample.sort_by("draw")["vector"])
    median = np.median(vectors, axis=0)
    routers = []
    for spherical in (False, True):
        centroids, biases = _k_means(
            vectors - median, sample["clusters"][0].as_py(), spherical
        )
        routers.append(np.vstack([centroids.T, biases - centroids @ median]))
    router = min(
        routers,
        key=lambda router: np.bincount(
            _find_nearest_clusters(vectors, router, overlap).ravel()
        ).max(),
    )
    return sample.select(["shard", "blocks"])[:1].append_column(
        "router", pa.array([router.ravel()])
    )


def _k_means(
    points: np.ndarray, cluster_count: int, spherical: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return k-means centroids and biases such that a point's nearest cluster maximises ``point @ centroid + bias``."""
    sums = points[:cluster_count]
    sizes = np.ones(len(sums))
    for _ in range(_LLOYD_STEPS):
        scale = np.linalg.norm(sums, axis=1) if spherical else sizes
        centroids = sums / np.maximum(scale, 1e-300)[:, None]
        biases = (
            np.zeros(len(centroids)) if spherical else -(centroids**2).sum(axis=1) / 2
        )
        assignments = (points @ centroids.T + biases).argmax(axis=1)
        # Keep each cluster's seed point to prevent empty clusters.
        sums = points[:cluster_count].copy()
        sizes = np.bincount(assignments, minlength=len(centroids)) + 1
        np.add.at(sums, assignments, points)
    return centroids, biases


def _find_nearest_clusters(
    vectors: np.ndarray, router: np.ndarray, overlap: int
) -> np.ndarray:
    # Add jitter just above the rounding error to spread otherwise indistinguishable vectors across clusters.
    jitter = np.random.default_rng(0).random((len(vectors), router.shape[1])) * 1e-12
    return np.argsort(jitter - vectors @ router[:-1] - router[-1], axis=1)[:, :overlap]


def _route_to_clusters(overlap: int, block: pa.Table, routers: pa.Table) -> pa.Table:
    rows = block.drop_columns("block").sort_by("draw")
    if not len(rows):
        return rows.append_column("cluster", pa.array([], pa.int64()))
    vectors = unit_vectors(rows["vector"])
    assignments = _find_nearest_clusters(
        vectors,
        routers["router"][0].values.to_numpy().reshape(vectors.shape[1] + 1, -1),
        overlap,
    )
    replicated = rows.take(np.repeat(np.arange(len(rows)), assignments.shape[1]))
    return replicated.append_column("cluster", pa.array(assignments.ravel()))
