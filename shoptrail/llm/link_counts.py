"""Exact neighbour counts for each vector within its connected component, without materializing pairs as rows."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from shoptrail.llm.columns import apply_per_group
from shoptrail.llm.vectors import unit_vectors
from shoptrail.operators.evaluation import with_columns_evaluated_once
from shoptrail.operators.joins import salted_join
from shoptrail.storage import materialize

# Angles are computed from cosines near 1, where floating-point error can shift them by up to about 1e-8.
_ANGLE_MARGIN = 1e-6


def count_links(nodes: DataFrame, min_cosine: float, patch_rows: int) -> DataFrame:
    """Return ``others`` per ``node``: the total ``copies`` of its component's other nodes with cosine >= ``min_cosine``.

    ``nodes`` must also have each node's ``vector``, its component's ``root``, and a ``home`` cluster shared with at
    most ``patch_rows`` nearby nodes. Components larger than ``patch_rows`` are partitioned into patches by ``home``.
    Core patches, those within half the threshold angle of the component's centroid, are fully connected and counted
    with a single sum, so a tight cluster of near-duplicates takes linear time. For other patch pairs, bounding balls
    show whether all or none of their nodes are linked. Only the undecided pairs are compared vector by vector; in a
    cluster about as wide as the threshold angle, that is every pair.
    """
    large_components = materialize(
        nodes.groupBy("root").count().filter(col("count") > patch_rows)
    )
    patch = when(col("count").isNull(), 0).otherwise(col("home"))
    members = nodes.join(large_components, "root", "left").select(
        "root", patch.alias("patch"), "node", "copies", "vector"
    )
    tiles = members.withColumn("partner", col("patch"))
    if large_components.isEmpty():
        return _count_in_tiles(tiles, min_cosine)
    large_members = members.join(large_components, "root", "left_semi")
    join_keys = ["root", "patch"]
    patch_pairs = _find_candidate_patch_pairs(large_members, min_cosine)
    tiles = tiles.unionByName(
        large_members.join(
            patch_pairs.dropna(subset="partner").drop("others"), join_keys
        )
    )
    known_counts = large_members.join(
        patch_pairs.filter(col("partner").isNull()), join_keys
    ).select("node", "others")
    return (
        _count_in_tiles(tiles, min_cosine)
        .union(known_counts)
        .groupBy("node")
        .agg(F.sum("others").alias("others"))
    )


def _count_in_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    tiles = tiles.withColumns(
        {"low": least("patch", "partner"), "high": greatest("patch", "partner")}
    )
    return apply_per_group(
        tiles,
        ["root", "low", "high"],
        partial(_count_tile_links, min_cosine),
        "node bigint, others bigint",
    )


def _find_candidate_patch_pairs(members: DataFrame, min_cosine: float) -> DataFrame:
    """Pair each ``patch`` with every ``partner`` patch that may link to it, pruning by the triangle inequality.

    Partners that are fully connected to the patch are aggregated into one row, with a null ``partner`` and their
    total count in ``others``.
    """
    max_angle = math.acos(min_cosine)
    balls = _compute_bounding_balls(members, max_angle)
    core = balls.filter("is_core")
    core_sizes = core.groupBy("root").agg(F.sum("copies").alias("total"))
    core_link_counts = core.join(core_sizes, "root").selectExpr(
        "root", "patch", "total - copies AS others"
    )

    # Links within the core are already counted, so core patches only join to non-core patches.
    is_core_join_key = explode(array_distinct(array(lit(False), ~col("is_core"))))
    partners = balls.select(
        "root", is_core_join_key, "patch", "centre", "radius", "copies"
    )
    partners = partners.toDF(
        "root", "is_core", "partner", "partner_centre", "partner_radius", "others"
    )
    pairs = salted_join(balls, partners, ["root", "is_core"]).filter(
        col("patch") != col("partner")
    )
    pairs = with_columns_evaluated_once(
        pairs, angle=_angle_between("centre", "partner_centre")
    )

    radius_sum = col("radius") + col("partner_radius") + _ANGLE_MARGIN
    undecided_partner = when(
        col("angle") + radius_sum > max_angle, col("partner")
    ).alias("partner")
    candidates = pairs.filter(col("angle") - radius_sum <= max_angle).select(
        "root", "patch", undecided_partner, "others"
    )
    candidates = candidates.unionByName(core_link_counts, allowMissingColumns=True)
    return materialize(
        candidates.groupBy("root", "patch", "partner").agg(
            F.sum("others").alias("others")
        )
    )


def _compute_bounding_balls(members: DataFrame, max_angle: float) -> DataFrame:
    """Return the ``centre``, ``radius``, total ``copies`` and ``is_core`` flag of each patch."""
    schema = (
        "root bigint, patch bigint, centre array<double>, radius double, copies bigint"
    )
    balls = materialize(
        apply_per_group(members, ["root", "patch"], _compute_bounding_ball, schema)
    )
    dimension_sums = (
        balls.select("root", posexplode("centre"))
        .groupBy("root", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = dimension_sums.groupBy("root").agg(
        sort_array(collect_list(struct("pos", "total")))["total"].alias("totals"),
        sqrt(F.sum(col("total") ** 2)).alias("length"),
    )
    centroids = centroids.select(
        "root",
        transform("totals", lambda total: try_divide(total, "length")).alias("middle"),
    )
    is_core = (
        _angle_between("centre", "middle") + col("radius") + _ANGLE_MARGIN
        <= max_angle / 2
    )
    return materialize(
        balls.join(centroids, "root").withColumn("is_core", is_core).drop("middle")
    )


def _angle_between(left_column: str, right_column: str) -> Column:
    """Return the angle between two unit vectors, or pi if either contains nulls."""
    cosine = aggregate(
        zip_with(left_column, right_column, lambda x, y: x * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return acos(least(greatest(cosine, lit(-1.0)), lit(1.0)))


def _compute_bounding_ball(patch: pa.Table) -> pa.Table:
    vectors = unit_vectors(patch["vector"])
    mean = vectors.mean(axis=0)
    centre = mean / np.linalg.norm(mean) if mean.any() else vectors[0]
    radius = np.arccos((vectors @ centre).min().clip(-1, 1))
    group_keys = {name: patch[name][:1] for name in ("root", "patch")}
    return pa.table(
        {
            **group_keys,
            "centre": [centre],
            "radius": [radius],
            "copies": [pc.sum(patch["copies"]).as_py()],
        }
    )


def _count_tile_links(min_cosine: float, tile: pa.Table) -> pa.Table:
    vectors = unit_vectors(tile["vector"])
    copies = tile["copies"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(pc.equal(tile["patch"], tile[side]).to_numpy())
        for side in ("low", "high")
    )
    is_link = vectors[low_rows] @ vectors[high_rows].T >= min_cosine
    if tile["low"][0] == tile["high"][0]:
        is_link = np.triu(is_link, 1)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[low_rows] += is_link @ copies[high_rows]
    link_counts[high_rows] += copies[low_rows] @ is_link
    return pa.table({"node": tile["node"], "others": link_counts})
