"""Embedding near-duplicate detection using a robust-pruned proximity graph over overlapping shards."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from shoptrail.functions.draws import Draws
from shoptrail.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    list_parent_indices,
    iter_slices,
)
from shoptrail.llm.columns import (
    SLICE_BYTES,
    quoted_col,
    repartition_and_group,
    with_arrow_columns,
)
from shoptrail.llm.components import (
    STAR_EDGES_SCHEMA,
    connected_components,
    compute_star_edges,
)
from shoptrail.llm.link_counts import count_links
from shoptrail.llm.proximity_graph import build_graph, range_search
from shoptrail.llm.vector_shards import assign_overlapping_shards
from shoptrail.llm.vectors import group_by_dimension, unit_vectors
from shoptrail.operators.joins import join_details
from shoptrail.storage import materialize

_MAX_ATTEMPTS = 3
_ADJACENCY_SCHEMA = "node bigint, shard bigint, neighbours array<bigint>"


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters: maximum vectors per shard, clusters per vector, graph degree and search beam width."""

    shard_rows: int = 1024
    overlap: int = 2
    degree: int = 16
    beam: int = 16


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
    audit_vectors: int = 1024,
    min_recall: float = 0.9,
    with_link_counts: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return one row per vector with its id, ``n_links``, ``component_id``, ``kept`` and the run's ``audited_recall``.

    Two vectors with the same label (or any two, if ``label_column`` is None) are linked if the search finds the pair
    and their double-precision cosine similarity is at least ``min_cosine``. ``n_links`` counts a vector's direct
    links, ``component_id`` is the smallest id in its connected component, and ``kept`` is true if that is its own id.

    1. Deduplicate vectors with the same direction into one node, and assign nodes to overlapping cluster shards.
    2. Build a robust-pruned graph per shard, and merge each node's adjacency lists across its shards.
    3. Run a range search for every node in each of its shards, starting at the medoid and expanding as needed.
    4. Compute connected components from the verified links.
    5. Sample ``audit_vectors`` nodes by hash and compare them with all rows. Recall is the mean fraction of their
       true links that fall within their component. If it is below ``min_recall``, rebuild the index with more
       overlap and a wider beam. The run fails after three attempts.
    6. Count the links within each component exactly. This is the only step that can be quadratic in the size of a
       group of distinct near-duplicates. If ``with_link_counts`` is false, it is skipped and ``n_links`` is omitted.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null label.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other. A row with a null id
    can be linked, but never supplies a component id and is not kept. Empty input produces empty output, and other
    columns are ignored.
    """
    if (
        not 0 < min_cosine <= 1
        or min(settings.overlap, settings.degree, settings.beam) < 1
    ):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and the settings must be positive"
        )
    if settings.shard_rows < 8 * (settings.overlap + _MAX_ATTEMPTS):
        raise ValueError("shard_rows is too small for this overlap")
    rows = embeddings.select(
        quoted_col(id_column).alias("id"),
        quoted_col(vector_column).alias("vector"),
        (quoted_col(label_column) if label_column else lit(0)).alias("label"),
    )
    rows = rows.withColumn(
        "shard", when(col("label").isNotNull(), xxhash64("label", size("vector")))
    )
    rows = with_arrow_columns(
        rows, [col("vector"), col("shard")], _hash_directions, "direction binary"
    )
    nodes = rows.dropna(subset="direction").groupBy("direction", "shard")
    nodes = nodes.agg(
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        F.min("vector").alias("vector"),
    )
    nodes = materialize(
        nodes.withColumns(
            {"node": monotonically_increasing_id(), "draw": xxhash64("direction")}
        )
    )

    for _ in range(_MAX_ATTEMPTS):
        linked_nodes = _find_duplicate_components(nodes, min_cosine, settings)
        recall = _audit_recall(nodes, linked_nodes, min_cosine, audit_vectors)
        if recall >= min_recall:
            break
        settings = replace(
            settings, overlap=settings.overlap + 1, beam=2 * settings.beam
        )
    else:
        raise RuntimeError(f"the index finds only {recall:.3f} of the audited links")

    component_ids = linked_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    duplicates = nodes.join(
        join_details(linked_nodes.select("node", "root"), component_ids, ["root"]),
        "node",
        "left",
    )
    duplicates = duplicates.where(col("root").isNotNull() | (col("copies") > 1))
    output_columns = {"component_id": coalesce("component_id", "first_id")}
    if with_link_counts:
        duplicates = duplicates.join(
            count_links(linked_nodes, min_cosine, settings.shard_rows), "node", "left"
        )
        output_columns["n_links"] = col("copies") - 1 + coalesce("others", lit(0))
    duplicates = duplicates.withColumns(output_columns).select(
        "direction", *output_columns
    )

    component_id = coalesce("component_id", "id")
    n_links = [coalesce("n_links", lit(0)).alias("n_links")] if with_link_counts else []
    return join_details(
        rows.select("id", "direction"), duplicates, ["direction"], "left"
    ).select(
        col("id").alias(id_column),
        *n_links,
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _find_duplicate_components(
    nodes: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return the nodes linked to another node, each with its component ``root`` and one of its shards as ``home``."""
    sharded_nodes = assign_overlapping_shards(
        nodes.select("node", "draw", "shard", "vector"),
        settings.shard_rows,
        settings.overlap,
    )
    edges = materialize(_search_shards(sharded_nodes, min_cosine, settings))
    home_shards = edges.groupBy("node").agg(F.min("shard").alias("home"))
    return materialize(
        nodes.join(
            connected_components(edges.select("node", "root")).join(
                home_shards, "node"
            ),
            "node",
        )
    )


def _search_shards(
    sharded_nodes: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return each ``node`` linked within a ``shard``, with the smallest node reachable in that shard as ``root``.

    Graph construction and search run in one query, so they reuse the same shuffle of the vectors. Only adjacency
    lists are shuffled between the two steps.
    """
    shards = repartition_and_group(sharded_nodes, ["shard"])
    adjacency = shards.applyInArrow(
        lambda shard: _build_shard_graph(settings, shard), _ADJACENCY_SCHEMA
    )
    all_neighbours = array_distinct(flatten(collect_list("neighbours")))
    graph = adjacency.groupBy("node").agg(
        all_neighbours.alias("neighbours"), collect_list("shard").alias("shards")
    )
    graph = repartition_and_group(
        graph.select("node", "neighbours", explode("shards").alias("shard")), ["shard"]
    )
    return shards.cogroup(graph).applyInArrow(
        lambda shard, edges: _search_shard_graph(
            min_cosine, settings.beam, shard, edges
        ),
        f"{STAR_EDGES_SCHEMA}, shard bigint",
    )


def _hash_directions(vectors: pa.Array, shards: pa.Array) -> list[list[bytes | None]]:
    """Return a 128-bit hash of each vector's shard and direction, or null if the vector cannot be linked."""
    hashes = [None] * len(vectors)
    seeds = shards.to_pylist()
    for indices, normalised in group_by_dimension(vectors):
        for index, unit_vector in zip(indices.tolist(), normalised + 0.0):
            if seeds[index] is not None:
                hashes[index] = xxhash.xxh3_128_digest(
                    unit_vector, seeds[index] % 2**64
                )
    return [hashes]


def _build_shard_graph(settings: IndexSettings, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("draw")
    graph = build_graph(unit_vectors(shard["vector"]), settings.degree, settings.beam)
    is_edge = graph != np.arange(len(graph))[:, None]
    neighbours = pa.ListArray.from_arrays(
        lengths_to_offsets(is_edge.sum(axis=1)),
        shard["node"].to_numpy()[graph[is_edge]],
    )
    return shard.select(["node", "shard"]).append_column("neighbours", neighbours)


def _search_shard_graph(
    min_cosine: float, beam_width: int, shard: pa.Table, edges: pa.Table
) -> pa.Table:
    """Search the merged graph within one shard. Edges to outside nodes are traversed in the shard that built them."""
    shard = shard.sort_by("draw")
    nodes = shard["node"].to_numpy()
    adjacency = (
        edges["neighbours"]
        .take(pc.index_in(shard["node"], edges["node"]))
        .combine_chunks()
    )
    targets = pd.Index(nodes).get_indexer(adjacency.flatten().to_numpy())
    offsets = lengths_to_offsets(targets >= 0)[list_offsets(adjacency)]
    sources = list_parent_indices(offsets)
    graph = np.repeat(
        np.arange(len(nodes))[:, None], max(np.diff(offsets).max(), 1), axis=1
    )
    graph[sources, np.arange(len(sources)) - offsets[sources]] = targets[targets >= 0]
    leaves, roots = compute_star_edges(
        *nodes[
            range_search(unit_vectors(shard["vector"]), graph, min_cosine, beam_width)
        ]
    ).columns
    unique_roots = roots.unique()
    star_edges = pa.table(
        {
            "node": pa.concat_arrays([leaves, unique_roots]),
            "root": pa.concat_arrays([roots, unique_roots]),
        }
    )
    return star_edges.append_column("shard", shard["shard"][: len(star_edges)])


def _audit_recall(
    nodes: DataFrame, linked_nodes: DataFrame, min_cosine: float, sample_size: int
) -> float:
    """Return the mean recall over the sampled nodes that have true links, or 1 if none do."""
    # Pre-filter so that each partition does not send a full top-k list to the task that selects the probes.
    is_sampled = (
        Draws(0, col("draw")).fraction("audit") * nodes.count() < 2 * sample_size
    )
    sampled_nodes = broadcast(
        materialize(
            nodes.where(is_sampled).orderBy("draw").limit(sample_size).select("node")
        )
    )

    def count_probe_links(df: DataFrame, group_column: str) -> dict[int, int]:
        df = df.select("node", col(group_column).alias("group"), "copies", "vector")
        count_fn = partial(
            _count_links_brute_force,
            df.join(sampled_nodes, "node").toArrow(),
            min_cosine,
        )
        return dict(
            df.mapInArrow(count_fn, "node bigint, links bigint")
            .groupBy("node")
            .sum("links")
            .collect()
        )

    true_counts = count_probe_links(nodes, "shard")
    found_counts = count_probe_links(linked_nodes, "root")
    return fmean(
        [
            found_counts.get(node, 0) / true_count
            for node, true_count in true_counts.items()
        ]
        or [1.0]
    )


def _count_links_brute_force(
    probes: pa.Table, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each probe's links to vectors of the same group within one partition."""
    probe_nodes = probes["node"].to_numpy()
    probe_groups = probes["group"].to_numpy()
    link_counts = np.zeros(len(probes), np.int64)
    for batch in batches:
        for group in np.intersect1d(batch["group"].to_numpy(), probe_groups):
            probe_indices = np.flatnonzero(probe_groups == group)
            queries = unit_vectors(probes["vector"].take(probe_indices))
            for chunk in iter_slices(
                batch.filter(pc.equal(batch["group"], group)), SLICE_BYTES // 4
            ):
                is_link = queries @ unit_vectors(chunk["vector"]).T >= min_cosine
                is_link &= probe_nodes[probe_indices, None] != chunk["node"].to_numpy()
                link_counts[probe_indices] += is_link @ chunk["copies"].to_numpy()
    yield pa.record_batch(
        {"node": probe_nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
    )
