"""Proximity graph over one shard of unit vectors: greedy search, robust pruning and range search.

The graph is built with Vamana (Subramanya et al., NeurIPS 2019), with searches vectorized over batches of nodes. It is
stored as a matrix with one row of neighbours per node, padded with self-loops. Vectors must be in random order.
"""

from collections.abc import Iterator

import numpy as np

from shoptrail.llm.vectors import pair_cosines

_PRUNING_ALPHAS = (1.0, 1.2)
# Near-duplicates fill each other's neighbour lists, so a search needs a few unpruned edges to escape their cluster.
_RANDOM_EDGES = 4
_SEARCH_BATCH_SIZE = 256


def build_graph(vectors: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Refine a random graph in two passes: search for each node, prune the visited nodes, and add reverse edges."""
    vectors = vectors.astype(np.float32)
    n_nodes = len(vectors)
    strides = np.append(
        1,
        np.random.default_rng(n_nodes).integers(
            n_nodes, size=_RANDOM_EDGES + degree - 1
        ),
    )
    graph = (np.arange(n_nodes)[:, None] + strides) % n_nodes
    pruned = graph[:, _RANDOM_EDGES:]
    for alpha in _PRUNING_ALPHAS:
        for nodes in _iter_node_batches(n_nodes):
            cosines = _greedy_search(vectors, graph, nodes, beam_width)
            _fill_missing_cosines(
                vectors, nodes, cosines, *_to_edge_list(pruned[nodes])
            )
            pruned[nodes] = robust_prune(vectors, nodes, cosines, degree, alpha)
        adjacency = _symmetric_adjacency(pruned)
        for nodes in _iter_node_batches(n_nodes):
            cosines = np.full((len(nodes), n_nodes), -np.inf, np.float32)
            _fill_missing_cosines(
                vectors, nodes, cosines, *np.nonzero(adjacency[nodes])
            )
            pruned[nodes] = robust_prune(vectors, nodes, cosines, degree, alpha)
    return graph


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    cosines: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours from the finite entries in its row of ``cosines``, nearest first.

    A candidate is pruned if an already selected neighbour is ``alpha`` times closer to it than the node is.
    """
    rows = np.arange(len(nodes))[:, None]
    candidates = np.argsort(-cosines, axis=1)[:, : 2 * degree + 1]
    candidate_cosines = cosines[rows, candidates]
    is_eligible = np.isfinite(candidate_cosines) & (candidates != nodes[:, None])
    # For unit vectors, the squared distance is 2 * (1 - cosine).
    prune_thresholds = 1 - (1 - candidate_cosines) / alpha**2
    candidate_vectors = vectors[candidates]
    occludes = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        >= prune_thresholds[:, None, :]
    )
    for rank in range(candidates.shape[1]):
        is_eligible[:, rank + 1 :] &= ~(
            occludes[:, rank, rank + 1 :] & is_eligible[:, rank, None]
        )
    slots = np.cumsum(is_eligible, axis=1) - 1
    node_row, rank = np.nonzero(is_eligible & (slots < degree))
    neighbours = np.repeat(nodes[:, None], degree, axis=1)
    neighbours[node_row, slots[node_row, rank]] = candidates[node_row, rank]
    return neighbours


def range_search(
    vectors: np.ndarray, graph: np.ndarray, min_cosine: float, beam_width: int
) -> np.ndarray:
    """Return the node pairs found with cosine >= ``min_cosine`` as a (2, n) array, verified in double precision.

    A greedy search from the medoid locates each node's neighbourhood. An unbounded breadth-first search then follows
    the incoming and outgoing edges of every node in range until it finds no new node in range.
    """
    vectors_f32 = vectors.astype(np.float32)
    tolerance = vectors.shape[1] * np.finfo(np.float32).eps
    adjacency = _symmetric_adjacency(graph).astype(np.float32)
    pairs = []
    for nodes in _iter_node_batches(len(vectors)):
        cosines = _greedy_search(vectors_f32, graph, nodes, beam_width)
        cosines[np.arange(len(nodes)), nodes] = 1
        expanded = np.zeros(cosines.shape, bool)
        while (frontier := (cosines >= min_cosine - tolerance) & ~expanded).any():
            expanded |= frontier
            active = np.flatnonzero(frontier.any(axis=1))
            rows, neighbours = np.nonzero(
                frontier[active].astype(np.float32) @ adjacency
            )
            _fill_missing_cosines(vectors_f32, nodes, cosines, active[rows], neighbours)
        rows, neighbours = np.nonzero(expanded)
        is_verified = (nodes[rows] != neighbours) & (
            pair_cosines(vectors, nodes[rows], neighbours) >= min_cosine
        )
        pairs.append(np.stack([nodes[rows], neighbours])[:, is_verified])
    return np.hstack(pairs)


def _greedy_search(
    vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, beam_width: int
) -> np.ndarray:
    """Search from the medoid for each of ``nodes``. Return the cosines of visited nodes, with -inf for the rest.

    Each step expands the nearest unexpanded node, as long as it is among the ``beam_width`` nearest visited so far.
    """
    cosines = np.full((len(nodes), len(vectors)), -np.inf, np.float32)
    active = np.arange(len(nodes))
    _fill_missing_cosines(
        vectors,
        nodes,
        cosines,
        active,
        np.full(len(nodes), (vectors @ vectors.mean(axis=0)).argmax()),
    )
    frontier = cosines.copy()
    beam = np.full((len(nodes), beam_width), -np.inf, np.float32)
    while len(active):
        nearest = frontier.argmax(axis=1)[active]
        worst_slot = beam[active].argmin(axis=1)
        improves = frontier[active, nearest] > beam[active, worst_slot]
        active = active[improves]
        nearest = nearest[improves]
        worst_slot = worst_slot[improves]
        beam[active, worst_slot] = frontier[active, nearest]
        frontier[active, nearest] = -np.inf
        rows, neighbours = _to_edge_list(graph[nearest])
        newly_visited = _fill_missing_cosines(
            vectors, nodes, cosines, active[rows], neighbours
        )
        frontier[newly_visited] = cosines[newly_visited]
    return cosines


def _fill_missing_cosines(
    vectors: np.ndarray,
    nodes: np.ndarray,
    cosines: np.ndarray,
    rows: np.ndarray,
    cols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fill the given entries of ``cosines`` in place where still missing, and return the indices that were filled."""
    is_missing = np.isneginf(cosines[rows, cols])
    rows, cols = rows[is_missing], cols[is_missing]
    cosines[rows, cols] = pair_cosines(vectors, nodes[rows], cols)
    return rows, cols


def _to_edge_list(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()


def _symmetric_adjacency(graph: np.ndarray) -> np.ndarray:
    adjacency = np.zeros((len(graph), len(graph)), bool)
    adjacency[_to_edge_list(graph)] = True
    return adjacency | adjacency.T


def _iter_node_batches(n_nodes: int) -> Iterator[np.ndarray]:
    return iter(np.array_split(np.arange(n_nodes), -(-n_nodes // _SEARCH_BATCH_SIZE)))
