"""A directed proximity graph over one shard's vectors, for greedy nearest neighbour search.

``edges`` is an adjacency list with one row per node, padded with self-loops. Search and pruning are
vectorised over batches of nodes.
"""

import numpy as np

_NODES_PER_BATCH = 256
_ENTRY_POINTS = 16
_PASSES = 2
_SEARCH_PATH_LENGTH = 16
# Each beam slot is a sortable int64 that packs, from high bits to low: cost, node, expanded flag.
_EMPTY_SLOT = np.iinfo(np.int64).max
_NODE_MASK = 2**31 - 1


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, relaxation: float
) -> np.ndarray:
    """Build an inner-product search graph with up to ``degree`` edges per node, plus a ring edge.

    Starting from random edges, each pass searches the graph for every node, prunes the resulting
    candidates, adds reverse edges as further candidates, and prunes again. The ring edge links each
    node to the next, so every node is always reachable.
    """
    points = _invert_norms(vectors)
    entry_points = _entry_points(vectors)
    num_nodes = len(points)
    half_sq_norms = (points**2).sum(axis=1) / 2
    batches = np.array_split(np.arange(num_nodes), -(-num_nodes // _NODES_PER_BATCH))
    edges = np.random.default_rng(0).integers(num_nodes, size=(num_nodes, degree + 1))
    edges[:, degree] = (np.arange(num_nodes) + 1) % num_nodes
    for _ in range(_PASSES):
        neighbours = np.empty((num_nodes, degree), np.int64)
        for nodes in batches:
            beams, paths = _best_first_search(
                points, half_sq_norms, edges, entry_points, points[nodes], beam_width
            )
            candidates = np.hstack([beams, paths, edges[nodes]])
            neighbours[nodes] = robust_prune(
                points, nodes, candidates, degree, relaxation
            )
        merged_edges = np.hstack([neighbours, _reverse_edges(neighbours, 2 * degree)])
        for nodes in batches:
            edges[nodes, :degree] = robust_prune(
                points, nodes, merged_edges[nodes], degree, relaxation
            )
    return edges


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return each query's top ``beam_width`` visited nodes by inner product, padded with -1."""
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(np.float32)
    offsets = np.zeros(len(points), np.float32)
    entry_points = _entry_points(vectors)
    batches = np.array_split(queries, -(-len(queries) // _NODES_PER_BATCH))
    return np.vstack(
        [
            _best_first_search(points, offsets, edges, entry_points, batch, beam_width)[
                0
            ]
            for batch in batches
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select each node's neighbours from its row of ``candidates``, nearest first; -1 is padding.

    A candidate is pruned if it is closer to a selected neighbour than to the node, which keeps edge
    directions diverse. Remaining slots are filled with candidates for which no selected neighbour
    is closer by a factor of ``relaxation``.
    """
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    invalid = (candidates < 0) | (candidates == nodes[:, None])
    invalid[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    deltas = points[candidates] - points[nodes, None]
    products = deltas @ deltas.transpose(0, 2, 1)
    sq_dist = np.einsum("ijj->ij", products).copy()

    # Squared distance from each candidate to its nearest selected neighbour.
    min_sq_dist = np.where(invalid, np.float32(-1), np.float32(np.inf))
    neighbours = np.repeat(nodes[:, None], degree, axis=1)
    for slot in range(degree):
        eligible = min_sq_dist > sq_dist
        eligible = np.where(
            eligible.any(axis=1)[:, None],
            eligible,
            min_sq_dist * relaxation**2 > sq_dist,
        )
        nearest = np.where(eligible, sq_dist, np.inf).argmin(axis=1)
        has_candidate = eligible[rows, nearest]
        if not has_candidate.any():
            break
        neighbours[has_candidate, slot] = candidates[rows, nearest][has_candidate]
        np.minimum(
            min_sq_dist,
            sq_dist + sq_dist[rows, nearest, None] - 2 * products[rows, nearest],
            out=min_sq_dist,
        )
        min_sq_dist[rows, nearest] = -1
    return neighbours


def _invert_norms(vectors: np.ndarray) -> np.ndarray:
    """Rescale each vector to a length inversely proportional to its norm (Zhou et al., 2019).

    High-norm vectors, which have the largest inner products, end up near the origin and therefore
    near each other. Vectors with equal norms keep their relative positions.
    """
    norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
    inverse_norms = np.clip(np.median(norms) / norms, 1e-6, 1e6)
    return (vectors / norms * inverse_norms).astype(np.float32)


def _entry_points(vectors: np.ndarray) -> np.ndarray:
    """Return the search entry points: the highest-norm vectors plus an evenly spaced sample."""
    by_norm_desc = np.argsort(
        -np.hypot.reduce(vectors, axis=1, initial=0), kind="stable"
    )
    evenly_spaced = np.linspace(0, len(vectors) - 1, _ENTRY_POINTS).astype(np.int64)
    return np.union1d(by_norm_desc[:_ENTRY_POINTS], evenly_spaced)


def _best_first_search(
    points: np.ndarray,
    offsets: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``offsets - points @ query`` by repeatedly expanding the best unexpanded node.

    Return the final beams and the first nodes expanded, which are each search's long-range hops.
    """
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    paths = np.full((len(queries), _SEARCH_PATH_LENGTH), -1)
    visited = np.zeros(len(queries) * len(points), bool)
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    step = 0
    while len(active):
        flat_idx = candidates + active[:, None] * len(points)
        is_duplicate = visited[flat_idx]
        is_duplicate[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
        visited[flat_idx] = True
        products = points.take(candidates, axis=0) @ queries[active, :, None]
        cost_bits = (
            (offsets[candidates] - products[:, :, 0]).view(np.int32).astype(np.int64)
        )
        sort_keys = (
            np.where(cost_bits < 0, cost_bits ^ _NODE_MASK, cost_bits) << 32
            | candidates << 1
        )
        sort_keys[is_duplicate] = _EMPTY_SLOT
        merged = np.sort(np.hstack([beams[active], sort_keys]), axis=1)[:, :beam_width]

        rows = np.arange(len(active))
        first_unexpanded = (merged & 1).argmin(axis=1)
        best = merged[rows, first_unexpanded]
        merged[rows, first_unexpanded] |= 1
        beams[active] = merged
        has_unexpanded = best & 1 == 0
        active = active[has_unexpanded]
        nodes = best[has_unexpanded] >> 1 & _NODE_MASK
        if step < _SEARCH_PATH_LENGTH:
            paths[active, step] = nodes
        candidates = np.sort(edges[nodes], axis=1)
        step = step + 1
    return np.where(beams == _EMPTY_SLOT, -1, beams >> 1 & _NODE_MASK), paths


def _reverse_edges(edges: np.ndarray, max_in_degree: int) -> np.ndarray:
    """Return up to ``max_in_degree`` in-neighbours per node, ordered by its rank in their edges."""
    sources = np.tile(np.arange(len(edges)), edges.shape[1])
    targets = edges.T.ravel()
    non_loop_idx = np.flatnonzero(sources != targets)
    order = non_loop_idx[np.argsort(targets[non_loop_idx], kind="stable")]
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(order)) - np.searchsorted(targets, targets)
    within_limit = slots < max_in_degree
    in_neighbours = np.full((len(edges), max_in_degree), -1)
    in_neighbours[targets[within_limit], slots[within_limit]] = sources[within_limit]
    return in_neighbours
