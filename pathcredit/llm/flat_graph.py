"""A robust-pruned proximity graph over one shard of unit vectors (Subramanya et al., 2019).

A graph is a matrix with one row of neighbours per point, padded with ``NO_NODE``. All searches in
a batch advance in lockstep, so each hop takes only a few vectorized operations.
"""

import numpy as np

from pathcredit.llm.batches import concat_ranges

NO_NODE = -1
_QUERY_BATCH_SIZE = 256
_MAX_BATCH_ELEMENTS = 1 << 20
_KMEANS_STEPS = 4
_MEDOIDS = 16


def fit_centroids(
    points: np.ndarray, max_centroids: int, seed_threshold: float
) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids using spherical k-means with farthest-first seeding.

    Seeds have pairwise cosine similarity below ``seed_threshold``, so duplicates share a centroid.
    """
    seeds, max_cosines = [0], points @ points[0]
    while (
        len(seeds) < min(max_centroids, len(points))
        and max_cosines.min() < seed_threshold
    ):
        seeds.append(max_cosines.argmin())
        max_cosines = np.maximum(max_cosines, points @ points[seeds[-1]])
    centroids = points[seeds]
    for _ in range(_KMEANS_STEPS):
        sums = centroids * 1e-3
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-30)
    return centroids


def find_medoids(points: np.ndarray, seed_threshold: float) -> np.ndarray:
    """Return search entry points: the indices of the points nearest to a few cluster centroids."""
    return np.unique(
        (fit_centroids(points, _MEDOIDS, seed_threshold) @ points.T).argmax(axis=1)
    )


def to_padded_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Convert an edge list to ``n_nodes`` adjacency rows, padded to the maximum out-degree."""
    degrees = np.bincount(sources, minlength=n_nodes)
    graph = np.full((n_nodes, max(degrees.max(initial=0), 1)), NO_NODE)
    order = np.argsort(sources, kind="stable")
    graph[sources[order], concat_ranges(0, degrees)] = targets[order]
    return graph


def is_connected(graph: np.ndarray) -> bool:
    """Return whether the graph is connected, ignoring edge direction."""
    adjacency = _adjacency_matrix(graph)
    visited = frontier = np.arange(len(graph)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return bool(visited.all())


def build_graph(
    points: np.ndarray,
    entry_points: np.ndarray,
    max_degree: int,
    beam_width: int,
    alpha: float,
) -> np.ndarray:
    """Insert points in growing batches: search, prune the expanded nodes, and add reverse edges."""
    graph = np.full((len(points), max_degree), NO_NODE)
    order = np.random.default_rng(len(points)).permutation(len(points))
    n_inserted = 0
    while n_inserted < len(points):
        batch = order[
            n_inserted : n_inserted + min(max(n_inserted, _MEDOIDS), _QUERY_BATCH_SIZE)
        ]
        n_inserted += len(batch)
        expanded = greedy_search(points, graph, points[batch], entry_points, beam_width)
        graph[batch] = robust_prune(
            points, batch, np.hstack([expanded, graph[batch]]), max_degree, alpha
        )

        row, slot = np.nonzero(graph[batch] != NO_NODE)
        targets, target_idx = np.unique(graph[batch[row], slot], return_inverse=True)
        incoming = to_padded_adjacency(target_idx, batch[row], len(targets))[
            :, :max_degree
        ]
        candidates = np.hstack([graph[targets], incoming])
        graph[targets] = robust_prune(points, targets, candidates, max_degree, alpha)
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``max_degree`` neighbours for each node, nearest first.

    A candidate is pruned once a selected neighbour is ``alpha`` times closer to it than the node is.
    """
    neighbours = np.full((len(nodes), max_degree), NO_NODE)
    for start in range(0, len(nodes), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        batch_candidates = candidates[batch]
        vectors = points[candidates[batch]]
        # Between unit vectors, 1 - cosine is half the squared Euclidean distance.
        distances = 1 - _cosines(vectors, points[nodes[batch]])
        distances[
            (batch_candidates == NO_NODE) | (batch_candidates == nodes[batch, None])
        ] = np.inf
        prune_thresholds = alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
        rows = np.arange(len(batch_candidates))
        for slot in range(max_degree):
            nearest = distances.argmin(axis=1)
            selected = np.where(
                np.isfinite(distances[rows, nearest]),
                batch_candidates[rows, nearest],
                NO_NODE,
            )
            neighbours[batch, slot] = selected
            distances[
                (prune_thresholds[rows, nearest] <= distances)
                | (batch_candidates == selected[:, None])
            ] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the nodes each query expands until its ``beam_width`` nearest are all expanded."""
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    frontier = candidates[:, :0]
    scores = np.zeros((len(queries), 0), points.dtype)
    expanded = []
    while len(active):
        candidates = np.where(visited[active[:, None], candidates], NO_NODE, candidates)
        visited[active[:, None], candidates] = True
        cosines = np.full(candidates.shape, -np.inf, points.dtype)
        row, slot = np.nonzero(candidates != NO_NODE)
        cosines[row, slot] = pair_cosines(
            queries, active[row], points, candidates[row, slot]
        )

        scores = np.hstack([scores, cosines])
        top_k = np.argsort(-scores, axis=1)[:, :beam_width]
        frontier = np.take_along_axis(np.hstack([frontier, candidates]), top_k, axis=1)
        has_unexpanded = (frontier != NO_NODE).any(axis=1)
        scores = np.take_along_axis(scores, top_k, axis=1)[has_unexpanded]
        active = active[has_unexpanded]
        frontier = frontier[has_unexpanded]

        nearest = np.arange(len(active)), (frontier != NO_NODE).argmax(axis=1)
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = frontier[nearest]
        candidates = graph[frontier[nearest]]
        frontier[nearest] = NO_NODE
    return np.stack(expanded, axis=1)


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_sets: list[np.ndarray],
    beam_width: int,
    radius: float,
    external_queries: np.ndarray | None = None,
) -> np.ndarray:
    """Return a mask per query of the points found with cosine similarity of at least ``radius``.

    Each query runs a greedy search from each of the ``entry_sets``, then expands every in-range
    point breadth-first until no new point is in range. If ``external_queries`` is omitted, the
    points are the queries; each also starts from its own node, and the result is symmetric.
    """
    n_points = len(points)
    adjacency = _adjacency_matrix(graph)
    queries = points if external_queries is None else external_queries
    matches = np.zeros((len(queries), n_points), bool)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
        expanded = [
            greedy_search(points, graph, queries[query_idx], entry_points, beam_width)
            for entry_points in entry_sets
        ]
        if external_queries is None:
            expanded.append(query_idx[:, None])
        frontier = np.zeros((len(query_idx), n_points + 1), bool)
        np.put_along_axis(frontier, np.hstack(expanded), True, axis=1)
        visited = frontier = frontier[:, :n_points]
        while frontier.any():
            row, point_idx = np.nonzero(frontier)
            in_range = np.zeros_like(frontier)
            in_range[row, point_idx] = (
                pair_cosines(queries, query_idx[row], points, point_idx) >= radius
            )
            matches[query_idx] |= in_range
            rows = np.flatnonzero(in_range.any(axis=1))
            sources = np.flatnonzero(in_range.any(axis=0))
            edge_counts = (
                in_range[np.ix_(rows, sources)].astype(np.float32) @ adjacency[sources]
            )
            frontier = np.zeros_like(frontier)
            frontier[rows] = (edge_counts > 0) & ~visited[rows]
            visited = visited | frontier
    return matches | matches.T if external_queries is None else matches


def pair_cosines(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return row-wise cosines of ``left[left_idx]`` and ``right[right_idx]``, in bounded batches."""
    cosines = np.empty(len(left_idx), left.dtype)
    batch_size = max(_MAX_BATCH_ELEMENTS // left.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i", left.take(left_idx[batch], 0), right.take(right_idx[batch], 0)
        )
    return cosines


def _adjacency_matrix(graph: np.ndarray) -> np.ndarray:
    n_nodes = len(graph)
    adjacency = np.zeros((n_nodes + 1, n_nodes + 1), bool)
    adjacency[np.arange(n_nodes)[:, None], graph] = True
    return (adjacency | adjacency.T)[:n_nodes, :n_nodes]


def _cosines(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (candidates @ queries[:, :, None])[:, :, 0]
