"""Construction and range search for a flat proximity graph over one shard's unit vectors.

Based on Subramanya et al., "DiskANN" (2019), with batched insertion from Manohar et al., "ParlayANN" (2024).
A graph is a matrix with one row of neighbours per node, padded with ``NO_NODE``. Similarity is the dot product.
"""

from dataclasses import dataclass

import numpy as np

from storymill.llm.arrays import lengths_to_offsets

NO_NODE = -1

_MEDOIDS = 8
_MAX_BATCH = 128
_VALUES_PER_BLOCK = 1 << 18
# Search skips edges whose squared length is below this fraction of the remaining squared distance to the query.
# Otherwise a cluster of near-duplicates, all equally far from the query, would fill the beam.
_IDLE_EDGE = 1 / 16


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Each node has at most ``degree`` edges. A candidate is pruned if it is ``alpha`` times closer to an already
    selected neighbour than to the node itself.
    """

    degree: int = 20
    beam: int = 24
    alpha: float = 1.2


def paired_dots(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute ``left[left_indices[i]] @ right[right_indices[i]]`` for each ``i``, in blocks to bound memory use."""
    dots = np.zeros(len(left_indices), left.dtype)
    block_size = max(1, _VALUES_PER_BLOCK // left.shape[1])
    for start in range(0, len(left_indices), block_size):
        block = slice(start, start + block_size)
        dots[block] = np.einsum(
            "ij,ij->i",
            left.take(left_indices[block], axis=0),
            right.take(right_indices[block], axis=0),
        )
    return dots


def group_into_matrix(
    n_groups: int, group_ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Collect values into a matrix with one row per group, padded with ``NO_NODE``."""
    order = np.argsort(group_ids, kind="stable")
    group_sizes = np.bincount(group_ids, minlength=n_groups)
    matrix = np.full((n_groups, group_sizes.max(initial=1)), NO_NODE)
    group_ids = group_ids[order]
    matrix[
        group_ids,
        np.arange(len(group_ids)) - lengths_to_offsets(group_sizes)[group_ids],
    ] = values[order]
    return matrix


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return search entry points: the medoids of a few clusters seeded by farthest-point sampling."""
    similarities = [points @ points.mean(axis=0)]
    for _ in range(_MEDOIDS - 1):
        similarities.append(points @ points[np.max(similarities, axis=0).argmin()])
    cluster_ids = np.argmax(similarities, axis=0)
    clusters = [
        np.flatnonzero(cluster_ids == cluster_id)
        for cluster_id in np.unique(cluster_ids)
    ]
    return np.array(
        [
            members[(points[members] @ points[members].sum(axis=0)).argmax()]
            for members in clusters
        ]
    )


def build_graph(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the graph in batches of increasing size: search for candidates, prune them, and add reverse edges."""
    n_points = len(points)
    entry_points = find_medoids(points)
    graph = np.full((n_points, config.degree), NO_NODE)
    graph[entry_points] = robust_prune(
        points, entry_points, np.tile(entry_points, (len(entry_points), 1)), config
    )
    pending = np.random.default_rng(0).permutation(
        np.setdiff1d(np.arange(n_points), entry_points)
    )
    while len(pending):
        batch, pending = np.split(pending, [min(n_points - len(pending), _MAX_BATCH)])
        nearest, _ = greedy_search(
            points,
            graph,
            points[batch],
            np.tile(entry_points, (len(batch), 1)),
            config.beam,
        )
        graph[batch] = robust_prune(points, batch, nearest, config)

        row, column = np.nonzero(graph[batch] != NO_NODE)
        targets, target_indices = np.unique(
            graph[batch[row], column], return_inverse=True
        )
        candidates = np.hstack(
            [
                graph[targets],
                group_into_matrix(len(targets), target_indices, batch[row]),
            ]
        )
        candidates = -np.sort(-candidates, axis=1)
        exceeds_degree = candidates[:, config.degree] != NO_NODE
        graph[targets] = candidates[:, : config.degree]
        graph[targets[exceeds_degree]] = robust_prune(
            points, targets[exceeds_degree], candidates[exceeds_degree], config
        )
    return graph


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours by repeatedly taking the nearest candidate and alpha-pruning the rest."""
    neighbours = np.full((len(nodes), config.degree), NO_NODE)
    block_size = max(
        1,
        4
        * _VALUES_PER_BLOCK
        // (candidates.shape[1] * max(points.shape[1], candidates.shape[1])),
    )
    for start in range(0, len(nodes), block_size):
        block_nodes = nodes[start : start + block_size]
        block_candidates = candidates[start : start + block_size]
        vectors = points[block_candidates]
        rows = np.arange(len(block_nodes))
        # For unit vectors, 1 minus the dot product is half the squared distance.
        distance = 1 - (vectors @ points[block_nodes, :, None])[:, :, 0]
        distance[
            (block_candidates == NO_NODE) | (block_candidates == block_nodes[:, None])
        ] = np.inf
        pairwise_dots = vectors @ vectors.transpose(0, 2, 1)
        for slot in range(config.degree):
            nearest = distance.argmin(axis=1)
            has_candidate = np.isfinite(distance[rows, nearest])
            neighbours[start + rows, slot] = np.where(
                has_candidate, block_candidates[rows, nearest], NO_NODE
            )
            distance[
                config.alpha**2 * (1 - pairwise_dots[rows, nearest]) < distance
            ] = np.inf
            distance[rows, nearest] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized beam search, starting each query from its row of ``entry_points``.

    Returns the ``beam_width`` nearest nodes found for each query and their similarities.
    """
    n_queries = len(queries)
    # The extra column is a sentinel for NO_NODE, so padding always counts as visited.
    visited = np.zeros((n_queries, len(points) + 1), bool)
    visited[:, NO_NODE] = True
    nodes = np.full((n_queries, beam_width), NO_NODE)
    similarities = np.full((n_queries, beam_width), -np.inf, points.dtype)
    is_unexpanded = np.zeros((n_queries, beam_width), bool)
    active = np.arange(n_queries)
    candidates = entry_points
    is_new = entry_points != NO_NODE
    while len(active):
        row, column = np.nonzero(is_new)
        visited[active[row], candidates[row, column]] = True
        dots = np.full(candidates.shape, -np.inf, points.dtype)
        dots[row, column] = paired_dots(
            queries, active[row], points, candidates[row, column]
        )
        merged = np.hstack([similarities[active], dots])
        top_k = (
            np.arange(len(active))[:, None],
            np.argsort(-merged, axis=1)[:, :beam_width],
        )
        similarities[active] = merged[top_k]
        nodes[active] = np.hstack(
            [nodes[active], np.where(is_new, candidates, NO_NODE)]
        )[top_k]
        is_unexpanded[active] = np.hstack([is_unexpanded[active], is_new])[top_k]

        active = active[is_unexpanded[active].any(axis=1)]
        slot = is_unexpanded[active].argmax(axis=1)
        is_unexpanded[active, slot] = False
        current = nodes[active, slot]
        query_distance = 1 - similarities[active, slot]
        candidates = graph[current]
        is_new = ~visited[active[:, None], candidates]
        row, column = np.nonzero(is_new)
        edge_length = 1 - paired_dots(
            points, current[row], points, candidates[row, column]
        )
        is_new[row, column] = edge_length >= _IDLE_EDGE * query_distance[row]
    return nodes, similarities


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
    min_dot: float,
) -> np.ndarray:
    """Return a boolean ``(query, point)`` matrix of the points found with a dot product of at least ``min_dot``.

    A greedy search locates each query's neighbourhood. The search then expands from every node in range, following
    edges in both directions until it finds no new matches, so the beam width does not limit the result size.
    """
    nodes, similarities = greedy_search(
        points, graph, queries, entry_points, beam_width
    )
    adjacency = np.zeros((len(points), len(points)), np.float32)
    source, slot = np.nonzero(graph != NO_NODE)
    adjacency[source, graph[source, slot]] = adjacency[graph[source, slot], source] = 1

    in_range = np.zeros((len(queries), len(points)), bool)
    query, slot = np.nonzero(similarities >= min_dot)
    in_range[query, nodes[query, slot]] = True
    visited = in_range.copy()
    active = np.unique(query)
    while len(active):
        row, node = np.nonzero(
            (in_range[active].astype(np.float32) @ adjacency > 0) & ~visited[active]
        )
        query = active[row]
        is_match = paired_dots(queries, query, points, node) >= min_dot
        visited[query, node], in_range[query, node] = True, is_match
        active = np.unique(query[is_match])
    return in_range
