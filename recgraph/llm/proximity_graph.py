"""Per-shard proximity graph, built with greedy search and robust pruning (Subramanya et al., 2019).

Points are unit vectors compared by cosine distance. ``edges`` is an adjacency list with one row per
point, padded with the sentinel ``len(points)``. Searches are vectorised over batches of queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from recgraph.llm.batches import counts_to_offsets, run_starts

SEARCH_BATCH_SIZE = 256
RANDOM_ENTRY_POINTS = 16

# Candidates are packed into int64s that sort by distance: 32-bit distance, point id, visited bit.
NO_CANDIDATE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Attributes:
        degree: maximum out-degree of a point.
        build_beam: beam width used when searching for a point's neighbours.
        relaxation: prune an edge only if a selected neighbour is this many times nearer its target.
        passes: number of refinement passes over the randomly initialised edges.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2
    passes: int = 2


def build_graph(
    points: np.ndarray, config: GraphConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build the graph and return its ``edges`` and entry points that together reach every point."""
    num_points = len(points)
    rng = np.random.default_rng(0)
    edges = rng.integers(0, num_points, (num_points, config.degree))
    medoid = np.argmax(points @ points.mean(axis=0))
    entry_points = np.unique(
        [medoid, *rng.integers(0, num_points, RANDOM_ENTRY_POINTS)]
    )
    batches = np.array_split(np.arange(num_points), -(-num_points // SEARCH_BATCH_SIZE))
    for _ in range(config.passes):
        for nodes in batches:
            neighbours = beam_search(
                points, edges, entry_points, points[nodes], config.build_beam
            )
            edges[nodes] = robust_prune(
                points, nodes, np.hstack([neighbours, edges[nodes]]), config
            )
        candidates = np.hstack([edges, _reverse_edges(edges)])
        for nodes in batches:
            edges[nodes] = robust_prune(points, nodes, candidates[nodes], config)
    return edges, _add_missing_entry_points(edges, entry_points)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` approximate nearest neighbours of each query, nearest first.

    Each search expands its nearest unvisited candidate until its whole beam has been visited.
    """
    num_points = len(points)
    seen = np.zeros((len(queries), num_points + 1), bool)
    seen[:, entry_points] = seen[:, num_points] = True
    initial = _pack_candidates(1 - queries @ points[entry_points].T, entry_points)
    beams = np.sort(
        np.hstack([initial, np.full((len(queries), beam_width), NO_CANDIDATE)])
    )[:, :beam_width]
    active = np.arange(len(queries))
    while len(active):
        beam, row = beams[active], np.arange(len(active))
        nearest = np.argmin(beam & 1, axis=1)
        beam[row, nearest] |= 1
        neighbours = edges[_unpack_point_ids(beam[row, nearest], num_points)]
        is_new = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        candidates = _pack_candidates(
            _cosine_distances(points, neighbours, queries[active]), neighbours
        )
        beam = np.sort(np.hstack([beam, np.where(is_new, candidates, NO_CANDIDATE)]))[
            :, :beam_width
        ]
        beams[active] = beam
        active = active[~(beam & 1).all(axis=1)]
    return _unpack_point_ids(beams, num_points)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours from ``candidates``, nearest first and in diverse directions.

    A candidate is occluded if it is closer to a selected neighbour than to the node. Once only
    occluded candidates remain, those with an occlusion factor below ``config.relaxation`` fill the
    remaining slots.
    """
    num_points = len(points)
    row = np.arange(len(nodes))
    candidates = np.sort(candidates)
    is_invalid = (candidates == nodes[:, None]) | (candidates == num_points)
    is_invalid[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    distances = np.where(
        is_invalid, np.inf, _cosine_distances(points, candidates, points[nodes])
    )
    order = np.argsort(distances, kind="stable")
    candidates, distances = (
        np.take_along_axis(values, order, 1) for values in (candidates, distances)
    )
    vectors = points.take(candidates, axis=0, mode="clip")
    pairwise_distances = np.maximum(1 - vectors @ vectors.swapaxes(1, 2).copy(), 1e-12)

    occlusion = np.where(np.isinf(distances), distances, 0)
    neighbours = np.full((len(nodes), config.degree), num_points)
    for slot in range(config.degree):
        tier = (occlusion >= 1).view(np.int8) + (occlusion >= config.relaxation)
        best = tier.argmin(axis=1)
        neighbours[:, slot] = np.where(
            tier[row, best] < 2, candidates[row, best], num_points
        )
        occlusion = np.maximum(occlusion, distances / pairwise_distances[row, best])
        occlusion[row, best] = np.inf
    return neighbours


def _reverse_edges(edges: np.ndarray) -> np.ndarray:
    """Return up to ``degree`` in-neighbours per point, preferring those that rank it highest."""
    num_points, degree = edges.shape
    order = np.argsort(edges.T.ravel(), kind="stable")
    targets = edges.T.ravel()[order]
    sources = order % num_points
    slot = np.arange(len(targets)) - counts_to_offsets(np.bincount(targets))[targets]
    in_neighbours = np.full((num_points + 1, degree), num_points)
    in_neighbours[targets[slot < degree], slot[slot < degree]] = sources[slot < degree]
    return in_neighbours[:num_points]


def _add_missing_entry_points(
    edges: np.ndarray, entry_points: np.ndarray
) -> np.ndarray:
    visited = np.arange(len(edges) + 1) == len(edges)
    frontier = entry_points
    while True:
        visited[frontier] = True
        if visited.all():
            return entry_points
        frontier = np.sort(edges[frontier].ravel())
        frontier = frontier[run_starts(frontier) & ~visited[frontier]]
        if not len(frontier):
            frontier = np.argmin(visited, keepdims=True)
            entry_points = np.append(entry_points, frontier)


def _cosine_distances(
    points: np.ndarray, point_ids: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (
        1 - (points.take(point_ids, axis=0, mode="clip") @ queries[:, :, None])[:, :, 0]
    )


def _pack_candidates(distances: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    return (
        np.abs(distances, dtype=np.float32).view(np.int32).astype(np.int64) << 32
        | point_ids << 1
    )


def _unpack_point_ids(candidates: np.ndarray, num_points: int) -> np.ndarray:
    return np.minimum((candidates & 0xFFFFFFFF) >> 1, num_points)
