"""In-memory coarse quantizer for a vector index: balanced centroids and their search graph."""

from typing import NamedTuple

import numpy as np

_BISECT_ITERATIONS = 8
_NEAREST_EDGES = 16
_BEAM_WIDTH = 8


class Centroids(NamedTuple):
    """One centroid per posting list, with each centroid's neighbours in the search graph."""

    points: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int, seed: int) -> "Centroids":
        """Repeatedly bisect the sample's distinct points into `num_clusters` balanced clusters."""
        rng = np.random.default_rng(seed)
        sample = np.unique(sample, axis=0)
        pending = [(sample, min(num_clusters, len(sample)))]
        means = []
        while pending:
            members, k = pending.pop()
            if k == 1:
                means.append(members.mean(axis=0))
            else:
                halves = _bisect(members, len(members) * (k // 2) // k, rng)
                pending += zip(halves, (k // 2, k - k // 2))
        centroids = np.array(means)
        return cls(centroids, _build_neighbour_graph(centroids))

    def homes(
        self, points: np.ndarray, replicas: int, boundary: float
    ) -> list[np.ndarray]:
        """Assign each point to up to `replicas` posting lists within `boundary` times the nearest distance."""
        distances = _pairwise_distances(points, self.points)
        k = min(replicas, len(self.points))
        top_ids = np.argpartition(distances, k - 1, axis=1)[:, :k]
        top_dists = np.take_along_axis(distances, top_ids, axis=1)
        return [
            ids[mask]
            for ids, mask in zip(
                top_ids, top_dists <= top_dists.min(axis=1, keepdims=True) * boundary
            )
        ]

    def select(
        self, query: np.ndarray, ratio: float, is_large_enough: np.ndarray
    ) -> np.ndarray:
        """Return posting lists within `ratio` times the distance to the nearest one that `is_large_enough`.

        Runs a beam search from the first node, expanding the nearest visited centroids and all those
        within the search radius until none of them has an unvisited neighbour.
        """
        distances = np.full(len(self.points), np.inf)
        expanded = np.zeros(len(self.points), bool)
        beam_index = min(_BEAM_WIDTH, len(self.points)) - 1
        to_visit = np.array([0])
        while len(to_visit):
            distances[to_visit] = np.linalg.norm(self.points[to_visit] - query, axis=1)
            radius = (
                max(distances.min(where=is_large_enough, initial=np.inf), 1e-6) * ratio
            )
            is_candidate = distances <= max(
                radius, np.partition(distances, beam_index)[beam_index]
            )
            frontier = is_candidate & np.isfinite(distances) & ~expanded
            expanded |= frontier
            neighbours = np.unique(self.links[frontier])
            to_visit = neighbours[np.isinf(distances[neighbours])]
        return np.flatnonzero(distances <= radius)


def _bisect(
    members: np.ndarray, left_size: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run 2-means with fixed cluster sizes, splitting on the projection onto the axis between the means."""
    direction = rng.standard_normal(members.shape[1], members.dtype)
    for _ in range(_BISECT_ITERATIONS):
        order = np.argpartition(members @ direction, left_size)
        left = members[order[:left_size]]
        right = members[order[left_size:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return left, right


def _build_neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Link each centroid to its nearest neighbours and to those at offsets 1, 2, 4, ... in bisection order.

    The long-range edges reach other branches at every depth and keep the graph connected.
    """
    num_points = len(points)
    blocks = np.array_split(points, num_points // 256 + 1)
    knn_edges = np.vstack(
        [
            np.argsort(_pairwise_distances(block, points), axis=1)[
                :, : _NEAREST_EDGES + 1
            ]
            for block in blocks
        ]
    )
    long_range_edges = (
        np.arange(num_points)[:, None] + 2 ** np.arange(num_points.bit_length())
    ) % num_points
    return np.hstack([knn_edges, long_range_edges]).astype(np.int32)


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_dists = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(others).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))
