"""The in-memory part of the vector index: balanced centroids and a graph to search them.

All points lie on the unit sphere, where squared distance is `2 - 2 * dot`.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_SPLIT_STEPS = 6
_REFINE_STEPS = 6
_GRAPH_DEGREE = 16
# Nodes expanded per search step for each query point.
_OPENED = 8
# Points per block, which bounds the size of the in-memory point-to-centroid distance matrix.
BLOCK_SIZE = 512


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length; zero rows stay zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each centroid."""
    return np.maximum(2 - 2 * points @ centroids.T, 0)


def smallest_k_indices(matrix: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the `count` smallest values in each row, smallest first."""
    count = min(count, matrix.shape[1])
    indices = np.argpartition(matrix, count - 1, axis=1)[:, :count]
    return np.take_along_axis(
        indices, np.take_along_axis(matrix, indices, 1).argsort(axis=1), 1
    )


def fit_balanced_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Fit up to `count` distinct centroids with roughly equal cluster sizes.

    Bisecting k-means with fixed split sizes produces equal clusters. Lloyd iterations then refine
    them, adding a distance penalty proportional to each cluster's relative size.
    """
    centroids = np.array(
        [
            l2_normalize(cluster.mean(axis=0))
            for cluster in _split_balanced(points, count)
        ]
    )
    size_penalty = np.zeros(count)
    for _ in range(_REFINE_STEPS):
        blocks = np.array_split(points, -(-len(points) // BLOCK_SIZE))
        assignments = np.concatenate(
            [
                (squared_distances(b, centroids) + size_penalty).argmin(axis=1)
                for b in blocks
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=count)
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = l2_normalize(sums[sizes > 0])
        mean_squared_distance = 2 - 2 * np.linalg.norm(sums, axis=1).sum() / len(points)
        size_penalty = 0.02 * mean_squared_distance * sizes / sizes.mean()
    return np.unique(centroids.round(12), axis=0)


def assign_posting_lists(
    points: np.ndarray, centroids: np.ndarray, replicas: int, ratio: float
) -> np.ndarray:
    """Return each point's posting list ids, nearest first, with -1 in unused slots.

    A point near a boundary is replicated to centroids within `ratio` times the nearest squared
    distance, unless an already selected centroid is closer to the candidate than the point is.
    """
    distance_matrix = squared_distances(points, centroids)
    list_ids = smallest_k_indices(distance_matrix, replicas)
    distances = np.take_along_axis(distance_matrix, list_ids, 1)
    selected = distances <= ratio * distances[:, :1]
    for rank in range(1, list_ids.shape[1]):
        closer_centroids = centroids[list_ids[:, :rank]]
        candidate = centroids[list_ids[:, rank]]
        centroid_distances = 2 - 2 * np.einsum(
            "pld,pd->pl", closer_centroids, candidate
        )
        selected[:, rank] &= ~(
            selected[:, :rank] & (centroid_distances < distances[:, rank, None])
        ).any(axis=1)
    return np.where(selected, list_ids, -1)


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph of centroids, with ring and skip edges to keep it connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> Self:
        blocks = np.array_split(centroids, -(-len(centroids) // BLOCK_SIZE))
        knn_edges = np.concatenate(
            [
                smallest_k_indices(squared_distances(b, centroids), _GRAPH_DEGREE + 1)
                for b in blocks
            ]
        )
        strides = 4 ** np.arange((len(centroids).bit_length() + 1) // 2)
        skip_edges = (np.arange(len(centroids))[:, None] + strides) % len(centroids)
        return cls(centroids, np.hstack([knn_edges, skip_edges]))

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search for each point's `beam_width` nearest centroids and squared distances."""
        rows = np.arange(len(points))[:, None]
        visited, expanded = np.zeros((2, len(points), len(self.centroids)), bool)
        nodes = np.zeros((len(points), 1), np.int64)
        distances = squared_distances(points, self.centroids[:1])
        visited[:, 0] = True
        while (frontier := ~expanded[rows, nodes] & np.isfinite(distances)).any():
            point_idx, slot = np.nonzero(
                frontier & (frontier.cumsum(axis=1) <= _OPENED)
            )
            expanded[point_idx, nodes[point_idx, slot]] = True
            neighbours = self.links[nodes[point_idx, slot]]
            flat_idx = np.unique(point_idx[:, None] * len(self.centroids) + neighbours)
            point_idx, node_idx = np.divmod(
                flat_idx[~visited.ravel()[flat_idx]], len(self.centroids)
            )
            visited[point_idx, node_idx] = True
            slot = (
                nodes.shape[1]
                + np.arange(len(point_idx))
                - np.searchsorted(point_idx, point_idx)
            )
            pad_width = ((0, 0), (0, _OPENED * self.links.shape[1]))
            nodes = np.pad(nodes, pad_width)
            distances = np.pad(distances, pad_width, constant_values=np.inf)
            nodes[point_idx, slot] = node_idx
            distances[point_idx, slot] = 2 - 2 * np.einsum(
                "pd,pd->p", points[point_idx], self.centroids[node_idx]
            )
            nearest = smallest_k_indices(
                distances, min(beam_width, len(self.centroids))
            )
            nodes = nodes[rows, nearest]
            distances = distances[rows, nearest]
        return nodes, np.maximum(distances, 0)


def _split_balanced(points: np.ndarray, count: int) -> list[np.ndarray]:
    if count == 1:
        return [points]
    split_idx = len(points) * (count // 2) // count
    axis = points[(points @ points[0]).argmin()] - points[0]
    for _ in range(_SPLIT_STEPS):
        order = np.argpartition(points @ axis, split_idx)
        left = points[order[:split_idx]]
        right = points[order[split_idx:]]
        axis = right.mean(axis=0) - left.mean(axis=0)
    return _split_balanced(left, count // 2) + _split_balanced(
        right, count - count // 2
    )
