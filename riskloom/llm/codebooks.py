"""Codebooks and cell traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised independently, and each pair of centroids defines a cell. Similarity is the inner
product, so the distance from a query to a cell is the sum of the negated inner products with its two centroids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush, heapreplace

import numpy as np

KMEANS_ROUNDS = 12

_BATCH_ROWS = 2_048


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, [vectors.shape[-1] // 2], axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, size: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so that copies of a vector occupy at most one centroid."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = points[:size].copy()
    for _ in range(KMEANS_ROUNDS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for both vector halves. Cell ``i * len(second) + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "Codebooks":
        """Fit up to ``size`` centroids for each half. Vectors must have at least two dimensions."""
        return cls(*(_kmeans(half, size) for half in _split_halves(sample)))

    @property
    def cells(self) -> int:
        """The number of cells."""
        return len(self.first) * len(self.second)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell each vector is assigned to."""
        first, second = map(
            _nearest_centroids, _split_halves(vectors), (self.first, self.second)
        )
        return np.int32(first * len(self.second) + second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first, using the multi-sequence algorithm.

        The centroids of both halves are sorted by distance. The heap holds one entry for each first-half
        centroid reached so far: its nearest unvisited cell.
        """
        distances = [
            -(centroids @ half)
            for centroids, half in zip((self.first, self.second), _split_halves(query))
        ]
        rows, columns = (
            np.argsort(half_dists, kind="stable") for half_dists in distances
        )
        row_dists = distances[0][rows].tolist()
        column_dists = distances[1][columns].tolist()
        rows = (rows * len(columns)).tolist()
        columns = columns.tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        last_row = len(rows) - 1
        last_column = len(columns) - 1
        while heap:
            _, row, column = heap[0]
            yield rows[row] + columns[column]
            if column < last_column:
                heapreplace(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            else:
                heappop(heap)
            if column == 0 and row < last_row:
                heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
