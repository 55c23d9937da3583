"""Coarse quantiser for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised independently, so two small codebooks of size k define k * k cells.
"""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np

_KMEANS_STEPS = 12


@dataclass(frozen=True, eq=False)
class ProductQuantiser:
    """Two codebooks of equal size. Cell ``i * size + j`` pairs centroid ``i`` of the first with ``j`` of the second."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Self:
        """Run k-means on each half of the vectors in a shuffled sample, using its first rows as initial centroids."""
        return cls(
            *(
                _kmeans(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        left, right = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def nearest_cells(self, query: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest cells by summed distance, using a heap to avoid scanning every cell."""
        distances = self._half_distances(query)
        rows, columns = (np.argsort(half, kind="stable") for half in distances)
        row_distances = distances[0][rows].tolist()
        column_distances = distances[1][columns].tolist()
        size = len(column_distances)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        visited = []
        for _ in range(min(num_probes, self.cell_count)):
            _, row, column = heapq.heappop(frontier)
            visited.append(row * size + column)
            if column + 1 < size:
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < size:
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
        row_ranks, column_ranks = np.divmod(visited, size)
        return rows[row_ranks] * size + columns[column_ranks]

    def visits_to_reach(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of probes needed to guarantee that the query reaches each of ``cells``."""
        cell_distances = np.add.outer(*self._half_distances(query)).ravel()
        return np.searchsorted(
            np.sort(cell_distances), cell_distances[cells], side="right"
        )

    def _half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return negated inner products per codebook. Like squared distances, they are additive across the halves."""
        left, right = np.array_split(query, 2)
        return -(self.first @ left), -(self.second @ right)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(half_squared_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_STEPS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [
                np.bincount(assignments, coordinates, len(centroids))
                for coordinates in points.T
            ]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
