"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector is quantised with its own codebook. A pair of centroids defines a cell, so two
small codebooks give a fine grid. A vector's distance to a cell is the sum of the two half distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

KMEANS_STEPS = 12

# Maximum vectors per block, which bounds the memory used for centroid distances.
BLOCK_ROWS = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Index with two equal-sized codebooks. Centroid pair (i, j) maps to cell `i * size + j`."""

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> MultiIndex:
        """Fit `size` k-means centroids to each vector half. `sample` must be in random order."""
        return cls(
            tuple(_fit_kmeans(half, size) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def size(self) -> int:
        """The number of centroids in each codebook."""
        return len(self.codebooks[0])

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's nearest cell, then its second nearest, and so on.

        This is a vectorised multi-sequence algorithm. With both codebooks sorted by distance, the
        visited cells form a prefix of each grid row, and the nearest frontier cell is visited next.
        """
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            dist.astype(np.float32)
            for dist in map(_compute_centroid_distances, halves, self.codebooks)
        ]
        first_order, second_order = (
            np.argsort(dist, axis=1, kind="stable").astype(np.int32)
            for dist in distances
        )
        first_dist, second_dist = (np.sort(dist, axis=1) for dist in distances)
        second_dist = np.pad(second_dist, [(0, 0), (0, 1)], constant_values=np.inf)
        indices = np.arange(len(vectors))
        next_column = np.zeros(first_dist.shape, np.int32)
        frontier = first_dist + second_dist[:, :1]
        for _ in range(self.size**2):
            row = frontier.argmin(axis=1)
            column = next_column[indices, row]
            yield first_order[indices, row] * self.size + second_order[indices, column]
            next_column[indices, row] = column + 1
            frontier[indices, row] = (
                first_dist[indices, row] + second_dist[indices, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the `num_probes` nearest cells per vector, starting with its assigned cell."""
        parts = (
            list(islice(self.traverse(block), num_probes))
            for block in _split_into_blocks(vectors)
        )
        return np.concatenate([np.stack(part, axis=1) for part in parts])

    def cells_for_recall(
        self, left: np.ndarray, right: np.ndarray, recall: float
    ) -> int:
        """Return the number of cells to probe per vector to reach `recall` on the given pairs.

        A pair is retrieved when either vector probes the other's assigned cell.
        """
        is_retrieved = np.zeros(len(left), bool)
        for num_probes, cells in enumerate(
            zip(self.traverse(left), self.traverse(right)), 1
        ):
            if num_probes == 1:
                assigned_cells = cells
            is_retrieved |= (cells[0] == assigned_cells[1]) | (
                cells[1] == assigned_cells[0]
            )
            if is_retrieved.sum() >= recall * len(is_retrieved):
                return num_probes
        return self.size**2


def _split_into_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // BLOCK_ROWS + 1)


def _compute_centroid_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(KMEANS_STEPS):
        labels = np.concatenate(
            [
                _compute_centroid_distances(p, centroids).argmin(axis=1)
                for p in _split_into_blocks(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
