"""Detect dense clusters of near-duplicates that can be linked without pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a centroid all match each
other. Intra-cluster link counts therefore follow from the cluster size alone, and an outside vector
can match a member only if it is within 1.5 times the threshold angle of the centroid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Minimum sampled members for a cluster to be handled separately, and the number of candidate
# centroids to try. These tune performance and do not determine which vectors match.
MIN_SAMPLED_MEMBERS = 32
CANDIDATE_CENTRES = 1024

# Keeps both bounds conservative under floating-point rounding.
COSINE_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Unit-length cluster centroids and the maximum `angle` at which two vectors match."""

    centres: np.ndarray
    angle: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float) -> DenseClusters:
        """Greedily detect dense clusters in a random `sample` of unit vectors."""
        centroids = []
        unassigned = np.ones(len(sample), bool)
        for candidate in sample[:CANDIDATE_CENTRES]:
            is_neighbour = unassigned & (sample @ candidate >= threshold)
            if is_neighbour.sum() >= MIN_SAMPLED_MEMBERS:
                vector_sum = sample[is_neighbour].sum(axis=0)
                centroids.append(vector_sum / np.linalg.norm(vector_sum))
                unassigned &= ~is_neighbour
        return cls(np.reshape(centroids, (-1, sample.shape[1])), math.acos(threshold))

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign unit vectors to clusters and return two masks of shape (vectors, clusters).

        The first marks each vector's assigned cluster, if any. The second marks the other clusters
        that may contain a match.
        """
        similarity = vectors @ self.centres.T
        in_radius = similarity >= math.cos(self.angle / 2) + COSINE_MARGIN
        assigned = in_radius & (in_radius.cumsum(axis=1) == 1)
        return assigned, ~assigned & (
            similarity >= math.cos(1.5 * self.angle) - COSINE_MARGIN
        )
