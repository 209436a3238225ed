"""Nearest-centroid search for integer vectors, pruning most distance computations with Ptolemy's inequality.

For a point x, a centroid c and two pivots p and s, the inequality gives (Hetland, 2009)

    d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s).

Pivots are fixed, so point-to-pivot distances are computed once and reused in every iteration.
"""

from dataclasses import dataclass

import numpy as np

# Cached distances are 32-bit floats. Bounds are relaxed by 16 times their relative rounding error.
CACHE_DTYPE = "<f4"
_BOUND_TOLERANCE = 2.0**-20
# Each pivot is paired with this many immediately preceding pivots.
_PARTNERS = 2


@dataclass(frozen=True)
class NearestCentroids:
    """Each point's nearest centroid and squared distance, plus the number of exact distances computed."""

    clusters: np.ndarray
    distances: np.ndarray
    checked: int


@dataclass(frozen=True)
class Pivots:
    """Distinct reference points, paired in a fixed way to compute distance lower bounds."""

    points: np.ndarray

    @classmethod
    def far_apart(cls, candidates: np.ndarray, count: int) -> "Pivots":
        """Select up to ``count`` pivots from the candidates by farthest-first traversal."""
        selected = [0]
        min_distances = _pairwise_distances(candidates, candidates[:1])[:, 0]
        while len(selected) < count and min_distances.any():
            selected.append(int(min_distances.argmax()))
            min_distances = np.minimum(
                min_distances,
                _pairwise_distances(candidates, candidates[selected[-1:]])[:, 0],
            )
        return cls(candidates[selected])

    def distances_from(self, points: np.ndarray) -> np.ndarray:
        """Return the distance matrix to cache, with one row per point and one column per pivot."""
        return _pairwise_distances(points, self.points).astype(CACHE_DTYPE)

    def pairs(self) -> list[tuple[int, int, float]]:
        """Return the two indices and the distance for each pivot pair."""
        distances = _pairwise_distances(self.points, self.points)
        return [
            (p, s, distances[p, s])
            for s in range(len(distances))
            for p in range(max(s - _PARTNERS, 0), s)
        ]


class CentroidSearch:
    """Nearest-centroid search for one iteration, with precomputed centroid-to-pivot distances."""

    def __init__(self, centroids: np.ndarray, pivots: Pivots):
        self.centroids = centroids
        self._to_pivots = _pairwise_distances(centroids, pivots.points)
        self._pairs = pivots.pairs()

    def lower_bounds(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance between each point and each centroid."""
        pivot_distances = pivot_distances.astype(float)
        bounds = np.zeros((len(pivot_distances), len(self.centroids)))
        for p, s, pair_distance in self._pairs:
            left_term = np.outer(
                pivot_distances[:, p], self._to_pivots[:, s] / pair_distance
            )
            right_term = np.outer(
                pivot_distances[:, s], self._to_pivots[:, p] / pair_distance
            )
            np.maximum(
                bounds,
                np.abs(left_term - right_term)
                - _BOUND_TOLERANCE * (left_term + right_term),
                out=bounds,
            )
        return bounds

    def nearest(
        self, points: np.ndarray, pivot_distances: np.ndarray
    ) -> NearestCentroids:
        """Find each point's nearest centroid, starting from the one with the smallest lower bound.

        Only centroids that could be at least as close are checked. Ties go to the lowest centroid index.
        """
        points, centroids = _promote_to_safe_dtype(points, self.centroids)
        bounds = self.lower_bounds(pivot_distances)
        initial_clusters = bounds.argmin(axis=1)
        clusters = initial_clusters.copy()
        best_sq_dists = _squared_norms(points - centroids[initial_clusters])
        n_checked = len(points)
        for cluster_id, centroid in enumerate(centroids):
            search_radius = np.sqrt(best_sq_dists.astype(float)) * (
                1 + _BOUND_TOLERANCE
            )
            rows = np.flatnonzero(
                (bounds[:, cluster_id] <= search_radius)
                & (initial_clusters != cluster_id)
            )
            sq_dists = _squared_norms(points[rows] - centroid)
            is_better = (sq_dists < best_sq_dists[rows]) | (
                sq_dists == best_sq_dists[rows]
            ) & (cluster_id < clusters[rows])
            clusters[rows[is_better]], best_sq_dists[rows[is_better]] = (
                cluster_id,
                sq_dists[is_better],
            )
            n_checked += len(rows)
        return NearestCentroids(clusters, best_sq_dists, n_checked)


def compute_cluster_sums(
    points: np.ndarray, clusters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids of non-empty clusters, their sizes, and the sums of their points as Python integers."""
    (points,) = _promote_to_safe_dtype(points)
    order = np.argsort(clusters, kind="stable")
    cluster_ids, start_indices, sizes = np.unique(
        clusters[order], return_index=True, return_counts=True
    )
    return (
        cluster_ids,
        sizes,
        np.add.reduceat(points[order], start_indices).astype(object),
    )


def _pairwise_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    points, targets = _promote_to_safe_dtype(points, targets)
    return np.sqrt(
        np.stack(
            [_squared_norms(points - target) for target in targets], axis=1
        ).astype(float)
    )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=1)


def _promote_to_safe_dtype(*matrices: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cast the matrices to Python integers if a squared distance could overflow int64, else return them unchanged."""
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    fits_int64 = matrices[0].shape[1] * (2 * max_abs) ** 2 < 2**63
    return (
        matrices if fits_int64 else tuple(matrix.astype(object) for matrix in matrices)
    )
