"""Equal-average equal-variance nearest-centroid search (Lee and Chen, 1994) in integer arithmetic.

For a vector x with d components, let S = sum(x) and R = sqrt(d * sum(x**2) - S**2). These are its
mean and standard deviation, each multiplied by d. For any two vectors,

    d * (squared distance)  >=  (S - S')**2 + (R - R')**2.

Centroids are therefore sorted by S and visited outward from the vector's own S. The search stops
once the first term alone rules out matching the best distance. Until then, the full lower bound
prunes individual centroids, and exact distances are computed only for the rest. Square roots are
floored and their difference is reduced by one, so rounding never prunes a nearest or tied centroid.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class CentroidMatches(NamedTuple):
    """Each vector's nearest centroid index, squared distance and count of distance evaluations."""

    clusters: np.ndarray
    distances: np.ndarray
    measured: np.ndarray


def find_nearest_centroids(
    vectors: np.ndarray, centroids: Sequence[Sequence[int]]
) -> CentroidMatches:
    """Find the nearest centroid for each row of ``vectors``, breaking ties by lowest index."""
    vectors, centroids = upcast_to_avoid_overflow(
        vectors, np.array(centroids, np.int64)
    )
    num_centroids, dimensions = centroids.shape
    cluster_ids = np.argsort(centroids.sum(axis=1), kind="stable")
    centroids = centroids[cluster_ids]
    (sums, deviations), (centroid_sums, centroid_deviations) = _compute_moments(
        vectors
    ), _compute_moments(centroids)

    clusters = np.full(len(vectors), num_centroids)
    eval_counts = np.zeros(len(vectors), np.int64)
    distances = np.zeros(len(vectors), vectors.dtype)
    active_rows = np.arange(len(vectors))
    right = np.searchsorted(centroid_sums, sums)
    # Invariant: each vector has visited the ``num_visited`` centroids just before ``right``.
    for num_visited in range(num_centroids):
        left = right - num_visited - 1
        left_gap = sums[active_rows] - centroid_sums.take(left, mode="clip")
        right_gap = centroid_sums.take(right, mode="clip") - sums[active_rows]
        use_right = (left < 0) | ((right < num_centroids) & (right_gap < left_gap))
        indices = np.where(use_right, right, left)

        mean_term = np.where(use_right, right_gap, left_gap) ** 2
        deviation_term = (
            np.maximum(
                abs(deviations[active_rows] - centroid_deviations[indices]) - 1, 0
            )
            ** 2
        )
        threshold = dimensions * distances[active_rows]
        is_active = (mean_term <= threshold) | (num_visited == 0)
        is_candidate = (mean_term + deviation_term <= threshold) | (num_visited == 0)

        rows = active_rows[is_candidate]
        indices = indices[is_candidate]
        exact_distances = ((vectors[rows] - centroids[indices]) ** 2).sum(axis=1)
        wins_tie = (exact_distances == distances[rows]) & (
            cluster_ids[indices] < clusters[rows]
        )
        is_better = (exact_distances < distances[rows]) | wins_tie | (num_visited == 0)
        clusters[rows[is_better]], distances[rows[is_better]] = (
            cluster_ids[indices[is_better]],
            exact_distances[is_better],
        )
        eval_counts[rows] += 1

        active_rows = active_rows[is_active]
        right = (right + use_right)[is_active]
        if not len(active_rows):
            break
    return CentroidMatches(clusters, distances, eval_counts)


def upcast_to_avoid_overflow(*matrices: np.ndarray) -> list[np.ndarray]:
    """Return the matrices, upcast to Python integers if the search could overflow 64 bits."""
    limit = 2**29 // matrices[0].shape[1]
    fits_int64 = all(
        -limit < m.min(initial=0) and m.max(initial=0) < limit for m in matrices
    )
    return [matrix if fits_int64 else matrix.astype(object) for matrix in matrices]


def _compute_moments(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = matrix.sum(axis=1)
    scaled_variances = matrix.shape[1] * (matrix * matrix).sum(axis=1) - sums * sums
    return sums, np.array(
        list(map(math.isqrt, scaled_variances.tolist())), matrix.dtype
    )
