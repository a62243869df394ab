"""Executor-side nearest-centroid assignment for batches of vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from shelfrank.functions.matrices import scatter_add_rows, row_slices
from shelfrank.functions.vectors import normalize_rows

# Values are rounded to multiples of 1/QUANTIZATION_SCALE. Their products are then exact in float32, so
# centroid assignment is deterministic across batches, tasks and machines.
QUANTIZATION_SCALE = 2048

_REGION_ITERATIONS = 5


def quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Quantize vectors with norm at most 1 to integer units of ``1 / QUANTIZATION_SCALE``."""
    return np.rint(vectors * QUANTIZATION_SCALE).astype(np.float32)


def iter_centroid_scores(
    vectors: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield vector-to-centroid scores (higher is closer) in consecutive row chunks of bounded size."""
    points, centres = quantize_vectors(vectors), quantize_vectors(centres)
    half_squared_norms = np.einsum("ij,ij->i", centres, centres) / 2
    return (
        points[rows] @ centres.T - half_squared_norms
        for rows in row_slices(len(points), len(centres))
    )


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid, using exhaustive search."""
    return np.concatenate(
        [scores.argmax(axis=1) for scores in iter_centroid_scores(vectors, centres)]
    ).astype(np.int32)


def _normalized_centroids(vectors: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
    sums = np.zeros((cluster_ids.max() + 1, vectors.shape[1]))
    scatter_add_rows(sums, cluster_ids, quantize_vectors(vectors))
    return normalize_rows(sums)


def cluster_centroids(centres: np.ndarray) -> np.ndarray:
    """Cluster n unit-length centroids into about sqrt(n) regions and return each centroid's region id."""
    region_centroids = centres[:: math.isqrt(len(centres))]
    for _ in range(_REGION_ITERATIONS):
        _, region_ids = np.unique(
            nearest_centre(centres, region_centroids), return_inverse=True
        )
        region_centroids = _normalized_centroids(centres, region_ids)
    return region_ids
