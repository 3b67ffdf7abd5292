"""Overlapping clusters of unit vectors.

Each half of a vector has its own k-means centers, and a cluster is a pair of centers, one from each half. A few
thousand centers thus define millions of clusters. See Babenko and Lempitsky, "The inverted multi-index", 2012.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

_LLOYD_ITERATIONS = 8

# Distances are computed for this many vectors at a time.
_BATCH_ROWS = 1024


def normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """Convert finite, non-zero vectors of the same dimension to a matrix of L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_batches_by_width(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and normalized vectors in bounded batches, grouped by dimension."""
    widths = vectors.value_lengths().to_numpy()
    for width in np.unique(widths):
        indices = np.flatnonzero(widths == width)
        for batch_indices in np.split(
            indices, range(_BATCH_ROWS, len(indices), _BATCH_ROWS)
        ):
            yield batch_indices, normalize_rows(vectors.take(batch_indices))


def fit_centers(
    sample: pa.ListArray, n_centers: int, threshold: float
) -> list[np.ndarray]:
    """Fit up to ``n_centers`` k-means centers per half, initialized from the first vectors of a shuffled sample.

    A large group of near-duplicates attracts many centers, which would fragment it across clusters. Centers are
    therefore deduplicated if they are as close as the halves of vectors with cosine similarity ``threshold``.
    """
    half_width = (int(np.bincount(sample.value_lengths().to_numpy()).argmax()) + 1) // 2
    subvectors = np.concatenate(
        [
            _split_subvectors(unit_vectors, half_width)
            for _, unit_vectors in iter_batches_by_width(sample)
        ],
        axis=1,
    )
    return [
        _drop_close_centers(
            _run_lloyd(points, points[:n_centers].copy()), 1 - threshold
        )
        for points in subvectors
    ]


def nearest_clusters(
    batches: Iterable[pa.ListArray], centers: Broadcast, overlap: int
) -> Iterator[pa.ListArray]:
    """Yield the ``overlap`` nearest clusters of each vector. Vectors of different dimensions never share a cluster."""
    overlap = min(overlap, math.prod(map(len, centers.value)))
    for vectors in batches:
        clusters = np.empty((len(vectors), overlap), np.int64)
        for batch_indices, unit_vectors in iter_batches_by_width(vectors):
            clusters[batch_indices] = _assign_clusters(
                unit_vectors, centers.value, overlap
            )
        yield pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * overlap, clusters.ravel()
        )


def meeting_rate(
    probes: pa.ListArray, centers: list[np.ndarray], overlap: int, cosine: float
) -> float:
    """Return the fraction of probes that share a cluster with a synthetic neighbor at exactly this cosine similarity.

    Each neighbor is generated by rotating the probe toward another probe.
    """
    shares_cluster = []
    for _, unit_vectors in iter_batches_by_width(probes):
        targets = np.roll(unit_vectors, 1, axis=0)
        orthogonal = targets - unit_vectors * (targets * unit_vectors).sum(
            axis=1, keepdims=True
        )
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        neighbors = cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
        probe_clusters = _assign_clusters(unit_vectors, centers, overlap)
        neighbor_clusters = _assign_clusters(neighbors, centers, overlap)
        shares_cluster.append(
            (probe_clusters[:, :, None] == neighbor_clusters[:, None, :]).any(
                axis=(1, 2)
            )
        )
    return float(np.concatenate(shares_cluster).mean())


def _assign_clusters(
    unit_vectors: np.ndarray, centers: list[np.ndarray], overlap: int
) -> np.ndarray:
    (n_first, half_width), n_second = centers[0].shape, len(centers[1])
    costs = map(
        _compute_assignment_costs, _split_subvectors(unit_vectors, half_width), centers
    )
    (first_ids, first_costs), (second_ids, second_costs) = (
        _select_lowest_costs(half_costs, overlap) for half_costs in costs
    )
    cluster_ids = (first_ids[:, :, None] * n_second + second_ids[:, None, :]).reshape(
        len(unit_vectors), -1
    )
    best_indices, _ = _select_lowest_costs(
        (first_costs[:, :, None] + second_costs[:, None, :]).reshape(
            len(unit_vectors), -1
        ),
        overlap,
    )
    return (
        np.take_along_axis(cluster_ids, best_indices, axis=1)
        + unit_vectors.shape[1] * n_first * n_second
    )


def _split_subvectors(unit_vectors: np.ndarray, half_width: int) -> np.ndarray:
    """Split vectors into even and odd dimensions, truncated or zero-padded to ``half_width`` for clustering only."""
    resized = np.zeros((len(unit_vectors), 2 * half_width), np.float32)
    resized[:, : unit_vectors.shape[1]] = unit_vectors[:, : 2 * half_width]
    return np.stack([resized[:, ::2], resized[:, 1::2]])


def _run_lloyd(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    for _ in range(_LLOYD_ITERATIONS):
        assignments = np.concatenate(
            [
                _compute_assignment_costs(batch, centers).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centers)
        sizes = np.bincount(assignments, minlength=len(centers))
        np.add.at(sums, assignments, points)
        centers[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers


def _drop_close_centers(centers: np.ndarray, min_squared_distance: float) -> np.ndarray:
    is_close = (
        _compute_assignment_costs(centers, centers)
        + np.square(centers).sum(axis=1)[:, None]
        <= min_squared_distance
    )
    selected_indices = []
    for i in range(len(centers)):
        if not is_close[i, selected_indices].any():
            selected_indices.append(i)
    return centers[selected_indices]


def _compute_assignment_costs(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute squared distances, omitting each point's squared norm since it is the same for all centers."""
    return np.square(centers).sum(axis=1) - 2 * points @ centers.T


def _select_lowest_costs(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best_indices = np.argpartition(costs, min(k, costs.shape[1]) - 1, axis=1)[:, :k]
    return best_indices, np.take_along_axis(costs, best_indices, axis=1)
