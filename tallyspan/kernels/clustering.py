"""Per-block partial aggregates for one k-means centroid update."""

from __future__ import annotations

import numpy as np

from tallyspan.kernels.batches import Block
from tallyspan.kernels.distances import find_nearest


def cluster_sums(points: Block, centers: np.ndarray) -> Block:
    """Return a flattened matrix with one row per center: point count, sum of squared distances and sum of offsets."""
    labels, d2 = find_nearest(points["v"], centers)
    sums = _sum_by_cluster(
        labels,
        np.column_stack([np.ones(len(d2)), d2, points["v"] - centers[labels]]),
        len(centers),
    )
    return {"cell": np.arange(sums.size), "total": sums.ravel()}


def member_sums(points: Block, centers: Block) -> Block:
    """Return the center ``id``, point count ``n`` and vector sum ``v`` of each non-empty cluster."""
    center_indices, labels, counts = np.unique(
        find_nearest(points["v"], centers["v"])[0],
        return_inverse=True,
        return_counts=True,
    )
    return {
        "id": centers["id"][center_indices],
        "n": counts,
        "v": _sum_by_cluster(labels, points["v"], len(center_indices)),
    }


def _sum_by_cluster(
    labels: np.ndarray, vectors: np.ndarray, n_clusters: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(labels, coordinate, n_clusters) for coordinate in vectors.T]
    )
