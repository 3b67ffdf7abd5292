"""Pairwise distances between blocks of points.

Matrix multiplication computes all distances in a tile quickly but adds rounding error, and one flipped
comparison changes every later step of a greedy selection. It is therefore only used as a prefilter: any
candidate within the error bound of the best one is recomputed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyspan.kernels.batches import Block

# Distance matrix chunks are sized to fit in the CPU cache.
_CHUNK_CELLS = 1 << 16
_CHUNK_COLUMNS = 1024

# Up to these sizes, NumPy call overhead outweighs the arithmetic that an optimization would save.
_SMALL_INPUT_TERMS = 1 << 13
_SMALL_INPUT_POINTS = 200

# An approximate distance at least this many times its error bound is accurate enough to sum.
_MIN_DISTANCE_TO_ERROR_RATIO = 1e9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact squared distances along the last axis, summing terms from left to right."""
    n_dims = a.shape[-1]
    if n_dims > 4 and np.broadcast(a, b).size <= _SMALL_INPUT_TERMS:
        return np.square(a - b).cumsum(axis=-1)[..., -1]
    total = np.square(a[..., 0] - b[..., 0])
    for dim in range(1, n_dims):
        difference = a[..., dim] - b[..., dim]
        total += np.square(difference, out=difference)
    return total


def squared_distance_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact squared distances from each row of ``a`` to each row of ``b``."""
    return squared_distances(a[:, None, :], np.asfortranarray(b)[None, :, :])


def find_nearest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``a``, return the index of the first nearest row of ``b`` and its exact squared distance."""
    return _find_best_matches(a, b, 1.0)


def find_farthest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``a``, return the index of the first farthest row of ``b`` and its exact squared distance."""
    return _find_best_matches(a, b, -1.0)


def list_pairs(points: Block, others: Block | None = None) -> Block:
    """Return every pair in a tile as ``i, j, d2``, lower id first."""
    right_points = points if others is None else others
    d2 = squared_distance_matrix(points["v"], right_points["v"])
    left, right = np.broadcast_arrays(points["id"][:, None], right_points["id"])
    mask = left < right if others is None else left != right
    return {
        "i": np.minimum(left, right)[mask],
        "j": np.maximum(left, right)[mask],
        "d2": d2[mask],
    }


def sum_distances(points: Block, others: Block | None = None) -> dict[str, list[float]]:
    """Return a tile's ``total`` pairwise distance and its maximum squared distance, ``max_d2``.

    A point with a ``weight`` counts as that many duplicate points.
    """
    a, weight_a = _merge_duplicate_points(points)
    b, weight_b = (a, weight_a) if others is None else _merge_duplicate_points(others)
    total = max_d2 = 0.0
    for columns in _iter_slices(len(b), _CHUNK_COLUMNS):
        for rows, d2, error in _iter_distance_chunks(a, b[columns], 1.0):
            chunk_max = d2.max()
            if error is not None:
                _recompute_exact_distances(
                    d2,
                    d2 < _MIN_DISTANCE_TO_ERROR_RATIO * error.max(),
                    a[rows],
                    b[columns],
                )
                if chunk_max + error.max() >= max_d2:
                    _recompute_exact_distances(
                        d2, d2 >= chunk_max - 2 * error.max(), a[rows], b[columns]
                    )
                    chunk_max = d2.max()
            max_d2 = max(max_d2, chunk_max)
            total += weight_a[rows] @ np.sqrt(d2, out=d2) @ weight_b[columns]
    return {"total": [total / 2 if others is None else total], "max_d2": [max_d2]}


def sample_distances(points: Block, remote: Block) -> dict[str, list]:
    """Compute a random block's partial aggregates for estimating its group's mean distance.

    Pairs that include one of the group's outliers, ``remote``, are summed. Pairs of inliers give a sample mean and
    its variance, which are scaled so that they can be summed across blocks.
    """
    is_outlier = np.isin(points["id"], remote["id"])
    outlier_distance_sums = np.sqrt(
        squared_distance_matrix(points["v"], remote["v"])
    ).sum(axis=1)
    inliers = points["v"][~is_outlier]
    distances = np.sqrt(squared_distance_matrix(inliers, inliers))
    n_inliers = len(inliers)
    n_pairs = n_inliers * (n_inliers - 1) // 2
    variance = 0.0
    if n_inliers > 3:
        # U-centering (Szekely and Rizzo, 2014) removes per-point effects, leaving only the variance from random pairing.
        row_effects = distances.sum(axis=1) / (n_inliers - 2)
        residuals = (
            distances
            - row_effects[:, None]
            - row_effects
            + row_effects.sum() / (n_inliers - 1)
        )
        np.fill_diagonal(residuals, 0)
        variance = np.square(residuals).sum() / (n_inliers * (n_inliers - 3)) / n_pairs
    return {
        "remote_total": [
            outlier_distance_sums.sum() - outlier_distance_sums[is_outlier].sum() / 2
        ],
        "n_inner": [n_inliers],
        "n_paired": [n_inliers if n_pairs else 0],
        "n_sampled": [n_pairs],
        "summed_means": [distances.sum() / max(n_inliers - 1, 1)],
        "summed_variances": [n_inliers**2 * variance],
    }


def mean_distance(points: Block) -> float | None:
    """Return the mean pairwise distance of a small block, or None if it has fewer than two points."""
    n = len(points["id"])
    if n < 2:
        return None
    return sum_distances({"id": points["id"], "v": points["v"]})["total"][0] / (
        n * (n - 1) / 2
    )


def _recompute_exact_distances(
    d2: np.ndarray, mask: np.ndarray, a: np.ndarray, b: np.ndarray
) -> None:
    if mask.any():
        row, column = np.divmod(np.flatnonzero(mask), len(b))
        d2[row, column] = squared_distances(a[row], b[column])


def _find_unique_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct vector's first index and the inverse indices. Duplicates tie, which defeats the prefilter."""
    keys = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    return np.unique(keys, return_index=True, return_inverse=True)[1:]


def _merge_duplicate_points(points: Block) -> tuple[np.ndarray, np.ndarray]:
    vectors = points["v"]
    weight = points.get("weight", np.ones(len(points["v"])))
    if len(vectors) <= _SMALL_INPUT_POINTS:
        return vectors, weight
    first_indices, inverse_indices = _find_unique_vectors(vectors)
    return vectors[first_indices], np.bincount(inverse_indices, weight)


def _find_best_matches(
    a: np.ndarray, b: np.ndarray, sign: float
) -> tuple[np.ndarray, np.ndarray]:
    candidates = (
        np.arange(len(b))
        if min(len(a), len(b)) <= _SMALL_INPUT_POINTS
        else np.sort(_find_unique_vectors(b)[0])
    )
    b = b[candidates]
    matches = np.zeros(len(a), dtype=np.int64)
    scores = np.full(len(a), np.inf)
    for columns in _iter_slices(len(b), _CHUNK_COLUMNS):
        best = np.empty(len(a), dtype=np.int64)
        for rows, chunk, error in _iter_distance_chunks(a, b[columns], sign):
            chunk_best = chunk.argmin(axis=1)
            if error is not None:
                best_cells = np.arange(len(chunk)), chunk_best
                threshold = chunk[best_cells] + 2 * error
                chunk[best_cells] = np.inf
                near_ties = np.flatnonzero(chunk.min(axis=1) <= threshold)
                if len(near_ties):
                    chunk_best[near_ties] = (
                        sign * squared_distance_matrix(a[rows][near_ties], b[columns])
                    ).argmin(axis=1)
            best[rows] = chunk_best + columns.start
        exact_scores = sign * squared_distances(a, b[best])
        is_better = exact_scores < scores
        matches[is_better], scores[is_better] = (
            candidates[best[is_better]],
            exact_scores[is_better],
        )
    return matches, sign * scores


def _iter_distance_chunks(
    a: np.ndarray, b: np.ndarray, sign: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray | None]]:
    """Yield row slices of ``a``, their squared distances to ``b`` times ``sign``, and each row's error bound.

    The bound is None when distances are computed exactly: for small inputs, or if the matrix product could overflow.
    """
    row_slices = _iter_slices(len(a), max(1, _CHUNK_CELLS // len(b)))
    if a.size * len(b) > _SMALL_INPUT_TERMS:
        origin = b.mean(axis=0)
        centered_a, centered_b = a - origin, b - origin
        norms_a = np.einsum("ij,ij->i", centered_a, centered_a)
        norms_b = np.einsum("ij,ij->i", centered_b, centered_b)
        scale = 4 * (a.shape[1] + 4) * (norms_a + norms_b.max())
        if np.isfinite(scale).all():
            error = scale * np.finfo(float).eps + np.finfo(float).tiny
            left = np.column_stack([centered_a, norms_a, np.ones(len(a))])
            right = sign * np.vstack([-2 * centered_b.T, np.ones(len(b)), norms_b])
            return ((rows, left[rows] @ right, error[rows]) for rows in row_slices)
    return (
        (rows, sign * squared_distance_matrix(a[rows], b), None) for rows in row_slices
    )


def _iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))
