"""Prune a block to the points that can belong to a farthest pair, regardless of what other blocks contain."""

from __future__ import annotations

import numpy as np

from tallyspan.kernels.batches import Block, take
from tallyspan.kernels.matching import get_selection_depth

_MIN_POINTS_TO_PRUNE = 64

# Keep points within this margin of the hull, relative to the global maximum absolute coordinate. Their distances
# might tie with those of hull points in floating point.
_HULL_MARGIN = 1e-13

# Any chain of input points is a conservative approximation of the hull, so it is safe to stop before convergence.
_MAX_HULL_ITERATIONS = 64


def thin(points: Block, k: int, extent: float) -> Block:
    """Drop points that no greedy selection of ``k`` can include, adding their ``weight`` to a retained point.

    Drops duplicates beyond the first ``k`` and, in 2D, points inside more convex hull layers than the selection
    depth. The ``k`` smallest ids are retained to supply the last point when ``k`` is odd.
    No coordinate in any block may exceed ``extent`` in absolute value.
    """
    coordinates = points["v"]
    weight = points.get("weight", np.ones(len(coordinates), dtype=np.int64))
    if len(coordinates) <= max(k, _MIN_POINTS_TO_PRUNE):
        return {**points, "weight": weight}

    order = np.lexsort(coordinates.T[::-1])
    keep_mask = np.ones(len(order), dtype=bool)
    keep_mask[order[k:]] = (coordinates[order[k:]] != coordinates[order[:-k]]).any(
        axis=1
    )
    # Outside this range, squared distances may underflow or overflow and produce ties.
    if coordinates.shape[1] == 2 and 1e-100 < extent < 1e100:
        interior = order[keep_mask[order]]
        for _ in range(get_selection_depth(k)):
            if len(interior):
                interior = interior[
                    _is_inside_hull(*coordinates[interior].T, _HULL_MARGIN * extent)
                ]
        keep_mask[interior] = False
    keep_mask[:k] = True

    retained = take({**points, "weight": weight}, keep_mask)
    retained["weight"][0] += weight[~keep_mask].sum()
    return retained


def _is_inside_hull(x: np.ndarray, y: np.ndarray, margin: float) -> np.ndarray:
    """Return a mask of points more than ``margin`` inside their convex hull. Input must be sorted by ``x``, then ``y``."""
    first = np.flatnonzero(np.diff(x, prepend=-np.inf))
    last = np.append(first[1:], len(x)) - 1
    is_inside = np.ones(len(x), dtype=bool)
    for height, top in ((y, last), (-y, first)):
        hull = _compute_upper_hull(x[top], height[top])
        for shift in (-margin, margin):
            is_inside &= height + margin < np.interp(
                x + shift, *hull, left=-np.inf, right=-np.inf
            )
    return is_inside


def _compute_upper_hull(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the upper hull by repeatedly dropping points on or below the line between their neighbors."""
    for _ in range(_MAX_HULL_ITERATIONS):
        dx, dy = np.diff(x), np.diff(y)
        is_vertex = np.ones(len(x), dtype=bool)
        is_vertex[1:-1] = dy[:-1] * dx[1:] > dy[1:] * dx[:-1]
        if is_vertex.all():
            break
        x, y = x[is_vertex], y[is_vertex]
    return x, y
