"""Greedy farthest-pair matching within one block or tile.

Pairs are ranked by distance, then by the lower id, then by the higher id. A greedy selection of ``p`` pairs
removes at most ``2p - 2`` points before its last step, so among any ``2p - 1`` disjoint alternatives at least
one is still available. This module calls that number the *depth*.
"""

from __future__ import annotations

import numpy as np

from tallyspan.kernels.batches import Block, concat_blocks, distinct, take
from tallyspan.kernels.distances import find_farthest, mean_distance, squared_distances

_SEARCH_BATCH_SIZE = 128


def get_selection_depth(k: int) -> int:
    """Return the depth of a greedy selection of ``k`` points."""
    return max(1, k // 2 * 2 - 1)


def farthest_pair(points: Block) -> dict[str, list]:
    """Return the block's farthest pair as ``i, j, d2``. A single point gives null ids and distance 0."""
    pairs = _match_within(points, 1)
    if not pairs:
        return {"i": [None], "j": [None], "d2": [0.0]}
    low, high, d2 = pairs[0]
    return {"i": [points["id"][low]], "j": [points["id"][high]], "d2": [d2]}


def pick_diverse(points: Block, n_points: int, k: int) -> dict:
    """Greedily select up to ``k`` points from a group of ``n_points``. ``points`` must include every candidate."""
    pairs = _match_within(points, k // 2) if n_points > k else []
    selected_rows = [row for low, high, _ in pairs for row in (low, high)]
    size = min(k, n_points)
    selected_rows += sorted(set(range(size)) - set(selected_rows))[
        : size - len(selected_rows)
    ]
    selected = take(points, selected_rows)
    return {
        **selected,
        "step": np.arange(1, size + 1),
        "avg_distance": [mean_distance(selected)] * size,
    }


def distance_floor(points: Block, depth: int) -> dict[str, list[float]]:
    """Return a lower bound on the distance of every pair selected from any superset of ``points``."""
    pairs = _match_within(points, depth)
    return {"floor": [float(np.sqrt(pairs[-1][2])) if len(pairs) == depth else 0.0]}


def rough_shape(points: Block) -> dict:
    """Return the ``centroid``, and whether all points are too far from it for centroid-based pruning to drop any pair."""
    centroid = (points["v"] / len(points["v"])).sum(axis=0)
    min_d2 = squared_distances(points["v"], centroid).min()
    return {
        "centroid": centroid[None],
        "is_hollow": [bool(4 * min_d2 >= farthest_pair(points)["d2"][0])],
    }


def contending_pairs(points: Block, others: Block | None, depth: int) -> Block:
    """Return a tile's candidate pairs for the greedy selection over the whole group.

    A candidate pair is at least as far apart as the last of the tile's ``depth`` greedy pairs. It therefore
    shares an endpoint with one of them, and is among that endpoint's top ``depth`` pairs.
    """
    tile = points if others is None else distinct(points, others)
    ids = tile["id"]
    coordinates = np.asfortranarray(tile["v"])
    left = ids.searchsorted(points["id"])
    right = left if others is None else ids.searchsorted(others["id"])
    matched = _greedy_match(tile["v"], left, right, depth)
    lower_bound = matched[-1][2] if len(matched) == depth else 0.0

    candidates = [{"i": ids[:0], "j": ids[:0], "d2": np.empty(0)}]
    for endpoint in (row for low, high, _ in matched for row in (low, high)):
        neighbors = right[right != endpoint] if endpoint in left else left
        d2 = squared_distances(coordinates, coordinates[endpoint])
        neighbors = neighbors[d2[neighbors] >= lower_bound]
        best = neighbors[np.argsort(-d2[neighbors], kind="stable")[:depth]]
        candidates.append(
            {
                "i": ids[np.minimum(endpoint, best)],
                "j": ids[np.maximum(endpoint, best)],
                "d2": d2[best],
            }
        )
        # All candidate pairs for this endpoint have been emitted.
        left = left[left != endpoint]
        right = right[right != endpoint]
    return concat_blocks(*candidates)


def _match_within(points: Block, n_pairs: int) -> list[tuple[int, int, float]]:
    rows = np.arange(len(points["id"]))
    return _greedy_match(points["v"], rows, rows, n_pairs)


def _greedy_match(
    coordinates: np.ndarray, left: np.ndarray, right: np.ndarray, n_pairs: int
) -> list[tuple[int, int, float]]:
    """Greedily match two sets of rows into disjoint pairs, returned as ``(lower row, higher row, d2)``.

    Each row caches its farthest neighbor. Once that neighbor is matched, the cached distance is only an upper
    bound, and it is recomputed lazily when that bound is among the largest.
    """
    farthest = np.zeros(len(coordinates), dtype=np.int64)
    max_d2 = np.zeros(len(coordinates))
    is_matched = np.zeros(len(coordinates), dtype=bool)
    pairs, to_refresh = [], left
    while len(pairs) < n_pairs and len(left) and len(right):
        if len(to_refresh):
            indices, max_d2[to_refresh] = find_farthest(
                coordinates[to_refresh], coordinates[right]
            )
            farthest[to_refresh] = right[indices]
        best = left[(max_d2[left] == max_d2[left].max()) & (farthest[left] != left)]
        if is_matched[farthest[best]].any():
            stale = left[is_matched[farthest[left]]]
            to_refresh = stale[
                max_d2[stale] >= np.sort(max_d2[stale])[-_SEARCH_BATCH_SIZE:][0]
            ]
        elif len(best):
            low, high = min(
                zip(np.minimum(best, farthest[best]), np.maximum(best, farthest[best]))
            )
            pairs.append((low, high, max_d2[best[0]]))
            is_matched[[low, high]] = True
            left, right, to_refresh = (
                left[~is_matched[left]],
                right[~is_matched[right]],
                left[:0],
            )
        else:
            break
    return pairs
