"""Local search that swaps one selected point at a time to increase the selection's sum of pairwise distances."""

from __future__ import annotations

import numpy as np

from tallyspan.kernels.batches import Block, distinct, take
from tallyspan.kernels.distances import squared_distance_matrix


def best_newcomers(points: Block, chosen: Block, tolerance: float, limit: int) -> Block:
    """Return up to ``limit`` points whose best swap increases the sum by more than the relative ``tolerance``.

    Each row includes its ``gain`` and the index in ``chosen`` that it ``replaces``. Rows are sorted by descending gain.
    """
    distance_sums = np.sqrt(squared_distance_matrix(chosen["v"], chosen["v"])).sum(
        axis=1
    )
    distances = np.sqrt(squared_distance_matrix(chosen["v"], points["v"]))
    gains = distances.cumsum(axis=0)[-1] - distances - distance_sums[:, None]
    best_gains = gains.max(axis=0)
    rows = np.flatnonzero(
        (best_gains > tolerance * distance_sums.sum() / 2)
        & ~np.isin(points["id"], chosen["id"])
    )
    rows = rows[np.argsort(-best_gains[rows], kind="stable")[:limit]]
    return {
        **take(points, rows),
        "replaces": gains[:, rows].argmax(axis=0),
        "gain": best_gains[rows],
    }


def swap_until_converged(chosen: Block, candidates: Block, tolerance: float) -> Block:
    """Repeatedly apply the best swap within a small candidate pool until no improving swap remains."""
    pool = distinct(chosen, candidates)
    while len((best_swap := best_newcomers(pool, chosen, tolerance, 1))["id"]):
        chosen = distinct(
            take(chosen, np.arange(len(chosen["id"])) != best_swap["replaces"][0]),
            best_swap,
        )
    return chosen
