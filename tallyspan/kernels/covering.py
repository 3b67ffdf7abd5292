"""Greedy covering of weighted grid cells, and per-block histograms of distances to the nearest center."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyspan.kernels.batches import Block, concat_blocks
from tallyspan.kernels.distances import find_nearest, squared_distances

# Ratio between the widths of consecutive histogram bins.
_BAND_GROWTH = 1.005


def greedy_cover(
    candidates: Block, weights: np.ndarray, offsets: np.ndarray, reach: float
) -> Iterator[tuple[int, int]]:
    """Repeatedly yield the index of the candidate with the most uncovered weight in its ball, and that weight.

    Ties are broken by ``id``. ``weights[i, j]`` is the weight at ``offsets[j]`` from candidate ``i``'s ``cell``.
    A selected candidate covers everything within squared distance ``reach``.
    """
    cells, weights, gains = candidates["cell"], weights.copy(), weights.sum(axis=1)
    id_order = np.argsort(candidates["id"])
    margin = np.sqrt(reach) + np.abs(offsets).max()
    while gains.any():
        selected = int(id_order[gains[id_order].argmax()])
        yield selected, int(gains[selected])
        neighbors = np.flatnonzero(
            np.abs(cells - cells[selected]).max(axis=1) <= margin
        )
        weights[neighbors] *= (
            squared_distances(
                (cells[neighbors] - cells[selected])[:, None], -offsets[None]
            )
            > reach
        )
        gains[neighbors] = weights[neighbors].sum(axis=1)


def distance_bands(points: Block, solutions: list[np.ndarray]) -> Block:
    """Return a log-scale histogram of distances to the nearest center for each set of centers."""
    histograms = []
    for solution_index, centers in enumerate(solutions):
        distances = (
            np.sqrt(find_nearest(points["v"], centers)[1]) + np.finfo(float).tiny
        )
        bins, counts = np.unique(
            np.floor(np.log(distances) / np.log(_BAND_GROWTH)), return_counts=True
        )
        histograms.append(
            {"solution": np.full(len(bins), solution_index), "band": bins, "n": counts}
        )
    return concat_blocks(*histograms)
