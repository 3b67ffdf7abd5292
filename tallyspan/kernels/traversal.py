"""Farthest-first traversal within one block.

Two optional columns control the first step. ``min_d2`` is a point's squared distance to the nearest existing
center, and the point with the highest ``priority`` is selected first. With neither, the smallest id is.

A *guess* is a speculative traversal: a block of centers with their ``step``, whose confirmed prefix is marked
``certain``.
"""

from __future__ import annotations

import numpy as np

from tallyspan.kernels.batches import Block, concat_blocks, distinct, take
from tallyspan.kernels.distances import find_nearest, squared_distances

# Number of speculative steps verified per pass.
_WINDOW_SIZE = 64

# Candidates per step. Extra candidates make it likely that the centers following a corrected step are included.
_NUM_LANES = 64

_SELECTED_SCORE = -np.inf


def traverse(points: Block, k: int, after: Block | None = None) -> Block:
    """Select up to ``k`` centers with their ``step`` and squared gap ``gap_d2``, resuming from the centers in ``after``."""
    coordinates = np.asfortranarray(points["v"])
    min_d2, scores = _score_points(points, after)
    selected, gaps = [], []
    while len(selected) < k and scores[best := scores.argmax()] > _SELECTED_SCORE:
        selected.append(best)
        gaps.append(min_d2[best])
        scores = min_d2 = np.minimum(
            min_d2, squared_distances(coordinates, coordinates[best])
        )
        min_d2[best] = _SELECTED_SCORE
    return {
        **take(points, selected),
        "step": np.arange(len(selected)) + _block_size(after) + 1,
        "gap_d2": np.array(gaps),
    }


def nominate(points: Block, guess: Block | None, k: int) -> Block:
    """Return the block's candidate centers for each step of the window, assuming ``guess`` is correct before that step.

    The block is split into contiguous lanes, and each lane emits its best unselected point with its ``score``. Past
    the end of ``guess``, the traversal continues with the block's own best point. ``n_seen`` sums to the block size.
    """
    ids = points["id"]
    coordinates = np.asfortranarray(points["v"])
    confirmed, speculative = _split(guess)
    lanes = np.full((_NUM_LANES, -(-len(ids) // _NUM_LANES)), _SELECTED_SCORE)
    scores = lanes.reshape(-1)[: len(ids)]
    min_d2, scores[:] = _score_points(points, confirmed)

    rows, best_scores = [], []
    for step in range(min(_WINDOW_SIZE, k - _block_size(confirmed))):
        rows.append(lanes.argmax(axis=1) + np.arange(_NUM_LANES) * lanes.shape[1])
        best_scores.append(lanes.take(rows[-1]))
        source, index = (
            (speculative, step)
            if step < _block_size(speculative)
            else (points, rows[-1][best_scores[-1].argmax()])
        )
        min_d2 = np.minimum(
            min_d2, squared_distances(coordinates, source["v"][index]), out=scores
        )
        scores[
            ids.searchsorted(source["id"][index]) : ids.searchsorted(
                source["id"][index], "right"
            )
        ] = _SELECTED_SCORE

    rows = np.array(rows)
    best_scores = np.array(best_scores)
    step, lane = np.nonzero(best_scores > _SELECTED_SCORE)
    return {
        **take(points, rows[step, lane]),
        "step": step + _block_size(confirmed) + 1,
        "lane": lane,
        "score": best_scores[step, lane],
        "n_seen": np.where(np.arange(len(step)) == 0, len(ids), 0),
    }


def refine_traversal(
    nominees: Block | None, guess: Block | None, k: int
) -> tuple[Block, bool]:
    """Traverse the candidates in ``nominees``. Return the updated guess and whether the traversal is complete.

    A step's true center is among the candidates whenever the previous guess was correct up to that step. The
    common prefix of both guesses is therefore confirmed, as is the step after it.
    """
    confirmed, speculative = _split(guess)
    if not _block_size(nominees):
        return confirmed, True
    n_remaining = k - _block_size(confirmed)
    refined = traverse(
        distinct(nominees), min(n_remaining, 2 * _WINDOW_SIZE), confirmed
    )
    n_compared = min(_block_size(speculative), _block_size(refined), _WINDOW_SIZE - 1)
    n_matched = next(
        (i for i in range(n_compared) if speculative["id"][i] != refined["id"][i]),
        n_compared,
    )
    refined["certain"] = np.arange(_block_size(refined)) <= n_matched
    return (
        concat_blocks(confirmed, refined) if confirmed else refined
    ), n_matched + 1 >= n_remaining or n_matched == _block_size(refined)


def revise_group(
    nominees: Block | None, guess: Block | None, k: int
) -> dict[str, list]:
    """Return the result of ``refine_traversal`` as one row of ``guess, settled``."""
    guess, is_complete = refine_traversal(nominees, guess, k)
    return {"guess": [guess], "settled": [is_complete]}


def _score_points(
    points: Block, centers: Block | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distance to its nearest selected center, and its score for the next step."""
    min_d2 = points.get("min_d2", np.full(_block_size(points), np.inf))
    if centers is None:
        return min_d2, points.get("priority", min_d2)
    min_d2 = np.minimum(min_d2, find_nearest(points["v"], centers["v"])[1])
    min_d2[np.isin(points["id"], centers["id"])] = _SELECTED_SCORE
    return min_d2, min_d2


def _split(guess: Block | None) -> tuple[Block | None, Block | None]:
    """Split ``guess`` into confirmed and speculative centers, both sorted by step."""
    if guess is None:
        return None, None
    order = np.argsort(guess["step"])
    n_confirmed = np.count_nonzero(guess["certain"])
    return take(guess, order[:n_confirmed]), take(guess, order[n_confirmed:])


def _block_size(block: Block | None) -> int:
    return 0 if block is None else len(block["id"])
