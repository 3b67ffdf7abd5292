"""Test that the optimized per-task kernels exactly match the brute-force results, including tie-breaking."""

import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspan.kernels import distances, matching, outline, traversal
from tallyspan.kernels.batches import concat_blocks, distinct, take
from tests import brute_force

hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


@st.composite
def blocks(draw, widths=(1, 2, 3, 12), max_size=160):
    """Generate blocks of grid points with varying resolution and offset. On coarse grids, most distances tie."""
    rng = np.random.default_rng(draw(st.integers(0, 1 << 32)))
    shape = draw(st.sampled_from([1, 2, 5, 70, max_size])), draw(
        st.sampled_from(widths)
    )
    grid = rng.integers(0, draw(st.sampled_from([1, 2, 7, 10_000])), shape)
    vectors = grid * draw(st.sampled_from([1.0, 0.1, 1e-9])) + draw(
        st.sampled_from([0.0, -41.6, 1e7])
    )
    return {"id": np.arange(shape[0]) * 3 - 20, "v": vectors}


def block_to_dict(block):
    return dict(zip(block["id"].tolist(), block["v"].tolist()))


def max_abs_coordinate(block):
    return np.abs(block["v"]).max()


def cut(block, n_parts):
    return [
        take(block, slice(offset, None, n_parts))
        for offset in range(min(n_parts, len(block["id"])))
    ]


def make_tiles(block, n_parts):
    parts = cut(block, n_parts)
    return [(part, None) for part in parts] + list(combinations(parts, 2))


@hypothesis_settings
@given(blocks(max_size=420))
def test_nearest_and_farthest_search_break_ties_by_lowest_index(block):
    a, b = block["v"], block["v"][::-2]
    exact_d2 = np.array(
        [[brute_force.d2(x, y) for y in b.tolist()] for x in a.tolist()]
    )
    assert np.array_equal(
        distances.find_nearest(a, b), (exact_d2.argmin(axis=1), exact_d2.min(axis=1))
    )
    assert np.array_equal(
        distances.find_farthest(a, b), (exact_d2.argmax(axis=1), exact_d2.max(axis=1))
    )


def test_search_handles_candidates_spanning_multiple_chunks():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 30, (300, 2)) / 10
    b = rng.integers(0, 90, (2500, 2)) / 10
    exact_d2 = distances.squared_distance_matrix(a, b)
    assert np.array_equal(distances.find_nearest(a, b)[0], exact_d2.argmin(axis=1))
    assert np.array_equal(distances.find_farthest(a, b)[0], exact_d2.argmax(axis=1))


@hypothesis_settings
@given(blocks(max_size=420))
def test_combined_tile_aggregates_match_brute_force(block):
    sums = [distances.sum_distances(*tile) for tile in make_tiles(block, 2)]
    expected = [d2 for _, _, d2 in brute_force.pairs(block_to_dict(block))]
    assert max(tile["max_d2"][0] for tile in sums) == max(expected, default=0.0)
    assert math.isclose(
        sum(tile["total"][0] for tile in sums),
        math.fsum(map(math.sqrt, expected)),
        rel_tol=1e-11,
    )


@hypothesis_settings
@given(blocks(max_size=300), st.sampled_from([1, 2, 3, 8, 69, 250]))
def test_greedy_selection(block, k):
    selected = matching.pick_diverse(block, len(block["id"]), k)
    assert selected["id"].tolist() == brute_force.greedy_selection(
        block_to_dict(block), k
    )


@hypothesis_settings
@given(blocks(), st.sampled_from([2, 4, 8]), st.integers(1, 5))
def test_tile_candidates_include_all_selected_pairs(block, k, n_parts):
    results = [
        matching.contending_pairs(*tile, matching.get_selection_depth(k))
        for tile in make_tiles(block, n_parts)
    ]
    candidate_pairs = {
        pair
        for result in results
        for pair in zip(result["i"].tolist(), result["j"].tolist())
    }
    if len(block["id"]) > k:
        selected_ids = brute_force.greedy_selection(block_to_dict(block), k)
        assert set(zip(selected_ids[::2], selected_ids[1::2])) <= candidate_pairs


@hypothesis_settings
@given(blocks(widths=(2, 2, 3), max_size=260), st.integers(2, 7))
def test_pruning_blocks_preserves_selection_and_total_weight(block, k):
    pruned = distinct(
        *(outline.thin(part, k, max_abs_coordinate(block)) for part in cut(block, 2))
    )
    assert pruned["weight"].sum() == len(block["id"])
    selected = matching.pick_diverse(pruned, len(block["id"]), k)
    assert selected["id"].tolist() == brute_force.greedy_selection(
        block_to_dict(block), k
    )


def test_pruning_reduces_points_to_roughly_convex_hull_size():
    vectors = np.random.default_rng(0).uniform(size=(50_000, 2))
    assert (
        len(outline.thin({"id": np.arange(len(vectors)), "v": vectors}, 2, 1.0)["id"])
        < 60
    )


@hypothesis_settings
@given(
    blocks(),
    st.sampled_from([1, 2, 9, 64, 65, 100, 200]),
    st.integers(1, 4),
    st.booleans(),
)
def test_speculative_traversal_converges_and_confirms_only_correct_steps(
    block, k, n_parts, top_candidate_only
):
    expected = [id_ for id_, _ in brute_force.traversal(block_to_dict(block), k)]
    proposal, converged, n_passes = None, False, 0
    while not converged:
        candidates = concat_blocks(
            *(traversal.nominate(part, proposal, k) for part in cut(block, n_parts))
        )
        if top_candidate_only:
            # Keep only the top candidate per step, the minimum that the correctness proof requires.
            candidates = take(
                candidates, np.lexsort((candidates["id"], -candidates["score"]))
            )
            candidates = take(
                candidates, np.unique(candidates["step"], return_index=True)[1]
            )
        proposal, converged = traversal.refine_traversal(candidates, proposal, k)
        confirmed_ids = proposal["id"][proposal["certain"]].tolist()
        n_passes += 1
        assert confirmed_ids == expected[: len(confirmed_ids)]
        assert n_passes <= k
    assert confirmed_ids == proposal["id"].tolist() == expected


@pytest.mark.parametrize("scale", [1e-200, 1e153, 1e200])
def test_handles_distance_underflow_and_overflow(scale):
    block = {
        "id": np.arange(150),
        "v": np.random.default_rng(0).normal(size=(150, 2)) * scale,
    }
    with np.errstate(over="ignore", invalid="ignore"):
        selected = matching.pick_diverse(
            outline.thin(block, 4, max_abs_coordinate(block)), 150, 4
        )
        centers = traversal.traverse(block, 5)
    assert selected["id"].tolist() == brute_force.greedy_selection(
        block_to_dict(block), 4
    )
    assert centers["id"].tolist() == [
        id_ for id_, _ in brute_force.traversal(block_to_dict(block), 5)
    ]
