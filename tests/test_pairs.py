"""Test all-pairs operators against brute-force reference implementations."""

import numpy as np
import pytest

from tallyspan.operators import diameter, farthest, pairs
from tallyspan.plans.tiles import map_tiles
from tallyspan.settings import BLOCK_BYTES, PRUNE_ABOVE_PAIRS, TILE_POINTS
from tests import brute_force, shapes
from tests.support import (
    assert_rows,
    checkpoint_sizes,
    configured,
    make_df,
    make_grouped_points_df,
    assign_ids,
    make_points_df,
    rows,
)

RECTANGLE = dict(enumerate([[0, 0], [3, 0], [0, 4], [3, 4], [1, 1]]))

parametrize_shapes = pytest.mark.parametrize(
    "groups", [shapes.plane(), shapes.space()], ids=["plane", "space"]
)


def expected_selection(groups, k):
    for key, points in groups.items():
        selected_ids = brute_force.greedy_selection(points, k)
        mean = brute_force.mean_distance(
            brute_force.select_points(points, selected_ids)
        )
        yield from (
            (key, step, id_, mean, len(points))
            for step, id_ in enumerate(selected_ids, start=1)
        )


def selection(spark, groups, k):
    selected_df = farthest.greedy_diverse_subset(
        make_grouped_points_df(spark, groups), k, ["key"]
    )
    return rows(selected_df, "key", "step", "id", "avg_distance", "n_points")


def test_pairwise_distances_lists_each_pair_once(spark, either_plan):
    groups = shapes.space()
    expected = [
        (key, *pair)
        for key, points in groups.items()
        for pair in brute_force.pairs(points)
    ]
    assert rows(
        pairs.pairwise_distances(make_grouped_points_df(spark, groups), ["key"])
    ) == sorted(expected)


@parametrize_shapes
def test_spread(spark, either_plan, groups):
    expected = [
        (key, len(p), brute_force.diameter(p), brute_force.mean_distance(p))
        for key, p in groups.items()
    ]
    assert_rows(
        rows(pairs.spread(make_grouped_points_df(spark, groups), ["key"])), expected
    )


@parametrize_shapes
def test_farthest_pair(spark, either_plan, groups):
    expected = [
        (
            key,
            len(p),
            *(brute_force.greedy_selection(p, 2) if len(p) > 1 else (None, None)),
            brute_force.diameter(p),
        )
        for key, p in groups.items()
    ]
    assert_rows(
        rows(
            farthest.find_farthest_pair(make_grouped_points_df(spark, groups), ["key"])
        ),
        expected,
    )


@parametrize_shapes
@pytest.mark.parametrize("k", [1, 7, 44])
def test_greedy_selection(spark, either_plan, groups, k):
    assert_rows(selection(spark, groups, k), expected_selection(groups, k))


def test_greedy_selection_with_unpruned_tiles(spark):
    with configured(spark, {TILE_POINTS.key: 8}):
        assert_rows(
            selection(spark, shapes.space(), 6), expected_selection(shapes.space(), 6)
        )


def test_shell_pruning_skips_most_tiles(spark, monkeypatch):
    tile_inputs = []
    monkeypatch.setattr(
        farthest,
        "map_tiles",
        lambda *args: tile_inputs.append(args[0]) or map_tiles(*args),
    )
    points = make_points_df(
        spark, assign_ids(np.random.default_rng(0).normal(size=(10_000, 4)))
    )
    with configured(spark, {BLOCK_BYTES.key: 8000, PRUNE_ABOVE_PAIRS.key: 0}):
        pruned = rows(farthest.find_farthest_pair(points))
        assert (
            map_tiles(tile_inputs[0], lambda *_: {"tile": [1]}, ["tile int"]).count()
            < 5050 / 50
        )
    assert pruned == rows(farthest.find_farthest_pair(points))


@pytest.mark.parametrize(("budget", "n_checkpoints"), [(0, 4), (1_000_000, 2)])
def test_pruning_does_not_copy_points_on_sphere(spark, budget, n_checkpoints):
    vectors = np.random.default_rng(0).normal(size=(2000, 16))
    points = make_points_df(
        spark, assign_ids(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    with configured(
        spark, {BLOCK_BYTES.key: 80_000, PRUNE_ABOVE_PAIRS.key: budget}
    ), checkpoint_sizes() as sizes:
        pruned = rows(farthest.find_farthest_pair(points))
    assert (
        max(sizes) < 300
        and len(sizes) == n_checkpoints
        and pruned == rows(farthest.find_farthest_pair(points))
    )


@pytest.mark.parametrize(
    ("k", "picks"), [(1, [0]), (3, [0, 3, 1]), (4, [0, 3, 1, 2]), (5, [0, 1, 2, 3, 4])]
)
def test_greedy_selection_matches_known_results(spark, k, picks):
    result = farthest.greedy_diverse_subset(make_points_df(spark, RECTANGLE), k)
    assert rows(result, "step", "id") == list(enumerate(picks, 1))


def test_farthest_pair_breaks_floating_point_ties_by_id(spark):
    """Rounding makes one side of a cluster equidistant from a far outlier, and an interior point has the lowest id."""
    cluster = assign_ids(np.random.default_rng(0).uniform(size=(400, 2)))
    outlier = {1 << 50: [2e15, 0]}
    result = farthest.find_farthest_pair(
        make_points_df(spark, cluster).union(make_points_df(spark, outlier))
    )
    assert rows(result, "i", "j") == [
        tuple(brute_force.greedy_selection(cluster | outlier, 2))
    ]


def test_farthest_pair_ignores_excluded_points(spark):
    exclude = make_df(spark, "id long", [(0,), (0,), (None,), (77,)])
    assert rows(
        farthest.find_farthest_pair(make_points_df(spark, RECTANGLE), exclude=exclude)
    ) == [(4, 1, 2, 5.0)]


@pytest.mark.parametrize("points", [{}, {3: [1, 1]}])
def test_fewer_than_two_points(spark, points):
    points_df = make_points_df(spark, points)
    assert rows(diameter.diameter_exact(points_df)) == [(len(points), 0.0)]
    assert rows(pairs.average_pairwise_distance(points_df)) == [(len(points), 0, None)]
    assert rows(pairs.pairwise_distances(points_df)) == []


def test_pair_count_does_not_overflow(spark):
    n = 4_000_000_000
    assert rows(make_df(spark, "n long", [(n,)]).select(pairs.pair_count("n"))) == [
        (n * (n - 1) // 2,)
    ]


def test_sampled_diameter_is_within_a_factor_of_two(spark, either_plan):
    points = shapes.space()["clouds with repeats"]
    actual = rows(diameter.diameter_sampled(make_points_df(spark, points), 5))
    max_dist = {
        id_: max(brute_force.distance(points[id_], v) for v in points.values())
        for _, id_, *_ in actual
    }
    estimate = max(max_dist.values())
    assert actual == [
        (rank, id_, max_dist[id_], estimate, len(points))
        for rank, id_ in enumerate(sorted(max_dist), 1)
    ]
    assert len(actual) == 5 and estimate <= brute_force.diameter(points) <= 2 * estimate


def test_k_center_gives_lower_and_upper_diameter_bounds(spark):
    points = shapes.plane()[None]
    actual = rows(
        diameter.diameter_k_center(make_points_df(spark, points), [1, 2, 8, 40, 64])
    )
    assert [row[0] for row in actual] == [1, 2, 8, 40, 64]
    for k, estimate, radius, upper_bound in actual:
        centers = brute_force.select_points(
            points, dict(brute_force.traversal(points, k))
        )
        assert (estimate, radius) == (
            brute_force.diameter(centers),
            brute_force.radius(points, centers),
        )
        assert estimate <= brute_force.diameter(points) <= upper_bound
