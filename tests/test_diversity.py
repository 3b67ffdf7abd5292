from itertools import combinations

import numpy as np
import pytest

from tallyspan.operators import diversity
from tallyspan.operators.farthest import greedy_diverse_subset
from tests import brute_force, shapes
from tests.brute_force import mean_distance, select_points
from tests.support import (
    assert_rows,
    make_grouped_points_df,
    assign_ids,
    make_points_df,
    rows,
)

CLUSTERED_POINTS = shapes.space()["clouds with repeats"]


def test_coreset_selection_matches_brute_force(spark, either_plan):
    groups, expected = shapes.plane(), []
    for key, points in groups.items():
        ids = brute_force.greedy_selection(brute_force.coreset(points, 5, 3), 5)
        expected += [
            (key, step, id_, mean_distance(select_points(points, ids)))
            for step, id_ in enumerate(ids, start=1)
        ]
    selected_df = diversity.maximize_diversity(
        make_grouped_points_df(spark, groups), 5, 3, ["key"]
    )
    assert_rows(rows(selected_df, "key", "step", "id", "avg_distance"), expected)


def test_greedy_selection_achieves_at_least_half_the_optimum(spark):
    points = assign_ids(np.random.default_rng(3).normal(size=(14, 3)))
    optimum = max(
        mean_distance(select_points(points, ids)) for ids in combinations(points, 5)
    )
    assert (
        optimum / 2
        <= greedy_diverse_subset(make_points_df(spark, points), 5).first().avg_distance
        <= optimum
    )


@pytest.mark.parametrize(
    "points", [CLUSTERED_POINTS, {1: [0, 0]}, {}], ids=["clouds", "one", "none"]
)
def test_sweep_returns_one_row_per_parameter_combination(spark, points):
    coresets = {
        (k, n): brute_force.coreset(points, k, n) for k in (2, 6) for n in (1, 4)
    }
    expected = [
        (
            k,
            n_buckets,
            len(coreset),
            mean_distance(
                select_points(points, brute_force.greedy_selection(coreset, k))
            ),
        )
        for (k, n_buckets), coreset in coresets.items()
    ]
    assert_rows(
        rows(diversity.diversity_sweep(make_points_df(spark, points), [2, 6], [1, 4])),
        expected,
    )


def test_refine_by_swaps_reaches_local_optimum(spark, either_plan):
    points_df = make_points_df(spark, CLUSTERED_POINTS)
    initial_df = make_points_df(
        spark, select_points(CLUSTERED_POINTS, list(CLUSTERED_POINTS)[:4])
    )
    actual = rows(
        diversity.refine_by_swaps(points_df, initial_df), "id", "avg_distance"
    )
    selected_ids = {id_ for id_, _ in actual}
    avg_distance = mean_distance(select_points(CLUSTERED_POINTS, selected_ids))
    assert len(selected_ids) == 4 and actual[0][1] == pytest.approx(avg_distance)
    candidates = (
        selected_ids - {old} | {new}
        for old in selected_ids
        for new in set(CLUSTERED_POINTS) - selected_ids
    )
    assert max(
        mean_distance(select_points(CLUSTERED_POINTS, ids)) for ids in candidates
    ) <= avg_distance * (1 + 1e-4)
    assert actual == rows(
        diversity.refine_by_swaps(points_df.repartition(3), initial_df),
        "id",
        "avg_distance",
    )


@pytest.mark.parametrize(
    ("points", "mean"), [({}, None), ({1: [2, 2]}, None), ({1: [2, 2], 2: [2, 2]}, 0.0)]
)
def test_refine_by_swaps_with_all_points_selected(spark, points, mean):
    points_df = make_points_df(spark, points)
    refined_df = diversity.refine_by_swaps(points_df, points_df)
    assert rows(refined_df, "id", "avg_distance") == [(id_, mean) for id_ in points]
