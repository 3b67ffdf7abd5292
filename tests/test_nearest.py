import numpy as np
import pytest

from tallyspan.operators import nearest
from tests import brute_force, shapes
from tests.support import (
    make_grouped_points_df,
    assign_ids,
    physical_plan,
    make_points_df,
    rows,
)


@pytest.mark.parametrize("width", [2, 70])
def test_cross_distances_match_brute_force_exactly(spark, either_plan, width):
    vectors = np.random.default_rng(0).normal(size=(30, width))
    points = assign_ids(vectors)
    queries = assign_ids(vectors[[0, 0, 5]], seed=1)
    expected = [
        (id_, query, brute_force.d2(v, queries[query]))
        for id_, v in points.items()
        for query in queries
    ]
    assert rows(
        nearest.cross_distances(
            make_points_df(spark, points), make_points_df(spark, queries)
        )
    ) == sorted(expected)


def test_nearest_center_breaks_ties_by_smallest_id(spark, either_plan):
    points = shapes.plane()["grid with ties"]
    centers = assign_ids(
        np.random.default_rng(0).integers(0, 4, (230, 2)) * 2 - 1, seed=9
    )
    assigned_df = nearest.nearest_center(
        make_points_df(spark, points), make_points_df(spark, centers)
    )
    expected = sorted(
        (id_, *brute_force.nearest_center(v, centers)) for id_, v in points.items()
    )
    assert rows(assigned_df, "id", "center", "min_d2") == expected


def test_small_center_set_evaluates_udf_once_without_shuffle(spark):
    points_df = make_points_df(spark, {1: [0, 0], 2: [5, 5]})
    plan = physical_plan(
        nearest.nearest_center(points_df, points_df).filter("min_d2 > 1")
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_operators_return_no_rows_for_empty_centers(spark, either_plan):
    points_df = make_points_df(spark, {1: [0, 0]})
    empty_df = make_points_df(spark, {})
    for operator in (
        nearest.nearest_center,
        nearest.cross_distances,
        nearest.farthest_points,
        nearest.coverage,
    ):
        assert rows(operator(points_df, empty_df)) == []


def test_farthest_points(spark, either_plan):
    points_df = make_points_df(spark, {4: [3, 4], 3: [13, 4], 2: [1, 0], 1: [0, 0]})
    centers_df = make_points_df(spark, {1: [0, 0], 2: [10, 0]})
    assert rows(nearest.farthest_points(points_df, centers_df, 3)) == [
        (1, 3, 5.0),
        (2, 4, 5.0),
        (3, 2, 1.0),
    ]


def test_coverage_includes_unused_centers_and_ignores_null_labels(spark, either_plan):
    groups = {
        None: {1: [0, 1], 2: [0, 1], 3: [9, 9]},
        "b": {4: [0, 2]},
        "B": {5: [0, 4]},
    }
    centers_df = make_points_df(spark, {10: [0, 0], 11: [0, 0], 12: [9, 9]})
    assert rows(
        nearest.coverage(make_grouped_points_df(spark, groups), centers_df, label="key")
    ) == [
        (10, 4, 4.0, 2.0, "B"),
        (11, 0, None, None, None),
        (12, 1, 0.0, 0.0, None),
    ]
