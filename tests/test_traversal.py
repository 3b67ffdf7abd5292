import numpy as np
import pytest

from tallyspan.operators import coresets, traversal
from tests import brute_force, shapes
from tests.brute_force import traversal_rows
from tests.support import (
    assert_rows,
    make_df,
    make_grouped_points_df,
    assign_ids,
    make_points_df,
    rows,
)

CITY_POINTS = shapes.plane()["city with strays"]


@pytest.mark.parametrize(
    "name", ["city with strays", "grid with ties", "all coincide", "three"]
)
def test_global_traversal_matches_brute_force(spark, either_plan, name):
    points = shapes.plane()[name]
    expected = [
        (*center, len(points))
        for center in traversal_rows(brute_force.traversal(points, 45))
    ]
    assert (
        rows(
            traversal.k_center(make_points_df(spark, points), 45),
            "step",
            "id",
            "gap",
            "n_points",
        )
        == expected
    )


@pytest.mark.parametrize(
    "groups", [shapes.plane(), shapes.space()], ids=["plane", "space"]
)
def test_grouped_traversal_matches_brute_force(spark, either_plan, groups):
    expected = []
    for key, points in groups.items():
        selected = brute_force.traversal(points, 12)
        expected += [
            (key, *row, len(points), brute_force.radius(points, dict(selected)))
            for row in traversal_rows(selected)
        ]
    centers = traversal.k_center_with_radius(
        make_grouped_points_df(spark, groups), ["key"], 12
    )
    assert_rows(
        rows(centers, "key", "step", "id", "gap", "n_points", "radius"), expected
    )


def test_k_center_needs_far_fewer_passes_than_centers(spark):
    points = assign_ids(np.random.default_rng(0).uniform(size=(30_000, 2)))
    confirmed_per_pass = []
    centers = traversal.k_center(
        make_points_df(spark, points), 40, on_confirmed=confirmed_per_pass.append
    )
    expected = traversal_rows(brute_force.traversal(points, 40))
    assert rows(centers, "step", "id", "gap") == expected
    assert [
        center
        for confirmed in confirmed_per_pass
        for center in rows(confirmed, "step", "id", "gap")
    ] == expected
    assert 2 < len(confirmed_per_pass) <= 10


def test_clearing_cache_between_passes_does_not_change_centers(spark):
    points = make_points_df(spark, CITY_POINTS).repartition(3)
    centers = traversal.k_center(
        points, 70, on_confirmed=lambda _: spark.catalog.clearCache()
    )
    assert rows(centers, "step", "id", "gap") == traversal_rows(
        brute_force.traversal(CITY_POINTS, 70)
    )


def test_seed_determines_first_center_regardless_of_partitioning(spark, either_plan):
    points = make_points_df(spark, CITY_POINTS)
    actual = rows(traversal.k_center(points, 6, seed=5), "step", "id", "gap")
    assert actual == traversal_rows(
        brute_force.traversal(CITY_POINTS, 6, first=actual[0][1])
    )
    assert actual == rows(
        traversal.k_center_by(points.repartition(3), [], 6, seed=5), "step", "id", "gap"
    )
    assert (
        actual[0] != rows(traversal.k_center(points, 1, seed=6), "step", "id", "gap")[0]
    )


def test_first_id_sets_first_center(spark):
    centers = traversal.k_center(
        make_points_df(spark, CITY_POINTS), 4, first_id=max(CITY_POINTS)
    )
    assert rows(centers, "step", "id", "gap") == traversal_rows(
        brute_force.traversal(CITY_POINTS, 4, first=max(CITY_POINTS))
    )


@pytest.mark.parametrize("existing", [[], [[27.3, -41.6], [28.0, -41.0]]])
def test_extend_centers_continues_from_existing_centers(spark, either_plan, existing):
    added = traversal.extend_centers(
        make_points_df(spark, CITY_POINTS),
        make_points_df(spark, dict(enumerate(existing))),
        9,
    )
    assert rows(added, "step", "id", "gap") == traversal_rows(
        brute_force.traversal(CITY_POINTS, 9, existing=existing)
    )


@pytest.mark.parametrize(
    ("name", "radius"),
    [
        ("city with strays", 0.4),
        ("city with strays", 0.003),
        ("grid with ties", 2),
        ("line", 0),
    ],
)
def test_cover_to_radius_stops_exactly_when_radius_is_reached(spark, name, radius):
    points = shapes.plane()[name]
    expected = [
        center
        for center in traversal_rows(brute_force.traversal(points, 999))
        if center[0] == 1 or center[2] > radius
    ]
    assert (
        rows(
            traversal.cover_to_radius(make_points_df(spark, points), radius),
            "step",
            "id",
            "gap",
        )
        == expected
    )


def test_partition_coreset_traverses_each_bucket_independently(spark, either_plan):
    buckets = brute_force.buckets(CITY_POINTS, 3)
    expected = [
        (bucket, *center)
        for bucket, p in buckets.items()
        for center in traversal_rows(brute_force.traversal(p, 5))
    ]
    coreset = coresets.partition_coreset(make_points_df(spark, CITY_POINTS), 5, 3)
    assert_rows(
        rows(coresets.validate_selection(coreset, 5), "bucket", "step", "id", "gap"),
        expected,
    )


def test_validate_selection_rejects_wrong_size(spark):
    with pytest.raises(RuntimeError, match="2 points instead of 3"):
        coresets.validate_selection(
            make_df(spark, "step int, n_points long", [(1, 9), (2, 9)]), 3
        )


def test_empty_input_returns_no_centers(spark):
    empty_df = make_points_df(spark, {})
    assert rows(traversal.k_center(empty_df, 3)) == []
    assert rows(traversal.cover_to_radius(empty_df, 1)) == []
    assert rows(coresets.partition_coreset(empty_df, 3, 2)) == []


@pytest.mark.parametrize(("k", "n_buckets"), [(0, 1), (1, 0)])
def test_partition_coreset_rejects_k_or_bucket_count_below_one(spark, k, n_buckets):
    with pytest.raises(ValueError, match="at least 1"):
        coresets.partition_coreset(make_points_df(spark, {}), k, n_buckets)
