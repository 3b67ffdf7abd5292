import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyspan.operators import clustering, outliers, prototypes
from tallyspan.operators.traversal import k_center
from tallyspan.settings import BLOCK_BYTES
from tests import brute_force, shapes
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows,
    configured,
    make_df,
    make_grouped_points_df,
    assign_ids,
    make_points_df,
    rows,
)


def test_cluster_assignment_breaks_ties_by_earliest_center(spark, either_plan):
    points = shapes.plane()["grid with ties"]
    center_ids = [
        id_ for id_, _ in brute_force.traversal(brute_force.coreset(points, 40, 3), 40)
    ]
    centers = {step: points[id_] for step, id_ in enumerate(center_ids, start=1)}
    assignments = {
        id_: brute_force.nearest_center(v, centers) for id_, v in points.items()
    }
    sizes = Counter(step for step, _ in assignments.values())

    points_df = make_points_df(spark, points)
    centers_df = clustering.k_center_from_coreset(points_df, 40, 3)
    assert_rows(
        rows(clustering.assign_clusters(points_df, centers_df).drop("v")),
        [
            (id_, step, center_ids[step - 1], math.sqrt(d2))
            for id_, (step, d2) in assignments.items()
        ],
    )
    expected_sizes = [
        (step, center_ids[step - 1], sizes[step], 0.0) for step in centers
    ]
    assert rows(clustering.cluster_sizes(points_df, centers_df)) == expected_sizes


@pytest.mark.parametrize(
    "points",
    [shapes.space()["clouds with repeats"], {1: [0.5, 1], 2: [0.5, 1], 3: [4, 4]}, {}],
    ids=["clouds", "a center without points", "none"],
)
def test_k_means(spark, either_plan, points):
    points_df = make_points_df(spark, points)
    actual = rows(clustering.k_means(points_df, k_center(points_df, 6), 4))
    expected = brute_force.k_means(points, 6, 4)
    assert [row[0] for row in actual] == list(range(1, len(expected) + 1))
    for (_, v, n_points, cost), (expected_mean, expected_size, expected_cost) in zip(
        actual, expected
    ):
        assert [*v, n_points, cost] == pytest.approx(
            [*expected_mean, expected_size, expected_cost]
        )


def test_outliers_are_not_selected_as_centers(spark, either_plan):
    rng = np.random.default_rng(0)
    inliers = rng.uniform(-1, 1, (3000, 2)) + np.repeat(
        [[0, 0], [20, 0], [0, 30]], [2400, 500, 100], axis=0
    )
    points = assign_ids(np.vstack([inliers, rng.uniform(100, 900, (25, 2))]))
    df = make_points_df(spark, points)
    sizes = rows(
        clustering.cluster_sizes_without_outliers(
            df, outliers.k_center_with_outliers(df, 3, 25), 25
        )
    )

    assert sorted(n_points for _, _, n_points, _, _ in sizes) == [100, 500, 2400]
    assert sum(n_outliers for *_, n_outliers in sizes) == 25
    assert max(radius for *_, radius, _ in sizes) < 1.5 * math.sqrt(2)


@pytest.mark.parametrize("n_strays", [500, 5000])
def test_finds_small_clusters_regardless_of_outlier_count(spark, n_strays):
    rng = np.random.default_rng(0)
    means = np.repeat(
        [[x, y] for x in range(0, 400, 100) for y in range(0, 400, 100)],
        [12_400, 40] * 8,
        axis=0,
    )
    outlier_vectors = np.vstack(
        [rng.uniform(500, 9000, (n_strays - 1, 2)), [[1e30, -1e30]]]
    )
    df = make_points_df(
        spark,
        assign_ids(
            np.vstack([means + rng.uniform(-0.7, 0.7, means.shape), outlier_vectors])
        ),
    )
    centers_df = outliers.k_center_with_outliers(df, 16, n_strays)
    sizes = rows(
        clustering.cluster_sizes_without_outliers(df, centers_df, n_strays),
        "n_points",
        "radius",
    )
    assert [n_points for n_points, _ in sizes] == [40] * 8 + [12_400] * 8
    assert max(radius for _, radius in sizes) < 2


def test_k_center_with_outliers_is_independent_of_cell_fetch_size(spark, monkeypatch):
    points_df = make_points_df(spark, shapes.plane()["city with strays"])
    expected = rows(
        outliers.k_center_with_outliers(
            points_df, 4, 8, steps_per_doubling=1, widenings=()
        )
    )
    monkeypatch.setattr(outliers, "_LEADER_BYTES", 20_000)
    assert (
        rows(
            outliers.k_center_with_outliers(
                points_df, 4, 8, steps_per_doubling=1, widenings=()
            )
        )
        == expected
    )


@pytest.mark.parametrize("width", [1, 3])
def test_k_center_with_outliers_radius_is_within_approximation_factor(spark, width):
    vectors = np.random.default_rng(width).standard_cauchy((40, width))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)

    def get_radius(center_ids):
        return np.sort(distances[list(center_ids)].min(axis=0))[-7]

    centers_df = outliers.k_center_with_outliers(
        make_points_df(spark, dict(enumerate(vectors))), 3, 6
    )
    assert get_radius(id_ for (id_,) in rows(centers_df, "id")) <= 6 * min(
        map(get_radius, combinations(range(40), 3))
    )


@pytest.mark.parametrize(
    ("points", "n_centers"),
    [({}, 0), ({1: [1, 1], 2: [1, 1]}, 1), ({1: [0, 0], 2: [1, 1]}, 2)],
)
def test_k_center_with_outliers_handles_fewer_than_k_points(spark, points, n_centers):
    points_df = make_points_df(spark, points)
    sizes_df = clustering.cluster_sizes_without_outliers(
        points_df, outliers.k_center_with_outliers(points_df, 3, 0), 0
    )
    assert rows(sizes_df, "radius", "n_outliers") == [(0.0, 0)] * n_centers


@pytest.mark.parametrize("n_outliers", [0, 1, 3, 7, 20])
def test_flags_only_farthest_points_as_outliers(spark, n_outliers):
    distances = [0.0, 5.0, 5.0, 5.001, 0.0, 900.0, 5.0, 1e-9]
    flagged_df = clustering.flag_outliers(
        make_df(spark, "id long, distance double", enumerate(distances)), n_outliers
    )
    outlier_ids = [5, 3, 1, 2, 6, 7, 0, 4][:n_outliers]
    assert rows(flagged_df, "id", "is_outlier") == [
        (id_, id_ in outlier_ids) for id_ in range(8)
    ]


def test_prototypes_separate_classes_with_equal_means(spark, either_plan):
    rng = np.random.default_rng(0)

    def make_labeled_df(n, seed):
        centers_by_label = {"rising": [[5, 5], [-5, -5]], "falling": [[5, -5], [-5, 5]]}
        groups = {
            label: assign_ids(
                np.repeat(centers, n, axis=0) + rng.normal(size=(2 * n, 2)),
                seed + len(label),
            )
            for label, centers in centers_by_label.items()
        }
        return make_grouped_points_df(spark, groups).withColumnRenamed("key", "label")

    train_df = make_labeled_df(400, 0)
    model = prototypes.fit_prototypes(train_df, 4)
    assert max(Counter(rows(model, "label")).values()) <= 4
    assert rows(model) == rows(prototypes.fit_prototypes(train_df.repartition(3), 4))
    assert rows(
        prototypes.accuracy(
            prototypes.predict_by_prototype(make_labeled_df(50, 100), model)
        )
    ) == [(200, 200, 1.0)]


def test_prototypes_are_independent_of_execution_plan(spark):
    rng = np.random.default_rng(0)
    means_by_label = {
        str(i): rng.normal(0, 4, (5, 3)).repeat(40 * i + 1, axis=0) for i in range(4)
    }
    groups = {
        label: assign_ids(rng.normal(means), int(label))
        for label, means in means_by_label.items()
    }
    train_df = make_grouped_points_df(spark, groups).withColumnRenamed("key", "label")
    models = []
    for conf in ({}, {BLOCK_BYTES.key: 2000}, LARGE_TABLE_CONF):
        with configured(spark, conf):
            models.append(rows(prototypes.fit_prototypes(train_df, 6)))
    assert len(models[0]) > len(groups)
    assert (
        models[1:]
        == [[(label, pytest.approx(v, rel=1e-12), n) for label, v, n in models[0]]] * 2
    )


def test_single_cluster_classes_use_mean_as_only_prototype(spark):
    rng = np.random.default_rng(0)
    groups = {
        str(i): assign_ids(rng.normal(rng.normal(0, 0.3, 32), 1, (300, 32)), i)
        for i in range(5)
    }
    model = prototypes.fit_prototypes(
        make_grouped_points_df(spark, groups).withColumnRenamed("key", "label"), 16
    )
    expected = [
        (label, pytest.approx(np.mean(list(points.values()), axis=0)), 300)
        for label, points in groups.items()
    ]
    assert rows(model) == expected


def test_predictions_are_null_without_training_data(spark):
    unlabeled_df = make_grouped_points_df(spark, {None: {1: [0, 0]}}).withColumnRenamed(
        "key", "label"
    )
    predictions_df = prototypes.predict_by_prototype(
        unlabeled_df, prototypes.fit_prototypes(unlabeled_df, 4)
    )
    assert rows(predictions_df, "id", "predicted", "distance") == [(1, None, None)]
