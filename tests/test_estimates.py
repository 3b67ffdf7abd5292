"""Test that each estimator stays within its documented error bound."""

from collections import Counter

import numpy as np
import pytest

from tallyspan.operators import estimates
from tests import brute_force, shapes
from tests.support import (
    make_df,
    make_grouped_points_df,
    assign_ids,
    make_points_df,
    rows,
)


def test_average_distance_within_three_percent(spark, either_plan):
    groups = shapes.plane()
    groups["one stray makes the whole mean"] = assign_ids(
        [[1, 1]] * 700 + [[50, 90]], seed=50
    )
    groups["two tight spots"] = assign_ids(
        np.random.default_rng(0).normal([[0, 0], [9, 0]] * 50, 0.02), seed=51
    )
    actual = rows(
        estimates.average_distance(make_grouped_points_df(spark, groups), ["key"])
    )
    assert {key for key, *_ in actual} == set(groups)
    for key, n_points, n_pairs, mean in actual:
        assert (n_points, n_pairs) == (
            len(groups[key]),
            len(brute_force.pairs(groups[key])),
        )
        exact_mean = brute_force.mean_distance(groups[key])
        assert (
            mean is None
            if exact_mean is None
            else abs(mean - exact_mean) <= 0.03 * exact_mean
        )


def test_average_distance_rejects_non_2d_points(spark):
    with pytest.raises(ValueError, match="2 coordinates"):
        estimates.average_distance(make_points_df(spark, {1: [1, 2, 3]}))


def test_average_distance_from_random_blocks(spark, either_plan):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 5)) + np.repeat([[0], [4]], [600, 300], axis=0)
    groups = {
        "large": dict(enumerate(vectors.tolist())),
        None: assign_ids(vectors[:30]),
        "one": {-1: [0] * 5},
    }
    small, large, singleton = rows(
        estimates.average_distance_in_blocks(
            make_grouped_points_df(spark, groups), ["key"], 64
        )
    )

    assert small == (
        None,
        30,
        435,
        435,
        pytest.approx(brute_force.mean_distance(groups[None])),
        0.0,
    )
    assert singleton == ("one", 1, 0, 0, None, None)
    assert large[:3] == ("large", 900, 404_550) and large[3] < 404_550 / 10
    assert large[4] == pytest.approx(
        brute_force.mean_distance(groups["large"]), rel=0.01
    )


def exact_mean_distance(vectors):
    return (
        sum(np.linalg.norm(vectors - v, axis=1).sum() for v in vectors)
        / len(vectors)
        / (len(vectors) - 1)
    )


def test_average_distance_with_single_outlier_in_high_dimensions(spark):
    vectors = np.vstack([np.ones((1500, 32)), np.full((1, 32), 90.0)])
    (actual,) = estimates.average_distance_in_blocks(
        make_points_df(spark, assign_ids(vectors))
    ).collect()
    assert (actual.avg_distance, actual.standard_error) == (
        pytest.approx(exact_mean_distance(vectors)),
        0,
    )


def test_standard_error_is_consistent_with_observed_errors(spark):
    rng = np.random.default_rng(0)
    groups = {
        str(i): rng.standard_t(2, (600, 32)) + rng.choice([0, 3], (600, 1))
        for i in range(30)
    }
    points_df = make_grouped_points_df(
        spark, {key: assign_ids(vectors, int(key)) for key, vectors in groups.items()}
    )
    exact_means = {key: exact_mean_distance(vectors) for key, vectors in groups.items()}
    first, second = (
        rows(estimates.average_distance_in_blocks(points_df, ["key"], 64, seed))
        for seed in (1, 2)
    )
    z_scores = [
        (mean - exact_means[key]) / standard_error
        for key, *_, mean, standard_error in first + second
    ]
    assert (
        first != second and 0.6 < np.std(z_scores) < 1.4 and max(map(abs, z_scores)) < 5
    )


def test_coverage_quantiles_are_observed_distances_within_rank_error(spark):
    df = (
        spark.range(1, 100_001)
        .repartition(16)
        .selectExpr("id", "array(double(id), 0d) AS v")
    )
    actual = estimates.approx_coverage_quantiles(
        df, make_points_df(spark, {1: [0, 0]}), {"half": 0.5, "most": 0.99}
    ).first()
    assert (actual.n_points, actual.radius) == (100_000, 100_000)
    assert abs(actual.half - 50_000) <= 50 and abs(actual.most - 99_000) <= 50
    assert actual.half.is_integer()


def test_vocabulary_growth(spark):
    texts = [
        (1, None),
        (2, ""),
        *(
            (batch, f"w{n} w{n}")
            for batch in (3, 5)
            for n in range(batch * 9000, 60_000)
        ),
    ]
    actual = rows(
        estimates.vocabulary_growth(make_df(spark, "batch_no int, text string", texts))
    )
    assert actual[:2] == [(1, 0, 0, 0), (2, 1, 1, 1)]
    assert actual[2:] == [
        (3, 66_000, pytest.approx(33_000, rel=0.03), pytest.approx(33_001, rel=0.03)),
        (5, 30_000, pytest.approx(15_000, rel=0.03), pytest.approx(33_001, rel=0.03)),
    ]


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"w{rank}" for rank in ranks) + "  end"
        for ranks in rng.zipf(1.1, (4000, 48))
    ]
    counts = Counter(word for text in texts for word in brute_force.split_words(text))
    total = counts.total()
    actual = rows(
        estimates.frequent_words(
            make_df(spark, "text string", zip(texts)), min_share=0.005, error=0.001
        )
    )

    assert {word for word, n in counts.items() if n >= 0.005 * total} <= {
        word for word, _, _ in actual
    }
    for word, n_estimate, n_tokens in actual:
        assert n_tokens == total
        assert (
            0.004 * total <= counts[word] <= n_estimate <= counts[word] + 0.001 * total
        )


def test_frequent_words_is_empty_for_null_or_blank_text(spark):
    assert (
        rows(
            estimates.frequent_words(
                make_df(spark, "text string", [(None,), (" ",)]), 0.01, 0.001
            )
        )
        == []
    )
