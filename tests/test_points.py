import math

import pytest

from tallyspan.operators.points import (
    to_points,
    join_entries_to_points,
    sample_points,
    with_vector_status,
)
from tests.support import make_df, make_points_df, rows

VECTORS = [
    ([1.0, -2.0], "ok"),
    ([1.7e308, 5e-324], "ok"),
    (None, "null_vector"),
    ([], "wrong_width"),
    ([None], "wrong_width"),
    ([1.0, 2.0, 3.0], "wrong_width"),
    ([1.0, None], "null_value"),
    ([-math.inf, None], "null_value"),
    ([None, math.nan], "null_value"),
    ([math.nan, 1.0], "not_finite"),
    ([1.0, math.inf], "not_finite"),
    ([-math.inf, 1.0], "not_finite"),
]


@pytest.fixture
def line(spark):
    return spark.range(20_000).selectExpr("id * 64 AS id", "array(double(id)) AS v")


def test_vector_status_reports_first_validation_failure(spark):
    table = make_df(
        spark,
        "key int, v array<double>",
        [(key, v) for key, (v, _) in enumerate(VECTORS)],
    )
    assert rows(with_vector_status(table, 2), "key", "status") == [
        (key, case[1]) for key, case in enumerate(VECTORS)
    ]
    assert rows(to_points(table, "key", 2), "id") == [(0,), (1,)]


def test_join_entries_deduplicates_and_drops_unmatched_ids(spark, either_plan):
    entries = make_df(
        spark,
        "list_id long, id long",
        [(1, 5), (1, 5), (1, None), (1, 99), (2, 5), (2, 6)],
    )
    members = join_entries_to_points(
        entries, make_points_df(spark, {5: [0, 0], 6: [0, 0]})
    )
    assert rows(members, "list_id", "id") == [(1, 5), (2, 5), (2, 6)]


def test_sample_has_exact_size_and_is_uniform_and_deterministic(line):
    sample = rows(sample_points(line, 1000), "id")
    assert len(set(sample)) == 1000
    assert all(
        abs(id_ / 64 / 20_000 - rank / 1000) < 0.06
        for rank, (id_,) in enumerate(sample)
    )
    assert sample == rows(sample_points(line.repartition(5), 1000), "id")
    assert sample != rows(sample_points(line, 1000, seed=7), "id")


def test_sample_is_unchanged_when_threshold_is_too_low(line):
    assert rows(sample_points(line, 50, n_points=10**9)) == rows(
        sample_points(line, 50)
    )


@pytest.mark.parametrize("k", [0, 4])
def test_out_of_range_sample_size_raises(line, k):
    with pytest.raises(ValueError, match="k must"):
        sample_points(line.limit(3), k)
