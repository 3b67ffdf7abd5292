"""Test named queries on the sample tables against reference SQL where available, otherwise by expected properties."""

import importlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyspan.cli import get_query_registry
from tallyspan.operators.farthest import find_farthest_pair, greedy_diverse_subset
from tallyspan.operators.pairs import average_pairwise_distance
from tallyspan.operators.traversal import k_center
from tallyspan.queries import distances_sql, inputs, shared_sql, words_sql
from tests import brute_force
from tests.support import assert_matches_sql, data_dir, physical_plan, rows, run_sql

QUERIES = get_query_registry()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture
def run(spark, folder):
    return lambda name, *columns: rows(QUERIES[name](spark, folder), *columns)


@pytest.fixture
def ask(folder):
    return lambda sql: [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


@pytest.fixture
def features(ask):
    return dict(ask(f"SELECT id, v FROM {shared_sql.FEATURES}"))


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql_without_slow_operators(spark, folder, name):
    result = QUERIES[name](spark, folder)
    assert_matches_sql(result, SQL[name], folder)
    plan = physical_plan(result)
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )


def test_sample_embeddings_match_known_results(spark, folder):
    embeddings = inputs.embeddings(spark, folder)
    assert rows(find_farthest_pair(embeddings)) == [
        (500, 139, 220, pytest.approx(1.759898))
    ]
    assert rows(average_pairwise_distance(embeddings)) == [
        (500, 124_750, pytest.approx(1.411115))
    ]

    centers = rows(k_center(embeddings, 8, first_id=497), "step", "id")
    assert centers == list(enumerate([497, 252, 474, 45, 320, 485, 177, 171], start=1))
    selected = rows(greedy_diverse_subset(embeddings, 8), "step", "id", "avg_distance")
    assert [id_ for _, id_, _ in selected] == [139, 220, 291, 412, 231, 357, 415, 463]
    assert selected[0][2] == pytest.approx(1.475609)


@pytest.mark.parametrize(
    "name",
    [
        "tokenize_documents",
        "document_term_counts",
        "random_buckets",
        "probe_distances",
        "nearest_station",
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, folder, name):
    assert "Exchange" not in physical_plan(QUERIES[name](spark, folder))


def test_predicate_pushdown_and_column_pruning(spark, folder):
    plan = physical_plan(QUERIES["most_frequent_class"](spark, folder))
    assert (
        "PushedFilters: [IsNotNull(label)]" in plan
        and "ReadSchema: struct<label:string>" in plan
    )


def test_word_count_salted(run, ask):
    actual = run("word_count_salted")
    expected = ask(
        f"SELECT word, sum(n)::BIGINT, count(*) FROM ({words_sql.DOCUMENT_TERM_COUNTS}) GROUP BY word"
    )
    assert [row[:3] for row in actual] == sorted(expected)
    for _, n, n_documents, n_buckets, max_partial in actual:
        assert (7 if n_documents >= 500 else 1) <= n_buckets <= min(7, n_documents)
        assert n / n_buckets <= max_partial <= n - n_buckets + 1


def test_approx_frequent_words(run, ask):
    counts = Counter(dict(ask(words_sql.WORD_COUNT_PARTITIONED)))
    estimates = dict(run("approx_frequent_words", "word", "n_estimate"))
    assert {
        word for word, n in counts.most_common(1000) if n >= 0.001 * counts.total()
    } <= set(estimates)
    assert all(
        abs(n - counts[word]) <= 0.0002 * counts.total()
        for word, n in estimates.items()
    )


def test_approx_vocabulary_growth(run, ask):
    tokens = ask(
        f"SELECT batch_no, word FROM {shared_sql.explode_words('corpus_lines')}"
    )
    for batch_no, n_tokens, n_words, n_words_so_far in run("approx_vocabulary_growth"):
        batch_tokens = [word for batch, word in tokens if batch == batch_no]
        cumulative_vocab = {word for batch, word in tokens if batch <= batch_no}
        assert n_tokens == len(batch_tokens)
        assert [n_words, n_words_so_far] == pytest.approx(
            [len(set(batch_tokens)), len(cumulative_vocab)], rel=0.05
        )


def test_rebalanced_partitions_are_evenly_sized(run, ask):
    ((n_total,),) = ask("SELECT count(*) FROM class_records")
    sizes = [n for (n,) in run("rebalance_records", "n")]
    assert sum(sizes) == n_total and sizes == pytest.approx([n_total / 7] * 7, abs=8)
    assert run("max_partition_size") == [
        (pytest.approx(n_total / 8, abs=8), 8, n_total)
    ]


def test_random_buckets_distribute_each_fleet_evenly(run):
    actual = run("random_buckets", "fleet", "bucket")
    bucket_sizes = Counter(actual)
    fleet_sizes = Counter(fleet for fleet, _ in actual)
    for fleet, n in fleet_sizes.items():
        assert all(
            abs(bucket_sizes[fleet, bucket] - n / 7) <= 3 * math.sqrt(n)
            for bucket in range(7)
        )


def test_sample_points(run, ask):
    pickups = dict(ask(f"SELECT id, v FROM {shared_sql.PICKUPS}"))
    sample = run("sample_points")
    assert sample == [
        (rank, id_, *pickups[id_])
        for rank, id_ in enumerate(sorted({row[1] for row in sample}), 1)
    ]
    assert len(sample) == 1000


def test_approx_coverage_radius(run, ask):
    joined_sql = f"({distances_sql.NEAREST_STATION}) JOIN pickups USING (point_id)"
    distances = dict(
        ask(
            f"SELECT fleet, list(sqrt(min_d2) ORDER BY min_d2) FROM {joined_sql} GROUP BY fleet"
        )
    )
    actual = run("approx_coverage_radius")
    assert len(actual) == len(distances)
    for fleet, n, *estimates, radius in actual:
        assert (n, radius) == (len(distances[fleet]), distances[fleet][-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in [
                d
                for i, d in enumerate(distances[fleet], 1)
                if abs(i - quantile * n) <= 0.002 * n + 1
            ]


def test_approx_average_distance(run, ask):
    means = dict(
        ask(
            f"SELECT g, avg(sqrt(d2)) FROM {shared_sql.pairs(shared_sql.PICKUPS, 'fleet')} GROUP BY g"
        )
    )
    actual = {
        fleet: avg
        for fleet, avg in run("approx_average_distance", "fleet", "avg_distance")
        if avg is not None
    }
    assert actual == pytest.approx(means, rel=0.03)


def test_approx_class_distance(run, ask):
    exact = dict(
        ask(
            f"SELECT label, coalesce(avg_distance, 0) FROM ({distances_sql.CLASS_SPREAD})"
        )
    )
    actual = {
        label: avg or 0
        for label, avg in run("approx_class_distance", "label", "avg_distance")
    }
    assert actual == pytest.approx(exact, rel=0.01)


def test_diameter_sampled(run, features):
    actual = run("diameter_sampled", "vec_id", "reach")
    assert len(actual) == 8
    assert all(
        dist == max(brute_force.distance(features[id_], v) for v in features.values())
        for id_, dist in actual
    )


def test_k_center(run, features):
    actual = run("k_center", "step", "vec_id", "gap")
    assert actual == brute_force.traversal_rows(
        brute_force.traversal(features, 8, first=actual[0][1])
    )


def test_k_center_with_outliers_has_smaller_radius_than_plain_traversal(run, ask):
    pickups = dict(ask(f"SELECT id, v FROM {shared_sql.PICKUPS}"))
    n_outliers = len(pickups) // 200

    def compute_radius(center_ids):
        centers = brute_force.select_points(pickups, center_ids)
        return math.sqrt(
            sorted(brute_force.nearest_center(v, centers)[1] for v in pickups.values())[
                -1 - n_outliers
            ]
        )

    _, ids, sizes, radii, outliers = zip(*run("k_center_with_outliers"))
    assert (len(set(ids)), sum(sizes), sum(outliers)) == (
        16,
        len(pickups) - n_outliers,
        n_outliers,
    )
    assert (
        max(radii)
        == compute_radius(ids)
        < compute_radius(dict(brute_force.traversal(pickups, 16))) / 2
    )


def test_k_means_from_centers(run, features):
    expected = [
        (cluster_no, dim, coordinate, n_points, cost)
        for cluster_no, (centroid, n_points, cost) in enumerate(
            brute_force.k_means(features, 16, 10), start=1
        )
        for dim, coordinate in enumerate(centroid)
    ]
    assert np.allclose(run("k_means_from_centers"), expected, rtol=1e-10, atol=1e-12)


def test_nearest_center_classifier_meets_class_mean_baseline_on_holdout(
    run, ask, features
):
    vectors_by_label = defaultdict(list)
    for label, v in ask(
        f"SELECT label, v FROM {shared_sql.FEATURES} WHERE label IS NOT NULL AND id % 5 <> 0"
    ):
        vectors_by_label[label].append(v)
    means = {
        label: np.mean(vectors, axis=0).tolist()
        for label, vectors in vectors_by_label.items()
    }

    predictions = run("nearest_center_classifier", "vec_id", "label", "predicted")
    assert len(predictions) == len(features) - sum(map(len, vectors_by_label.values()))
    baseline = sum(
        label == brute_force.nearest_center(features[id_], means)[0]
        for id_, label, _ in predictions
    )
    assert sum(label == predicted for _, label, predicted in predictions) >= baseline


def test_diversity_local_search(run, features):
    selected_ids = {id_ for (id_,) in run("diversity_local_search", "vec_id")}
    total = (
        brute_force.mean_distance(brute_force.select_points(features, selected_ids))
        * 28
    )
    assert len(selected_ids) == 8
    for removed_id in selected_ids:
        remaining = [features[id_] for id_ in selected_ids - {removed_id}]
        sums = {
            id_: sum(brute_force.distance(v, other) for other in remaining)
            for id_, v in features.items()
        }
        assert (
            max(sums[id_] for id_ in set(features) - selected_ids) - sums[removed_id]
            <= 0.001 * total
        )
