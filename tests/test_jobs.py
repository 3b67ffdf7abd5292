"""Test the output, failure recovery and idempotency of jobs that write tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyspan.errors import MalformedInputError
from tallyspan.jobs import centers, incremental, loading, routing
from tallyspan.sources.store import VersionedStore
from tests import brute_force, shapes
from tests.support import (
    assert_rows,
    make_df,
    make_points_df,
    rows,
    stopped_before_commit,
)

CITY_POINTS = shapes.plane()["city with strays"]


def test_incremental_load_reads_only_new_files(spark, inbox, store_path):
    assert rows(loading.load_documents(spark, str(inbox), store_path)) == []
    (inbox / "b {1,2}*%41.txt").write_text("one\n\n")
    loading.load_documents(spark, str(inbox), store_path)
    (inbox / "a.txt").write_text("one\n")
    with stopped_before_commit():
        loading.load_documents(spark, str(inbox), store_path)
    for _ in range(2):
        assert rows(loading.load_documents(spark, str(inbox), store_path)) == [
            (1, "b {1,2}*%41.txt", 1, "one"),
            (2, "b {1,2}*%41.txt", 2, ""),
            (3, "a.txt", 1, "one"),
        ]


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (loading.load_documents, "documents"),
        (loading.load_labeled, "records"),
        (loading.load_points, "points"),
    ],
)
def test_loads_files_with_same_name_from_different_subfolders(
    spark, inbox, store_path, load, table
):
    for batch in ({"day=1": 2, "day=2": 1}, {"late +%41/x": 1}, {}):
        for subfolder, n_lines in batch.items():
            (inbox / subfolder).mkdir(parents=True)
            (inbox / subfolder / "part-0.txt").write_text("1 ,2\n" * n_lines)
        load(spark, str(inbox), store_path)
    expected = [
        (f"{subfolder}/part-0.txt",)
        for subfolder in ("day=1", "day=1", "day=2", "late +%41/x")
    ]
    assert rows(VersionedStore(spark, store_path).read(table), "file_name") == expected


def test_malformed_records_are_quarantined(spark, inbox, store_path):
    (inbox / "a.txt").write_text("1 fig\n1 fig\nx fig\n2\n")
    store = loading.load_labeled(spark, str(inbox), store_path)
    assert rows(store.read("records"), "record_id", "label") == [(1, "fig"), (1, "fig")]
    assert rows(store.read("rejected")) == [
        ("a.txt", "2", "no_label"),
        ("a.txt", "x fig", "bad_id"),
    ]


def test_load_points_enforces_vector_width_from_first_load(spark, inbox, store_path):
    (inbox / "a.csv").write_text("x,y\n1,2\n")
    loading.load_points(spark, str(inbox), store_path)
    (inbox / "b.csv").write_text("5\n6\n3,4\n")
    store = loading.load_points(spark, str(inbox), store_path)
    assert rows(store.read("points")) == [
        (2, "a.csv", 2, [1, 2]),
        (5, "b.csv", 3, [3, 4]),
    ]
    assert rows(store.read("rejected"), "file_name", "line_no") == [
        ("a.csv", 1),
        ("b.csv", 1),
        ("b.csv", 2),
    ]


@pytest.mark.parametrize("load", [loading.load_labeled, loading.load_points])
def test_strict_load_commits_nothing_on_malformed_input(spark, inbox, store_path, load):
    (inbox / "a.txt").write_text("1 fig\n1,2\n")
    with pytest.raises(MalformedInputError, match="a.txt"):
        load(spark, str(inbox), store_path, strict=True)
    assert VersionedStore(spark, store_path).version == 0


def test_validation_preserves_valid_and_rejected_rows(spark, store_path):
    pickups = [(1, None, [1.0, 2.0]), (2, "a", [1.0]), (3, "a", None)]
    pickups_df = make_df(spark, "id long, fleet string, v array<double>", pickups)
    store = routing.validate_points(pickups_df, 2, store_path)
    assert rows(store.read("points")) == [(1, None, [1, 2])]
    assert rows(store.read("rejected")) == [
        (2, "a", [1], "wrong_width"),
        (3, "a", None, "null_vector"),
    ]
    with pytest.raises(MalformedInputError):
        routing.validate_points(pickups_df, 2, store_path, strict=True)


def test_batch_is_merged_exactly_once(spark, store_path):
    documents_df = make_df(
        spark,
        "batch_no int, text string",
        [(1, "a b"), (2, "b c"), (3, "b b d"), (3, None)],
    )
    earlier_df, latest_df = incremental.split_latest_batch(documents_df)
    incremental.merge_word_counts(earlier_df, store_path)
    with stopped_before_commit():
        incremental.merge_word_counts(latest_df, store_path)
    for input_df in (latest_df, latest_df, documents_df):
        merged_df = incremental.merge_word_counts(input_df, store_path)
        assert rows(merged_df) == [
            ("a", 1, 1, 1),
            ("b", 4, 1, 3),
            ("c", 1, 2, 2),
            ("d", 1, 3, 3),
        ]
    assert VersionedStore(spark, store_path).notes["deliveries"] == [1, 2, 3]


def test_upserts_keep_labels_and_counts_consistent(spark, store_path):
    schema = "record_id long, label string, labeled_at timestamp, batch_no int"
    monday = datetime(2024, 5, 13)
    tuesday = datetime(2024, 5, 14)
    incremental.upsert_labels(
        make_df(spark, schema, [(1, "wrong", monday, 1), (2, "fig", tuesday, 1)]),
        store_path,
    )
    updates_df = make_df(
        spark,
        schema,
        [(1, "fig", tuesday, 2), (2, "stale", monday, 2), (3, "", None, 2)],
    )
    with stopped_before_commit():
        incremental.upsert_labels(updates_df, store_path)
    for _ in range(2):
        store = incremental.upsert_labels(updates_df, store_path)
        assert rows(store.read("labels"), "record_id", "label") == [
            (1, "fig"),
            (2, "fig"),
            (3, ""),
        ]
        assert rows(store.read("class_counts")) == [("", 1), ("fig", 2)]


def test_refresh_combines_existing_coreset_with_new_batch(
    spark, either_plan, store_path
):
    old, new = (
        brute_force.select_points(CITY_POINTS, list(CITY_POINTS)[offset::2])
        for offset in (0, 1)
    )
    first_batch_df = make_points_df(spark, old).withColumn("batch_no", F.lit(1))
    second_batch_df = make_points_df(spark, new).withColumn("batch_no", F.lit(2))
    incremental.refresh_coreset(first_batch_df, 4, 2, store_path)
    with stopped_before_commit():
        incremental.refresh_coreset(second_batch_df, 4, 2, store_path)
    expected = brute_force.coreset(brute_force.coreset(old, 4, 2) | new, 4, 2)
    for _ in range(2):
        actual_df = incremental.refresh_coreset(second_batch_df, 4, 2, store_path)
        assert_rows(
            rows(actual_df, "id", "v", "batch_no"),
            [(id_, v, 1 + (id_ in new)) for id_, v in expected.items()],
        )


@pytest.mark.parametrize(
    "points",
    [CITY_POINTS, shapes.plane()["all coincide"], shapes.plane()["three"], {}],
    ids=len,
)
def test_resumed_traversal_matches_uninterrupted_run(spark, store_path, points):
    points_df = make_points_df(spark, points)
    for k in (2, 7, 7, 3):
        centers_df = centers.resume_k_center(points_df, k, store_path)
        assert rows(centers_df, "step", "id", "gap") == brute_force.traversal_rows(
            brute_force.traversal(points, k)
        )


def test_traversal_retains_committed_centers_after_failure(spark, store_path):
    points_df = make_points_df(spark, CITY_POINTS)
    with stopped_before_commit(after=1):
        centers.resume_k_center(points_df, 9, store_path)
    assert 0 < VersionedStore(spark, store_path).read("centers").count() < 9
    centers_df = centers.resume_k_center(points_df, 9, store_path)
    assert rows(centers_df, "step", "id", "gap") == brute_force.traversal_rows(
        brute_force.traversal(CITY_POINTS, 9)
    )


def test_resumed_traversal_rejects_changed_input(spark, store_path):
    points_df = make_points_df(spark, CITY_POINTS)
    assert centers.resume_k_center(points_df, 9, store_path, stop_after=4).count() == 4
    modified_points = {**CITY_POINTS, max(CITY_POINTS): [0.0, 0.0]}
    with pytest.raises(ValueError, match="was built with"):
        centers.resume_k_center(make_points_df(spark, modified_points), 9, store_path)
    assert (
        centers.resume_k_center(
            points_df.repartition(3), 9, store_path, stop_after=4
        ).count()
        == 8
    )
