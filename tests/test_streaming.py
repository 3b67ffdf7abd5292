"""Test streaming queries with a restart after each input batch and failures injected before and after a commit."""

import math
import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallyspan.operators.points import to_points
from tallyspan.settings import KEPT_VERSIONS
from tallyspan.sources.store import VersionedStore
from tallyspan.streaming import counts, points
from tallyspan.streaming.sink import commit_batches
from tests import brute_force, shapes
from tests.support import (
    configured,
    make_df,
    assign_ids,
    make_points_df,
    rows,
    stopped_after_commit,
    stopped_before_commit,
)

MONDAY = datetime(2024, 5, 13)
FRACTIONAL_OFFSET_TZ_CONF = {"spark.sql.session.timeZone": "Asia/Kathmandu"}


@pytest.fixture
def replay(spark, inbox, store_path):
    def run(schema, batches, start_query) -> VersionedStore:
        def process_available():
            start_query(
                spark.readStream.schema(schema).parquet(str(inbox)), store_path
            ).awaitTermination()

        for batch_no, batch in enumerate(batches):
            make_df(spark, schema, batch).coalesce(2).write.mode("append").parquet(
                str(inbox)
            )
            if batch_no == 1:
                for inject_failure in (stopped_before_commit, stopped_after_commit):
                    with inject_failure():
                        process_available()
            process_available()
        return VersionedStore(spark, store_path)

    return run


def test_word_counts(replay):
    store = replay(
        "text string",
        [[("a b",), (None,)], [("b  c",)], [("b c",)]],
        counts.stream_word_counts,
    )
    assert rows(store.read("word_counts")) == [("", 1), ("a", 1), ("b", 3), ("c", 2)]


@pytest.mark.parametrize(
    ("lost", "complaint"),
    [("_checkpoint", "no longer at"), ("_commits", "expects batch 0")],
)
def test_store_and_checkpoint_mismatch_raises(
    spark, replay, inbox, store_path, lost, complaint
):
    replay("text string", [[("a b",)]], counts.stream_word_counts)
    os.rename(f"{store_path}/{lost}", f"{store_path}/{lost}-lost")
    make_df(spark, "text string", [("c",)]).write.mode("append").parquet(str(inbox))
    with pytest.raises(Exception, match=complaint):
        stream = spark.readStream.schema("text string").parquet(str(inbox))
        counts.stream_word_counts(stream, store_path).awaitTermination()


def test_stream_expires_superseded_versions(spark, inbox, store_path):
    for i in range(4):
        (inbox / f"{i}.txt").write_text(f"{i}\n")
    lines = spark.readStream.option("maxFilesPerTrigger", 1).text(str(inbox))
    with configured(spark, {KEPT_VERSIONS.key: 2}):
        query = commit_batches(
            lines, store_path, lambda batch, txn: txn.replace("latest", batch)
        )
    query.awaitTermination()
    assert (
        len(os.listdir(f"{store_path}/latest")) == 2
        and VersionedStore(spark, store_path).read("latest").count() == 1
    )


def test_late_rows_update_utc_hourly_counts(spark, replay):
    later_ts = MONDAY + timedelta(days=400)
    batches = [
        [("a", MONDAY), (None, MONDAY), ("a", None)],
        [("a", later_ts)],
        [("a", MONDAY + timedelta(minutes=59)), ("", MONDAY)],
    ]
    with configured(spark, FRACTIONAL_OFFSET_TZ_CONF):
        store = replay(
            "label string, labeled_at timestamp",
            batches,
            counts.stream_hourly_class_counts,
        )
    assert rows(store.read("hourly_counts")) == [
        (MONDAY, "", 1),
        (MONDAY, "a", 2),
        (later_ts, "a", 1),
    ]


def test_late_rows_beyond_max_delay_are_dropped(replay):
    later_ts = MONDAY + timedelta(days=400)
    store = replay(
        "label string, labeled_at timestamp",
        [[("a", MONDAY), ("a", later_ts)], [("a", MONDAY), ("a", later_ts)]],
        lambda stream, path: counts.stream_hourly_class_counts(
            stream, path, max_delay="30 days"
        ),
    )
    assert rows(store.read("hourly_counts")) == [(MONDAY, "a", 1), (later_ts, "a", 2)]


def test_running_stream_ingests_new_class_files(spark, inbox, store_path, tmp_path):
    def write_input_file(name, text):
        (tmp_path / name).write_text(text)
        (tmp_path / name).rename(inbox / name)

    query = counts.stream_class_files(
        spark, str(inbox), store_path, interval="100 milliseconds"
    )
    try:
        for name, text in [("1.txt", "1 b\nheader\n"), ("2.txt", "2 b\n3 a\n")]:
            write_input_file(name, text)
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(VersionedStore(spark, store_path).read("class_counts")) == [
        ("a", 1, False),
        ("b", 2, True),
    ]

    write_input_file("3.txt", "4\n")
    write_input_file("4 [copy].txt", "3 a\n")
    os.utime(inbox / "3.txt", (0, MONDAY.timestamp()))
    counts.stream_class_files(spark, str(inbox), store_path).awaitTermination()
    store = VersionedStore(spark, store_path)
    assert rows(store.read("class_counts")) == [("a", 2, True), ("b", 2, False)]
    assert rows(store.read("rejected")) == [
        ("1.txt", "header", "bad_id"),
        ("3.txt", "4", "no_label"),
    ]


def test_far_points(spark, replay):
    centers = make_points_df(spark, {7: [0, 0], 8: [0, 0]})
    store = replay(
        "key long, fleet string, v array<double>",
        [
            [(1, "a", [3.0, 4.0]), (2, "a", [2.0, 0.0])],
            [(3, None, [0.0, -6.0]), (4, "b", [math.inf, 0.0])],
        ],
        lambda stream, path: points.stream_far_points(
            stream, "key", centers, 2.0, path, keep=["fleet"]
        ),
    )
    assert rows(store.read("far_points")) == [(1, "a", 7, 5.0), (3, None, 7, 6.0)]
    assert rows(store.read("rejected"), "key", "status") == [(4, "not_finite")]


def test_daily_diameter_within_one_percent(spark, replay):
    days = {
        date(2024, 5, day): group
        for day, group in enumerate(shapes.plane().values(), start=1)
    }
    pickups = [
        (id_, datetime(2024, 5, day.day, id_ % 24), v)
        for day in days
        for id_, v in days[day].items()
    ]
    with configured(spark, FRACTIONAL_OFFSET_TZ_CONF):
        store = replay(
            "id long, at timestamp, v array<double>",
            [pickups[0::3], pickups[1::3], [*pickups[2::3], (0, None, [9e9, 9e9])]],
            lambda stream, path: points.stream_daily_diameter(stream, "at", path),
        )
    actual = rows(store.read("diameters"))
    assert [(day, n_points) for day, n_points, *_ in actual] == [
        (day, len(group)) for day, group in days.items()
    ]
    for day, n_points, i, j, distance in actual:
        if n_points == 1:
            assert (i, j, distance) == (None, None, 0)
        else:
            assert i < j and distance == brute_force.distance(
                days[day][i], days[day][j]
            )
            assert distance >= 0.99 * brute_force.diameter(days[day])


def k_center_stream(stream, path):
    return points.stream_k_center(to_points(stream, "id", 2), 4, path)


@pytest.mark.parametrize("scales", [(1, 3, 9, 27), (27, 1, 1, 1)])
def test_k_center_radius_and_summary_size_are_bounded(replay, scales):
    rng = np.random.default_rng(0)
    all_points = assign_ids(
        np.vstack([rng.normal(size=(2000, 2)) * scale for scale in scales])
    )
    records = list(all_points.items())
    store = replay(
        "id long, v array<double>",
        [records[i : i + 2000] for i in range(0, 8000, 2000)],
        k_center_stream,
    )

    centers = rows(store.read("centers"), "id", "n_points")
    assert len(set(centers)) == 4 and {n_points for _, n_points in centers} == {8000}
    offline_radius = brute_force.radius(
        all_points, dict(brute_force.traversal(all_points, 4))
    )
    assert brute_force.radius(all_points, dict(centers)) <= 2.5 * offline_radius
    assert store.read("summary").count() < 500


def test_k_center_returns_k_distinct_ids_for_coincident_points(replay):
    batches = [
        [],
        [(1, [2.0, 2.0])],
        [(id_, [2.0, 2.0]) for id_ in range(2, 9)],
        [(9, [2.0, 2.0])],
    ]
    store = replay("id long, v array<double>", batches, k_center_stream)
    assert rows(store.read("centers"), "id", "n_points") == [
        (1, 9),
        (2, 9),
        (3, 9),
        (4, 9),
    ]


def test_diversity_is_independent_of_batch_order(replay):
    all_points = shapes.space()["clouds with repeats"]
    batches = [
        brute_force.select_points(all_points, list(all_points)[i::3]) for i in range(3)
    ]
    first, second, third = (
        [(id_, v, batch_no) for id_, v in batch.items()]
        for batch_no, batch in enumerate(batches)
    )
    store = replay(
        "id long, v array<double>, batch_no int",
        [third, first + second],
        lambda stream, path: points.stream_diversity(stream, 4, 2, path),
    )
    coreset = {
        id_: v
        for batch in batches
        for id_, v in brute_force.coreset(batch, 4, 2).items()
    }
    assert rows(store.read("coreset"), "id", "v") == sorted(coreset.items())
    selected_ids = brute_force.greedy_selection(coreset, 4)
    assert rows(store.read("selection"), "step", "id") == list(
        enumerate(selected_ids, start=1)
    )
