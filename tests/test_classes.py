from collections import Counter
from datetime import datetime

import pytest

from tallyspan.operators import classes, partitions
from tests.support import assert_rows, configured, make_df, rows

RECORDS = [
    (0, "pear"),
    (1, "apple"),
    (2, "pear"),
    (3, "apple"),
    (-7, "Zest"),
    (5, ""),
    (6, "null"),
    (7, None),
]
COUNTS = Counter(label for _, label in RECORDS if label is not None)


@pytest.fixture
def records(spark):
    return make_df(spark, "record_id long, label string", RECORDS)


@pytest.mark.parametrize("n_parts", [1, 4, 50])
def test_bucketed_and_partitioned_class_counts_match(records, n_parts):
    assert_rows(
        rows(classes.sum_class_counts(classes.bucket_class_counts(records, n_parts))),
        COUNTS.items(),
    )
    assert_rows(rows(classes.class_count_partitioned(records, n_parts)), COUNTS.items())


def test_buckets_are_never_negative(spark):
    ids_df = make_df(spark, "id long", [(-7,), (-(2**63),), (2**63 - 1,)])
    assert rows(partitions.bucket_by_id(ids_df, 4)) == [
        (-(2**63), 0),
        (-7, 1),
        (2**63 - 1, 3),
    ]


def test_summary_sorts_by_code_point_and_breaks_ties_by_smallest_label(records):
    counts_df = classes.class_count(records)
    expected_pairs = "(,1) (Zest,1) (apple,2) (null,1) (pear,2)"
    assert rows(classes.class_count_summary(counts_df)) == [
        (7, 5, expected_pairs, "apple", 2)
    ]
    assert rows(classes.most_frequent_class(counts_df)) == [("apple", 2, 7)]


def test_summary_handles_empty_input(records):
    counts_df = classes.class_count(records.limit(0))
    assert rows(classes.class_count_summary(counts_df)) == [(0, 0, "", None, None)]
    assert rows(classes.most_frequent_class(counts_df)) == []
    assert rows(classes.sorted_class_counts(counts_df)) == []


def test_ranks_are_consecutive_across_partitions(spark, either_plan):
    labels = [f"{letter}{number}" for letter in "aZé𝐙～" for number in range(60)]
    counts_df = make_df(spark, "label string, n long", [(label, 1) for label in labels])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_rows = rows(classes.sorted_class_counts(counts_df), "place", "label")
    assert ranked_rows == list(enumerate(sorted(labels), start=1))


def test_flags_one_most_frequent_class_per_group(spark, either_plan):
    counts_df = make_df(
        spark,
        "source string, label string, n long",
        [(None, "b", 2), (None, "a", 2), ("s", "b", 1)],
    )
    flagged_df = classes.flag_most_frequent(counts_df, ["source"])
    assert rows(flagged_df) == [
        (None, "a", 2, True),
        (None, "b", 2, False),
        ("s", "b", 1, True),
    ]


def test_filters_exclude_null_labels(records):
    assert rows(classes.filter_label(records, "pear"), "record_id") == [(0,), (2,)]
    assert rows(classes.filter_label(records, "pear", keep=False), "record_id") == [
        (-7,),
        (1,),
        (3,),
        (5,),
        (6,),
    ]
    assert len(rows(classes.select_labels(records))) == len(RECORDS)


def test_keeps_latest_label_per_record(spark):
    early = datetime(1960, 1, 1)
    late = datetime(2024, 5, 14)
    label_history = [
        *[
            (1, "newer", late, 1),
            (1, "late but older", early, 9),
            (1, None, datetime(2025, 1, 1), 9),
        ],
        *[(2, "timed", early, 1), (2, "untimed", None, 9)],
        *[(3, "a", late, 1), (3, "c", late, 2), (3, "b", late, 2)],
        *[(4, "a", None, 1), (4, "b", None, 2), (5, None, late, 1)],
    ]
    history_df = make_df(
        spark,
        "record_id long, label string, labeled_at timestamp, batch_no int",
        label_history,
    )
    latest_df = classes.get_latest_labels(history_df)
    assert rows(latest_df, "record_id", "label") == [
        (1, "newer"),
        (2, "timed"),
        (3, "b"),
        (4, "b"),
    ]


def test_rebalance_distributes_identical_rows_evenly(spark):
    identical_df = spark.range(7000, numPartitions=3).selectExpr("1 AS same")
    rebalanced_df = partitions.rebalance(identical_df, 7)
    sizes = rows(
        partitions.partition_sizes(partitions.with_partition_id(rebalanced_df), 7)
    )
    assert [row[0] for row in sizes] == list(range(7))
    assert all(abs(n - 1000) <= 3 and n_total == 7000 for _, n, _, n_total in sizes)
    assert rows(partitions.max_partition_size(identical_df, 7)) == [
        (max(row[1] for row in sizes), 7, 7000)
    ]


def test_empty_partitions_are_reported(spark):
    rebalanced_df = partitions.rebalance(spark.range(2, numPartitions=1), 4)
    sizes_df = partitions.partition_sizes(
        partitions.with_partition_id(rebalanced_df), 4
    )
    assert rows(sizes_df, "n", "max_n", "n_total") == [
        (0, 1, 2),
        (0, 1, 2),
        (1, 1, 2),
        (1, 1, 2),
    ]
    assert rows(partitions.max_partition_size(spark.range(0), 3)) == [(0, 3, 0)]


def test_random_buckets_are_independent_of_id_patterns_and_partitioning(spark):
    ids_df = spark.range(0, 7 * 64 * 4900, 7 * 64)
    assignments = rows(partitions.assign_random_buckets(ids_df, ["id"], 7))
    assert all(
        abs(n - 700) < 3 * 70
        for n in Counter(bucket for _, bucket in assignments).values()
    )
    assert assignments == rows(
        partitions.assign_random_buckets(ids_df.repartition(3), ["id"], 7)
    )
    assert assignments != rows(
        partitions.assign_random_buckets(ids_df, ["id"], 7, seed=1)
    )


def test_skew_includes_empty_buckets(spark):
    ids_df = make_df(spark, "id long", [(0,), (4,), (-1,), (-1,)])
    assert rows(partitions.bucket_skew(ids_df, [2, 4])) == [
        (2, 2, 2, 0, 1.0),
        (4, 2, 0, 0, 2.0),
    ]
    assert rows(partitions.bucket_skew(ids_df.limit(0), [2])) == []


@pytest.mark.parametrize(
    "spread", [partitions.rebalance, partitions.bucket_by_id, partitions.bucket_in_turn]
)
def test_rejects_partition_count_below_one(spark, spread):
    with pytest.raises(ValueError, match="at least 1"):
        spread(spark.range(1), 0)
