import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspan.llm import queries
from tallyspan.llm.feistel import permute_range
from tallyspan.llm.sharding import assign_shards, assign_shard_slots, write_shards
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    load_texts_by_id,
    with_extra_columns,
    make_documents_with_ids,
)
from tests.support import data_dir, physical_plan, rows


def expected_shard_positions(n_rows, n_shards):
    return sorted(
        (position % n_shards, position // n_shards) for position in range(n_rows)
    )


@pytest.mark.parametrize("size", [1, 2, 5, 101, 1024, 3001])
def test_range_is_permuted(spark, size):
    permuted = rows(
        spark.range(size).select(
            "id", permute_range(F.col("id"), size, seed=7).alias("to")
        )
    )
    assert sorted(target for _, target in permuted) == list(range(size))
    assert sum(source == target for source, target in permuted) <= 6


def test_large_range_stays_in_bounds(spark):
    size = 10**13 + 7
    permuted = rows(
        spark.range(size - 500, size).select(permute_range(F.col("id"), size, seed=1))
    )
    assert (
        len(set(permuted)) == 500
        and permuted[0][0] >= 0
        and size / 2 < permuted[-1][0] < size
    )


def test_shard_assignment_depends_only_on_values_and_seed(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, *map(str, range(200))])
    assignments = rows(assign_shards(docs, 7), "doc_id", "shard", "slot")
    assert sorted(row[1:] for row in assignments) == expected_shard_positions(212, 7)
    assert (
        rows(assign_shards(docs.repartition(5), 7), "doc_id", "shard", "slot")
        == assignments
    )
    reseeded = rows(assign_shards(docs, 7, seed=1), "doc_id", "shard", "slot")
    assert len(set(reseeded) & set(assignments)) < 10
    assert (
        rows(
            assign_shard_slots(assign_shards(docs, 3), 212, 7, seed=1),
            "doc_id",
            "shard",
            "slot",
        )
        == reseeded
    )


@pytest.mark.parametrize("n_copies", [3, 400])
def test_duplicate_and_null_rows_get_unique_positions(spark, either_plan, n_copies):
    records = [(None, None)] * n_copies + [(1, "a"), (1, "a"), (1, "b"), (None, "a")]
    docs = with_extra_columns(
        make_documents_with_ids(spark, records),
        "shard",
        "slot",
        "place",
        "range",
        "_position",
        "_number",
    )
    sharded_df = assign_shards(docs, 5)
    assert rows(sharded_df, "shard", "slot") == expected_shard_positions(
        len(records), 5
    )
    assert Counter(rows(sharded_df, "doc_id", "text")) == Counter(records)
    assert sharded_df.columns == [*docs.columns, "row_number"]
    assert set(rows(sharded_df, "place", "_position", "`a.b`")) == {
        ("place", "_position", "a.b")
    }


def test_empty_table(spark):
    assert rows(assign_shards(documents(spark, []), 4)) == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, map(str, range(50))), 2),
        str(tmp_path / "out"),
        rows_per_file=10,
    )
    (file,) = (tmp_path / "out" / "shard=1" / "part=1").glob("*.parquet")
    assert [row.slot for row in spark.read.parquet(str(file)).collect()] == list(
        range(10, 20)
    )


def test_document_shards_query(spark):
    result = queries.document_shards(spark, data_dir("sf0.001"))
    texts = load_texts_by_id("sf0.001")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts.items())
    ]
    assert rows(result, "doc_id", "size", "text_crc32") == expected
    assert rows(result, "shard", "slot") == expected_shard_positions(len(texts), 40)
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )
