"""Test that execution plans keep task sizes bounded under key skew."""

import time
from itertools import combinations
from pathlib import Path

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tallyspan.kernels.distances import list_pairs
from tallyspan.plans.blocks import pack_blocks
from tallyspan.plans.groups import with_group
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.ranking import top_per_group
from tallyspan.plans.reuse import cached, materialize_and_release
from tallyspan.plans.tiles import map_tiles, pack_for_pairs, build_panel_waves
from tallyspan.settings import BLOCK_BYTES, BROADCAST_BYTES, PANEL_BYTES, WAVE_BYTES
from tests.support import (
    LARGE_TABLE_CONF,
    checkpoint_sizes,
    configured,
    make_df,
    physical_plan,
    rows,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have a null key, a quarter have key 1, and the rest have unique keys."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 4 = 1 THEN 1 ELSE id END AS key"
    )
    return spark.range(4000).selectExpr("id", key_expr, "array(double(id), 0d) AS v")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, skewed, how):
    lookup_rows = [
        (1, "hot"),
        (1, "twice"),
        (3, "cold"),
        (None, "never"),
        (-5, "unused"),
    ]
    table = make_df(spark, "key long, note string", lookup_rows)
    assert rows(LookupTable(table, ["key"]).join(skewed, how)) == rows(
        skewed.join(table, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1024, 1 << 20])
def test_sparse_join_matches_plain_join(spark, skewed, how, limit):
    lookup_rows = [
        (1, "twice"),
        (None, "never"),
        *((key, "once") for key in range(-299, 4000, 30)),
    ]
    table = make_df(spark, "key long, note string", lookup_rows)
    left_df = skewed.selectExpr("int(key) AS key", "id")
    with configured(spark, {BROADCAST_BYTES.key: limit}):
        assert rows(LookupTable(table, ["key"]).join_sparse(left_df, how)) == rows(
            left_df.join(table, "key", how)
        )


def test_prefilter_avoids_shuffling_unmatched_rows_within_broadcast_limit(spark):
    table = spark.range(0, 20_000, 10).toDF("key")
    left_df = spark.range(30_000).selectExpr("IF(id < 20000, id, NULL) AS key")
    with configured(spark, {BROADCAST_BYTES.key: 6400}), checkpoint_sizes() as sizes:
        candidates, unmatched = LookupTable(table, ["key"]).sift(left_df)
        assert sizes[0] <= 400 and "hashpartitioning" not in physical_plan(unmatched)
    assert (
        2000 <= candidates.count() < 2400
        and candidates.count() + unmatched.count() == 30_000
    )
    assert (
        unmatched.filter("key % 10 = 0").isEmpty()
        and candidates.filter("key IS NULL").isEmpty()
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark, skewed):
    with configured(
        spark, {BROADCAST_BYTES.key: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        small, large = (
            LookupTable(
                make_df(spark, "key long, note string", [(1, "x" * n)]), ["key"]
            )
            for n in (10, 5000)
        )
        assert "SortMergeJoin" not in physical_plan(small.join(skewed))
        assert "SortMergeJoin" in physical_plan(large.join(skewed))


def test_salting_distributes_hot_key_across_partitions(spark):
    hot_key_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") < 3900, 1).otherwise(F.col("id"))
    )
    with configured(spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined = LookupTable(make_df(spark, "key long", [(1,)]), ["key"]).join(
            hot_key_df
        )
        sizes = rows(joined.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(size for size, in sizes) == 3900
    assert max(sizes) < (3900 / 2,)


def test_top_per_group_above_window_group_limit_threshold(skewed):
    top = rows(
        top_per_group(skewed.filter("key IS NULL"), ["key"], [F.desc("id")], 1500),
        "place",
        "id",
    )
    assert top == [(rank, 4000 - 2 * rank) for rank in range(1, 1501)]


def test_large_groups_are_split_across_blocks(spark, skewed):
    with configured(spark, LARGE_TABLE_CONF):
        packed = pack_blocks(with_group(skewed, ["key"]))
        split, whole = (
            rows(df, "group.key", "n_points", "points.id")
            for df in (packed.split, packed.whole)
        )
    assert {(key, n_points) for key, n_points, _ in split} == {(None, 2000), (1, 1000)}
    assert max(len(ids) for _, _, ids in split) < 150
    assert sorted(id_ for _, _, ids in split + whole for id_ in ids) == list(
        range(4000)
    )


def test_few_large_groups_are_packed_without_shuffle(spark, skewed):
    with configured(
        spark,
        {BLOCK_BYTES.key: 6400, "spark.sql.execution.arrow.maxRecordsPerBatch": 50},
    ):
        split = pack_blocks(with_group(skewed, ["key"]), in_place=True).split
        blocks = rows(split, "group.key", "n_points", "points.id")
    assert (
        "hashpartitioning" not in physical_plan(split)
        and max(len(ids) for *_, ids in blocks) < 150
    )
    hot_key_ids = sorted(
        id_
        for key, n_points, ids in blocks
        if (key, n_points) == (1, 1000)
        for id_ in ids
    )
    assert hot_key_ids == list(range(1, 4000, 4))


@pytest.mark.parametrize(
    ("n_points", "panel_bytes"), [(70, 1 << 20), (300, 0), (300, 1600), (300, 1 << 20)]
)
def test_tiles_cover_every_pair_once(spark, skewed, n_points, panel_bytes):
    with configured(spark, {**LARGE_TABLE_CONF, PANEL_BYTES.key: panel_bytes}):
        packed = pack_for_pairs(
            with_group(skewed.filter(F.col("id") < n_points), []), grow=False
        )
        actual_pairs = rows(
            map_tiles(packed, list_pairs, ["i long, j long, d2 double"]), "i", "j"
        )
    assert actual_pairs == list(combinations(range(n_points), 2))


def test_panels_limit_block_replication_and_tasks_per_stage(spark, skewed):
    with configured(
        spark,
        {**LARGE_TABLE_CONF, PANEL_BYTES.key: 10 * LARGE_TABLE_CONF[BLOCK_BYTES.key]},
    ):
        packed = pack_for_pairs(with_group(skewed, []), grow=False)
        (replicated_blocks,) = build_panel_waves(packed)
        assert (
            packed.n_tiles > 100_000 and replicated_blocks.rdd.getNumPartitions() <= 32
        )
        assert replicated_blocks.count() == packed.split.count() * 50


def test_waves_balance_replicated_blocks_and_cover_every_pair_once(spark, skewed):
    with configured(spark, {**LARGE_TABLE_CONF, PANEL_BYTES.key: 0}):
        packed = pack_for_pairs(with_group(skewed.filter("id < 300"), []), grow=False)
        (single_wave,) = build_panel_waves(packed)
        with configured(spark, {WAVE_BYTES.key: 600_000}):
            sizes = [wave.count() for wave in build_panel_waves(packed)]
            actual_pairs = rows(
                map_tiles(packed, list_pairs, ["i long, j long, d2 double"]), "i", "j"
            )
    assert (
        len(sizes) > 2
        and sum(sizes) == single_wave.count()
        and max(sizes) < 1.2 * min(sizes)
    )
    assert actual_pairs == list(combinations(range(300), 2))


def test_materialize_and_release_deletes_shuffle_files_and_keeps_result(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    counts = spark.range(1000).groupBy(F.col("id") % 2).count()
    assert counts.collect() and list_shuffle_files() - initial_files
    materialized = materialize_and_release(counts)
    deadline = time.monotonic() + 20
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files and rows(materialized) == [
        (0, 500),
        (1, 500),
    ]


def test_cached_unpersists_unless_already_cached_by_caller(spark):
    numbers = spark.range(17)
    with cached(numbers):
        with cached(numbers):
            pass
        assert numbers.storageLevel != StorageLevel.NONE
    assert numbers.storageLevel == StorageLevel.NONE
