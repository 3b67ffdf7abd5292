"""Tests that Python workers process only a few blocks per Arrow batch, regardless of partition size."""

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.classic.dataframe import DataFrame

from tallyspan.jobs.centers import resume_k_center
from tallyspan.operators import clustering, diversity, outliers
from tallyspan.plans.blocks import block_capacity, cached_blocks, pack_within_partitions
from tallyspan.plans.groups import with_group
from tallyspan.settings import BLOCK_BYTES
from tests import brute_force
from tests.support import configured, make_points_df, rows

BLOCK_SIZE = 32_000
GRID_POINTS = {id_: [float(id_ % 7), float(id_ % 5)] for id_ in range(20_000)}


@pytest.fixture
def points(spark):
    """Yield a single-partition DataFrame with enough points to fill 40 blocks."""
    with configured(
        spark,
        {
            BLOCK_BYTES.key: BLOCK_SIZE,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 250,
        },
    ):
        yield make_points_df(spark, GRID_POINTS).coalesce(1)


@pytest.fixture
def batch_bytes(spark, monkeypatch):
    """Return an accumulator that records the size in bytes of every ``mapInArrow`` input and output batch."""
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_map_in_arrow = DataFrame.mapInArrow

    def record_sizes(batches):
        for batch in batches:
            sizes.add([batch.nbytes])
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: record_sizes(func(record_sizes(batches))), schema
        )

    monkeypatch.setattr(DataFrame, "mapInArrow", instrumented_map_in_arrow)
    return sizes


def test_k_center_with_outliers_uses_bounded_batches(points, batch_bytes):
    centers = outliers.k_center_with_outliers(
        points, 1, 10, steps_per_doubling=1, widenings=()
    )
    ((id_, v),) = rows(centers, "id", "v")
    assert GRID_POINTS[id_] == v
    assert max(batch_bytes.value) < 2 * BLOCK_SIZE


def test_large_bucket_traversal_uses_bounded_batches(points, batch_bytes):
    centers = clustering.k_center_from_coreset(points, 2, 16)
    expected = brute_force.traversal(brute_force.coreset(GRID_POINTS, 2, 16), 2)
    assert rows(centers, "step", "id", "gap") == brute_force.traversal_rows(expected)
    assert max(batch_bytes.value) < 2 * BLOCK_SIZE


@pytest.mark.parametrize(
    "key", ["id DIV 7000", "nullif(id % 3, 0)", "IF(id % 9 = 0, 0, double('NaN'))"]
)
def test_packing_large_chunks_bounds_block_size_and_keeps_each_point_once(points, key):
    keyed_df = points.selectExpr("*", f"{key} AS key")
    packed_df = pack_within_partitions(with_group(keyed_df, ["key"]), stretch=8000)
    blocks = rows(packed_df.selectExpr("string(group.key)", "points.id", "points.v"))
    assert (
        max(len(ids) for _, ids, _ in blocks) <= block_capacity(points)
        and len(blocks) < 80
    )
    unpacked_rows = [
        (id_, group_key, v[2 * i : 2 * i + 2])
        for group_key, ids, v in blocks
        for i, id_ in enumerate(ids)
    ]
    assert sorted(unpacked_rows) == rows(keyed_df.selectExpr("id", "string(key)", "v"))


@pytest.mark.parametrize("own", [None, "123456"])
def test_cached_blocks_respects_and_restores_session_batch_size(spark, points, own):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with configured(spark, {conf_key: own} if own else {}):
        with cached_blocks(pack_within_partitions(points)):
            assert spark.conf.get(conf_key) == (own or str(BLOCK_SIZE))
        assert spark.conf.get(conf_key, None) == own


def test_resumed_traversal_uses_bounded_batches(points, batch_bytes, store_path):
    resume_k_center(points, 2, store_path, stop_after=1)
    centers = resume_k_center(points, 2, store_path)
    assert rows(centers, "step", "id", "gap") == brute_force.traversal_rows(
        brute_force.traversal(GRID_POINTS, 2)
    )
    assert max(batch_bytes.value) < 2 * BLOCK_SIZE


def test_k_means_uses_bounded_batches(points, batch_bytes):
    centroids = clustering.k_means(
        points, points.filter("id = 0").selectExpr("1 AS step", "v"), 1
    )
    assert rows(centroids, "n_points") == [(len(GRID_POINTS),)]
    assert max(batch_bytes.value) < 2 * BLOCK_SIZE


def test_refine_by_swaps_uses_bounded_batches(points, batch_bytes):
    refined = diversity.refine_by_swaps(points, points.filter("id < 2"))
    assert rows(refined, "v") == [([0.0, 0.0],), ([6.0, 4.0],)]
    assert max(batch_bytes.value) < 2 * BLOCK_SIZE
