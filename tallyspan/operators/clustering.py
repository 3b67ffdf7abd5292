"""Clusters around given centers: their sizes, their means and their outliers."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.kernels.batches import to_block
from tallyspan.kernels.clustering import cluster_sums
from tallyspan.operators.coresets import partition_coreset
from tallyspan.operators.nearest import coverage, nearest_center
from tallyspan.operators.traversal import k_center_by
from tallyspan.plans.blocks import (
    cached_blocks,
    block_to_dataframe,
    map_blocks,
    pack_within_partitions,
)
from tallyspan.plans.ranking import rank_rows
from tallyspan.plans.reuse import materialize


def assign_clusters(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``cluster_no``, the ``step`` of the nearest center, with its ``center_id`` and ``distance``."""
    return nearest_center(points, centers, F.struct("step", "id")).select(
        *points.columns,
        F.col("center.step").alias("cluster_no"),
        F.col("center.id").alias("center_id"),
        F.sqrt("min_d2").alias("distance"),
    )


def cluster_sizes(points: DataFrame, centers: DataFrame) -> DataFrame:
    """``step, id, n_points, radius`` for every center. An unused center has radius 0."""
    covered = coverage(points, centers, F.struct("step", "id"))
    return covered.select(
        "center.*", "n_points", F.zeroifnull("radius").alias("radius")
    )


def k_center_from_coreset(points: DataFrame, k: int, n_buckets: int) -> DataFrame:
    """``step, id, v, gap``: ``k`` centers by a traversal of a coreset, within 4 times the best radius. Runs jobs."""
    coreset = materialize(partition_coreset(points, k, n_buckets))
    return materialize(k_center_by(coreset, (), k).drop("n_points"))


def k_means(points: DataFrame, centers: DataFrame, iterations: int) -> DataFrame:
    """Move each of a few ``centers`` to the mean of its points, ``iterations`` times. Runs jobs.

    A center without points stays. Returns ``cluster_no, v, n_points, cost``, numbered in the order of
    ``step``; the cost is the sum of squared distances of the points nearest to the final center. Tasks
    send only their sums for each center.
    """
    fields = ["cluster_no int", points.schema["v"], "n_points long, cost double"]
    means = to_block(centers.select("step", "v").toArrow().sort_by("step"))["v"]
    with cached_blocks(pack_within_partitions(points.select("id", "v"))) as blocks:
        sizes, costs, offsets = _aggregate_cluster_stats(blocks, means)
        for _ in range(iterations):
            means = means + offsets / np.maximum(sizes, 1)[:, None]
            sizes, costs, offsets = _aggregate_cluster_stats(blocks, means)
    learned = {
        "cluster_no": np.arange(len(means)) + 1,
        "v": means,
        "n_points": sizes,
        "cost": costs,
    }
    return block_to_dataframe(points.sparkSession, learned, fields)


def cluster_sizes_without_outliers(
    points: DataFrame, centers: DataFrame, n_outliers: int
) -> DataFrame:
    """``cluster_sizes`` without the ``n_outliers`` most distant points, which a further column counts. Runs jobs."""
    assigned = assign_clusters(points.select("id", "v"), centers).drop("v")
    return (
        flag_outliers(assigned, n_outliers)
        .groupBy(F.col("cluster_no").alias("step"), F.col("center_id").alias("id"))
        .agg(
            F.count_if(~F.col("is_outlier")).alias("n_points"),
            F.max(F.when(F.col("is_outlier"), 0.0).otherwise(F.col("distance"))).alias(
                "radius"
            ),
            F.count_if("is_outlier").alias("n_outliers"),
        )
    )


def flag_outliers(assigned: DataFrame, n_outliers: int) -> DataFrame:
    """Add ``is_outlier``, true for exactly the ``n_outliers`` points with the largest ``distance``. Runs jobs.

    A histogram of the distances finds the band in which the cut falls, and only that band is sorted.
    """
    banded = materialize(
        assigned.withColumn(
            "_band", F.rint(F.log(F.col("distance") + np.finfo(float).tiny) * 32)
        )
    )
    cut = (
        banded.groupBy("_band")
        .count()
        .withColumn(
            "farther",
            F.sum("count").over(Window.orderBy(F.desc("_band"))) - F.col("count"),
        )
        .filter(F.col("farther") <= n_outliers)
        .agg(
            F.min("_band").alias("band"),
            F.zeroifnull(F.max("farther")).alias("farther"),
        )
        .collect()[0]
    )
    band = F.col("_band")
    at_cut = rank_rows(banded.filter(band == cut.band), [F.desc("distance"), "id"])
    at_cut = at_cut.withColumn(
        "is_outlier", F.col("place") <= n_outliers - cut.farther
    ).drop("place")
    return (
        banded.filter(band != cut.band)
        .withColumn("is_outlier", band > cut.band)
        .unionByName(at_cut)
        .drop("_band")
    )


def _aggregate_cluster_stats(
    blocks: DataFrame, means: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each mean: the number of its points, their cost, and the sum of their offsets from it."""
    sums = np.zeros((len(means), means.shape[1] + 2))
    if len(means):
        cells = map_blocks(
            blocks,
            partial(cluster_sums, centers=means),
            ["points"],
            ["cell int, total double"],
            (),
        )
        totals = to_block(
            cells.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
        sums.flat[totals["cell"]] = totals["total"]
    return sums[:, 0].astype(np.int64), sums[:, 1], sums[:, 2:]
