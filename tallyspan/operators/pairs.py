"""Results that depend on every pair of points. The work is quadratic, and is shared out in tiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspan.kernels.distances import list_pairs, sum_distances
from tallyspan.plans.blocks import map_blocks
from tallyspan.plans.groups import group_keys, with_group
from tallyspan.plans.reuse import materialize
from tallyspan.plans.tiles import map_tiles, pack_for_pairs
from tallyspan.settings import PRUNE_ABOVE_PAIRS


def pair_count(n_points: str) -> Column:
    """The number of unordered pairs, for as long as it fits in 64 bits."""
    return F.expr(f"CAST(`{n_points}` AS DECIMAL(19, 0)) * (`{n_points}` - 1) DIV 2")


def pairwise_distances(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``i, j, d2`` for every pair within a group, lower id first. Runs jobs.

    Use this only where the pairs themselves are wanted. No other operator makes a row per pair.
    """
    output = ["i long, j long, d2 double"]
    blocks = pack_for_pairs(with_group(points, by), grow=False)
    pairs = map_blocks(blocks.whole, list_pairs, ["points"], output)
    if blocks.split is not None:
        pairs = pairs.unionByName(map_tiles(blocks, list_pairs, output))
    return pairs.select(*group_keys(by), "i", "j", "d2")


def spread(
    points: DataFrame, by: Sequence[str] = (), max_group_size: int | None = None
) -> DataFrame:
    """``n_points, diameter, avg_distance`` of every group that has a point, both exact. Runs jobs.

    Each tile is reduced to two numbers inside its task. For the diameter alone, ``farthest.farthest_pair``
    does far less work, and ``estimates`` approximates the mean in linear time.
    """
    rows = with_group(points, by)
    blocks = pack_for_pairs(rows, max_group_size)
    if blocks.n_pairs > PRUNE_ABOVE_PAIRS.of(points.sparkSession):
        places = rows.groupBy("group", "v").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
        blocks = pack_for_pairs(materialize(places))

    output = ["total double, max_d2 double"]
    keep = ["group", "n_points"]
    sums = map_blocks(blocks.whole, sum_distances, ["points"], output, keep)
    if blocks.split is not None:
        sums = sums.unionByName(
            map_tiles(blocks, sum_distances, output, keep)
            .groupBy(*keep)
            .agg(F.sum("total").alias("total"), F.max("max_d2").alias("max_d2"))
        )
    return sums.select(
        *group_keys(by),
        "n_points",
        F.sqrt("max_d2").alias("diameter"),
        F.expr("try_divide(total, n_points / 2 * (n_points - 1))").alias(
            "avg_distance"
        ),
    )


def average_pairwise_distance(points: DataFrame) -> DataFrame:
    """One row: ``n_points, n_pairs, avg_distance``. The mean is null without a pair. Runs jobs."""
    return (
        spread(points)
        .agg(
            F.zeroifnull(F.max("n_points")).alias("n_points"),
            F.max("avg_distance").alias("avg_distance"),
        )
        .select("n_points", pair_count("n_points").alias("n_pairs"), "avg_distance")
    )
