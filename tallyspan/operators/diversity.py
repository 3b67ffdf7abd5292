"""Diversity maximization: choosing ``k`` points whose mean pairwise distance is large."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.kernels.batches import distinct, to_block
from tallyspan.kernels.distances import mean_distance
from tallyspan.kernels.exchanges import best_newcomers, swap_until_converged
from tallyspan.operators.coresets import validate_selection, partition_coreset
from tallyspan.operators.farthest import greedy_diverse_subset
from tallyspan.operators.traversal import k_center_by
from tallyspan.plans.blocks import (
    cached_blocks,
    block_to_dataframe,
    map_blocks,
    pack_within_partitions,
)
from tallyspan.plans.joins import union_all
from tallyspan.plans.reuse import materialize

_CANDIDATES_PER_PASS = 256


def maximize_diversity(
    points: DataFrame,
    k: int,
    n_buckets: int,
    by: Sequence[str] = (),
    seed: int | None = None,
) -> DataFrame:
    """``greedy_diverse_subset`` of a coreset, so that only ``k * n_buckets`` points per group meet in pairs.

    Returns ``step, id, v, avg_distance``. Runs jobs.
    """
    coreset = validate_selection(partition_coreset(points, k, n_buckets, by, seed), k)
    return validate_selection(
        greedy_diverse_subset(coreset, k, by, k * n_buckets), k
    ).drop("n_points")


def diversity_sweep(
    points: DataFrame, ks: Sequence[int], bucket_counts: Sequence[int]
) -> DataFrame:
    """``k, n_buckets, n_coreset, avg_distance`` of ``maximize_diversity`` for every combination. Runs jobs.

    A shorter traversal is a prefix of a longer one, so each bucket is traversed once, for the largest ``k``.
    """
    ks, bucket_counts = sorted(set(ks)), sorted(set(bucket_counts))
    require_positive(k=ks[0], n_buckets=bucket_counts[0])
    each_bucket_count = F.explode(F.lit(bucket_counts))
    bucketed = points.withColumn("n_buckets", each_bucket_count).withColumn(
        "bucket", F.pmod("id", "n_buckets")
    )
    coresets = materialize(k_center_by(bucketed, ["n_buckets", "bucket"], ks[-1]))

    def picks(k: int) -> DataFrame:
        coreset = coresets.filter(F.col("step") <= k)
        return greedy_diverse_subset(
            coreset, k, ["n_buckets"], k * bucket_counts[-1]
        ).withColumn("k", F.lit(k))

    combinations = (
        points.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(ks)).alias("k"))
        .withColumn("n_buckets", each_bucket_count)
    )
    return (
        union_all(map(picks, ks))
        .unionByName(combinations, allowMissingColumns=True)
        .groupBy("k", "n_buckets")
        .agg(
            F.zeroifnull(F.max("n_points")).alias("n_coreset"),
            F.max("avg_distance").alias("avg_distance"),
        )
    )


def refine_by_swaps(
    points: DataFrame, selection: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Improve a small ``selection`` until no exchange with any point gains more than the fraction ``tolerance``.

    Each pass scores every point and collects only the most promising ones, among which many exchanges can
    be made at once. The last pass finds none, which proves the result stable against the whole table.
    Returns ``id, v, avg_distance``. Runs jobs.
    """
    if not tolerance > 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    chosen = distinct(to_block(selection.select("id", "v").toArrow()))
    points = points.select("id", "v")
    with cached_blocks(pack_within_partitions(points)) as blocks:
        while len(chosen["id"]) > 1:
            score = partial(
                best_newcomers,
                chosen=chosen,
                tolerance=tolerance,
                limit=_CANDIDATES_PER_PASS,
            )
            scored = map_blocks(
                blocks, score, ["points"], [*points.schema, "gain double"], keep=()
            )
            newcomers = (
                scored.orderBy(F.desc("gain"), "id")
                .limit(_CANDIDATES_PER_PASS)
                .select("id", "v")
                .toArrow()
            )
            if not newcomers.num_rows:
                break
            chosen = swap_until_converged(chosen, to_block(newcomers), tolerance)
    avg_distance = F.lit(mean_distance(chosen)).cast("double")
    return block_to_dataframe(points.sparkSession, chosen, points.schema).withColumn(
        "avg_distance", avg_distance
    )
