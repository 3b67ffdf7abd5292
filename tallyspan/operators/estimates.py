"""Approximations with quantified error, for when exact results need too much shuffling or too many comparisons."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.functions.text import tokenize_words
from tallyspan.functions.vectors import (
    aggregate_per_dimension,
    project_onto_directions,
    squared_distance,
)
from tallyspan.kernels.distances import sample_distances
from tallyspan.operators.nearest import nearest_center
from tallyspan.operators.pairs import pair_count
from tallyspan.operators.words import explode_words
from tallyspan.plans.blocks import collect_block, map_blocks, pack_blocks
from tallyspan.plans.groups import group_keys, get_vector_width, with_group
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.ranking import top_per_group
from tallyspan.plans.reuse import materialize
from tallyspan.settings import DEFAULT_SEED

# Averaging over 8 directions gives at most 1.3% error, and bins that grow by 3% add at most another 1.5%.
_NUM_DIRECTIONS = 8
_BIN_GROWTH = 1.03

_MIN_BLOCK_SIZE = 8
_BLOCK_SAMPLE_SCHEMA = "remote_total double, n_inner long, n_paired long, n_sampled long, summed_means double, summed_variances double"

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15

# A frequent-items sketch of size s has a count error of at most _SKETCH_ERROR / s of all occurrences.
_SKETCH_ERROR = 3.5 * 0.75
_SKETCHES_PER_MERGE = 256

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def average_distance(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the mean pairwise distance of 2D points, with at most 3% error. Triggers Spark jobs.

    A distance is proportional to its mean projection over all directions, and the sum of pairwise differences along
    one direction can be computed from a histogram. Bins widen away from the centroid, so outliers are captured as
    accurately as dense regions, which pair sampling cannot guarantee. Returns ``n_points, n_pairs, avg_distance``.
    """
    if get_vector_width(points) != 2:
        raise ValueError(
            "this estimate needs points with 2 coordinates; average_distance_in_blocks takes any"
        )
    rows = with_group(points, by)
    centroids = rows.groupBy("group").agg(
        aggregate_per_dimension("avg", "v", 2).alias("centroid")
    )
    x, y = (F.col("v")[dim] - F.col("centroid")[dim] for dim in (0, 1))
    sign = F.signum("offset")
    bins = (
        LookupTable(materialize(centroids), ["group"])
        .join(rows)
        .select(
            *group_keys(by),
            F.posexplode(
                F.array(*project_onto_directions(x, y, _NUM_DIRECTIONS))
            ).alias("direction", "offset"),
        )
        .withColumns(
            {
                "side": sign,
                "bin": sign * F.floor(F.log(F.abs("offset")) / math.log(_BIN_GROWTH)),
            }
        )
        .groupBy(*by, "direction", "side", "bin")
        .agg(F.count("*").alias("n"), F.sum("offset").alias("total"))
    )

    window = Window.partitionBy(*by, "direction").orderBy("side", "bin")
    bins = bins.withColumns(
        {
            "so_far": F.sum("n").over(window),
            "n_points": F.sum("n").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    # An offset is added once for each point below its bin, and subtracted once for each point above.
    diff_sum = F.expr("sum(total * ((so_far - n) - (n_points - so_far)))")
    mean = F.try_divide(diff_sum, F.expr("n_points / 2 * (n_points - 1)")) * (
        math.pi / 2 / _NUM_DIRECTIONS
    )
    return bins.groupBy(*by, "n_points").agg(
        pair_count("n_points").alias("n_pairs"), mean.alias("avg_distance")
    )


def average_distance_in_blocks(
    points: DataFrame,
    by: Sequence[str] = (),
    block_size: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the mean pairwise distance in linear time, for vectors of any dimension. Triggers Spark jobs.

    The ``block_size / 8`` points farthest from a group's centroid can dominate the mean, so these outliers are
    compared with all other points. The rest are split into random blocks, and all pairs within each block are
    compared. Blocks are weighted by size, so a point's overall distance from the others adds no error, and the
    standard error comes from the residual variance. A group that fits in one block gets its exact mean, with an
    error of 0. Returns ``n_points, n_pairs, n_measured, avg_distance, standard_error``.
    """
    if block_size < _MIN_BLOCK_SIZE:
        raise ValueError(
            f"block_size must be at least {_MIN_BLOCK_SIZE}, got {block_size}"
        )
    rows = with_group(points, by).withColumn("id", F.xxhash64(F.lit(seed), "id"))
    n_dims = get_vector_width(points)
    centroids = rows.groupBy("group").agg(
        aggregate_per_dimension("avg", "v", n_dims).alias("centroid")
    )
    joined_df = LookupTable(materialize(centroids), ["group"]).join(rows)
    joined_df = joined_df.withColumn("d2", squared_distance("v", "centroid", n_dims))
    outliers = top_per_group(
        joined_df, ["group"], [F.desc("d2"), "id"], block_size // _MIN_BLOCK_SIZE
    )
    outliers = materialize(
        outliers.groupBy("group")
        .agg(collect_block())
        .withColumnRenamed("points", "remote")
    )

    blocks = LookupTable(outliers, ["group"]).join(
        pack_blocks(rows, capacity=block_size).every()
    )
    sums = map_blocks(
        blocks,
        sample_distances,
        ["points", "remote"],
        [_BLOCK_SAMPLE_SCHEMA],
        ["group", "n_points"],
    )
    totals = sums.groupBy(*group_keys(by), "n_points").agg(
        *(F.sum(name).alias(name) for name in sums.columns[2:])
    )
    n_pairs = pair_count("n_points")
    n_inlier_pairs = pair_count("n_inner")
    inlier_total = (
        F.zeroifnull(F.try_divide("summed_means", "n_paired")) * n_inlier_pairs
    )
    n_unsampled = (n_inlier_pairs - F.col("n_sampled")).cast("double")
    error = F.zeroifnull(
        F.try_divide(
            F.sqrt(F.col("summed_variances") * n_inlier_pairs * n_unsampled), "n_paired"
        )
    )
    return totals.select(
        *by,
        "n_points",
        n_pairs.alias("n_pairs"),
        (n_pairs - n_inlier_pairs + F.col("n_sampled")).alias("n_measured"),
        F.try_divide(F.col("remote_total") + inlier_total, n_pairs).alias(
            "avg_distance"
        ),
        F.try_divide(error, n_pairs).alias("standard_error"),
    )


def approx_coverage_quantiles(
    points: DataFrame,
    centers: DataFrame,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute approximate quantiles of the distance to the nearest center.

    Returns ``n_points``, one column per named quantile, and the exact ``radius``. Each estimate is an observed
    distance with a rank error of at most 0.05% of the group size.
    """
    distance = F.sqrt("min_d2")
    return (
        nearest_center(points, centers)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_points"),
            F.percentile_approx(
                distance, list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("found"),
            F.max(distance).alias("radius"),
        )
        .select(
            *by,
            "n_points",
            *(F.col("found")[i].alias(name) for i, name in enumerate(quantiles)),
            "radius",
        )
    )


def vocabulary_growth(documents: DataFrame, batch_col: str = "batch_no") -> DataFrame:
    """Return the exact ``n_tokens`` and approximate distinct counts ``n_words`` and ``n_words_so_far`` per batch.

    Only one HyperLogLog sketch per task and batch is shuffled, and the cumulative union reads one per batch.
    """
    # Hash the words first, because sketches ignore the empty string, which is a valid word here.
    word_hash = F.when(F.isnotnull("word"), F.xxhash64("word"))
    return (
        documents.select(
            batch_col, F.explode_outer(tokenize_words(F.col("text"))).alias("word")
        )
        .groupBy(batch_col, _sketch_merge_key())
        .agg(
            F.count("word").alias("n"),
            F.hll_sketch_agg(word_hash, _REGISTER_BITS).alias("sketch"),
        )
        .groupBy(batch_col)
        .agg(F.sum("n").alias("n_tokens"), F.hll_union_agg("sketch").alias("sketch"))
        .select(
            batch_col,
            "n_tokens",
            F.hll_sketch_estimate("sketch").alias("n_words"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(Window.orderBy(batch_col))
            ).alias("n_words_so_far"),
        )
    )


def frequent_words(documents: DataFrame, min_share: float, error: float) -> DataFrame:
    """Find frequent words (heavy hitters) using sketches whose size is independent of the vocabulary size.

    Returns ``word, n_estimate, n_tokens`` for every word with at least ``min_share`` of all occurrences, and for none
    below ``min_share - error``. Estimates never undercount, and overcount by at most ``error * n_tokens``.
    ``n_tokens`` is exact.
    """
    if not 0 < 2 * error < min_share <= 1:
        raise ValueError(
            f"error must be positive and below half of min_share, got {error} and {min_share}"
        )
    sketch_size = math.ceil(_SKETCH_ERROR / error)
    max_words = math.ceil(1 / (min_share - error))
    return (
        explode_words(documents)
        .groupBy(_sketch_merge_key())
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {sketch_size})").alias("sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant: a global aggregation would also run on empty input and fail with no sketch to merge.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("n").alias("n_tokens"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_words})) AS (word, n_estimate)",
            "n_tokens",
        )
        .filter(F.col("n_estimate") / F.col("n_tokens") >= min_share)
    )


def _sketch_merge_key() -> Column:
    """Return a grouping key for pre-aggregating per-task sketches, so no single task has to merge them all."""
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
