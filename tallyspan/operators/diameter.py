"""The largest distance between two points: exactly, and by two estimates that take linear time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.operators.farthest import find_farthest_pair
from tallyspan.operators.nearest import cross_distances
from tallyspan.operators.points import sample_points, with_place
from tallyspan.operators.traversal import k_center
from tallyspan.settings import DEFAULT_SEED


def diameter_exact(points: DataFrame) -> DataFrame:
    """One row: ``n_points, distance``. The distance is 0 without a pair. Runs jobs."""
    return find_farthest_pair(points).agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in ("n_points", "distance"))
    )


def diameter_sampled(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED, n_points: int | None = None
) -> DataFrame:
    """Measure ``k`` random points against all points. Runs jobs.

    Returns ``place, id, reach, estimate, n_points`` for each drawn point. Its reach is the largest distance
    to any point, and the estimate, the largest reach, is at least half the diameter.
    """
    return (
        cross_distances(
            points, sample_points(points.select("id", "v"), k, seed, n_points)
        )
        .groupBy(F.col("probe_id").alias("id"))
        .agg(F.sqrt(F.max("d2")).alias("reach"), F.count("*").alias("n_points"))
        .transform(with_place)
        .select(
            "place",
            "id",
            "reach",
            F.max("reach").over(Window.partitionBy()).alias("estimate"),
            "n_points",
        )
    )


def diameter_k_center(
    points: DataFrame, ks: Sequence[int], seed: int | None = None
) -> DataFrame:
    """Bracket the diameter from the first ``k`` farthest-first centers, for each of ``ks``. Runs jobs.

    Returns ``k, estimate, radius, upper_bound``. The estimate is the diameter of the centers. No point is
    farther than the radius from a center, so the true diameter exceeds it by at most twice that.
    """
    require_positive(k=min(ks))
    # One traversal serves every k, and the radius of k centers is the gap of the next one.
    centers = k_center(points, max(ks) + 1, seed).withColumn(
        "k", F.explode(F.lit(sorted(set(ks))))
    )
    radius = F.max(F.when(F.col("step") > F.col("k"), F.col("gap"))).over(
        Window.partitionBy("k")
    )
    prefixes = centers.withColumn("radius", F.zeroifnull(radius)).filter("step <= k")
    return find_farthest_pair(
        prefixes, ["k", "radius"], max_group_size=max(ks)
    ).selectExpr(
        "k", "distance AS estimate", "radius", "distance + 2 * radius AS upper_bound"
    )
