"""Coresets: a few representatives per bucket that stand in for all points.

The union of farthest-first traversals of any division of the points is nearly as good as the points
themselves, both for covering and for diversity (Indyk, Mahabadi, Mahdian and Mirrokni, 2014).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.operators.partitions import bucket_by_id
from tallyspan.operators.traversal import k_center_by
from tallyspan.plans.reuse import materialize


def partition_coreset(
    points: DataFrame,
    k: int,
    n_buckets: int,
    by: Sequence[str] = (),
    seed: int | None = None,
    carry: Sequence[str] = (),
    max_bucket_size: int | None = None,
) -> DataFrame:
    """``bucket, step, id, v, gap, n_points``: up to ``k`` centers of each id bucket. Runs jobs.

    Buckets are logical. The result does not depend on partitioning, and a bucket need not fit in a task.
    """
    return k_center_by(
        bucket_by_id(points, n_buckets),
        [*by, "bucket"],
        k,
        seed,
        carry,
        max_bucket_size,
    )


def validate_selection(selection: DataFrame, k: int) -> DataFrame:
    """Materialize a coreset or a solution, and fail unless it has ``min(k, n_points)`` rows for each group."""
    selection = materialize(selection)
    due = F.sum(F.when(F.col("step") == 1, F.least("n_points", F.lit(k))))
    expected, actual = selection.agg(F.zeroifnull(due), F.count("*")).collect()[0]
    if actual != expected:
        raise RuntimeError(f"the selection has {actual} points instead of {expected}")
    return selection
