"""Jobs that compute cluster centers and write them to the ``centers`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.operators.clustering import assign_clusters, k_means
from tallyspan.operators.traversal import extend_centers, k_center
from tallyspan.plans.joins import LookupTable
from tallyspan.sources.store import VersionedStore


def resume_k_center(
    points: DataFrame, k: int, store_path: str, stop_after: int | None = None
) -> DataFrame:
    """Resume a checkpointed traversal up to ``k`` centers and return those saved so far: ``step, id, v, gap``.

    Centers are committed after each pass that confirms any, and a run stops early after adding ``stop_after`` centers.
    Resuming gives the same result as an uninterrupted run, and fails if the input points have changed.
    """
    require_positive(k=k, stop_after=k if stop_after is None else stop_after)
    n_points, fingerprint = points.agg(
        F.count("*"), F.bit_xor(F.xxhash64("id", "v"))
    ).first()
    store = VersionedStore(points.sparkSession, store_path).require_parameters(
        n_points=n_points, fingerprint=fingerprint
    )
    saved_centers = store.read("centers") if "centers" in store else points.limit(0)
    n_saved = saved_centers.count()

    def commit_centers(centers: DataFrame) -> None:
        with store.commit() as txn:
            txn.append(
                "centers",
                centers.withColumn("step", F.col("step") + n_saved)
                .drop("n_points")
                .coalesce(1),
            )

    if n_saved < k:
        candidates = LookupTable(saved_centers.select("id"), ["id"]).join(
            points, "left_anti"
        )
        new_centers = extend_centers(
            candidates,
            saved_centers,
            min(k - n_saved, stop_after or k),
            on_confirmed=commit_centers,
        )
        if "centers" not in store:
            # The input has no points, so create an empty table.
            commit_centers(new_centers)
    return store.read("centers").filter(F.col("step") <= k)


def write_clusters(points: DataFrame, k: int, store_path: str) -> VersionedStore:
    """Write ``k`` farthest-first centers to ``centers``, and each point with its nearest center to ``assignments``."""
    centers = k_center(points, k).drop("n_points")
    store = VersionedStore(points.sparkSession, store_path)
    return store.replace(
        centers=centers.coalesce(1), assignments=assign_clusters(points, centers)
    )


def write_k_means(
    points: DataFrame, k: int, iterations: int, store_path: str
) -> DataFrame:
    """Fit k-means with farthest-first seeding, then store and return the centroids: ``cluster_no, v, n_points, cost``."""
    centroids = k_means(points, k_center(points, k), iterations)
    return (
        VersionedStore(points.sparkSession, store_path)
        .replace(centers=centroids.coalesce(1))
        .read("centers")
    )
