"""Coverage, diameter, centers and diversity over streams of points. None of these jobs retains all points."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspan.errors import require_positive
from tallyspan.functions.vectors import project_onto_directions, squared_distance
from tallyspan.operators.coresets import partition_coreset
from tallyspan.operators.farthest import greedy_diverse_subset
from tallyspan.operators.nearest import nearest_center
from tallyspan.operators.points import to_points, with_vector_status
from tallyspan.operators.traversal import k_center
from tallyspan.plans.groups import get_vector_width, with_width_metadata
from tallyspan.plans.reuse import cached, materialize
from tallyspan.sources.store import Transaction
from tallyspan.sources.text_files import rejected
from tallyspan.streaming.sink import commit_batches

# At least one direction is within 7.5 degrees of the diameter, so the projection retains over 99.1% of its length.
_N_DIRECTIONS = 12


def stream_far_points(
    df: DataFrame,
    id_column: str,
    centers: DataFrame,
    radius: float,
    store_path: str,
    keep: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Append points that are more than ``radius`` from every center to the ``far_points`` table.

    The table contains ``id``, the ``keep`` columns, ``center`` and ``distance``. Rows with an invalid vector ``v``
    are appended to the ``rejected`` table.
    """
    width = get_vector_width(centers)

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        with cached(batch):
            assigned = nearest_center(
                to_points(batch, id_column, width, keep=keep), centers
            )
            distances = assigned.select(
                "id", *keep, "center", F.sqrt("min_d2").alias("distance")
            )
            txn.append("far_points", distances.filter(F.col("distance") > radius))
            txn.append("rejected", rejected(with_vector_status(batch, width)))

    return commit_batches(df, store_path, write_batch, interval)


def stream_daily_diameter(
    points: DataFrame, time_column: str, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``diameters`` table (``date, n_points, i, j, distance``) for 2D points.

    The distance is at least 99% of the true diameter of the points for that UTC date. The state for each date holds
    only its extreme points along a few directions, so points may arrive arbitrarily late.
    """
    if points.schema["v"].metadata.get("width", 2) != 2:
        raise ValueError("the daily diameter needs points with 2 coordinates")
    projections = project_onto_directions(F.col("v")[0], F.col("v")[1], _N_DIRECTIONS)
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", F.unix_micros(time_column), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )

    def extreme_point(proj: Column) -> Column:
        return F.min(F.struct(proj.alias("position"), "id", "v"))

    spans = (
        F.struct(extreme_point(proj).alias("a"), extreme_point(-proj).alias("b"))
        for proj in projections
    )
    summaries = (
        points.filter(F.isnotnull(time_column))
        .groupBy(utc_timestamp.cast("date").alias("date"))
        .agg(
            F.count("*").alias("n_points"),
            F.array(F.min("id"), F.max("id")).alias("any_ids"),
            F.array(*spans).alias("spans"),
        )
    )

    def write_batch(updates: DataFrame, txn: Transaction) -> None:
        txn.upsert("diameters", _select_farthest_pair(updates), ["date"])

    return commit_batches(summaries, store_path, write_batch, interval)


def stream_k_center(
    points: DataFrame, k: int, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``centers`` (``step, id, v, n_points``) within 2.5 times the optimal radius for all points so far.

    Earlier points are retained only in the ``summary`` table, which holds one point per grid cell. Each batch is
    read once and merged into the summary, which a farthest-first traversal covers within twice the optimal radius.
    Half the gap of center ``k + 1`` is a lower bound on the optimal radius, and cell diagonals are limited to half
    that bound. Cell sizes only grow by doubling, so the error does not accumulate across batches. The summary size
    grows exponentially with the vector width, which should be small.
    """
    require_positive(k=k)

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        candidates = batch.selectExpr("id", "v", "1L AS n_new")
        lower_bound = txn.notes.get("lower_bound", 0.0)
        if "summary" in txn:
            candidates = candidates.unionByName(
                txn.read("summary"), allowMissingColumns=True
            )
        with (
            nullcontext(
                materialize(_deduplicate_by_grid_cell(candidates, lower_bound / 2))
            )
            if lower_bound
            else cached(candidates)
        ) as candidates:
            traversal = k_center(candidates, k + 1)
            n_points = (
                txn.notes.get("n_points", 0)
                + candidates.agg(F.zeroifnull(F.sum("n_new"))).collect()[0][0]
            )
            selected = traversal.collect()
            lower_bound = max(
                [
                    lower_bound,
                    *(center.gap / 2 for center in selected if center.step > k),
                ]
            )
            txn.notes.update(n_points=n_points, lower_bound=lower_bound)

            centers = (
                traversal.filter(F.col("step") <= k)
                .select("step", "id", "v")
                .coalesce(1)
            )
            txn.replace(
                "centers", centers.withColumn("n_points", F.lit(n_points).cast("long"))
            )
            unselected = _deduplicate_by_grid_cell(candidates, lower_bound / 2).filter(
                ~F.col("id").isin([center.id for center in selected])
            )
            txn.replace(
                "summary",
                unselected.select("id", "v").union(
                    traversal.select("id", "v").coalesce(1)
                ),
            )

    return commit_batches(points, store_path, write_batch, interval, k=k)


def stream_diversity(
    points: DataFrame,
    k: int,
    n_buckets: int,
    store_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``selection`` table of ``k`` mutually distant points over a stream.

    Each ``batch_no`` group appends its own coreset to the ``coreset`` table. If each group arrives within a single
    micro-batch, the selection does not depend on their arrival order or on which groups share a micro-batch.
    """
    require_positive(k=k, n_buckets=n_buckets)

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        txn.append("coreset", partition_coreset(batch, k, n_buckets, by=["batch_no"]))
        txn.replace(
            "selection", greedy_diverse_subset(txn.read("coreset"), k).drop("n_points")
        )

    return commit_batches(
        points, store_path, write_batch, interval, k=k, n_buckets=n_buckets
    )


def _select_farthest_pair(summaries: DataFrame) -> DataFrame:
    endpoints = summaries.select("date", "n_points", "any_ids", F.inline("spans"))
    endpoints = endpoints.withColumns({"v_a": F.col("a.v"), "v_b": F.col("b.v")})
    d2 = squared_distance("v_a", "v_b", 2)
    # If all points coincide, both extremes are the same point, so fall back to any two ids.
    ids = F.when(
        F.col("a.id") != F.col("b.id"), F.sort_array(F.array("a.id", "b.id"))
    ).otherwise(F.col("any_ids"))
    ids = F.when(F.col("n_points") > 1, ids)
    pair = F.struct(ids[0].alias("i"), ids[1].alias("j"), F.sqrt(d2).alias("distance"))
    farthest_pairs = endpoints.groupBy("date", "n_points").agg(
        F.min_by(pair, F.struct(-d2, ids)).alias("pair")
    )
    return farthest_pairs.select("date", "n_points", "pair.*")


def _deduplicate_by_grid_cell(points: DataFrame, max_diagonal: float) -> DataFrame:
    """Keep the point with the smallest id in each grid cell, summing ``n_new`` per cell.

    The cell side is a power of two. If ``max_diagonal`` is 0, deduplicate by exact coordinates instead.
    """
    width = get_vector_width(points)
    cell = [F.col("v")[dim] for dim in range(width)]
    if 0 < max_diagonal < math.inf:
        cell_size = 2.0 ** math.floor(math.log2(max_diagonal / math.sqrt(width)))
        # Doubles beyond 2 ** 52 are already integers, and floor would overflow.
        cell = [
            F.when(
                F.abs(x / cell_size) < 2.0**52, F.floor(x / cell_size) * cell_size
            ).otherwise(x)
            for x in cell
        ]
    representative = F.array(*(F.min_by(F.col("v")[dim], "id") for dim in range(width)))
    deduplicated = points.groupBy(*cell).agg(
        F.min("id").alias("id"),
        with_width_metadata(representative, width),
        F.sum("n_new").alias("n_new"),
    )
    return deduplicated.select("id", "v", "n_new")
