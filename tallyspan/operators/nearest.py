"""Distances from points to a second dataset of probes or centers.

If the second dataset passes a size check, it is collected and sent to the tasks to avoid shuffling the points.
Otherwise, both sides are partitioned into a grid of tiles and joined by tile.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyspan.errors import require_positive
from tallyspan.functions.vectors import squared_distance
from tallyspan.kernels.batches import to_matrix
from tallyspan.kernels.distances import find_nearest
from tallyspan.operators.classes import most_frequent
from tallyspan.plans.groups import estimate_point_bytes, get_vector_width
from tallyspan.plans.ranking import top_rows
from tallyspan.plans.tiles import grid, tile_capacity
from tallyspan.session import get_shuffle_partitions
from tallyspan.settings import BROADCAST_BYTES

_TILE_KEY_COLUMNS = ["_row", "_column"]

# Probes are inlined as a literal in the query plan, which should stay much smaller than a broadcast.
_MAX_LITERAL_BYTES = 1 << 20


def cross_distances(points: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the squared distance for every point-probe pair as ``id, probe_id, d2``."""
    spark = points.sparkSession
    points = points.select("id", "v")
    max_bytes = min(_MAX_LITERAL_BYTES, BROADCAST_BYTES.of(spark))
    local_probes = _collect_if_small(
        probes.select("id", "v"), max_bytes // estimate_point_bytes(points)
    )
    if local_probes is not None:
        probe_array = F.from_json(
            F.lit(json.dumps(local_probes.to_pylist())),
            "array<struct<id: long, v: array<double>>>",
        )
        pairs = points.select("*", F.inline(probe_array).alias("probe_id", "probe"))
    else:
        grid_size = 2 * math.isqrt(get_shuffle_partitions(spark))
        left, right = grid(
            points,
            probes.selectExpr("id AS probe_id", "v AS probe"),
            grid_size,
            grid_size,
        )
        pairs = left.join(right.hint("merge"), _TILE_KEY_COLUMNS)
    return pairs.select(
        "id",
        "probe_id",
        squared_distance("v", "probe", get_vector_width(points)).alias("d2"),
    )


def nearest_center(
    points: DataFrame, centers: DataFrame, key: str | Column = "id"
) -> DataFrame:
    """Add ``center``, the ``key`` of the nearest center, and ``min_d2``, the squared distance to it.

    Ties are broken by the smallest key. Returns no rows if ``centers`` is empty.
    """
    centers = centers.select(key, "v").toDF("center", "v")
    result_type = StructType(
        [centers.schema["center"], StructField("min_d2", DoubleType())]
    )
    local_centers = _collect_if_small(
        centers, BROADCAST_BYTES.of(points.sparkSession) // estimate_point_bytes(points)
    )
    if local_centers is None:
        return points.join(
            _find_nearest_tiled(points.select("id", "v"), centers, result_type), "id"
        )

    keys, vectors = (
        column.combine_chunks() for column in local_centers.sort_by("center").columns
    )
    center_matrix = to_matrix(vectors)

    @F.arrow_udf(result_type)
    def find_nearest_udf(vectors: pa.Array) -> pa.Array:
        with np.errstate(over="ignore", invalid="ignore"):
            indices, min_d2 = find_nearest(to_matrix(vectors), center_matrix)
        return pa.StructArray.from_arrays(
            [keys.take(indices), min_d2], ["center", "min_d2"]
        )

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    assigned = points.withColumn(
        "_nearest", find_nearest_udf.asNondeterministic()("v")
    ).select(*points.columns, "_nearest.*")
    return assigned if len(keys) else assigned.limit(0)


def farthest_points(points: DataFrame, centers: DataFrame, limit: int = 1) -> DataFrame:
    """Return ``place, id, distance`` for the ``limit`` points farthest from their nearest center."""
    require_positive(limit=limit)
    assigned = nearest_center(points, centers).select("id", "min_d2")
    return top_rows(assigned, [F.desc("min_d2"), "id"], limit).select(
        "place", "id", F.sqrt("min_d2").alias("distance")
    )


def coverage(
    points: DataFrame,
    centers: DataFrame,
    key: str | Column = "id",
    label: str | None = None,
) -> DataFrame:
    """Return ``center, n_points, radius, avg_distance, top_label`` per center, including centers with no points.

    ``top_label`` is the most frequent non-null value of the column ``label`` among a center's points.
    """
    distance = F.sqrt("min_d2")
    label_stats = (
        nearest_center(points, centers, key)
        .groupBy(
            "center",
            (F.col(label) if label else F.lit(None).cast("string")).alias("label"),
        )
        .agg(
            F.count("*").alias("n"),
            F.max(distance).alias("radius"),
            F.sum(distance).alias("total"),
        )
    )
    return (
        label_stats.unionByName(
            centers.select(key).toDF("center"), allowMissingColumns=True
        )
        .groupBy("center")
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_points"),
            F.max("radius").alias("radius"),
            (F.sum("total") / F.sum("n")).alias("avg_distance"),
            most_frequent("label", "n").alias("top_label"),
        )
    )


def _collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def _find_nearest_tiled(
    points: DataFrame, centers: DataFrame, result_type: StructType
) -> DataFrame:
    def find_nearest_in_tile(tile_points: pa.Table, tile_centers: pa.Table) -> pa.Table:
        tile_points = tile_points if len(tile_centers) else tile_points.slice(0, 0)
        tile_centers = tile_centers.sort_by("center")
        indices, min_d2 = find_nearest(
            *(
                to_matrix(table["v"].combine_chunks())
                for table in (tile_points, tile_centers)
            )
        )
        return pa.table(
            {
                "id": tile_points["id"],
                "center": tile_centers["center"].take(indices),
                "min_d2": min_d2,
            }
        )

    capacity = tile_capacity(points)
    left, right = grid(
        points, centers, points.count() // capacity + 1, centers.count() // capacity + 1
    )
    return (
        left.groupBy(*_TILE_KEY_COLUMNS)
        .cogroup(right.groupBy(*_TILE_KEY_COLUMNS))
        .applyInArrow(
            find_nearest_in_tile, StructType([points.schema["id"], *result_type])
        )
        .groupBy("id")
        .agg(
            F.min_by("center", F.struct("min_d2", "center")).alias("center"),
            F.min("min_d2").alias("min_d2"),
        )
    )
