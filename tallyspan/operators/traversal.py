"""Farthest-first traversal: each new center is the point farthest from its nearest existing center.

The first ``k`` centers cover all points within twice the optimal radius (Gonzalez, 1985).

A naive implementation needs one pass over the data per center. Here, each pass validates a speculative traversal
(``guess``) of *many* steps. Every block emits its best candidates per step, Spark keeps the best overall, and
their traversal is validated in the next pass. Each pass confirms at least one more center, so the result is
identical to the naive algorithm's. In practice, a few passes confirm dozens of centers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField

from tallyspan.errors import require_positive
from tallyspan.functions.draws import uniform
from tallyspan.kernels.batches import take, to_block
from tallyspan.kernels.traversal import (
    nominate,
    refine_traversal,
    revise_group,
    traverse,
)
from tallyspan.operators.nearest import nearest_center
from tallyspan.plans.blocks import (
    as_block,
    block_field,
    cached_blocks,
    block_to_dataframe,
    map_blocks,
    pack_blocks,
    pack_within_partitions,
    unpack_blocks,
)
from tallyspan.plans.groups import group_keys, point_fields, with_group
from tallyspan.plans.joins import LookupTable, union_all
from tallyspan.plans.reuse import materialize

_GROUP_COLUMNS = ["group", "n_points"]
_STEP_FIELDS = [StructField("step", IntegerType()), StructField("gap_d2", DoubleType())]

# Number of centers that ``cover_to_radius`` selects before filtering out the covered points.
_CENTERS_PER_ROUND = 256


def k_center(
    points: DataFrame,
    k: int,
    seed: int | None = None,
    *,
    first_id: int | None = None,
    min_d2: str | None = None,
    min_gap: float = -np.inf,
    on_confirmed: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Return the first ``k`` centers of the traversal, or all points if there are fewer. Triggers Spark jobs.

    The points are never shuffled, and each pass collects at most 4,096 candidates regardless of input size.

    Args:
        seed: start from a random point chosen with this seed instead of the smallest id.
        first_id: start from this point, if it exists.
        min_d2: column holding the squared distance to the nearest existing center, used to resume a traversal.
        min_gap: stop before the first center whose gap would not exceed this threshold.
        on_confirmed: callback invoked after each pass with the newly confirmed centers.

    Returns:
        ``step, id, v, gap, n_points``. The gap is the distance to the nearest earlier center, if there is one.
    """
    require_positive(k=k)
    rows = points.select("id", "v", *_first_step_columns(seed, first_id, min_d2))
    fields = point_fields(rows)
    traversal, n_points, n_confirmed, converged = None, 0, 0, False

    def get_centers(start: int, end: int) -> DataFrame:
        selected = block_to_dataframe(
            points.sparkSession,
            traversal and take(traversal, slice(start, end)),
            [*fields, *_STEP_FIELDS],
        )
        return selected.select(
            "step",
            "id",
            "v",
            _gap_column(rows),
            F.lit(n_points).cast("long").alias("n_points"),
        )

    with cached_blocks(pack_within_partitions(rows)) as blocks:
        while not converged:
            best_candidates = _select_best_candidates(
                blocks, partial(nominate, guess=traversal, k=k), fields
            )
            local_candidates = to_block(
                best_candidates.select("point.*", "n_seen").toArrow()
            )
            n_points = n_points or int(local_candidates["n_seen"].sum())
            if not n_points:
                break
            traversal, converged = refine_traversal(local_candidates, traversal, k)
            exceeds_min_gap = (
                np.sqrt(traversal["gap_d2"][traversal["certain"]]) > min_gap
            )
            converged = converged or not exceeds_min_gap.all()
            if on_confirmed:
                on_confirmed(get_centers(n_confirmed, exceeds_min_gap.sum()))
            n_confirmed = exceeds_min_gap.sum()
    return get_centers(0, n_confirmed)


def k_center_by(
    points: DataFrame,
    by: Sequence[str],
    k: int,
    seed: int | None = None,
    passthrough_columns: Sequence[str] = (),
    max_group_size: int | None = None,
) -> DataFrame:
    """Run ``k_center`` for all groups at once, keeping ``passthrough_columns`` on the centers. Triggers Spark jobs.

    A group that fits in one block is processed in a single pass. Larger groups are split across blocks. Their
    speculative traversals are stored in a DataFrame, so there is no limit on the number of such groups.
    """
    require_positive(k=k)
    rows = with_group(points, by, *passthrough_columns, *_first_step_columns(seed))
    fields = point_fields(rows)
    blocks = pack_blocks(rows, max_group_size, in_place=True)
    centers = map_blocks(
        blocks.whole,
        partial(traverse, k=k),
        ["points"],
        [*fields, *_STEP_FIELDS],
        _GROUP_COLUMNS,
    )
    if blocks.split is not None:
        centers = centers.unionByName(_traverse_split_groups(blocks.split, fields, k))
    return centers.select(
        *group_keys(by),
        "step",
        "id",
        "v",
        *passthrough_columns,
        _gap_column(rows),
        "n_points",
    )


def k_center_with_radius(points: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Run ``k_center_by`` and add each group's covering ``radius``, which is the gap of center ``k + 1``."""
    require_positive(k=k)
    radius = F.max(F.when(F.col("step") > k, F.col("gap"))).over(
        Window.partitionBy(*by)
    )
    return (
        k_center_by(points, by, k + 1)
        .withColumn("radius", F.zeroifnull(radius))
        .filter(F.col("step") <= k)
    )


def extend_centers(
    points: DataFrame, centers: DataFrame, k: int, **options
) -> DataFrame:
    """Resume the traversal from existing centers and return ``k`` more. ``options`` are passed to ``k_center``."""
    if centers.isEmpty():
        return k_center(points, k, **options)
    return k_center(
        nearest_center(points.select("id", "v"), centers), k, min_d2="min_d2", **options
    )


def cover_to_radius(points: DataFrame, radius: float) -> DataFrame:
    """Select centers until every point is within ``radius`` of one, and return their ``step, id, v, gap``.

    Centers are selected in batches of bounded size, and each batch scans only the points that are still uncovered.
    Triggers Spark jobs.
    """
    if not 0 <= radius < np.inf:
        raise ValueError(f"radius must be finite and not negative, got {radius}")
    uncovered = points.select("id", "v", F.lit(np.inf).alias("earlier"))
    batches = []
    while True:
        batch = k_center(
            uncovered,
            _CENTERS_PER_ROUND,
            min_d2="earlier" if batches else None,
            min_gap=radius,
        )
        renumbered = batch.withColumn(
            "step", F.col("step") + len(batches) * _CENTERS_PER_ROUND
        ).drop("n_points")
        if len(batch.collect()) < _CENTERS_PER_ROUND:
            return union_all([*batches, renumbered])
        batches.append(materialize(renumbered.coalesce(1)))
        with_distances = nearest_center(uncovered, batch).select(
            "id", "v", F.least("earlier", "min_d2").alias("earlier")
        )
        uncovered = materialize(with_distances.filter(F.sqrt("earlier") > radius))


def _traverse_split_groups(
    blocks: DataFrame, fields: list[StructField], k: int
) -> DataFrame:
    """Refine the speculative traversals of all groups in shared passes, skipping groups that have converged."""
    traversal_field = block_field(
        "guess", [*fields, *_STEP_FIELDS, StructField("certain", BooleanType())]
    )
    converged = []
    with cached_blocks(blocks):
        active_blocks = blocks.withColumn(
            "guess", F.lit(None).cast(traversal_field.dataType)
        )
        traversals = active_blocks.select(*_GROUP_COLUMNS, "guess").limit(0)
        while active_blocks is not None:
            candidates_by_group = (
                _select_best_candidates(active_blocks, partial(nominate, k=k), fields)
                .unionByName(traversals, allowMissingColumns=True)
                .groupBy(*_GROUP_COLUMNS)
                .agg(
                    as_block(
                        F.collect_list("point"), [field.name for field in fields]
                    ).alias("nominees"),
                    F.first("guess", ignorenulls=True).alias("guess"),
                )
            )
            output_fields = [traversal_field, "settled boolean"]
            refined = materialize(
                map_blocks(
                    candidates_by_group,
                    partial(revise_group, k=k),
                    ["nominees", "guess"],
                    output_fields,
                    _GROUP_COLUMNS,
                )
            )
            converged.append(refined.filter("settled"))
            traversals = refined.filter("NOT settled").drop("settled")
            pending_lookup = LookupTable(traversals, _GROUP_COLUMNS)
            active_blocks = (
                pending_lookup.join(blocks) if pending_lookup.totals.n_rows else None
            )
    return unpack_blocks(
        union_all(converged), "guess", [*fields, *_STEP_FIELDS], _GROUP_COLUMNS
    )


def _select_best_candidates(
    blocks: DataFrame, kernel: Callable, fields: list[StructField]
) -> DataFrame:
    """Return the best ``point`` per step and lane across blocks. Blocks with a ``group`` also need a ``guess``."""
    keys, input_columns = (
        (_GROUP_COLUMNS, ["points", "guess"])
        if "group" in blocks.columns
        else ([], ["points"])
    )
    point = F.struct(*(field.name for field in fields))
    return (
        map_blocks(
            blocks,
            kernel,
            input_columns,
            [*fields, "step int, lane int, score double, n_seen long"],
            keys,
        )
        .groupBy(*keys, "step", "lane")
        .agg(
            F.min_by(point, F.struct(-F.col("score"), "id")).alias("point"),
            F.sum("n_seen").alias("n_seen"),
        )
        .drop("step", "lane")
    )


def _first_step_columns(
    seed: int | None, first_id: int | None = None, min_d2: str | None = None
) -> list[Column]:
    """Return the columns that determine the first center."""
    columns = [F.col(min_d2).alias("min_d2")] if min_d2 else []
    if first_id is not None:
        columns.append((F.col("id") == first_id).cast("double").alias("priority"))
    elif seed is not None:
        columns.append((-uniform(seed, "id")).alias("priority"))
    return columns


def _gap_column(rows: DataFrame) -> Column:
    gap = F.sqrt("gap_d2")
    return (gap if "min_d2" in rows.columns else F.when(F.col("step") > 1, gap)).alias(
        "gap"
    )
