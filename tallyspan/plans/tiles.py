"""Distribute pairwise computations across tasks as tiles.

A *tile* pairs two blocks of one group, or one block with itself. Every pair of the group's points belongs to exactly
one tile. Consecutive blocks form *panels*, which are shuffled once per panel pair and expanded into tiles in the task.
If the replicated blocks would use too much disk space, panel pairs are processed in sequential rounds called *waves*.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspan.kernels import batches
from tallyspan.plans.blocks import Blocks, block_capacity, pack_blocks, build_schema
from tallyspan.plans.groups import estimate_point_bytes
from tallyspan.plans.joins import union_all
from tallyspan.plans.reuse import materialize, materialize_and_release
from tallyspan.session import get_shuffle_partitions
from tallyspan.settings import PANEL_BYTES, TILE_POINTS, WAVE_BYTES

_MAX_TILE_GROWTH = 16

# Panel size increases only while each core still gets this many panel pairs.
_PANEL_PAIRS_PER_CORE = 8

# Maximum number of tasks in a stage per core or configured shuffle partition.
_MAX_TASKS_PER_SLOT = 4


def tile_capacity(points: DataFrame) -> int:
    """Return the maximum number of points on one side of a tile."""
    return min(
        block_capacity(points), _MAX_TILE_GROWTH * TILE_POINTS.of(points.sparkSession)
    )


def pack_for_pairs(
    df: DataFrame, max_group_size: int | None = None, scale: int = 1, grow: bool = True
) -> Blocks:
    """Pack rows like ``pack_blocks``, using smaller blocks suited to quadratic pairwise computations.

    Blocks start at ``scale`` times the configured size, and increase with the group size only if ``grow`` is set.
    """
    max_capacity = tile_capacity(df)
    min_capacity = scale * min(max_capacity, TILE_POINTS.of(df.sparkSession))
    return pack_blocks(
        df,
        max_group_size,
        min_capacity,
        max(min_capacity, max_capacity) if grow else min_capacity,
    )


def map_tiles(
    blocks: Blocks,
    kernel: Callable,
    output_fields: Sequence[str],
    keep: Sequence[str] = ("group",),
) -> DataFrame:
    """Apply ``kernel`` to both blocks of every tile of the split groups. The second is None for a self-paired block.

    The ``keep`` columns, which may be ``group`` and ``n_points``, are copied to the output rows. If multiple waves
    are needed, they run eagerly in sequence and are checkpointed, so a completed wave is never recomputed.
    """
    schema = build_schema(
        [*(blocks.split.schema[name] for name in keep), *output_fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_tiles(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches.apply_kernel(
            batches.build_tiles(batch_iter),
            kernel,
            ["points", "others"],
            keep,
            arrow_schema,
        )

    results = [
        wave.mapInArrow(process_tiles, schema) for wave in build_panel_waves(blocks)
    ]
    return (
        results[0]
        if len(results) == 1
        else union_all(map(materialize_and_release, results))
    )


def build_panel_waves(blocks: Blocks) -> list[DataFrame]:
    """Replicate each block for each of its panel pairs, returning one DataFrame per wave to bound the shuffle size.

    The blocks of a panel pair are contiguous within one partition, sorted by block index.
    """
    spark = blocks.split.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    block_bytes = tile_capacity(blocks.split_rows) * estimate_point_bytes(
        blocks.split_rows
    )
    max_panel_size = PANEL_BYTES.of(spark) // block_bytes
    panel_size = max(
        1,
        min(
            max_panel_size,
            math.isqrt(int(blocks.n_tiles) // (n_cores * _PANEL_PAIRS_PER_CORE)),
        ),
    )
    n_panel_pairs = math.ceil(blocks.n_tiles / panel_size**2)
    pairs_per_core = max(1, WAVE_BYTES.of(spark) // (2 * panel_size * block_bytes))
    n_waves = math.ceil(n_panel_pairs / (n_cores * pairs_per_core))
    replicated_df = _replicate_blocks(
        blocks.split if n_waves == 1 else materialize(blocks.split), panel_size
    )

    # Panel pairs are compute-heavy for their size in bytes, so distribute them round-robin by index.
    pairs_per_wave = math.ceil(n_panel_pairs / n_waves)
    max_tasks = _MAX_TASKS_PER_SLOT * max(n_cores, get_shuffle_partitions(spark))
    n_tasks = min(
        n_cores * math.ceil(pairs_per_wave / n_cores / _PANEL_PAIRS_PER_CORE),
        pairs_per_wave,
        max_tasks,
    )
    bucket = F.pmod(F.hash("group") + F.col("meeting"), F.lit(n_waves * n_tasks))
    return [
        replicated_df.where(bucket % n_waves == wave)
        .repartitionById(n_tasks, F.floor(bucket / n_waves).cast("int"))
        .sortWithinPartitions("group", "meeting", "block")
        for wave in range(n_waves)
    ]


def _replicate_blocks(split_blocks: DataFrame, panel_size: int) -> DataFrame:
    """Replicate each block per panel pair (``meeting``), flagging the lower (``waits``) and upper (``meets``) panel."""
    panel = F.expr(f"block DIV {panel_size}")
    other_panel = F.col("other")
    partner_panels = F.sequence(F.lit(0), F.expr(f"(n_partners - 1) DIV {panel_size}"))
    replicated_df = split_blocks.withColumn(
        "other", F.explode(partner_panels)
    ).withColumns(
        {
            "row": F.least(panel, other_panel),
            "column": F.greatest(panel, other_panel),
            "waits": panel <= other_panel,
            "meets": panel >= other_panel,
        }
    )
    return replicated_df.withColumn(
        "meeting", F.expr("column * (column + 1) DIV 2 + row")
    ).drop("other", "row", "column")


def grid(
    left: DataFrame, right: DataFrame, n_rows: int, n_columns: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate two DataFrames over a grid so each left/right row pair shares exactly one ``_row, _column`` cell."""

    def assign_cells(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.select(
            "*",
            F.pmod(F.xxhash64(*df.columns), F.lit(n_buckets))
            .cast("int")
            .alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
        )

    return assign_cells(left, "_row", n_rows, "_column", n_columns), assign_cells(
        right, "_column", n_columns, "_row", n_rows
    )
