"""Pack points into blocks for transfer from Spark to numpy.

A *block* is a single value that holds a bounded number of a group's points: a struct with one array per column,
with the vectors flattened. A small group fits in one block, and a large one is hash-partitioned by
id, so no task ever holds an entire large group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspan.kernels import batches
from tallyspan.plans.groups import estimate_point_bytes, point_fields
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.reuse import cached, materialize
from tallyspan.session import get_shuffle_partitions, unless_configured
from tallyspan.settings import BLOCK_BYTES

# A group is split into up to this many blocks purely for parallelism. Beyond that its blocks grow instead,
# since pairwise operations shuffle each block once for every other block.
_BLOCKS_FOR_PARALLELISM = 5
_BLOCKS_PER_TASK = 16

# Packing within existing partitions produces smaller blocks. They may shrink by up to this factor on average.
_MAX_BLOCK_SHRINK_FACTOR = 5


@dataclass(frozen=True)
class Blocks:
    """Points packed into blocks. ``n_points`` is always the size of the entire group.

    Attributes:
        every: returns ``group, n_points, points`` for the blocks of all groups, using a single scan.
        whole: the same columns for the groups that fit in one block.
        split: the blocks of the remaining groups, if any. Unless packed in place, they also have an index,
            ``block``, and form tiles with the group's first ``n_partners`` blocks.
        split_rows: the unpacked points of the split groups, one per row, with ``n_points``.
        n_pairs: the approximate number of pairs within the split groups.
        n_tiles: the number of tiles that cover those pairs.
    """

    every: Callable[[], DataFrame]
    whole: DataFrame
    split: DataFrame | None = None
    split_rows: DataFrame | None = None
    n_pairs: float = 0
    n_tiles: float = 0


def block_capacity(points: DataFrame) -> int:
    """Return the maximum number of points that a task may hold at a time."""
    return max(2, BLOCK_BYTES.of(points.sparkSession) // estimate_point_bytes(points))


def as_block(points: Column, field_names: Sequence[str] = ("id", "v")) -> Column:
    """Convert an array of structs with the given fields to a block."""
    return F.struct(
        *(
            (F.flatten(points[name]) if name == "v" else points[name]).alias(name)
            for name in field_names
        )
    )


def collect_block(field_names: Sequence[str] = ("id", "v")) -> Column:
    """Aggregate a group into a single block named ``points``. The group must be known to be small."""
    return as_block(F.collect_list(F.struct(*field_names)), field_names).alias("points")


def block_field(name: str, fields: Sequence[StructField]) -> StructField:
    """Build the schema field for a block column whose points have the given fields."""
    dtypes = {
        field.name: field.dataType if field.name == "v" else ArrayType(field.dataType)
        for field in fields
    }
    return StructField(
        name, StructType([StructField(*field) for field in dtypes.items()])
    )


def pack_within_partitions(points: DataFrame, stretch: int | None = None) -> DataFrame:
    """Pack points into blocks without a shuffle. Cached blocks transfer to numpy many times faster than rows.

    Each chunk of ``stretch`` rows (default: the block capacity) becomes one block, or as many as each ``group`` needs.
    """
    key_fields = [field for field in points.schema if field.name == "group"]
    schema = StructType([*key_fields, block_field("points", point_fields(points))])
    capacity = block_capacity(points)
    if key_fields and stretch:
        return points.mapInArrow(
            partial(batches.joined_blocks, capacity=capacity, stretch=stretch), schema
        )
    return points.mapInArrow(
        partial(batches.local_blocks, capacity=stretch or capacity), schema
    )


@contextmanager
def cached_blocks(blocks: DataFrame) -> Iterator[DataFrame]:
    """Cache ``blocks`` and limit the Arrow batch size for the duration of a ``with`` statement.

    Spark sizes Arrow batches for small rows, and would put dozens of blocks in one batch, often an entire partition.
    """
    spark = blocks.sparkSession
    arrow_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(max(1, BLOCK_BYTES.of(spark)))
    }
    with unless_configured(spark, arrow_conf), cached(blocks) as cached_df:
        yield cached_df


def pack_blocks(
    df: DataFrame,
    max_group_size: int | None = None,
    split_threshold: int | None = None,
    capacity: int | None = None,
    in_place: bool = False,
) -> Blocks:
    """Pack grouped rows into blocks of up to roughly ``capacity`` points, which defaults to ``block_capacity``.

    Groups with more than ``split_threshold`` points are split even if they would fit. Group sizes are computed
    first, which triggers Spark jobs, unless ``max_group_size`` is within the threshold. If there is a ``weight``
    column, ``n_points`` is its sum. With ``in_place``, large groups are packed without a shuffle if they are few.
    """
    capacity = capacity or block_capacity(df)
    split_threshold = split_threshold or capacity
    n_points = (F.sum("weight") if "weight" in df.columns else F.count("*")).alias(
        "n_points"
    )
    if max_group_size is not None and max_group_size <= split_threshold:
        whole_blocks = _collect_blocks_by_key(df, ["group"], 0, n_points)
        return Blocks(lambda: whole_blocks, whole_blocks)

    size = F.count("*")
    n_blocks = F.greatest(
        F.ceil(size / capacity),
        F.least(F.ceil(size / split_threshold), F.lit(_BLOCKS_FOR_PARALLELISM)),
    )
    # All groups that fit in one block are aggregated into a single row with a null join key, which never matches.
    group_sizes = (
        df.groupBy("group")
        .agg(n_points, size.cast("double").alias("size"), n_blocks.alias("n_partners"))
        .groupBy(F.when(F.col("n_partners") > 1, F.col("group")).alias("group"))
        .agg(*(F.sum(name).alias(name) for name in ("n_points", "size", "n_partners")))
    )
    large_groups = LookupTable(
        materialize(group_sizes),
        ["group"],
        n_whole=F.expr("sum(size) FILTER (WHERE group IS NULL)"),
        n_split=F.expr("sum(size) FILTER (WHERE group IS NOT NULL)"),
        n_groups=F.count("group"),
        largest=F.expr("max(size) FILTER (WHERE group IS NOT NULL)"),
        n_pairs=F.expr("sum(size * size / 2) FILTER (WHERE group IS NOT NULL)"),
        n_tiles=F.expr(
            "sum(n_partners / 2 * (n_partners + 1)) FILTER (WHERE group IS NOT NULL)"
        ),
    )
    n_whole = large_groups.totals.n_whole or 0
    n_split = large_groups.totals.n_split
    if not n_split:
        whole_blocks = _collect_blocks_by_key(df, ["group"], n_whole, n_points)
        return Blocks(lambda: whole_blocks, whole_blocks)

    whole_blocks = _collect_blocks_by_key(
        large_groups.join(df, "left_anti") if n_whole else df.limit(0),
        ["group"],
        n_whole,
        n_points,
    )
    split_rows = large_groups.join(df).drop("size")
    block_id = F.pmod(F.xxhash64("id"), F.col("n_partners"))
    blocks_per_chunk = min(_BLOCKS_PER_TASK, n_split / large_groups.totals.largest)
    if (
        in_place
        and large_groups.totals.n_groups <= _MAX_BLOCK_SHRINK_FACTOR * blocks_per_chunk
    ):
        split_blocks = large_groups.join(
            pack_within_partitions(
                split_rows.select(*df.columns), math.ceil(capacity * blocks_per_chunk)
            )
        )
    else:
        split_blocks = _collect_blocks_by_key(
            split_rows.withColumn("block", block_id),
            ["group", "n_points", "block", "n_partners"],
            n_split,
        )

    def pack_all_groups() -> DataFrame:
        assigned_df = large_groups.join(df, "left").select(
            *df.columns, "n_points", block_id.alias("block")
        )
        blocks = _collect_blocks_by_key(
            assigned_df,
            ["group", "n_points", "block"],
            n_whole + n_split,
            n_points.alias("own"),
        )
        return blocks.select(
            "group", F.coalesce("n_points", "own").alias("n_points"), "points"
        )

    return Blocks(
        pack_all_groups,
        whole_blocks,
        split_blocks,
        split_rows.drop("n_partners"),
        large_groups.totals.n_pairs,
        large_groups.totals.n_tiles,
    )


def map_blocks(
    blocks: DataFrame,
    kernel: Callable,
    input_cols: Sequence[str],
    output_fields: Sequence[str | StructField],
    keep: Sequence[str] = ("group",),
) -> DataFrame:
    """Apply ``kernel`` to the ``input_cols`` of each row, copying that row's ``keep`` columns to the output rows."""
    schema = build_schema([*(blocks.schema[name] for name in keep), *output_fields])
    arrow_schema = to_arrow_schema(schema)
    return blocks.select(*dict.fromkeys([*keep, *input_cols])).mapInArrow(
        lambda batch_iter: batches.apply_kernel(
            batch_iter, kernel, input_cols, keep, arrow_schema
        ),
        schema,
    )


def map_partition_blocks(
    df: DataFrame, kernel: Callable, output_fields: Sequence[str | StructField]
) -> DataFrame:
    """Apply ``kernel`` to blocks built within each partition, by ``group`` if that column exists, without a shuffle.

    The same Python worker builds and processes each block, so a task holds only one at a time.
    """
    keep = ["group"] if "group" in df.columns else []
    schema = build_schema([*(df.schema[name] for name in keep), *output_fields])
    arrow_schema = to_arrow_schema(schema)
    capacity = block_capacity(df)
    return df.mapInArrow(
        lambda batch_iter: batches.apply_kernel(
            batches.local_blocks(batch_iter, capacity),
            kernel,
            ["points"],
            keep,
            arrow_schema,
        ),
        schema,
    )


def unpack_blocks(
    blocks: DataFrame, column: str, fields: Sequence[StructField], keep: Sequence[str]
) -> DataFrame:
    """Explode the blocks in ``column`` into one row per point."""
    return map_blocks(blocks, lambda points: points, [column], fields, keep)


def block_to_dataframe(
    spark: SparkSession,
    block: batches.Block | None,
    fields: Sequence[str | StructField],
) -> DataFrame:
    """Convert a small block, such as ``k`` centers, to a DataFrame. The result is empty if ``block`` is None."""
    schema = build_schema(fields)
    arrow_schema = to_arrow_schema(schema)
    return spark.createDataFrame(
        batches.to_table(block, arrow_schema) if block else arrow_schema.empty_table(),
        schema,
    )


def _collect_blocks_by_key(
    df: DataFrame, keys: list[str], n_rows: float, *agg_exprs: Column
) -> DataFrame:
    """Collect one block per key, using more shuffle partitions than configured if ``n_rows`` requires it."""
    n_tasks = math.ceil(n_rows and n_rows / block_capacity(df) / _BLOCKS_PER_TASK)
    # Repartition first to avoid map-side partial lists, which would not reduce the shuffle size.
    needs_more_partitions = n_tasks > get_shuffle_partitions(df.sparkSession)
    shuffled_df = (
        df.repartition(n_tasks, *keys)
        if needs_more_partitions
        else df.repartition(*keys)
    )
    return shuffled_df.groupBy(*keys).agg(
        *agg_exprs, collect_block([name for name in df.columns if name not in keys])
    )


def build_schema(field_specs: Sequence[str | StructField]) -> StructType:
    """Build a schema from fields and DDL strings such as ``"i long, j long"``."""
    field_lists = (
        StructType.fromDDL(spec).fields if isinstance(spec, str) else [spec]
        for spec in field_specs
    )
    return StructType([field for fields in field_lists for field in fields])
