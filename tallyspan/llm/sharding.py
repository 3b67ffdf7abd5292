"""Deterministic shuffling of a DataFrame into evenly sized shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyspan.errors import require_positive
from tallyspan.llm.columns import quoted_col, unique_column_name
from tallyspan.llm.feistel import permute_range, integer_divide
from tallyspan.plans.ranking import rank_rows
from tallyspan.plans.reuse import materialize
from tallyspan.session import get_shuffle_partitions
from tallyspan.settings import DEFAULT_SEED

# Rows are numbered within 2^12 to 2^20 hash ranges. The upper limit caps the size of the offsets broadcast.
_RANGE_BITS = range(12, 21)

# Skew threshold: a range over this multiple of the average size holds duplicate rows and is too large for one task.
_MAX_ROWS_PER_RANGE = 32


def assign_shards(df: DataFrame, n_shards: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, a contiguous 0-based index within the shard. Triggers Spark jobs.

    Shard sizes differ by at most one row. The result depends on the row values and the seed, not on row order or
    partitioning. Nulls are treated as regular values, and each duplicate row gets its own slot. Empty input gives
    empty output. ``df`` is evaluated twice, so it must not contain nondeterministic columns.
    """
    require_positive(n_shards=n_shards)
    return assign_shard_slots(*add_global_row_number(df), n_shards, seed)


def assign_shard_slots(
    numbered_df: DataFrame, n_rows: int, n_shards: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Derive ``shard`` and ``slot`` from ``row_number`` alone, so changing the seed or shard count needs no shuffle."""
    position_col = unique_column_name(numbered_df, "position")
    shard_cols = {
        "shard": (F.col(position_col) % n_shards).cast("int"),
        "slot": integer_divide(F.col(position_col), n_shards),
    }
    permuted_df = numbered_df.withColumn(
        position_col, permute_range(F.col("row_number"), n_rows, seed)
    )
    return permuted_df.withColumns(shard_cols).drop(position_col)


def add_global_row_number(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a 0-based ``row_number`` in row hash order, and return the result and its row count. Triggers Spark jobs."""
    hash_inputs = [
        expr
        for field in df.schema
        for expr in (quoted_col(field.name).isNull(), _to_hashable(field))
    ]
    bits = min(
        max(
            (16 * get_shuffle_partitions(df.sparkSession)).bit_length(), _RANGE_BITS[0]
        ),
        _RANGE_BITS[-1],
    )
    hashed_df = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(*hash_inputs).alias("hash"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("tiebreak"),
    ).withColumn("range", F.shiftright("hash", 64 - bits))

    range_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    ranges_df = materialize(
        hashed_df.groupBy("range").count().withColumn("before", range_offset)
    )
    n_rows, max_range_size = (
        value or 0 for value in ranges_df.agg(F.sum("count"), F.max("count")).first()
    )
    if max_range_size > _MAX_ROWS_PER_RANGE * ((n_rows >> bits) + 1):
        ranked_df = rank_rows(
            hashed_df.withColumn("copy", F.monotonically_increasing_id()),
            ["hash", "tiebreak", "copy"],
        )
    else:
        local_rank = F.row_number().over(
            Window.partitionBy("range").orderBy("hash", "tiebreak")
        )
        ranked_df = hashed_df.join(F.broadcast(ranges_df), "range").withColumn(
            "place", F.col("before") + local_rank
        )

    index_col = unique_column_name(df, "number")
    numbered_df = ranked_df.select("row", (F.col("place") - 1).alias(index_col)).select(
        "row.*", index_col
    )
    return (
        numbered_df.withColumn("row_number", F.col(index_col)).drop(index_col),
        n_rows,
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output to the new directory ``path``, partitioned as ``shard=S/part=P/`` in slot order.

    Part ``P`` starts at slot ``P * rows_per_file``. Parts are written by separate tasks, so a shard may be any size.
    """
    require_positive(rows_per_file=rows_per_file)
    parts_df = df.withColumn(
        "part", integer_divide(F.col("slot"), rows_per_file)
    ).repartition("shard", "part")
    parts_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _to_hashable(field: StructField) -> Column:
    """Cast the column to string if it contains a map or variant at any depth, since Spark cannot hash those types."""
    dtype = field.dataType.simpleString()
    return (
        quoted_col(field.name).cast("string")
        if "map<" in dtype or "variant" in dtype
        else quoted_col(field.name)
    )
