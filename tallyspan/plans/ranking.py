"""Distributed ranking and row numbering without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.plans.joins import LookupTable
from tallyspan.plans.reuse import materialize

# Up to this threshold, Spark applies the per-group limit within each partition before the window shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000
_N_SALTS = 256

# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their one-based rank in ``place``.

    The limit is first applied to subsets of each group in separate tasks, so no task receives an entire large group.
    """

    def rank_and_limit(input_df: DataFrame, *salt: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys, *salt).orderBy(*order_by))
        return input_df.withColumn("place", rank).filter(F.col("place") <= limit)

    if limit > _WINDOW_GROUP_LIMIT_THRESHOLD:
        df = rank_and_limit(df, F.pmod(F.xxhash64(*df.columns), F.lit(_N_SALTS)))
    return rank_and_limit(df)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, with their one-based rank in ``place``."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def rank_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a one-based rank, ``place``, to every row using a range-partitioned sort. Triggers Spark jobs."""
    return number_rows(materialize(df.orderBy(*order_by)), [], place=[])


def count_runs(df: DataFrame, run_cols: Sequence[str], *extra_cols: str) -> DataFrame:
    """Return the row ``count`` for each combination of ``run_cols`` and ``extra_cols`` values in each partition."""
    indexed_df = df.withColumns(
        {"_partition": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
    )
    return indexed_df.groupBy("_partition", *run_cols, *extra_cols).agg(
        F.count("*").alias("count"), F.min("_at").alias("_first")
    )


def number_rows(
    df: DataFrame,
    run_cols: Sequence[str],
    run_counts: DataFrame | None = None,
    **numberings: Sequence[str],
) -> DataFrame:
    """Assign one-based row numbers without shuffling ``df``, which must have stable partitions. Triggers Spark jobs.

    Rows are ordered by ``run_cols``, then by their existing order. Rows with equal ``run_cols`` values form a run and
    must be contiguous within their partition. Each keyword names an output column and lists the keys by which its
    numbering restarts. Only one row per run goes through a window. Pass a precomputed ``count_runs`` result as
    ``run_counts`` to save a scan.
    """
    runs = (run_counts or count_runs(df, run_cols)).groupBy("_partition", *run_cols)
    runs = runs.agg(F.sum("count").alias("_rows"), F.min("_first").alias("_first"))
    # Compute the ID that ``monotonically_increasing_id`` assigns to the last row of each run.
    running_count = F.sum("_rows").over(
        Window.partitionBy("_partition").orderBy("_first")
    )
    last_row_id = (
        F.shiftleft(F.col("_partition").cast("long"), _ROW_BITS) + running_count - 1
    )
    offset_cols = [
        (
            F.sum("_rows").over(
                Window.partitionBy(*keys).orderBy(*run_cols, "_partition")
            )
            - last_row_id
        ).alias(name)
        for name, keys in numberings.items()
    ]
    join_keys = {
        "_partition": F.spark_partition_id(),
        "_run": F.xxhash64(F.lit(0), *run_cols),
    }
    offsets = LookupTable(
        materialize(
            runs.select("_partition", join_keys["_run"].alias("_run"), *offset_cols)
        ),
        join_keys,
    )
    joined_df = offsets.join(
        df.withColumns({**join_keys, "_at": F.monotonically_increasing_id()}),
        skewed=False,
    )
    return joined_df.withColumns(
        {name: F.col(name) + F.col("_at") for name in numberings}
    ).drop(*join_keys, "_at")
