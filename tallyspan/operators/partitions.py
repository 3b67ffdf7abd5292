"""Bucketing, repartitioning and skew metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.functions.draws import random_bucket
from tallyspan.settings import DEFAULT_SEED


def row_count(rows: DataFrame) -> DataFrame:
    """Return one row with the row count ``n``."""
    return rows.agg(F.count("*").alias("n"))


def bucket_by_id(rows: DataFrame, n_buckets: int, id_column: str = "id") -> DataFrame:
    """Add ``bucket``, the id modulo ``n_buckets``, which is never negative."""
    require_positive(n_buckets=n_buckets)
    return rows.withColumn("bucket", F.pmod(id_column, F.lit(n_buckets)).cast("int"))


def assign_random_buckets(
    rows: DataFrame, keys: Sequence[str], n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a uniformly distributed ``bucket`` that depends only on ``seed`` and the row's ``keys``."""
    require_positive(n_buckets=n_buckets)
    return rows.withColumn("bucket", random_bucket(n_buckets, seed, *keys))


def bucket_in_turn(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Assign ``bucket`` round-robin within each partition, like ``rebalance`` but without a shuffle."""
    require_positive(n_buckets=n_buckets)
    round_robin_index = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    return rows.withColumn(
        "bucket", F.pmod(round_robin_index, F.lit(n_buckets)).cast("int")
    )


def rebalance(rows: DataFrame, n_partitions: int, cache: bool = False) -> DataFrame:
    """Repartition rows round-robin into ``n_partitions`` evenly sized partitions, regardless of their values."""
    require_positive(n_partitions=n_partitions)
    rebalanced = rows.repartition(n_partitions)
    return rebalanced.persist() if cache else rebalanced


def with_partition_id(rows: DataFrame) -> DataFrame:
    """Add ``partition_id``, the physical partition of each row."""
    return rows.withColumn("partition_id", F.spark_partition_id())


def partition_sizes(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Return ``partition_id, n, max_n, n_total`` for ``with_partition_id`` output, including empty partitions."""
    zero_counts = rows.sparkSession.range(n_partitions, numPartitions=1).selectExpr(
        "int(id) AS partition_id", "0 AS n"
    )
    global_window = Window.partitionBy()
    return (
        rows.select("partition_id", F.lit(1).alias("n"))
        .unionByName(zero_counts)
        .groupBy("partition_id")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "max_n": F.max("n").over(global_window),
                "n_total": F.sum("n").over(global_window),
            }
        )
    )


def max_partition_size(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Rebalance and return one row: the largest partition size ``n``, ``n_partitions`` and row count ``n_total``."""
    sizes = rebalance(rows, n_partitions).groupBy(F.spark_partition_id()).count()
    return sizes.agg(
        F.zeroifnull(F.max("count")).alias("n"),
        F.lit(n_partitions).alias("n_partitions"),
        F.zeroifnull(F.sum("count")).alias("n_total"),
    )


def bucket_skew(
    rows: DataFrame, bucket_counts: Sequence[int], id_column: str = "id"
) -> DataFrame:
    """Measure the skew of bucketing by id for several bucket counts in one pass.

    Returns ``n_buckets, max_size, min_size, fullest_bucket, skew``. A skew of 1 means perfectly balanced buckets.
    """
    require_positive(n_buckets=min(bucket_counts))
    bucket_size = F.col("count")
    n_buckets = F.col("n_buckets")
    return (
        rows.select(
            id_column, F.explode(F.lit(sorted(set(bucket_counts)))).alias("n_buckets")
        )
        .groupBy("n_buckets", F.pmod(id_column, n_buckets).cast("int").alias("bucket"))
        .count()
        .groupBy("n_buckets")
        .agg(
            F.max(bucket_size).alias("max_size"),
            F.when(F.count("*") == n_buckets, F.min(bucket_size))
            .otherwise(0)
            .alias("min_size"),
            F.min_by("bucket", F.struct(-bucket_size, "bucket")).alias(
                "fullest_bucket"
            ),
            (F.max(bucket_size) * n_buckets / F.sum(bucket_size)).alias("skew"),
        )
    )
