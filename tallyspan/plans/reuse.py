"""Helpers for reusing a DataFrame across actions. All of them tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tallyspan.session import ensure_checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, making their partitioning and order stable."""
    ensure_checkpoint_dir(rows.sparkSession)
    checkpoint_df = rows.checkpoint()
    # Spark aggregates without a shuffle once it knows that there is only one partition.
    return (
        checkpoint_df.coalesce(1)
        if checkpoint_df._jdf.queryExecution().toRdd().getNumPartitions() == 1
        else checkpoint_df
    )


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and clean up their upstream shuffle files without waiting for garbage collection."""
    checkpoint_df = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpoint_df


def pin_splits(scan_df: DataFrame) -> DataFrame:
    """Pin the assignment of file splits to the partitions of ``scan_df``, without persisting any data.

    Otherwise Spark recomputes the splits for every job, based on the current configuration and executors.
    """
    spark = scan_df.sparkSession
    rdd = scan_df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, scan_df._jdf.schema(), False),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. If the caller already cached them, they stay cached."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        rows.unpersist()
