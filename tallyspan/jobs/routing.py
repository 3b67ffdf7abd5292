"""Jobs that route the rows of one table to output tables without modifying their values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspan.errors import require_no_rejected_rows
from tallyspan.operators.classes import filter_label
from tallyspan.operators.partitions import partition_sizes, rebalance, with_partition_id
from tallyspan.operators.points import with_vector_status
from tallyspan.sources.store import VersionedStore
from tallyspan.sources.text_files import filter_valid_rows, rejected


def validate_points(
    table: DataFrame,
    width: int,
    store_path: str,
    vector: str = "v",
    strict: bool = False,
) -> VersionedStore:
    """Write rows with a valid vector to ``points``, and all other rows to ``rejected`` with their ``status``."""
    status_df = with_vector_status(table, width, vector)
    if strict:
        require_no_rejected_rows(rejected(status_df))
    return VersionedStore(table.sparkSession, store_path).replace(
        points=filter_valid_rows(status_df), rejected=rejected(status_df)
    )


def split_by_label(records: DataFrame, label: str, store_path: str) -> VersionedStore:
    """Write records with the given ``label`` to ``kept``, and records of all other classes to ``others``."""
    store = VersionedStore(records.sparkSession, store_path)
    return store.replace(
        kept=filter_label(records, label),
        others=filter_label(records, label, keep=False),
    )


def write_rebalanced(df: DataFrame, n_partitions: int, store_path: str) -> DataFrame:
    """Write ``df`` with ``partition_id`` to the ``rows`` table in balanced files, and return its ``partition_sizes``."""
    store = VersionedStore(df.sparkSession, store_path).replace(
        rows=with_partition_id(rebalance(df, n_partitions))
    )
    return partition_sizes(store.read("rows"), n_partitions)
