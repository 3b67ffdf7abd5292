"""Incremental ingestion of text files from a folder into typed tables.

The store tracks loaded files by their path relative to the folder, which is also their ``file_name``. Subsequent
loads read only new files. A file must be fully written by the time it becomes visible.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.errors import require_no_rejected_rows
from tallyspan.plans.reuse import materialize
from tallyspan.sources.store import Transaction, VersionedStore
from tallyspan.sources.text_files import (
    filter_valid_rows,
    list_files,
    read_documents,
    read_labeled,
    read_points,
    rejected,
)


def load_documents(spark: SparkSession, folder: str, store_path: str) -> DataFrame:
    """Load one document per line and return the ``documents`` table: ``doc_id, file_name, line_no, text``."""

    def load(paths: list[str], txn: Transaction) -> None:
        txn.append(
            "documents",
            _offset_ids(
                read_documents(spark, paths, folder), "doc_id", txn, "documents"
            ),
        )

    return _load_new_files(spark, folder, store_path, load).read("documents")


def load_labeled(
    spark: SparkSession, folder: str, store_path: str, strict: bool = False
) -> VersionedStore:
    """Load ``id label`` lines into ``records``, and malformed lines into ``rejected`` with their ``status``."""

    def load(paths: list[str], txn: Transaction) -> None:
        lines = read_labeled(spark, paths, folder)
        if strict:
            require_no_rejected_rows(rejected(lines))
        txn.append("records", filter_valid_rows(lines))
        txn.append("rejected", rejected(lines).drop("record_id", "label"))

    return _load_new_files(spark, folder, store_path, load)


def load_points(
    spark: SparkSession, folder: str, store_path: str, strict: bool = False
) -> VersionedStore:
    """Load comma-separated vectors into ``points`` (``id, file_name, line_no, v``), and other lines into ``rejected``.

    The first load that contains points sets the vector width for all subsequent loads.
    """

    def load(paths: list[str], txn: Transaction) -> None:
        point_files = read_points(spark, paths, txn.notes.get("width"), folder)
        lines = point_files.numbered_lines()
        malformed_lines = rejected(
            lines if point_files.n_rejected else lines.limit(0)
        ).drop("id", "v")
        if strict:
            require_no_rejected_rows(malformed_lines)
        txn.notes["width"] = point_files.width
        txn.append(
            "points",
            _offset_ids(filter_valid_rows(lines).drop("line"), "id", txn, "points"),
        )
        txn.append("rejected", malformed_lines)

    return _load_new_files(spark, folder, store_path, load)


def _load_new_files(
    spark: SparkSession,
    folder: str,
    store_path: str,
    load: Callable[[list[str], Transaction], None],
) -> VersionedStore:
    store = VersionedStore(spark, store_path)
    paths_by_name = list_files(spark, folder)
    file_names_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(list(paths_by_name), pa.string())})
    )
    if "files" in store:
        file_names_df = materialize(
            file_names_df.join(store.read("files"), "file_name", "left_anti")
        )
    new_paths = sorted(paths_by_name[name] for (name,) in file_names_df.collect())
    if new_paths or not store.version:
        with store.commit() as txn:
            load(new_paths, txn)
            txn.append("files", file_names_df.coalesce(1))
    return store


def _offset_ids(
    df: DataFrame, id_column: str, txn: Transaction, table: str
) -> DataFrame:
    """Offset 1-based ids so that they continue from the maximum id in ``table``."""
    max_id = txn.read(table).agg(F.max(id_column)).first()[0] if table in txn else None
    return df.withColumn(id_column, F.col(id_column) + (max_id or 0))
