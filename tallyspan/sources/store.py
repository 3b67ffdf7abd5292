"""Versioned Parquet tables that persist a job's state between runs.

A job that can be interrupted at any time must update its tables and its progress metadata atomically. Data is
therefore always written to new folders, and a small JSON manifest listing the current folders is published
last. Orphaned files from an interrupted run appear in no manifest and are ignored. Nothing is overwritten, and
nothing is deleted except by ``VersionedStore.expire``.

    <root>/_commits/0000000007.json
    <root>/<table>/<version>-<random>/part-*.parquet

A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspan.errors import require_positive
from tallyspan.plans.joins import LookupTable, union_all
from tallyspan.plans.reuse import materialize
from tallyspan.sources.filesystem import SharedPath

# Appends and upserts write only the new rows. Once a table has this many folders, the newest are compacted into one.
_MAX_FOLDERS = 16


class Snapshot:
    """A read-only view of a store's tables and job metadata (``notes``) at one version."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version
        self.notes = notes
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table at this version. Later commits do not affect the returned DataFrame."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name!r}")
        return self._current_rows(name, self._folders(name))

    def read_matching(self, name: str, rows: DataFrame) -> DataFrame:
        """Read the rows of an upserted table whose non-null keys occur in ``rows``. Triggers Spark jobs.

        If the table does not exist yet, return an empty DataFrame with the schema of ``rows``.
        """
        if name not in self:
            return rows.limit(0)
        keys = self._tables[name]["keys"]
        lookup = LookupTable(materialize(rows.select(*keys).distinct()), keys)
        # Each key is stored at most once per folder, so the join is not skewed.
        return _get_latest_per_key(
            lookup.join(
                self._layers(name, self._folders(name)), "left_semi", skewed=False
            ),
            keys,
        )

    def together_with(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the same columns of the table, or return ``rows`` if the table does not exist."""
        return (
            rows.unionByName(self.read(name).select(*rows.columns))
            if name in self
            else rows
        )

    def _folders(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if name in self else []

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        )
        return reader.parquet(*(f"{self.root}/{name}/{folder}" for folder in folders))

    def _current_rows(self, name: str, folders: Sequence[str]) -> DataFrame:
        keys = self._tables[name]["keys"]
        if keys and len(folders) > 1:
            return _get_latest_per_key(self._layers(name, folders), keys)
        return self._scan(name, folders)

    def _layers(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Union the rows of ``folders``, adding a ``_layer`` column that is higher for later writes."""
        layers = enumerate(folders)
        return union_all(
            self._scan(name, [folder]).withColumn("_layer", F.lit(layer))
            for layer, folder in layers
        )

    def _listed(self) -> set[str]:
        return {
            f"{name}/{folder}"
            for name in self._tables
            for folder in self._folders(name)
        }


class Transaction(Snapshot):
    """The pending next version of a store. It reads its own writes, which others see only after the commit."""

    def __init__(self, base: Snapshot, notes: dict[str, Any]):
        super().__init__(
            base.spark,
            base.root,
            base.version + 1,
            dict(base._tables),
            {**base.notes, **notes},
        )
        self.written: list[str] = []

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the contents of the table with ``rows``."""
        self._write(name, rows, [])

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._make_room(name)
        self._write(name, rows, self._folders(name))

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert ``rows``, replacing stored rows with the same ``keys``, and return them as written."""
        self._make_room(name)
        self._write(name, rows, self._folders(name), keys)
        return self._scan(name, self._folders(name)[-1:])

    def _make_room(self, name: str) -> None:
        """Compact the newest folders into one once the table reaches ``_MAX_FOLDERS``.

        To limit write amplification, an older folder is included only once the newer ones add up to its size.
        """
        folders = self._folders(name)
        if len(folders) >= _MAX_FOLDERS:
            sizes = [
                SharedPath(self.spark, f"{self.root}/{name}/{folder}").size()
                for folder in folders
            ]
            start = next(
                (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
                len(sizes) - 2,
            )
            self._write(
                name,
                self._current_rows(name, folders[start:]),
                folders[:start],
                self._tables[name]["keys"],
            )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        base_folders: list[str],
        keys: Sequence[str] = (),
    ) -> None:
        folder = f"{self.version}-{uuid.uuid4().hex[:12]}"
        # Sort by key so that key lookups can skip pages using Parquet statistics.
        (rows.sortWithinPartitions(*keys) if keys else rows).write.parquet(
            f"{self.root}/{name}/{folder}"
        )
        self.written.append(f"{name}/{folder}")
        self._tables[name] = {
            "schema": rows.schema.jsonValue(),
            "folders": [*base_folders, folder],
            "keys": list(keys),
        }


class VersionedStore(Snapshot):
    """The latest version of the tables under ``root``. A store without commits is empty."""

    def __init__(self, spark: SparkSession, root: str):
        self._commits = SharedPath(spark, root) / "_commits"
        manifests = [name for name in self._commits.names() if name.endswith(".json")]
        latest = (
            json.loads((self._commits / manifests[-1]).read_text()) if manifests else {}
        )
        super().__init__(
            spark,
            root,
            latest.get("version", 0),
            latest.get("tables", {}),
            latest.get("notes", {}),
        )
        # Maps each folder written by this instance to the last version that needs it.
        self._own_folders: dict[str, int] = {}

    def require_parameters(self, **parameters: Any) -> VersionedStore:
        """Raise if the store was built with different parameters. The next commit records ``parameters``."""
        if self.notes.setdefault("parameters", parameters) != parameters:
            raise ValueError(
                f"{self.root} was built with {self.notes['parameters']}, not {parameters}"
            )
        return self

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Transaction]:
        """Yield a transaction and atomically commit its tables and notes if the ``with`` block succeeds."""
        txn = Transaction(self, notes)
        yield txn
        manifest = {"version": txn.version, "tables": txn._tables, "notes": txn.notes}
        (self._commits / f"{txn.version:010d}.json").publish_text(json.dumps(manifest))
        self.version, self._tables, self.notes = txn.version, txn._tables, txn.notes
        self._own_folders |= dict.fromkeys(
            [*txn.written, *self._listed() & set(self._own_folders)], self.version
        )

    def expire(self, kept_versions: int) -> None:
        """Delete folders written by this instance that none of the last ``kept_versions`` commits references.

        Readers of older versions may then fail. Folders written by other runs are never deleted.
        """
        require_positive(kept_versions=kept_versions)
        for folder, last_used_version in list(self._own_folders.items()):
            if last_used_version <= self.version - kept_versions:
                (SharedPath(self.spark, self.root) / folder).remove_folder()
                del self._own_folders[folder]

    def replace(self, **tables: DataFrame) -> VersionedStore:
        """Replace the contents of the named tables in a single commit."""
        with self.commit() as txn:
            for name, df in tables.items():
                txn.replace(name, df)
        return self


def _get_latest_per_key(layers: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = layers.drop("_layer").columns
    latest_values = (
        F.max_by(name, "_layer").alias(name) for name in columns if name not in keys
    )
    return layers.groupBy(*keys).agg(*latest_values).select(*columns)
