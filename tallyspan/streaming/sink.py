"""An exactly-once sink that writes each micro-batch to a store in a single commit."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyspan.settings import KEPT_VERSIONS
from tallyspan.sources.filesystem import SharedPath
from tallyspan.sources.store import Transaction, VersionedStore


def commit_batches(
    stream: DataFrame,
    store_path: str,
    write_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
    **parameters,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``. Aggregations emit only their updated rows.

    The query id and batch id are committed atomically with the tables. A batch that Spark replays after a failure is
    therefore not written twice, and a checkpoint that does not match the store raises an error instead of losing or
    duplicating data. An existing store must have been created with the same ``parameters``.
    """
    spark = stream.sparkSession
    store = VersionedStore(spark, store_path).require_parameters(**parameters)
    checkpoint = SharedPath(spark, store_path) / "_checkpoint"
    kept_versions = KEPT_VERSIONS.of(spark)
    if store.notes.get("query_id") not in (None, _read_query_id(checkpoint)):
        raise ValueError(
            f"{store_path} was filled by a stream whose checkpoint is no longer at {checkpoint}"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_id = store.notes.get("batch_id", -1)
        if batch_id == last_id:
            # The batch is already committed, but it must still run so that Spark's state store includes it.
            batch.write.format("noop").mode("append").save()
            return
        if batch_id != last_id + 1:
            raise ValueError(
                f"{store_path} expects batch {last_id + 1}, but its checkpoint is at batch {batch_id}"
            )
        with store.commit(
            batch_id=batch_id, query_id=_read_query_id(checkpoint)
        ) as txn:
            write_batch(batch, txn)
        if kept_versions:
            store.expire(kept_versions)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def _read_query_id(checkpoint: SharedPath) -> str | None:
    return (
        json.loads((checkpoint / "metadata").read_text())["id"]
        if "metadata" in checkpoint.names()
        else None
    )
