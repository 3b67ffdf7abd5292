"""Streaming word counts and class counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspan.operators.classes import (
    class_count,
    flag_most_frequent,
    sum_class_counts,
)
from tallyspan.operators.words import word_count
from tallyspan.plans.reuse import cached
from tallyspan.session import unless_configured
from tallyspan.sources.store import Transaction
from tallyspan.sources.text_files import (
    deduplicate_file_reads,
    rejected,
    stream_labeled,
)
from tallyspan.streaming.sink import commit_batches

# The vocabulary is unbounded, so its state must be stored off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_word_counts(
    documents: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``word_counts`` table (``word, n``). Each micro-batch upserts only the words it contains."""

    def write_batch(updates: DataFrame, txn: Transaction) -> None:
        txn.upsert("word_counts", updates, ["word"])

    with unless_configured(documents.sparkSession, _ROCKSDB_STATE_CONF):
        return commit_batches(word_count(documents), store_path, write_batch, interval)


def stream_hourly_class_counts(
    records: DataFrame,
    store_path: str,
    max_delay: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``hourly_counts`` table (``hour_start, label, n``), windowed by UTC hour of ``labeled_at``.

    By default, arbitrarily late rows update their window, at the cost of one state row per hour and class. A
    ``max_delay`` such as ``"30 days"`` sets a watermark that finalizes older windows and evicts their state.
    """
    timestamped = records.filter("labeled_at IS NOT NULL")
    if max_delay:
        timestamped = timestamped.withWatermark("labeled_at", max_delay)
    counts = class_count(timestamped, [F.window("labeled_at", "1 hour")])

    def write_batch(updates: DataFrame, txn: Transaction) -> None:
        txn.upsert("hourly_counts", updates, ["hour_start", "label"])

    return commit_batches(
        counts.selectExpr("window.start AS hour_start", "label", "n"),
        store_path,
        write_batch,
        interval,
    )


def stream_class_files(
    spark: SparkSession, folder: str, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Watch ``folder`` for files of ``id label`` lines and maintain ``class_counts`` (``label, n, is_top``).

    Malformed lines are appended to the ``rejected`` table in the same commit.
    """

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        with cached(batch):
            lines = deduplicate_file_reads(batch, folder)
            counts = sum_class_counts(
                txn.together_with("class_counts", class_count(lines))
            )
            txn.replace("class_counts", flag_most_frequent(counts))
            txn.append("rejected", rejected(lines).drop("record_id", "label"))

    return commit_batches(
        stream_labeled(spark, folder), store_path, write_batch, interval
    )
