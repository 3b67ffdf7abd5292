"""Jobs that keep stored results current from new rows alone. A *delivery* is all rows of one ``batch_no``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.operators.classes import get_latest_labels, sum_class_counts
from tallyspan.operators.coresets import partition_coreset
from tallyspan.operators.words import explode_words
from tallyspan.plans.reuse import materialize
from tallyspan.sources.store import Transaction, VersionedStore


def merge_word_counts(documents: DataFrame, store_path: str) -> DataFrame:
    """Add whole deliveries to the table ``word_counts`` and return it: ``word, n, first_batch, last_batch``.

    Only the words of the new deliveries are written. Deliveries that are merged already are skipped.
    """

    def add_up(partial: DataFrame) -> DataFrame:
        totals = partial.groupBy("word").agg(
            F.sum("n"), F.min("first_batch"), F.max("last_batch")
        )
        return totals.toDF(*partial.columns)

    def merge(new: DataFrame, draft: Transaction) -> None:
        each = explode_words(new, ["batch_no"])
        counts = add_up(
            each.selectExpr(
                "word", "1L AS n", "batch_no AS first_batch", "batch_no AS last_batch"
            )
        )
        if "word_counts" in draft:
            added = materialize(counts)
            counts = add_up(
                added.unionByName(draft.read_matching("word_counts", added))
            )
        draft.upsert("word_counts", counts, ["word"])

    store = VersionedStore(documents.sparkSession, store_path)
    return _merge_new_batches(documents, store, merge).read("word_counts")


def upsert_labels(records: DataFrame, store_path: str) -> VersionedStore:
    """Bring the tables ``labels``, each record's current label, and ``class_counts`` up to date.

    The latest labeling wins whenever it arrives, so rows may come in any order and any number of times. Only
    the records that they mention are written, and the counts move by the difference that this makes.
    """
    store = VersionedStore(records.sparkSession, store_path)
    offered = records.select("record_id", "label", "labeled_at", "batch_no")
    before = materialize(store.read_matching("labels", offered))
    with store.commit() as draft:
        after = draft.upsert(
            "labels", get_latest_labels(offered.unionByName(before)), ["record_id"]
        )
        changes = after.selectExpr("label", "1L AS n").unionByName(
            before.selectExpr("label", "-1L AS n")
        )
        draft.replace(
            "class_counts",
            sum_class_counts(draft.together_with("class_counts", changes)).filter(
                "n > 0"
            ),
        )
    return store


def refresh_coreset(
    points: DataFrame, k: int, n_buckets: int, store_path: str
) -> DataFrame:
    """Merge whole deliveries of points into the table ``coreset`` and return it: ``bucket, step, id, v, batch_no``.

    Each bucket is traversed anew over its stored and its new points. Merged deliveries are skipped.
    """

    def merge(new: DataFrame, draft: Transaction) -> None:
        candidates = draft.together_with("coreset", new.select("id", "v", "batch_no"))
        coreset = partition_coreset(candidates, k, n_buckets, carry=["batch_no"])
        draft.replace(
            "coreset", coreset.select("bucket", "step", "id", "v", "batch_no")
        )

    store = VersionedStore(points.sparkSession, store_path).require_parameters(
        k=k, n_buckets=n_buckets
    )
    return _merge_new_batches(points, store, merge).read("coreset")


def split_latest_batch(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All deliveries but the one with the greatest ``batch_no``, and that one. Runs a job."""
    last = table.agg(F.max("batch_no")).collect()[0][0]
    return table.filter(F.col("batch_no") < last), table.filter(
        F.col("batch_no") == last
    )


def _merge_new_batches(
    rows: DataFrame,
    store: VersionedStore,
    merge: Callable[[DataFrame, Transaction], None],
) -> VersionedStore:
    merged = store.notes.get("deliveries", [])
    new_rows = rows.filter(~F.col("batch_no").isin(merged))
    new = [
        delivery.batch_no
        for delivery in new_rows.select("batch_no").distinct().collect()
    ]
    if new or not store.version:
        with store.commit(deliveries=sorted(merged + new)) as draft:
            merge(new_rows, draft)
    return store
