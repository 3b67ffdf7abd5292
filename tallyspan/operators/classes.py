"""Class frequencies of labeled records.

Labels compare exactly and sort by code point. The empty label is a class; a null label is not counted.
Operators that take ``counts`` expect one row of ``label, n`` per class, as ``class_count`` returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspan.operators.partitions import bucket_by_id, rebalance
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.ranking import rank_rows
from tallyspan.plans.reuse import materialize


def select_labels(records: DataFrame) -> DataFrame:
    """The ``label`` of every record, repeats included."""
    return records.select("label")


def filter_label(records: DataFrame, label: str, keep: bool = True) -> DataFrame:
    """The records of one class or, without ``keep``, those of all other classes."""
    return records.filter(F.col("label") == label if keep else F.col("label") != label)


def class_count(records: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """``label, n`` for every class. Works on streams too."""
    return (
        records.filter("label IS NOT NULL")
        .groupBy(*by, "label")
        .agg(F.count("*").alias("n"))
    )


def sum_class_counts(partial_counts: DataFrame) -> DataFrame:
    """``label, n`` from partial counts, of which a class may have many."""
    return partial_counts.groupBy("label").agg(F.sum("n").alias("n"))


def bucket_class_counts(records: DataFrame, n_buckets: int) -> DataFrame:
    """``bucket, label, n``: partial counts within buckets of ``record_id``."""
    return class_count(bucket_by_id(records, n_buckets, "record_id"), ["bucket"])


def class_count_partitioned(records: DataFrame, n_partitions: int) -> DataFrame:
    """``class_count`` from the partial counts of evenly filled partitions, for input that arrives unevenly."""
    return class_count(rebalance(select_labels(records), n_partitions))


def sorted_class_counts(counts: DataFrame) -> DataFrame:
    """``label, n, place`` in label order, with places from 1. Runs jobs."""
    return rank_rows(counts, ["label"]).select("label", "n", "place")


def class_count_summary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``n_records, n_classes, pairs, top_label, top_count``, where ``pairs`` reads like ``(a,2) (b,1)``.

    ``pairs`` holds all classes of a group in one string. For very many, use ``sorted_class_counts``.
    """
    pairs = F.expr(
        "listagg(concat('(', label, ',', n, ')'), ' ') WITHIN GROUP (ORDER BY label)"
    )
    return counts.groupBy(*by).agg(
        F.zeroifnull(F.sum("n")).alias("n_records"),
        F.count("*").alias("n_classes"),
        F.coalesce(pairs, F.lit("")).alias("pairs"),
        most_frequent("label", "n").alias("top_label"),
        F.max("n").alias("top_count"),
    )


def most_frequent_class(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``top_label, top_count, n_records`` of every group that has a class."""
    summary = class_count_summary(counts, by).filter("n_classes > 0")
    return summary.select(*by, "top_label", "top_count", "n_records")


def flag_most_frequent(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``is_top``, which is true for the most frequent class of each group. Runs jobs."""
    counts = materialize(counts)
    winners = most_frequent_class(counts, by).select(
        F.struct(*by, F.col("top_label").alias("label")).alias("_class"),
        F.lit(True).alias("is_top"),
    )
    keyed = counts.withColumn("_class", F.struct(*by, "label"))
    return (
        LookupTable(materialize(winners), ["_class"])
        .join(keyed, "left")
        .drop("_class")
        .fillna({"is_top": False})
    )


def most_frequent(value: str, count: str) -> Column:
    """Aggregate: the non-null ``value`` with the highest ``count``."""
    return F.min_by(
        value, F.when(F.col(value).isNotNull(), F.struct(-F.col(count), value))
    )


def get_latest_labels(records: DataFrame) -> DataFrame:
    """``record_id, label, labeled_at, batch_no`` of each record's latest labeling.

    A null time counts as earliest. Ties go to the later delivery, then to the smaller label. Applying this
    to earlier results together with new rows gives the same as applying it to all rows.
    """
    latest_first = F.struct(
        F.isnull("labeled_at"),
        -F.unix_micros("labeled_at"),
        -F.col("batch_no"),
        "label",
    )
    return (
        records.filter("label IS NOT NULL")
        .groupBy("record_id")
        .agg(
            F.min_by(F.struct("label", "labeled_at", "batch_no"), latest_first).alias(
                "latest"
            )
        )
        .select("record_id", "latest.*")
    )
