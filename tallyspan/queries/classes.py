"""Queries for class counts of labeled records and for record distribution across buckets and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.jobs import routing
from tallyspan.jobs.incremental import split_latest_batch, upsert_labels
from tallyspan.operators import classes, partitions
from tallyspan.plans.joins import LookupTable
from tallyspan.session import new_temp_path, get_shuffle_partitions
from tallyspan.sources.tables import read_table

N_BUCKETS = 7
COMMONEST_LABEL = "Skaurskor"


def project_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the label column of each record."""
    return classes.select_labels(_read_class_records(spark, data_dir))


def filter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labeled records, excluding the most frequent class."""
    return classes.filter_label(
        _read_class_records(spark, data_dir), COMMONEST_LABEL, keep=False
    ).select("record_id", "label")


def split_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the most frequent class and all other classes to two tables, and return their union with a ``kept`` flag."""
    store = routing.split_by_label(
        _read_class_records(spark, data_dir),
        COMMONEST_LABEL,
        new_temp_path(spark, "split"),
    )
    matched_df = store.read("kept").withColumn("kept", F.lit(True))
    return matched_df.unionByName(
        store.read("others").withColumn("kept", F.lit(False))
    ).select("record_id", "label", "kept")


def bucket_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a bucket based on its id."""
    return partitions.bucket_by_id(
        _read_class_records(spark, data_dir).select("record_id", "label"),
        N_BUCKETS,
        "record_id",
    )


def bucket_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial class counts per id bucket."""
    return classes.bucket_class_counts(_read_class_records(spark, data_dir), N_BUCKETS)


def class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per class by summing the per-bucket partial counts."""
    return classes.sum_class_counts(bucket_class_counts(spark, data_dir))


def class_count_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per class after rebalancing them across the shuffle partitions."""
    return classes.class_count_partitioned(
        _read_class_records(spark, data_dir), get_shuffle_partitions(spark)
    )


def class_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts sorted by label."""
    return classes.sorted_class_counts(
        classes.class_count(_read_class_records(spark, data_dir))
    )


def class_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all class counts and the most frequent class in a single row."""
    return classes.class_count_summary(
        classes.class_count(_read_class_records(spark, data_dir))
    )


def class_summary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize class counts and the most frequent class in one row per labeling source."""
    group_columns = ["source_name"]
    return classes.class_count_summary(
        classes.class_count(_read_class_records(spark, data_dir), group_columns),
        group_columns,
    )


def most_frequent_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class with the most records."""
    top_class_df = classes.most_frequent_class(
        classes.class_count(_read_class_records(spark, data_dir))
    )
    return top_class_df.selectExpr("top_label AS label", "top_count AS n")


def most_frequent_class_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent event type for each user."""
    events_df = (
        read_table(spark, data_dir, "events")
        .filter("user_id IS NOT NULL")
        .withColumnRenamed("event_type", "label")
    )
    return classes.most_frequent_class(
        classes.class_count(events_df, ["user_id"]), ["user_id"]
    )


def class_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier batches, upsert the latest batch, and return each record's current label and class size."""
    earlier_batches_df, latest_batch_df = split_latest_batch(
        _read_class_records(spark, data_dir)
    )
    store_path = new_temp_path(spark, "labels")
    upsert_labels(earlier_batches_df, store_path)
    store = upsert_labels(latest_batch_df, store_path)
    labels_with_counts_df = LookupTable(store.read("class_counts"), ["label"]).join(
        store.read("labels")
    )
    return labels_with_counts_df.selectExpr("record_id", "label", "n AS class_size")


def rebalance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance and write the records, then return the size of each partition."""
    return routing.write_rebalanced(
        _read_class_records(spark, data_dir),
        N_BUCKETS,
        new_temp_path(spark, "rebalanced"),
    )


def max_partition_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum partition size, partition count and record count after rebalancing."""
    return partitions.max_partition_size(
        _read_class_records(spark, data_dir), get_shuffle_partitions(spark)
    )


def random_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to a deterministic pseudorandom bucket."""
    pickups_df = read_table(spark, data_dir, "pickups").select("point_id", "fleet")
    return partitions.assign_random_buckets(pickups_df, ["point_id"], N_BUCKETS)


def bucket_skew_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew across id buckets for several bucket counts."""
    return partitions.bucket_skew(
        _read_class_records(spark, data_dir), [4, 7, 16, 31, 64, 127, 256], "record_id"
    )


def _read_class_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_records")
