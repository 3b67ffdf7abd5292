"""Readers for the Parquet input tables of the named queries, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.sources.filesystem import SharedPath, file_stream_reader

SCHEMAS = {
    "corpus_lines": "doc_id long, file_name string, publisher string, batch_no int, text string",
    "documents": "doc_id long, text string, lang string",
    "class_records": "record_id long, label string, source_name string, labeled_at timestamp, batch_no int",
    "events": "event_id long, user_id long, event_type string",
    "class_lines": "line_id long, file_name string, line string",
    "point_lines": "line_id long, file_name string, line string",
    "vector_lines": "line_id long, file_name string, line string",
    "pickups": "point_id long, fleet string, shift_id long, picked_at timestamp, batch_no int, v array<double>",
    "stations": "station_id long, v array<double>",
    "feature_vectors": "vec_id long, label string, batch_no int, v array<double>",
    "probe_vectors": "probe_id long, v array<double>",
    "shortlists": "list_id long, vec_id long",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Typical row group size. Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 << 20

# Spark's minimum input split size.
_SPLIT_BYTES = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, use_all_cores: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``use_all_cores`` before expensive per-row work. A table that is too small to split is then repartitioned by
    its first column, which should be unique. Larger tables keep their partitioning.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if use_all_cores and _has_few_splits(
        table, SharedPath(spark, path), parallelism // 2
    ):
        return table.repartition(parallelism, table.columns[0])
    return table


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream with the schema of table ``name``."""
    return (
        file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def _has_few_splits(table: DataFrame, path: SharedPath, max_splits: int) -> bool:
    if (
        len(table.inputFiles()) > max_splits
        or path.size() > max_splits * _ROW_GROUP_BYTES
    ):
        return False
    return (
        path.size() <= max_splits * _SPLIT_BYTES
        or table.select(F.spark_partition_id()).distinct().count() <= max_splits
    )
