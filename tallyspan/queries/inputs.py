"""Readers that load the vector tables as point DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.operators.points import to_points, join_entries_to_points
from tallyspan.sources.tables import read_table

LOCATION_WIDTH = 2
FEATURE_WIDTH = 32
EMBEDDING_WIDTH = 64


def pickups(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return to_points(
        read_table(spark, data_dir, "pickups"),
        "point_id",
        LOCATION_WIDTH,
        keep=extra_columns,
    )


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_points(
        read_table(spark, data_dir, "stations"), "station_id", LOCATION_WIDTH
    )


def read_features(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return to_points(
        read_table(spark, data_dir, "feature_vectors"),
        "vec_id",
        FEATURE_WIDTH,
        keep=extra_columns,
    )


def read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_points(
        read_table(spark, data_dir, "probe_vectors"), "probe_id", FEATURE_WIDTH
    )


def embeddings(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return to_points(
        read_table(spark, data_dir, "embeddings"),
        "vec_id",
        EMBEDDING_WIDTH,
        "embedding",
        extra_columns,
    )


def read_shortlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shortlists").select(
        "list_id", F.col("vec_id").alias("id")
    )


def read_shortlist_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_entries_to_points(
        read_shortlist_entries(spark, data_dir), read_features(spark, data_dir)
    )
