"""Queries for pairwise distances and for distances from points to stations or probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.jobs import routing
from tallyspan.operators import diameter, estimates, farthest, nearest, pairs, points
from tallyspan.queries import inputs
from tallyspan.session import new_temp_path
from tallyspan.sources.tables import read_table
from tallyspan.sources.text_files import STATUS_OK


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected pickups to separate tables, then count them by fleet and status."""
    raw_df = read_table(spark, data_dir, "pickups")
    store = routing.validate_points(
        raw_df, inputs.LOCATION_WIDTH, new_temp_path(spark, "validated")
    )
    combined_df = (
        store.read("points")
        .withColumn("status", F.lit(STATUS_OK))
        .unionByName(store.read("rejected"))
    )
    return combined_df.groupBy("fleet", "status").agg(F.count("*").alias("n"))


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 1,000 pickups."""
    sample_df = points.with_place(
        points.sample_points(inputs.pickups(spark, data_dir), k=1000)
    )
    return sample_df.selectExpr("place", "id AS point_id", "v[0] AS lat", "v[1] AS lon")


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise squared distances within each shortlist."""
    return pairs.pairwise_distances(
        inputs.read_shortlist_members(spark, data_dir), ["list_id"]
    )


def probe_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared distance from every feature vector to each probe."""
    distances_df = nearest.cross_distances(
        inputs.read_features(spark, data_dir), inputs.read_probes(spark, data_dir)
    )
    return distances_df.withColumnRenamed("id", "vec_id")


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to its nearest station."""
    assignments_df = nearest.nearest_center(
        inputs.pickups(spark, data_dir), inputs.stations(spark, data_dir)
    )
    return assignments_df.selectExpr("id AS point_id", "center AS station_id", "min_d2")


def farthest_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 pickups farthest from their nearest station."""
    farthest_df = nearest.farthest_points(
        inputs.pickups(spark, data_dir), inputs.stations(spark, data_dir), limit=100
    )
    return farthest_df.withColumnRenamed("id", "point_id")


def farthest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector farthest from its nearest probe."""
    farthest_df = nearest.farthest_points(
        inputs.read_features(spark, data_dir), inputs.read_probes(spark, data_dir)
    )
    return farthest_df.selectExpr("id AS vec_id", "distance")


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's pickup count, coverage radius and most frequent fleet."""
    pickups_df = inputs.pickups(spark, data_dir, "fleet")
    coverage_df = nearest.coverage(
        pickups_df, inputs.stations(spark, data_dir), label="fleet"
    )
    return coverage_df.withColumnsRenamed(
        {"center": "station_id", "top_label": "top_fleet"}
    )


def approx_coverage_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 distance from a pickup to its nearest station, per fleet."""
    pickups_df = inputs.pickups(spark, data_dir, "fleet")
    stations_df = inputs.stations(spark, data_dir)
    return estimates.approx_coverage_quantiles(
        pickups_df, stations_df, {"p50": 0.5, "p95": 0.95, "p99": 0.99}, ["fleet"]
    )


def farthest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the farthest pair of pickups."""
    return (
        farthest.find_farthest_pair(inputs.pickups(spark, data_dir))
        .filter("n_points > 1")
        .drop("n_points")
    )


def farthest_remaining_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the farthest pair of feature vectors, excluding shortlisted vectors."""
    pair_df = farthest.find_farthest_pair(
        inputs.read_features(spark, data_dir),
        exclude=inputs.read_shortlist_entries(spark, data_dir),
    )
    return pair_df.filter("n_points > 1").drop("n_points")


def diameter_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's exact diameter and farthest pair of pickups."""
    return farthest.find_farthest_pair(
        inputs.pickups(spark, data_dir, "fleet"), ["fleet"]
    )


def diameter_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact diameter of the embeddings."""
    return diameter.diameter_exact(inputs.embeddings(spark, data_dir))


def diameter_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the diameter of the feature vectors within a factor of two, using a random sample of 8."""
    return diameter.diameter_sampled(
        inputs.read_features(spark, data_dir), k=8
    ).withColumnRenamed("id", "vec_id")


def diameter_k_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-center bounds on the diameter of the feature vectors. The bounds tighten as k increases."""
    return diameter.diameter_k_center(
        inputs.read_features(spark, data_dir), ks=[1, 2, 4, 8, 16, 32]
    )


def average_pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean pairwise distance of the embeddings."""
    return pairs.average_pairwise_distance(inputs.embeddings(spark, data_dir))


def shift_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diameter and mean pairwise distance of pickups per vehicle shift."""
    return pairs.spread(
        inputs.pickups(spark, data_dir, "shift_id").filter("shift_id IS NOT NULL"),
        ["shift_id"],
    )


def class_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diameter and mean pairwise distance of feature vectors per class."""
    return pairs.spread(
        inputs.read_features(spark, data_dir, "label").filter("label IS NOT NULL"),
        ["label"],
    )


def approx_average_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean pairwise distance of pickups per fleet, to within 3%."""
    return estimates.average_distance(
        inputs.pickups(spark, data_dir, "fleet"), ["fleet"]
    )


def approx_class_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean pairwise distance of feature vectors per class, with its standard error."""
    labeled_df = inputs.read_features(spark, data_dir, "label").filter(
        "label IS NOT NULL"
    )
    return estimates.average_distance_in_blocks(labeled_df, ["label"])
