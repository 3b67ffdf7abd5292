"""Queries for center selection and center-based clustering and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.jobs.centers import resume_k_center, write_clusters, write_k_means
from tallyspan.jobs.classifiers import apply_center_model, train_center_model
from tallyspan.jobs.incremental import refresh_coreset, split_latest_batch
from tallyspan.operators import classes, clustering, coresets, outliers, traversal
from tallyspan.operators.points import to_points
from tallyspan.queries import inputs
from tallyspan.session import new_temp_path
from tallyspan.settings import DEFAULT_SEED
from tallyspan.sources.tables import read_table

# The fraction of pickups that may be left uncovered as outliers.
STRAY_SHARE = 0.005


def k_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 8 centers from the feature vectors by farthest-first traversal from a random start."""
    centers = traversal.k_center(
        inputs.read_features(spark, data_dir), k=8, seed=DEFAULT_SEED
    )
    return centers.selectExpr("step", "id AS vec_id", "gap", "n_points")


def k_center_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 24 pickup centers in two runs: the first stops after 12 and the second resumes from there."""
    pickups = inputs.pickups(spark, data_dir)
    store_path = new_temp_path(spark, "traversal")
    resume_k_center(pickups, 24, store_path, stop_after=12)
    return resume_k_center(pickups, 24, store_path).selectExpr(
        "step", "id AS point_id", "gap"
    )


def k_center_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature vector to one of 16 clusters and return the stored assignments."""
    store = write_clusters(
        inputs.read_features(spark, data_dir), 16, new_temp_path(spark, "clusters")
    )
    return store.read("assignments").selectExpr(
        "id AS vec_id", "cluster_no", "center_id", "distance"
    )


def k_center_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 8 centers per fleet and compute each fleet's covering radius."""
    centers = traversal.k_center_with_radius(
        inputs.pickups(spark, data_dir, "fleet"), ["fleet"], k=8
    )
    return centers.selectExpr("fleet", "step", "id AS point_id", "gap", "radius")


def partition_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coreset with 8 representatives from each of 32 buckets of feature vectors."""
    coreset = coresets.partition_coreset(
        inputs.read_features(spark, data_dir), k=8, n_buckets=32
    )
    return coreset.selectExpr("bucket", "step", "id AS vec_id", "gap")


def k_center_from_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 48 centers from a coreset of the pickups and compute cluster statistics over all pickups."""
    pickups = inputs.pickups(spark, data_dir)
    centers = clustering.k_center_from_coreset(pickups, k=48, n_buckets=64)
    return clustering.cluster_sizes(pickups, centers).withColumnRenamed(
        "id", "point_id"
    )


def coreset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a coreset of the earlier feature vectors, then merge in the latest batch in a second, incremental run."""
    store_path = new_temp_path(spark, "coreset")
    for batch_df in split_latest_batch(read_table(spark, data_dir, "feature_vectors")):
        points = to_points(batch_df, "vec_id", inputs.FEATURE_WIDTH, keep=["batch_no"])
        coreset = refresh_coreset(points, k=8, n_buckets=32, store_path=store_path)
    return coreset.selectExpr("bucket", "step", "id AS vec_id", "batch_no")


def extend_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 new station sites by repeatedly choosing the pickup farthest from any station."""
    sites = traversal.extend_centers(
        inputs.pickups(spark, data_dir), inputs.stations(spark, data_dir), k=20
    )
    return sites.selectExpr("step", "id AS point_id", "gap")


def cover_to_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select centers until every pickup is within a distance of 0.4 from a center."""
    centers = traversal.cover_to_radius(inputs.pickups(spark, data_dir), radius=0.4)
    return centers.selectExpr("step", "id AS point_id", "gap")


def cluster_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known class labels in each of 8 embedding clusters and flag the most frequent."""
    embeddings = inputs.embeddings(spark, data_dir, "label")
    assignments = clustering.assign_clusters(
        embeddings, traversal.k_center(embeddings, k=8)
    )
    return classes.flag_most_frequent(
        classes.class_count(assignments, ["cluster_no"]), ["cluster_no"]
    )


def k_center_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 16 centers for all but the farthest 0.5% of pickups, and report cluster size, radius and outlier count."""
    pickups = inputs.pickups(spark, data_dir)
    n_outliers = int(pickups.count() * STRAY_SHARE)
    centers = outliers.k_center_with_outliers(pickups, 16, n_outliers)
    return clustering.cluster_sizes_without_outliers(
        pickups, centers, n_outliers
    ).withColumnRenamed("id", "point_id")


def k_means_from_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10 k-means iterations on the feature vectors and return the 16 stored centroids, one row per coordinate."""
    centroids = write_k_means(
        inputs.read_features(spark, data_dir), 16, 10, new_temp_path(spark, "means")
    )
    return centroids.select(
        "cluster_no", F.posexplode("v").alias("dim", "coord"), "n_points", "cost"
    )


def nearest_center_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for unlabeled feature vectors and a 20% holdout set, using centers trained on the rest."""
    features = inputs.read_features(spark, data_dir, "label")
    store_path = new_temp_path(spark, "center-model")
    is_training = F.expr("label IS NOT NULL AND id % 5 != 0")
    train_center_model(features.filter(is_training), 16, store_path)
    store = apply_center_model(features.filter(~is_training), store_path)
    metrics = store.read("accuracy").first()
    print(
        f"Held-out accuracy: {metrics.accuracy} ({metrics.n_correct} of {metrics.n_labeled})"
    )
    return store.read("predictions").withColumnRenamed("id", "vec_id")
