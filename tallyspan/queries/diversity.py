"""Diversity maximization queries that select subsets of mutually distant points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.operators import diversity, farthest
from tallyspan.operators.points import with_place
from tallyspan.operators.traversal import k_center
from tallyspan.queries import inputs


def greedy_diverse_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 9 diverse feature vectors from the full dataset."""
    selected_df = farthest.greedy_diverse_subset(
        inputs.read_features(spark, data_dir), k=9
    )
    return selected_df.selectExpr("step", "id AS vec_id", "avg_distance")


def maximize_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 16 diverse pickups using a coreset built from 64 buckets."""
    selected_df = diversity.maximize_diversity(
        inputs.pickups(spark, data_dir), k=16, n_buckets=64
    )
    return selected_df.selectExpr("step", "id AS point_id", "avg_distance")


def diversity_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 6 diverse feature vectors per class."""
    labeled_df = inputs.read_features(spark, data_dir, "label").filter(
        "label IS NOT NULL"
    )
    selected_df = diversity.maximize_diversity(
        labeled_df, k=6, n_buckets=8, by=["label"]
    )
    return selected_df.selectExpr("label", "step", "id AS vec_id", "avg_distance")


def diverse_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 5 diverse entries per shortlist."""
    selected_df = farthest.greedy_diverse_subset(
        inputs.read_shortlist_members(spark, data_dir), k=5, by=["list_id"]
    )
    return selected_df.selectExpr("list_id", "step", "id AS vec_id", "avg_distance")


def diversity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pairwise distance of selected feature vectors over a grid of subset sizes and bucket counts."""
    return diversity.diversity_sweep(
        inputs.read_features(spark, data_dir), ks=[4, 8, 16], bucket_counts=[16, 32, 64]
    )


def diversity_local_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 8 feature vectors by farthest-first traversal, then apply swaps until their mean distance stops increasing."""
    features_df = inputs.read_features(spark, data_dir)
    initial_centers_df = k_center(features_df, k=8)
    n_points = F.lit(
        max((center.n_points for center in initial_centers_df.collect()), default=0)
    ).cast("long")
    refined_df = with_place(diversity.refine_by_swaps(features_df, initial_centers_df))
    return refined_df.selectExpr("place", "id AS vec_id", "avg_distance").withColumn(
        "n_points", n_points
    )
