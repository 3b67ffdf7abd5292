"""A nearest-center classifier: a few cluster means per class, and the label of the nearest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.functions.draws import uniform
from tallyspan.functions.vectors import aggregate_per_dimension
from tallyspan.kernels.clustering import member_sums
from tallyspan.operators.nearest import nearest_center
from tallyspan.plans.blocks import cached_blocks, collect_block, map_blocks, pack_blocks
from tallyspan.plans.groups import (
    group_keys,
    get_vector_width,
    with_group,
    with_width_metadata,
)
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.ranking import top_per_group
from tallyspan.plans.reuse import materialize
from tallyspan.settings import DEFAULT_SEED

_VALIDATION_FRACTION = 0.2


def fit_prototypes(
    points: DataFrame,
    max_centers: int,
    seed: int = DEFAULT_SEED,
    rounds: int = 4,
    points_per_center: int = 8,
    min_points: int = 3,
) -> DataFrame:
    """``label, v, n_points``: up to ``max_centers`` cluster means for each ``label``. Runs jobs.

    Whatever its size, a class starts from one random point for every ``points_per_center`` that it has, and these
    move to the means of their nearest points for some ``rounds``. Several centers suit classes made of several
    clouds, but only add noise where each is a single one. So a fifth of the points is held back, and unless several
    centers win on those, each class gets just its mean. A last round takes in all points. Centers that stand for
    fewer than ``min_points`` would memorize wrong labels, and are dropped unless their class has none larger.
    """
    require_positive(
        max_centers=max_centers, rounds=rounds, points_per_center=points_per_center
    )
    labeled = with_group(points.filter("label IS NOT NULL"), ["label"])
    width = get_vector_width(labeled)
    is_trial = uniform(seed, "id") < _VALIDATION_FRACTION
    drawn = top_per_group(
        labeled,
        ["group"],
        [-uniform(seed, "id"), "id"],
        max_centers * points_per_center,
    )
    starts = materialize(drawn.filter((F.col("place") - 1) % points_per_center == 0))

    with cached_blocks(pack_blocks(labeled.filter(~is_trial)).every()) as fitted:
        centers = starts
        for _ in range(rounds):
            centers = _compute_means(
                _sum_assigned_points(fitted, centers), ["group", "id"], width
            )
        centers = materialize(centers)
        summed = centers.withColumn("v", F.transform("v", lambda x: x * F.col("n")))
        several_win = _is_more_accurate(
            labeled.filter(is_trial),
            _drop_small_clusters(centers, min_points),
            _compute_means(summed, ["group"], width),
        )

        untried = starts.join(centers, "group", "left_anti")
        blocks = fitted.unionByName(pack_blocks(labeled.filter(is_trial)).every())
        sums = _sum_assigned_points(
            blocks, centers.unionByName(untried, allowMissingColumns=True)
        )
        final = _drop_small_clusters(
            _compute_means(sums, ["group", "id"] if several_win else ["group"], width),
            min_points,
        )
        return materialize(
            final.select(*group_keys(["label"]), "v", F.col("n").alias("n_points"))
        )


def predict_by_prototype(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``predicted``, the label of the nearest center, and the ``distance`` to it. Without centers both are null."""
    if centers.isEmpty():
        nulls = {"predicted": centers.schema["label"].dataType, "distance": "double"}
        return points.withColumns(
            {name: F.lit(None).cast(kind) for name, kind in nulls.items()}
        )
    return nearest_center(points, centers, "label").select(
        *points.columns,
        F.col("center").alias("predicted"),
        F.sqrt("min_d2").alias("distance"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: ``n_labeled, n_correct, accuracy`` over the predictions that have a ``label``."""
    return predictions.selectExpr(
        "count(label) AS n_labeled",
        "count_if(label = predicted) AS n_correct",
        "try_divide(count_if(label = predicted), count(label)) AS accuracy",
    )


def _sum_assigned_points(blocks: DataFrame, centers: DataFrame) -> DataFrame:
    """``group, id, n, v``: per block, the number and the sum of the points nearest to each center of their class."""
    by_class = (
        centers.groupBy("group")
        .agg(collect_block())
        .withColumnRenamed("points", "centers")
    )
    paired = LookupTable(materialize(by_class), ["group"]).join(blocks)
    return map_blocks(
        paired, member_sums, ["points", "centers"], ["id long, n long, v array<double>"]
    )


def _compute_means(sums: DataFrame, keys: list[str], width: int) -> DataFrame:
    # Added in a fixed order, the sums of the blocks come out the same to the last bit in every run.
    ordered = sums.repartition(*keys).sortWithinPartitions(*keys, "v")
    totals = ordered.groupBy(*keys).agg(
        F.sum("n").alias("n"), aggregate_per_dimension("sum", "v", width).alias("total")
    )
    return totals.select(
        *keys,
        "n",
        with_width_metadata(
            F.transform("total", lambda total: total / F.col("n")), width
        ),
    )


def _drop_small_clusters(centers: DataFrame, min_points: int) -> DataFrame:
    least = F.least(F.lit(min_points), F.max("n").over(Window.partitionBy("group")))
    return centers.withColumn("least", least).filter("n >= least").drop("least")


def _is_more_accurate(trial: DataFrame, centers: DataFrame, rivals: DataFrame) -> bool:
    """Whether ``centers`` give more ``trial`` points their own label than ``rivals`` do."""
    for name, model in (("by_centers", centers), ("by_rivals", rivals)):
        trial = (
            nearest_center(trial, model, "group.label")
            .withColumnRenamed("center", name)
            .drop("min_d2")
        )
    return trial.selectExpr(
        "count_if(by_centers = group.label) > count_if(by_rivals = group.label)"
    ).first()[0]
