"""Turning tables into points, and sampling them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.functions.draws import uniform
from tallyspan.functions.vectors import is_finite, vector_status
from tallyspan.plans.groups import with_width_metadata
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.reuse import materialize
from tallyspan.settings import DEFAULT_SEED


def to_points(
    table: DataFrame,
    id_column: str,
    width: int,
    vector: str = "v",
    keep: Sequence[str] = (),
) -> DataFrame:
    """``id, v`` and the ``keep`` columns of the rows whose vector has ``width`` finite elements.

    ``id_column`` must be unique. Use ``with_vector_status`` to see what is left out.
    """
    require_positive(width=width)
    v = F.col(vector).cast("array<double>")
    usable = table.filter((F.size(v) == width) & is_finite(v))
    return usable.select(
        F.col(id_column).cast("long").alias("id"), with_width_metadata(v, width), *keep
    )


def with_vector_status(table: DataFrame, width: int, vector: str = "v") -> DataFrame:
    """Add ``status``: ``ok``, ``null_vector``, ``wrong_width``, ``null_value`` or ``not_finite``."""
    require_positive(width=width)
    return table.withColumn(
        "status", vector_status(F.col(vector).cast("array<double>"), width)
    )


def with_place(selection: DataFrame) -> DataFrame:
    """Add ``place``, from 1 in id order, to a selection of ``k`` points. ``plans.ranking`` ranks whole tables."""
    return selection.withColumn("place", F.row_number().over(Window.orderBy("id")))


def join_entries_to_points(entries: DataFrame, points: DataFrame) -> DataFrame:
    """The distinct ``entries`` whose ``id`` names a point, with its vector. Runs jobs.

    The result has each id once per list, so it serves as points wherever ``by`` names the list.
    """
    return materialize(
        LookupTable(points.select("id", "v"), ["id"]).join(entries.distinct())
    )


def sample_points(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED, n_points: int | None = None
) -> DataFrame:
    """Exactly ``k`` of the points, drawn uniformly without replacement. Runs jobs.

    The sample is the ``k`` points with the smallest draws. Nearly all others are ruled out where they lie,
    by a threshold that about ``k`` draws pass. Give ``n_points`` if it is known, to save counting.
    """
    require_positive(k=k)
    n_points = points.count() if n_points is None else n_points
    if k > n_points:
        raise ValueError(f"k must not exceed the number of points, {n_points}, got {k}")

    draw = uniform(seed, "id")
    threshold = (k + 8 * math.sqrt(k) + 32) / n_points
    sample = materialize(points.filter(draw < threshold).orderBy(draw, "id").limit(k))
    return (
        sample
        if sample.count() == k
        else materialize(points.orderBy(draw, "id").limit(k))
    )
