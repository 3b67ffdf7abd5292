"""Centers that may leave a given number of points uncovered.

For a trial radius, the greedy method of Charikar, Khuller, Mount and Narasimhan (2001) takes the ball with the most
uncovered points and counts a ball three times as wide as covered. If any ``k`` balls of that radius cover enough,
so does this. Here it runs on the counts of a grid whose cells have a third of the radius as their diagonal, so the
summary is as fine as each trial needs and every point has its weight in it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import partial
from itertools import islice, product, takewhile

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.kernels.batches import Block, concat_blocks, take, to_block
from tallyspan.kernels.covering import distance_bands, greedy_cover
from tallyspan.kernels.distances import find_nearest
from tallyspan.operators.nearest import nearest_center
from tallyspan.plans.blocks import block_to_dataframe, map_partition_blocks
from tallyspan.plans.groups import get_vector_width, with_width_metadata
from tallyspan.plans.reuse import cached, materialize

# The number of cells in a ball grows exponentially with the width.
_MAX_WIDTH = 3

# The trial radius in cell diagonals, and the widening that carries the guarantee.
_RADIUS = 3
_SAFE_WIDENING = 3

# Cells stay large enough that squared distances do not underflow, and cell numbers do not overflow.
_FINEST_SIDE = 1e-150

# The leading cells are fetched this many bytes at a time. The guaranteed cover goes on until it has all it needs.
_LEADER_BYTES = 32 << 20


def k_center_with_outliers(
    points: DataFrame,
    k: int,
    n_outliers: int,
    steps_per_doubling: int = 4,
    widenings: Sequence[float] = (1, 1.5, 2),
) -> DataFrame:
    """``step, id, v``: up to ``k`` centers that cover all but ``n_outliers`` points within a small radius. Runs jobs.

    For any number of outliers, that radius is within ``5.03 * 2 ** (1 / steps_per_doubling)`` times the best that
    ``k`` of the points can reach, so by default 6 times. The narrower ``widenings`` carry no guarantee but usually
    come much closer; they are tried too, and all outcomes are compared on all points. Takes up to 3 coordinates.
    """
    require_positive(k=k, steps_per_doubling=steps_per_doubling)
    if n_outliers < 0 or get_vector_width(points) > _MAX_WIDTH:
        raise ValueError(
            f"n_outliers must not be negative, and points may have {_MAX_WIDTH} coordinates at most"
        )
    fields = ["step int", *points.select("id", "v").schema]
    with cached(points.select("id", "v")) as points:
        n_points, extent = points.selectExpr(
            "count(*)", "max(greatest(array_max(v), -array_min(v)))"
        ).first()
        if not n_points:
            return block_to_dataframe(points.sparkSession, None, fields)
        search = _RadiusSearch(points, n_points, k, n_outliers, widenings)
        side = search.least_side(max(extent, _FINEST_SIDE), steps_per_doubling)
        for widening in widenings:
            search.covers(side * _SAFE_WIDENING / widening)
        best = _select_min_radius_solution(points, search.solutions, n_outliers)
    return block_to_dataframe(
        points.sparkSession, {**best, "step": np.arange(len(best["id"])) + 1}, fields
    )


class _RadiusSearch:
    """Trials on grids of different sides. Every set of centers met on the way is kept in ``solutions``."""

    def __init__(
        self,
        points: DataFrame,
        n_points: int,
        k: int,
        n_outliers: int,
        widenings: Sequence[float],
    ):
        self._points = points
        self._n_points = n_points
        self._width = get_vector_width(points)
        self._k = k
        self._n_outliers = n_outliers
        self._widenings = widenings
        self._squared_radius = _RADIUS**2 * self._width
        self._reach = _SAFE_WIDENING**2 * self._squared_radius
        steps = range(
            -math.isqrt(self._squared_radius), math.isqrt(self._squared_radius) + 1
        )
        box = np.array(list(product(steps, repeat=self._width)), float)
        self._offsets = box[np.square(box).sum(axis=1) <= self._squared_radius]
        self._max_leaders = _LEADER_BYTES // self._offsets.nbytes
        self.solutions: list[Block] = []

    def least_side(self, coarsest: float, steps_per_doubling: int) -> float:
        """A side of cells with which the cover succeeds, while one step finer it does not."""

        def side(step: int) -> float:
            return 2.0 ** (math.log2(coarsest) - step / steps_per_doubling)

        def succeeds(step: int) -> bool:
            return side(step) >= max(
                1.0, coarsest * _FINEST_SIDE
            ) * _FINEST_SIDE and self.covers(side(step))

        good, bad = 0, 16 * steps_per_doubling
        while succeeds(bad):
            good, bad = bad, 2 * bad
        while bad - good > 1:
            middle = (good + bad) // 2
            good, bad = (middle, bad) if succeeds(middle) else (good, middle)
        if not good:
            self.covers(coarsest)
        return side(good)

    def covers(self, side: float) -> bool:
        """Whether the greedy method covers enough points on a grid of this side."""
        place = F.array(
            *(F.rint(F.col("v")[dim] / side) + 0.0 for dim in range(self._width))
        )
        first = F.array(
            *(F.min_by(F.col("v")[dim], "id") for dim in range(self._width))
        )
        by_cell = self._points.groupBy(place.alias("cell"))
        cells = materialize(
            by_cell.agg(
                F.count("*").alias("weight"), F.min("id").alias("id"), first.alias("v")
            )
        )
        heaviest = cells.orderBy(F.desc("weight")).limit(self._k * len(self._offsets))
        if self._n_points - _total_weight(heaviest) > self._n_outliers:
            return False

        leaders, weights = self._leaders(cells, cells)
        for widening in self._widenings:
            narrow = greedy_cover(
                leaders, weights, self._offsets, widening**2 * self._squared_radius
            )
            self.solutions.append(
                take(leaders, [pick for pick, _ in islice(narrow, self._k)])
            )

        picks = self._certain_picks(leaders, weights, self._k)
        while len(weights) == self._max_leaders and len(picks["id"]) < self._k:
            leaders, weights = self._leaders(cells, self._beyond(cells, picks))
            if len(weights):
                picks = concat_blocks(
                    picks,
                    self._certain_picks(leaders, weights, self._k - len(picks["id"])),
                )
        self.solutions.append(picks)

        if not 0 < len(weights) < self._max_leaders:
            return _total_weight(self._beyond(cells, picks)) <= self._n_outliers
        # Every cell that was still uncovered is among the leaders, with its own weight at the middle offset.
        is_beyond = find_nearest(leaders["cell"], picks["cell"])[1] > self._reach
        return weights[is_beyond, len(self._offsets) // 2].sum() <= self._n_outliers

    def _certain_picks(
        self, leaders: Block, weights: np.ndarray, n_picks: int
    ) -> Block:
        """The next picks that the leaders settle, at least one.

        Gains only fall, so a pick is certain if it beats what the last leader, and so any other cell, had at the start.
        """
        bar = (
            (weights[-1].sum(), -leaders["id"][-1])
            if len(weights) == self._max_leaders
            else (0, 0)
        )
        cover = islice(
            greedy_cover(leaders, weights, self._offsets, self._reach), n_picks
        )
        certain = takewhile(
            lambda step: (step[1], -leaders["id"][step[0]]) >= bar, cover
        )
        return take(leaders, [pick for pick, _ in certain])

    def _leaders(
        self, cells: DataFrame, uncovered: DataFrame
    ) -> tuple[Block, np.ndarray]:
        """A bounded number of the cells with the most uncovered weight in their ball, and that weight by offset."""
        offsets = F.from_json(
            F.lit(json.dumps(self._offsets.tolist())), "array<array<double>>"
        )
        spread = uncovered.select(
            "cell", "weight", F.posexplode(offsets).alias("at", "offset")
        )
        own, offset = (
            [F.col(name)[dim] for dim in range(self._width)]
            for name in ("cell", "offset")
        )
        # Far from the origin, doubles cannot tell neighbouring cells apart, and a weight must not arrive twice.
        is_exact = F.array(*(x - (x - step) for x, step in zip(own, offset))) == F.col(
            "offset"
        )
        center = F.array(*(x - step for x, step in zip(own, offset))).alias("cell")
        shares = spread.filter(is_exact).select(
            center, F.struct("at", "weight").alias("share")
        )
        ranked = (
            shares.unionByName(cells.drop("weight"), allowMissingColumns=True)
            .groupBy("cell")
            .agg(
                F.sum("share.weight"), F.collect_list("share"), F.min("id"), F.min("v")
            )
            .toDF("cell", "gain", "shares", "id", "v")
            .filter("gain > 0 AND id IS NOT NULL")
            .orderBy(F.desc("gain"), "id")
        )
        table = (
            ranked.limit(self._max_leaders)
            .toArrow()
            .sort_by([("gain", "descending"), ("id", "ascending")])
        )
        lists = table["shares"].combine_chunks()
        weights = np.zeros((len(table), len(self._offsets)), np.int64)
        at, weight = (column.to_numpy() for column in lists.flatten().flatten())
        weights[lists.value_parent_indices().to_numpy(), at] = weight
        return to_block(table.select(["cell", "id", "v"])), weights

    def _beyond(self, cells: DataFrame, picks: Block) -> DataFrame:
        """The cells that ``picks`` do not cover."""
        centers = block_to_dataframe(
            cells.sparkSession,
            {"id": picks["id"], "v": picks["cell"]},
            ["id long, v array<double>"],
        )
        measured = nearest_center(
            cells.select(
                "cell", "weight", "id", with_width_metadata(F.col("cell"), self._width)
            ),
            centers,
        )
        return measured.filter(F.col("min_d2") > self._reach)


def _total_weight(cells: DataFrame) -> int:
    return cells.agg(F.zeroifnull(F.sum("weight"))).collect()[0][0]


def _select_min_radius_solution(
    points: DataFrame, solutions: list[Block], n_outliers: int
) -> Block:
    """The centers with the least radius over all points but their outliers, to within one band of distances."""
    measure = partial(
        distance_bands, solutions=[solution["v"] for solution in solutions]
    )
    bands = map_partition_blocks(points, measure, ["solution int, band double, n long"])
    outward = Window.partitionBy("solution").orderBy(F.desc("band"))
    radii = (
        bands.groupBy("solution", "band")
        .agg(F.sum("n").alias("n"))
        .withColumn("as_far", F.sum("n").over(outward))
        .groupBy("solution")
        .agg(F.max(F.when(F.col("as_far") > n_outliers, F.col("band"))).alias("radius"))
    )
    return solutions[radii.orderBy("radius", "solution").first().solution]
