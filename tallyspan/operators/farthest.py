"""Exact farthest pairs, and greedy selections made of them.

A large group is narrowed to a few contenders, on which the selection comes out as it would on the whole
group. Nothing is sampled; each stage drops only what provably cannot be picked:

1. In the plane, thinning drops surplus coincident points and points inside the convex hull.
2. Shells around the centroid rule out pairs whose distances from it add up to too little.
3. The remaining tiles are searched, and each reports the few pairs that could be picked.

Points that all lie on a sphere defeat the first two stages. The work is then quadratic, but still spread out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.functions.vectors import squared_distance
from tallyspan.kernels import matching, outline
from tallyspan.plans.blocks import (
    Blocks,
    as_block,
    collect_block,
    map_blocks,
    map_partition_blocks,
)
from tallyspan.plans.groups import (
    group_keys,
    point_fields,
    get_vector_width,
    with_group,
)
from tallyspan.plans.joins import LookupTable, union_all
from tallyspan.plans.ranking import top_per_group
from tallyspan.plans.reuse import materialize
from tallyspan.plans.tiles import map_tiles, pack_for_pairs, tile_capacity
from tallyspan.settings import PRUNE_ABOVE_PAIRS

_KEEP = ["group", "n_points"]
_PAIR = "i long, j long, d2 double"

# A tile can rule pairs out only if it has many more points than are picked, so tiles grow with k.
_PICKS_PER_TILE_SIZE = 32

# Thinning is repeated for as long as it divides the number of pairs by this much.
_WORTHWHILE_SHRINKAGE = 10

# If samples of this size all look like spheres, shells are tried only at this multiple of the pairs that warrant them.
_SAMPLE_SIZE = 1024
_ALWAYS_PRUNE = 50

# The distance that a pick must reach is cut into this many shells.
_SHELLS = 256

# Blocks are packed anew by shell only if that leaves less than this share of the pairs.
_WORTHWHILE_SHARE = 0.5

# The distance to reach comes from the outermost points in each orthant of the first few dimensions.
_ORTHANT_DIMENSIONS = 5
_OUTERMOST_PER_ORTHANT = 32


def find_farthest_pair(
    points: DataFrame,
    by: Sequence[str] = (),
    exclude: DataFrame | None = None,
    max_group_size: int | None = None,
) -> DataFrame:
    """``n_points, i, j, distance`` of every group that has a point, lower id first. Runs jobs.

    A single point gives null ids and distance 0. Points whose ``id`` occurs in ``exclude`` are left out.
    """
    if exclude is not None:
        points = materialize(
            points.select("id", "v", *by).join(
                exclude.select("id").distinct(), "id", "left_anti"
            )
        )
    small, large = _prune_candidates(with_group(points, by), 2, max_group_size)
    pairs = union_all(
        map_blocks(some, matching.farthest_pair, ["points"], [_PAIR], _KEEP)
        for some in small
    )
    if large is not None:
        pairs = pairs.unionByName(_find_candidate_pairs(large, depth=1))
    return pairs.select(
        *group_keys(by), "n_points", "i", "j", F.sqrt("d2").alias("distance")
    )


def greedy_diverse_subset(
    points: DataFrame, k: int, by: Sequence[str] = (), max_group_size: int | None = None
) -> DataFrame:
    """Pick ``k`` mutually distant points per group by taking the farthest remaining pair again and again.

    An odd ``k`` ends with the smallest remaining id, and a group of at most ``k`` is picked whole, in id
    order. The sum of distances is at least half the best possible (Hassin, Rubinstein and Tamir, 1997).
    Returns ``step, id, v, avg_distance, n_points``, the last two being the same within a group. Runs jobs.
    """
    require_positive(k=k)
    rows = with_group(points, by)
    output = [*point_fields(rows), "avg_distance double, step int"]
    small, large = _prune_candidates(rows, k, max_group_size)
    if large is not None:
        small.append(_find_candidate_points(large, k))
    pick = partial(matching.pick_diverse, k=k)
    picks = union_all(
        map_blocks(some, pick, ["points", "n_points"], output, _KEEP) for some in small
    )
    return picks.select(*group_keys(by), "step", "id", "v", "avg_distance", "n_points")


def _prune_candidates(
    rows: DataFrame, k: int, max_group_size: int | None
) -> tuple[list[DataFrame], Blocks | None]:
    """Rule out points and tiles. Returns tables of the groups that are down to one block, and any other groups."""
    budget = PRUNE_ABOVE_PAIRS.of(rows.sparkSession)
    use_hull = max_group_size is None and get_vector_width(rows) == 2
    extent = (
        rows.selectExpr("max(greatest(abs(v[0]), abs(v[1])))").collect()[0][0]
        if use_hull
        else None
    )
    thin = partial(outline.thin, k=max(k, 2), extent=extent or math.inf)
    weighted = [*point_fields(rows), "weight long"]
    if use_hull:
        rows = materialize(map_partition_blocks(rows, thin, weighted))

    scale = math.ceil(k / _PICKS_PER_TILE_SIZE)
    blocks = pack_for_pairs(rows, max_group_size, scale)
    small, pairs_before = [blocks.whole], math.inf
    while use_hull and budget < blocks.n_pairs < pairs_before / _WORTHWHILE_SHRINKAGE:
        pairs_before = blocks.n_pairs
        blocks = pack_for_pairs(
            materialize(map_blocks(blocks.split, thin, ["points"], weighted)),
            scale=scale,
        )
        small.append(blocks.whole)
    if blocks.split is None:
        return small, None
    if blocks.n_pairs <= budget:
        return small, blocks
    centroids = _sample_centroids(blocks.split_rows)
    if centroids.totals.all_hollow and blocks.n_pairs <= _ALWAYS_PRUNE * budget:
        return small, blocks
    return small, _repack_by_shell(blocks, centroids, matching.get_selection_depth(k))


def _sample_centroids(rows: DataFrame) -> LookupTable:
    """The ``centroid`` of a sample of each group. Shells around any point are valid, so this one is near enough."""
    sample = rows.filter(
        F.pmod(F.xxhash64("id"), F.col("n_points")) < _SAMPLE_SIZE
    ).repartition("group")
    output = ["centroid array<double>, is_hollow boolean"]
    shapes = map_blocks(
        sample.groupBy("group").agg(collect_block()),
        matching.rough_shape,
        ["points"],
        output,
    )
    return LookupTable(materialize(shapes), ["group"], all_hollow=F.every("is_hollow"))


def _find_candidate_pairs(blocks: Blocks, depth: int) -> DataFrame:
    """Those pairs of the split groups that can be picked. Their number per group is bounded by the depth alone."""
    search = partial(matching.contending_pairs, depth=depth)
    pairs = map_tiles(blocks, search, [_PAIR], _KEEP)
    # A pick is among the best `depth` pairs of both its ends. Once only those are left, each of the fewer
    # than `depth` points picked earlier spoils at most 2 * depth better pairs.
    best_first = [F.desc("d2"), "i", "j"]
    if depth > 1:
        for end in ("i", "j"):
            pairs = top_per_group(pairs, ["group", end], best_first, depth)
    return top_per_group(
        pairs, ["group"], best_first, 2 * depth * (depth - 1) + 1
    ).drop("place")


def _find_candidate_points(blocks: Blocks, k: int) -> DataFrame:
    """One block for each split group: the ends of its contending pairs, and its smallest ids for an odd last pick."""
    ends = _find_candidate_pairs(blocks, matching.get_selection_depth(k)).select(
        "group", F.explode(F.array("i", "j")).alias("id")
    )
    smallest = top_per_group(
        blocks.split_rows.select("group", "id"), ["group"], ["id"], k
    ).drop("place")
    wanted = LookupTable(
        materialize(ends.unionByName(smallest).distinct()), ["group", "id"]
    )
    return wanted.join(blocks.split_rows).groupBy(*_KEEP).agg(collect_block())


def _repack_by_shell(blocks: Blocks, centroids: LookupTable, depth: int) -> Blocks:
    """Order the blocks from the outside in, and pair each only with those far enough out, if that pays."""
    rows = _with_shell(centroids.join(blocks.split_rows), depth)
    capacity = tile_capacity(rows)
    group = Window.partitionBy("group")
    # A shell's points take the positions from `start` on, and can pair only with the first `reach` positions.
    far_enough = f"shell + other.shell >= {_SHELLS - 1}"
    shells = (
        rows.groupBy("group", "shell")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "start", F.sum("size").over(group.orderBy(F.desc("shell"))) - F.col("size")
        )
        .withColumn("shells", F.collect_list(F.struct("shell", "size")).over(group))
        .withColumn(
            "reach",
            F.expr(
                f"reduce(shells, 0L, (n, other) -> n + if({far_enough}, other.size, 0))"
            ),
        )
        .filter("reach > 0")
        .drop("shells")
    )
    n_partners = F.ceil(F.col("reach") / capacity)
    n_tiles = F.sum(F.col("size") / capacity * (n_partners + 1) / 2) + F.count_distinct(
        "group"
    )
    n_pairs = F.sum(F.col("size") / 2 * F.col("reach"))
    useful = LookupTable(
        materialize(shells), ["group", "shell"], n_tiles=n_tiles, n_pairs=n_pairs
    )
    if useful.totals.n_pairs > _WORTHWHILE_SHARE * blocks.n_pairs:
        return blocks
    position = F.col("start") + F.pmod(F.xxhash64("id"), F.col("size"))
    split = (
        useful.join(rows)
        .withColumn("block", F.floor(position / capacity))
        .repartition("group", "block")
        .groupBy(*_KEEP, "block")
        .agg(F.max(n_partners).alias("n_partners"), collect_block())
    )
    return replace(blocks, split=split, n_tiles=useful.totals.n_tiles)


def _with_shell(rows: DataFrame, depth: int) -> DataFrame:
    """Add ``shell``: the distance from the group's centroid, in steps of a distance that every pick reaches.

    By the triangle inequality, the shells of a picked pair add up to at least ``_SHELLS - 1``.
    """
    width = get_vector_width(rows)
    rows = rows.withColumn("radius", F.sqrt(squared_distance("v", "centroid", width)))

    orthant = [
        F.expr(f"v[{dim}] > centroid[{dim}]")
        for dim in range(min(width, _ORTHANT_DIMENSIONS))
    ]
    outermost = (
        rows.groupBy(
            "group",
            *orthant,
            F.pmod(F.xxhash64("id"), F.lit(_OUTERMOST_PER_ORTHANT + depth)),
        )
        .agg(F.max_by(F.struct("id", "v"), "radius").alias("point"))
        .groupBy("group")
        .agg(as_block(F.collect_list("point")).alias("points"))
    )
    floors = map_blocks(
        outermost,
        partial(matching.distance_floor, depth=depth),
        ["points"],
        ["floor double"],
    )

    # The factor above 1 absorbs floating-point error. Without a usable floor, every point is outermost.
    steps = F.when(
        F.col("floor").between(1e-100, 1e100),
        F.col("radius") / F.col("floor") * (_SHELLS * (1 + 1e-9)),
    )
    shell = F.floor(F.least(steps, F.lit(float(_SHELLS))))
    return (
        LookupTable(materialize(floors), ["group"])
        .join(rows)
        .select(*_KEEP, "id", "v", shell.alias("shell"))
    )
