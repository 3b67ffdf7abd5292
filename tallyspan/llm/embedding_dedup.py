"""Group near-duplicate embeddings by searching a proximity graph.

1. Deduplicate identical vectors into weighted vertices and assign each vertex to its nearest clusters, with enough
   overlap that pairs right at the threshold are likely to share a cluster. Split large clusters into shards.
2. Build a robust-pruned graph per shard, then merge each vertex's adjacency lists across its shards.
3. For each vertex, search all shards of its clusters: a greedy search from the medoid, followed by a range search.
   Edges are verified in double precision, and tasks emit only counts and a spanning forest. Vectors are shuffled
   in int8-quantized form, unless they may have an edge to verify.
4. Estimate recall by brute force on batches of probes until enough true edges have been seen. If recall is too low,
   retry the search with more overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.functions.binding import let
from tallyspan.llm.columns import map_batches
from tallyspan.llm.components import with_components
from tallyspan.llm.kernels.clusters import fit_centers, meeting_rate, nearest_clusters
from tallyspan.llm.kernels.graph import (
    PROBE_COUNTS_SCHEMA,
    CLUSTER_BITS,
    EDGES_SCHEMA,
    SEARCH_RESULTS_SCHEMA,
    VERTEX_ID_BITS,
    VERTEX_ID_MASK,
    audit_probes,
    build_shard,
    search_tile,
)
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.reuse import materialize
from tallyspan.session import get_shuffle_partitions

# The range search also traverses vertices whose cosine similarity is up to this far below the threshold.
_SEARCH_SLACK = 0.05

# Clusters are split into shards once they exceed this multiple of the target size.
_OVERSIZE_FACTOR = 2

_MAX_ATTEMPTS = 3

# When edges are rare, recall estimation draws extra probes from vectors whose id is a multiple of this value.
_RECALL_SAMPLE_STRIDE = 20


@dataclass(frozen=True)
class GraphIndexConfig:
    """Index parameters that trade off recall against compute cost."""

    # Target number of vertices per cluster, and minimum number of clusters per vertex.
    cluster_size: int = 512
    overlap: int = 3
    # Maximum vertex degree per shard, and the pruning factor: how much closer an indirect hop must be to replace an edge.
    degree: int = 16
    alpha: float = 1.2
    beam_width: int = 6
    # Sample size for fitting centers, and probe batch size for estimating recall. Nothing else is collected to the driver.
    fit_sample: int = 32_768
    audit_sample: int = 2_048
    # Recall estimation stops once this many probes have a true edge, so one high-degree probe cannot end it early.
    linked_probes: int = 200


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    min_recall: float = 0.95,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Group (``vec_id``, ``embedding``) rows with a cosine similarity of at least ``threshold``. Triggers Spark jobs.

    Returns one row per input row with: ``vec_id``; ``n_links``, the number of other rows it matches; ``component_id``,
    the minimum id in its connected component; ``kept``, whether that id is its own; ``audited_recall``, the estimated
    recall; and ``audited_links``, the number of true matches between probes and non-identical vectors behind that
    estimate. Probes come from a sample, then from ids divisible by 20, until ``index.linked_probes`` probes have a
    match. If none does, recall cannot be measured and is null. There are no false positives. The job fails if recall
    is still below ``min_recall`` after two retries with a wider search.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, match nothing. Vectors of
    different dimensions never match each other. Duplicate rows match each other, and rows with the same id share a
    component. A row with a null id matches nothing, has a null component and is kept. Other columns are ignored.
    """
    require_positive(**asdict(index))
    if not (0 <= threshold <= 1 and 0 <= min_recall <= 1):
        raise ValueError(
            f"threshold and min_recall must lie between 0 and 1, got {threshold} and {min_recall}"
        )
    # Single-precision vectors are shuffled as is and upcast inside the tasks.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    # A vertex is keyed by the hash of its vector. A second hash is added where a collision would change the result.
    hashed_df = embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, vector).alias("v")
    ).withColumns(
        {
            "vertex": F.when(F.col("v").isNotNull(), F.xxhash64("v")),
            "check": F.xxhash64(F.lit(1), "v"),
        }
    )
    by_vector = hashed_df.filter(F.col("v").isNotNull()).groupBy("vertex", "check", "v")
    may_probe = F.bool_or(F.col("vec_id") % _RECALL_SAMPLE_STRIDE == 0).alias(
        "may_probe"
    )
    vertices = materialize(
        by_vector.agg(
            F.min("vec_id").alias("id"), F.count("*").alias("weight"), may_probe
        )
    )

    edge_counts, search_results, recall, n_audited = _search_until_min_recall(
        vertices, threshold, min_recall, index
    )
    joined_df = LookupTable(edge_counts, ["vertex", "check"]).join(
        hashed_df.drop("v"), "left"
    )
    joined_df = materialize(
        joined_df.select(
            "vec_id", "id", F.coalesce("n_links", F.lit(0)).alias("n_links")
        )
    )
    edges = search_results.select("id", "root").union(joined_df.select("vec_id", "id"))
    result_columns = {
        "kept": F.col("vec_id").eqNullSafe(F.col("component_id")),
        "audited_recall": F.lit(recall).cast("double"),
        "audited_links": F.lit(n_audited).cast("long"),
    }
    return with_components(joined_df.drop("id"), "vec_id", edges).withColumns(
        result_columns
    )


def _search_until_min_recall(
    vertices: DataFrame, threshold: float, min_recall: float, index: GraphIndexConfig
) -> tuple[DataFrame, DataFrame, float | None, int]:
    """Return the matched vertices with ``n_links``, the search results, the recall and the audited edge count."""
    n_vertices = vertices.count()
    sample = _sample_vertices(
        vertices, n_vertices, max(index.fit_sample, index.audit_sample)
    )
    for _ in range(_MAX_ATTEMPTS):
        search_results = vertices.sparkSession.createDataFrame(
            [], SEARCH_RESULTS_SCHEMA
        )
        if n_vertices:
            # Split the budget for missed edges evenly between clustering and graph search.
            centers, index = _calibrate_index(
                sample, n_vertices, threshold, (1 + min_recall) / 2, index
            )
            search_results = materialize(
                _search(vertices.drop("may_probe"), centers, threshold, index)
            )
        found_counts = search_results.groupBy("vertex", "id").agg(
            F.sum("n_found").alias("n_found")
        )
        n_links = F.coalesce("n_found", F.lit(0)) + F.col("weight") - 1
        edge_counts = vertices.drop("v", "may_probe").join(
            found_counts.hint("merge"), ["vertex", "id"], "left"
        )
        edge_counts = materialize(
            edge_counts.withColumn("n_links", n_links).filter("n_links > 0")
        )
        recall, n_audited = _estimate_recall(
            vertices, sample, edge_counts, threshold, index
        )
        if recall is None or recall >= min_recall:
            return edge_counts, search_results, recall, n_audited
        index = replace(
            index,
            overlap=2 * index.overlap,
            degree=2 * index.degree,
            beam_width=2 * index.beam_width,
        )
    raise RuntimeError(
        f"the audited recall is {recall:.3f}, below the {min_recall} asked for"
    )


def _calibrate_index(
    sample: pa.Table,
    n_vertices: int,
    threshold: float,
    min_rate: float,
    index: GraphIndexConfig,
) -> tuple[list[np.ndarray], GraphIndexConfig]:
    """Fit centers, increasing overlap until a fraction ``min_rate`` of pairs at the threshold share a cluster."""
    vectors = sample["v"].combine_chunks()
    overlap = index.overlap
    while True:
        n_centers = math.ceil(math.sqrt(n_vertices * overlap / index.cluster_size))
        centers = fit_centers(vectors[: index.fit_sample], n_centers, threshold)
        if (
            meeting_rate(vectors[-index.audit_sample :], centers, overlap, threshold)
            >= min_rate
        ):
            return centers, replace(index, overlap=overlap)
        overlap += 1 + overlap // 10


def _search(
    vertices: DataFrame,
    centers: list[np.ndarray],
    threshold: float,
    index: GraphIndexConfig,
) -> DataFrame:
    spark = vertices.sparkSession
    assign_fn = partial(
        nearest_clusters,
        centers=spark.sparkContext.broadcast(centers),
        overlap=index.overlap,
    )
    clusters = map_batches(assign_fn, "array<long>", "v")
    assigned_df = materialize(
        vertices.drop("check").withColumns(
            {"clusters": clusters, "code": _quantize_vector(F.col("v"))}
        )
    )

    n_parts = F.ceil(F.count("*") / (_OVERSIZE_FACTOR * index.cluster_size)).alias(
        "n_parts"
    )
    oversized_df = (
        assigned_df.select(F.explode("clusters").alias("cluster"))
        .groupBy("cluster")
        .agg(n_parts)
        .filter("n_parts > 1")
    )
    shard_counts = LookupTable(materialize(oversized_df), ["cluster"])

    def assign_shards(df: DataFrame) -> DataFrame:
        members = shard_counts.join(
            df.withColumn("cluster", F.explode("clusters")), "left"
        ).fillna({"n_parts": 1})
        return members.withColumn(
            "part", F.pmod(F.xxhash64("vertex"), F.col("n_parts"))
        )

    def apply_per_group(
        df: DataFrame, keys: list[str], kernel: partial, schema: str
    ) -> DataFrame:
        # These kernels are CPU-heavy per byte, so Spark must not coalesce the partitions based on size.
        groups = df.repartition(get_shuffle_partitions(spark), *keys).groupBy(*keys)
        return groups.applyInArrow(
            lambda group: kernel(group.sort_by("vertex")), schema
        )

    build_fn = partial(
        build_shard, degree=index.degree, alpha=index.alpha, threshold=threshold
    )
    edges = apply_per_group(
        assign_shards(assigned_df.select("vertex", "code", "clusters")),
        ["cluster", "part"],
        build_fn,
        EDGES_SCHEMA,
    )
    all_edges = F.sort_array(F.array_distinct(F.flatten(F.collect_list("edges"))))
    adjacency_lists = edges.groupBy("vertex").agg(
        all_edges.alias("edges"), F.max("may_link").alias("may_link")
    )
    graph = assigned_df.join(adjacency_lists.hint("merge"), "vertex")

    # Cross-shard pairs in a split cluster have not been compared yet, so any of them may be a match.
    needs_full_precision = F.col("may_link") | (F.col("n_parts") > 1)
    payload_columns = {
        "v": F.when(needs_full_precision, F.col("v")),
        "code": F.when(~needs_full_precision, F.col("code")),
        "neighbours": _neighbors_in_cluster(),
    }
    members = (
        assign_shards(graph).withColumns(payload_columns).drop("edges", "may_link")
    )
    replicated_df = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    tiles = replicated_df.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )
    search_fn = partial(
        search_tile,
        threshold=threshold,
        reach=threshold - _SEARCH_SLACK,
        beam_width=index.beam_width,
    )
    return apply_per_group(
        tiles.drop("other", "n_parts"),
        ["cluster", "low", "high"],
        search_fn,
        SEARCH_RESULTS_SCHEMA,
    )


def _quantize_vector(vector: Column) -> Column:
    """Quantize a vector to signed bytes, scaled so that the largest absolute value is 127."""

    def scale(max_abs: Column) -> Column:
        return F.transform(vector, lambda x: F.rint(x / max_abs * 127).cast("byte"))

    return let(F.greatest(F.array_max(vector), -F.array_min(vector)), scale)


def _neighbors_in_cluster() -> Column:
    """Return the neighbors in a vertex's ``edges`` that may belong to ``cluster``."""
    bit_position = (
        VERTEX_ID_BITS
        + (F.array_position("clusters", F.col("cluster")) - 1) % CLUSTER_BITS
    )
    cluster_edges = let(
        bit_position.cast("int"),
        lambda bit: F.filter("edges", lambda edge: F.getbit(edge, bit) == 1),
    )
    return F.transform(
        cluster_edges, lambda edge: edge.bitwiseAND(VERTEX_ID_MASK).cast("int")
    )


def _sample_vertices(vertices: DataFrame, n_vertices: int, size: int) -> pa.Table:
    """Collect the ``size`` vertices with the smallest hashes. Prefilter so tasks don't each emit that many rows."""
    fraction = min(1.0, (2 * size + 100) / max(n_vertices, 1))
    candidates = vertices.filter(F.col("vertex") <= (2 * fraction - 1) * 2.0**63)
    return (
        candidates.orderBy("vertex")
        .limit(size)
        .select("vertex", "weight", "v")
        .toArrow()
    )


def _estimate_recall(
    vertices: DataFrame,
    sample: pa.Table,
    edge_counts: DataFrame,
    threshold: float,
    index: GraphIndexConfig,
) -> tuple[float | None, int]:
    """Return the lower of the probes' micro- and macro-averaged recall, and their total number of true edges."""
    probe_counts = []
    for probes in _iter_probe_batches(vertices, sample, index.audit_sample):
        probe_counts += _count_probe_edges(vertices, probes, edge_counts, threshold)
        if len(probe_counts) >= index.linked_probes:
            break
    if not probe_counts:
        return None, 0
    n_found, n_true = np.array(probe_counts).T
    return float(
        min(n_found.sum() / n_true.sum(), (n_found / n_true).mean(), 1.0)
    ), int(n_true.sum())


def _iter_probe_batches(
    vertices: DataFrame, sample: pa.Table, size: int
) -> Iterator[pa.Table]:
    """Yield the last ``size`` sampled vertices, then the other ``may_probe`` vertices in batches of about that size."""
    if not len(sample):
        return
    first_batch = sample[-size:]
    yield first_batch
    in_first_batch = F.col("vertex").between(
        first_batch["vertex"][0].as_py(), first_batch["vertex"][-1].as_py()
    )
    remaining_df = vertices.filter(F.col("may_probe") & ~in_first_batch).select(
        *sample.column_names
    )
    n_batches = math.ceil(remaining_df.count() / size)
    for i in range(n_batches):
        batch = remaining_df.filter(F.pmod("vertex", F.lit(n_batches)) == i).toArrow()
        if len(batch):
            yield batch


def _count_probe_edges(
    vertices: DataFrame, probes: pa.Table, edge_counts: DataFrame, threshold: float
) -> list[tuple[int, int]]:
    """Return the found and true edge counts for each probe that has a true edge to a different vector."""
    spark = vertices.sparkSession
    broadcast_probes = spark.sparkContext.broadcast(probes["v"].combine_chunks())
    audit_fn = partial(audit_probes, probes=broadcast_probes, threshold=threshold)
    exact_counts = (
        vertices.select("v", "weight")
        .mapInArrow(audit_fn, PROBE_COUNTS_SCHEMA)
        .groupBy("probe")
        .sum("n_close")
    )
    probes_df = spark.createDataFrame(
        probes.drop_columns("v").append_column(
            "probe", pa.array(np.arange(len(probes)))
        )
    )
    true_counts = exact_counts.join(F.broadcast(probes_df), "probe").selectExpr(
        "vertex", "`sum(n_close)` - weight AS n_true"
    )
    found_counts = edge_counts.select("vertex", "n_found").join(
        F.broadcast(probes_df.select("vertex")), "vertex"
    )
    comparison_df = (
        true_counts.filter("n_true > 0")
        .join(F.broadcast(found_counts), "vertex", "left")
        .fillna({"n_found": 0})
    )
    return [tuple(row) for row in comparison_df.select("n_found", "n_true").collect()]
