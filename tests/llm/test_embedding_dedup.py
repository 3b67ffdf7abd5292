import math

import numpy as np
import pyarrow as pa
import pytest

from tallyspan.llm import queries
from tallyspan.llm.embedding_dedup import GraphIndexConfig, group_similar_embeddings
from tallyspan.llm.kernels.clusters import fit_centers
from tallyspan.llm.kernels.graph import (
    SEARCH_RESULTS_SCHEMA,
    VERTEX_ID_BITS,
    VERTEX_ID_MASK,
    build_shard,
    may_link,
    robust_prune,
)
from tests.llm.brute_force import connected_components
from tests.llm.samples import with_extra_columns
from tests.support import data_dir, make_df, rows, run_sql

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (i, int(degree), roots[i], roots[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]


def quantize_int8(vectors):
    return pa.array(
        np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * 127)
        .astype(np.int8)
        .tolist()
    )


def run_embedding_groups(spark, vectors, **options):
    return rows(
        group_similar_embeddings(
            make_df(spark, SCHEMA, enumerate(vectors.tolist())), **options
        )
    )


def test_pruning_keeps_edges_between_dense_clusters():
    rng = np.random.default_rng(0)
    unit_vectors = make_vectors_at_cosine(
        np.repeat(normalize_vectors(rng.normal(size=(2, 32))), 100, axis=0), 0.999, rng
    )
    is_edge = robust_prune(unit_vectors, degree=16, alpha=1.2)
    assert is_edge.sum(axis=1).max() <= 16 and not is_edge.diagonal().any()
    assert is_edge[:100, 100:].any() and is_edge[100:, :100].any()


@pytest.mark.parametrize("width", [2, 16, 768])
@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_quantization_causes_no_false_negatives(width, threshold):
    rng = np.random.default_rng(width)
    base = normalize_vectors(rng.standard_cauchy(size=(200, width)))
    for pair in zip(base, make_vectors_at_cosine(base, threshold, rng)):
        assert may_link(quantize_int8(np.array(pair)), threshold).all()


def test_isolated_vectors_skip_verification_and_edges_encode_shared_clusters():
    rng = np.random.default_rng(0)
    clusters = [
        rng.permutation([0, *rng.choice(range(1, 9), 3, replace=False)]).tolist()
        for _ in range(100)
    ]
    shard = pa.table(
        {
            "vertex": range(100),
            "code": quantize_int8(rng.normal(size=(100, 64))),
            "clusters": clusters,
        }
    )
    for row in build_shard(shard, degree=8, alpha=1.2, threshold=0.9).to_pylist():
        assert row["edges"] and not row["may_link"]
        for edge in row["edges"]:
            shared = [
                i
                for i, cluster in enumerate(clusters[row["vertex"]])
                if cluster in clusters[edge & VERTEX_ID_MASK]
            ]
            assert edge >> VERTEX_ID_BITS == sum(1 << i for i in shared)


def test_dense_cluster_gets_a_single_center():
    rng = np.random.default_rng(0)
    unit_vectors = normalize_vectors(rng.normal(size=(6000, 64)))
    dense_center = unit_vectors[0].copy()
    unit_vectors[::3] = make_vectors_at_cosine(
        np.tile(dense_center, (2000, 1)), 0.96, rng
    )
    for centers, subvector in zip(
        fit_centers(pa.array(unit_vectors.tolist()), 60, 0.9),
        (dense_center[::2], dense_center[1::2]),
    ):
        assert (np.linalg.norm(centers - subvector, axis=1) < 0.3).sum() == 1 and len(
            centers
        ) > 35


def test_recall_of_pairs_at_the_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:1000], 0.9001, rng) * 3,
            make_vectors_at_cosine(base[1000:1500], 0.8999, rng),
        ]
    )
    actual = run_embedding_groups(spark, vectors)
    expected = brute_force_groups(vectors)
    assert all(row[1] <= expected_row[1] for row, expected_row in zip(actual, expected))
    recall = sum(row[1] for row in actual) / sum(row[1] for row in expected)
    assert recall >= 0.97 and actual[0][4] == pytest.approx(recall, abs=0.02)


def test_dense_cluster_spanning_shards_is_not_double_counted(spark, either_plan):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(300, 32)))
    dense_cluster = make_vectors_at_cosine(np.repeat(base[:1], 300, axis=0), 0.995, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                dense_cluster,
                np.repeat(dense_cluster[:2], 40, axis=0),
                base[5:9] * 2,
            ]
        )
    )
    actual = run_embedding_groups(
        spark, vectors, index=GraphIndexConfig(cluster_size=48, overlap=3)
    )
    assert [row[:4] for row in actual] == brute_force_groups(vectors)


def test_low_recall_widens_the_search(spark, monkeypatch):
    monkeypatch.setattr("tallyspan.llm.embedding_dedup.meeting_rate", lambda *_: 1.0)
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(400, 48)))
    vectors = np.vstack([base, make_vectors_at_cosine(base, 0.91, rng)])
    low_overlap_config = GraphIndexConfig(cluster_size=40, overlap=1)
    assert (
        run_embedding_groups(spark, vectors, min_recall=0, index=low_overlap_config)[0][
            4
        ]
        < 0.8
    )
    assert (
        sum(
            row[1]
            for row in run_embedding_groups(spark, vectors, index=low_overlap_config)
        )
        >= 0.95 * 800
    )


def test_recall_audit_samples_until_rare_pairs_are_found(spark, monkeypatch):
    rng = np.random.default_rng(4)
    index_config = GraphIndexConfig(audit_sample=16)
    vectors = normalize_vectors(rng.normal(size=(600, 64)))
    vectors[[1, 2, 3]] = make_vectors_at_cosine(vectors[[100, 300, 500]], 0.99, rng)
    actual = run_embedding_groups(spark, vectors, index=index_config)

    monkeypatch.setattr(
        "tallyspan.llm.embedding_dedup._search",
        lambda *_: make_df(spark, SEARCH_RESULTS_SCHEMA, []),
    )
    with pytest.raises(RuntimeError, match="recall is 0.000"):
        run_embedding_groups(spark, vectors, index=index_config)
    assert {row[4:] for row in actual} == {(1.0, 3)}


def test_recall_is_null_without_similar_pairs(spark):
    assert {row[4:] for row in run_embedding_groups(spark, np.eye(8))} == {(None, 0)}


def test_edge_case_ids_and_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    records = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
    ]
    records += [
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
        (25, [2.0]),
        (26, [3.0]),
    ]
    actual = rows(
        group_similar_embeddings(
            with_extra_columns(
                make_df(spark, SCHEMA, records), "v", "id", "kept", "n_links"
            )
        )
    )
    assert [row[:4] for row in actual] == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(12)),
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False), (22, 3, 20, False)],
        *[(23, 0, 23, True), (24, 0, 24, True), (25, 1, 25, True), (26, 1, 25, False)],
    ]


def test_tables_without_valid_vectors(spark):
    assert rows(group_similar_embeddings(make_df(spark, SCHEMA, []))) == []
    assert rows(group_similar_embeddings(make_df(spark, SCHEMA, [(1, None)]))) == [
        (1, 0, 1, True, None, 0)
    ]


def test_embedding_duplicates_query(spark):
    vectors = run_sql(
        "SELECT embedding FROM embeddings ORDER BY vec_id", data_dir("sf0.01")
    )["embedding"].to_pylist()
    actual = rows(queries.embedding_duplicates(spark, data_dir("sf0.01")))
    assert [row[:4] for row in actual] == brute_force_groups(np.array(vectors))
