import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallyspan.llm import jaccard, queries, queries_sql
from tallyspan.llm.jaccard import drop_near_duplicates, group_by_jaccard_similarity
from tallyspan.llm.kernels.shingles import PartEnum, sign_texts
from tallyspan.settings import BLOCK_BYTES
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    load_texts_by_id,
    with_extra_columns,
    make_documents_with_ids,
)
from tests.support import assert_matches_sql, configured, data_dir, rows


def make_near_duplicates(text, count, max_edits, seed):
    rng = random.Random(seed)
    for _ in range(count):
        words = text.split()
        for _ in range(rng.randint(0, max_edits)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = [
                f"x{rng.randrange(10**6)}"
            ][: rng.randrange(3)]
        yield " ".join(words)


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.85", "1"])
@pytest.mark.parametrize("hash_bits", [64, 60])
def test_similar_sets_meet_minimum_signature_overlap(threshold, hash_bits):
    min_similarity = Fraction(threshold)
    rng = np.random.default_rng(0)
    scheme = PartEnum(min_similarity)
    for n_common in [*range(1, 60)] * 20 + [*range(60, 3000, 7)]:
        n_different = int(n_common / min_similarity) - n_common
        shingles = rng.integers(0, 2**hash_bits, n_common + n_different, np.uint64)
        n_left_only = rng.choice([0, n_different, rng.integers(n_different + 1)])
        left, right = (
            list(scheme.sign(np.sort(subset)))
            for subset in (shingles[: n_common + n_left_only], shingles[n_left_only:])
        )
        left, right = (
            [
                (set(signatures.tolist()), min_overlap)
                for signatures, min_overlap in bands
            ]
            for bands in (left, right)
        )
        assert any(
            len(a & b) >= max(min_overlap_a, min_overlap_b)
            for a, min_overlap_a in left
            for b, min_overlap_b in right
        )


def test_frequent_signature_is_emitted_once_per_batch():
    batches = [
        pa.record_batch(
            {"doc_id": range(start, start + 50), "text": [make_random_text(40, 1)] * 50}
        )
        for start in range(0, 500, 50)
    ]
    signatures = pa.Table.from_batches(sign_texts(batches, 5, Fraction(4, 5)))[
        "signature"
    ].to_numpy()
    assert set(np.unique(signatures, return_counts=True)[1]) == {len(batches), 50}


def test_groups_match_brute_force(spark, either_plan):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "Ä b",
        "ä b",
        "a b c",
        "A  b\nc",
        "a b c d",
        "x x x x x x x",
        "x x x x",
    ]
    for seed, n_words in enumerate([8, 20, 45, 100, 400, 3000]):
        texts += make_near_duplicates(
            make_random_text(n_words, seed), 12, n_words // 25 + 1, seed
        )
    texts += [
        f"{make_random_text(60, 99)} {make_random_text(seed % 40, seed)}"
        for seed in range(100, 140)
    ]
    actual = rows(
        group_by_jaccard_similarity(
            with_extra_columns(documents(spark, texts), "cell", "component_id"), 4, 0.85
        )
    )
    assert actual == brute_force.jaccard_groups(dict(enumerate(texts)), 4, 0.85)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = make_random_text(400, 1).split()
    texts = [" ".join(words[:n]) for n in (64, 80, 100, 126)]
    assert rows(group_by_jaccard_similarity(documents(spark, texts), 1, 0.8)) == [
        (0, 64, 0),
        (1, 80, 0),
        (2, 100, 0),
        (3, 126, 3),
    ]


def test_large_group_spanning_blocks_matches_brute_force(spark):
    base = make_random_text(80, 1)
    texts = [*make_near_duplicates(base, 220, 3, seed=1), *[base] * 100]
    for seed, distant_variant in enumerate(make_near_duplicates(base, 30, 9, seed=2)):
        texts += make_near_duplicates(distant_variant, 3, 1, seed)
    random.Random(0).shuffle(texts)
    with configured(spark, {BLOCK_BYTES.key: 6400}):
        actual = rows(
            group_by_jaccard_similarity(documents(spark, texts).repartition(5))
        )
    assert actual == brute_force.jaccard_groups(dict(enumerate(texts)), 5, 0.8)


def test_tile_count_is_linear_in_block_count_for_near_duplicates(spark, monkeypatch):
    original_compare, counts = jaccard._compare, []

    def compare_spy(blocks, tiles, threshold):
        counts.append((blocks.count(), tiles.distinct().count()))
        return original_compare(blocks, tiles, threshold)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    with configured(spark, {BLOCK_BYTES.key: 32_000}):
        groups = group_by_jaccard_similarity(
            documents(
                spark, [f"{make_random_text(100, 1)} end{i}" for i in range(2000)]
            )
        )
    assert set(rows(groups, "component_id")) == {(0,)}
    (n_blocks, n_tree_tiles), (_, n_remaining_tiles) = counts
    assert n_blocks > 40 and (n_tree_tiles, n_remaining_tiles) == (n_blocks - 1, 0)


def test_very_long_texts(spark):
    text = make_random_text(600_000, 1)
    groups = group_by_jaccard_similarity(
        documents(spark, [text, text[9000:], text[: len(text) // 2]])
    )
    assert rows(groups, "doc_id", "component_id") == [(0, 0), (1, 0), (2, 2)]


def test_null_and_duplicate_ids(spark):
    a, b, c = (make_random_text(30, seed) for seed in range(3))
    docs = make_documents_with_ids(
        spark,
        [
            (None, a),
            (None, a),
            (1, a),
            (5, a),
            (5, b),
            (9, b),
            (7, c),
            (7, c),
            (8, None),
            (6, ""),
        ],
    )
    expected_groups = [
        (None, None),
        (None, None),
        (1, 1),
        (5, 1),
        (5, 1),
        (6, 6),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 1),
    ]
    assert (
        rows(group_by_jaccard_similarity(docs), "doc_id", "component_id")
        == expected_groups
    )
    wide_df = with_extra_columns(docs, "stays", "component_id")
    deduplicated_df = drop_near_duplicates(wide_df)
    assert (
        rows(deduplicated_df, "doc_id") == [(None,), (None,), (1,), (6,), (7,), (8,)]
        and deduplicated_df.columns == wide_df.columns
    )


def test_empty_table(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_jaccard_duplicates_query(spark):
    groups = queries.jaccard_duplicates(spark, data_dir("sf0.01"))
    assert rows(groups) == brute_force.jaccard_groups(
        load_texts_by_id("sf0.01"), 4, 0.85
    )
    assert_matches_sql(groups, queries_sql.JACCARD_DUPLICATES, data_dir("sf0.01"))
