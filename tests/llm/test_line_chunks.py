import random
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from tallyspan.llm import queries
from tallyspan.llm.line_chunks import (
    ChunkingConfig,
    chunk_spans,
    remove_duplicate_chunks,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    load_texts_by_id,
    with_extra_columns,
    make_documents_with_ids,
)
from tests.support import data_dir, make_df, rows


def make_lines(count, seed):
    return [make_random_text(6, seed * 1_000_000 + i) for i in range(count)]


def chunk_texts(spark, texts, chunking=ChunkingConfig()):
    lines_per_doc = [text.split("\n") for text in texts]
    lines_df = make_df(spark, "at int, lines array<string>", enumerate(lines_per_doc))
    spans_per_doc = [
        row[1]
        for row in lines_df.select("at", chunk_spans(F.col("lines"), chunking))
        .orderBy("at")
        .collect()
    ]
    return [
        [tuple(lines[start : start + n]) for start, n in spans]
        for lines, spans in zip(lines_per_doc, spans_per_doc)
    ]


def brute_force_duplicates(texts, min_bytes=32):
    """Remove duplicate line runs without chunking, by fully extending every match with an earlier position."""
    occurrences, deduplicated = {}, []
    for text in texts:
        lines, removed_indices = (text or "").split("\n"), set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            for earlier_lines, start in occurrences.setdefault(pair, []):
                run = [
                    line
                    for line, _ in takewhile(
                        lambda aligned: aligned[0] == aligned[1],
                        zip(lines[i:], earlier_lines[start:]),
                    )
                ]
                if len("\n".join(run).encode()) >= min_bytes:
                    removed_indices.update(range(i, i + len(run)))
            occurrences[pair].append((lines, i))
        deduplicated.append(
            text
            and "\n".join(
                line for i, line in enumerate(lines) if i not in removed_indices
            )
        )
    return deduplicated


def corpus():
    rng = random.Random(0)
    passages = [make_lines(count, count) for count in (2, 5, 12, 30)]
    lines_per_doc = [
        make_lines(rng.randrange(5), seed) + rng.choice(passages) * rng.randint(1, 2)
        for seed in range(50, 110)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "}\n}",
        "}\n}",
        *map("\n".join, lines_per_doc),
        "\n".join(passages[2]) + "\n",
    ]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, radius=2)]
)
def test_chunk_boundaries_are_shift_resistant(spark, chunking):
    passage = make_lines(300, 1)
    original, shifted = chunk_texts(
        spark, ["\n".join(passage), "\n".join(make_lines(7, 2) + passage)], chunking
    )
    assert [line for chunk in original for line in chunk] == passage and min(
        map(len, original + shifted)
    ) >= 2
    assert len(set(original) - set(shifted)) <= 3
    assert len(original) == pytest.approx(300 / (2 * chunking.radius + 1), rel=0.2)


def test_keeps_only_the_first_occurrence(spark, either_plan):
    texts = corpus()
    docs = with_extra_columns(
        documents(spark, texts), "id", "version", "chunks", "spared", "removed_lines"
    ).repartition(3)
    deduplicated_df = remove_duplicate_chunks(docs)
    expected = brute_force_duplicates(texts)
    assert (
        rows(deduplicated_df, "doc_id", "text") == list(enumerate(expected))
        and deduplicated_df.columns == docs.columns
    )
    assert (
        sum(len(text or "") for text in expected[26:]) < sum(map(len, texts[26:])) * 0.6
    )


def test_short_duplicate_passages_are_fully_removed_in_any_context(spark):
    texts, expected = [], []
    for seed, n_lines in enumerate(list(range(2, 10)) * 10):
        passage = [
            make_random_text(50 // n_lines + 1, 1000 + 10 * seed + i)
            for i in range(n_lines)
        ]
        prefix, suffix, other_prefix, other_suffix = (
            make_lines(1 + (seed + i) % 5, 1 + 4 * seed + i) for i in range(4)
        )
        texts += [
            "\n".join(prefix + passage + suffix),
            "\n".join(other_prefix + passage + other_suffix),
        ]
        removed_spans = [{"first": len(other_prefix), "n_lines": n_lines}]
        expected += [
            (2 * seed, texts[-2], []),
            (2 * seed + 1, "\n".join(other_prefix + other_suffix), removed_spans),
        ]
    assert rows(remove_duplicate_chunks(documents(spark, texts))) == expected


@pytest.mark.parametrize(
    "min_bytes, collide", [(0, False), (32, False), (32, True), (100, False)]
)
def test_overlapping_runs_of_short_and_long_lines(
    spark, monkeypatch, min_bytes, collide
):
    if collide:
        monkeypatch.setattr(
            "tallyspan.llm.line_chunks._fingerprint",
            lambda chunk: F.xxhash64(chunk) % 3,
        )
    rng = random.Random(1)
    line_pool = [
        "",
        "}",
        "é" * 8,
        *(make_random_text(n_words, n_words) for n_words in range(1, 10)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool[: rng.randint(2, 12)], k=rng.randrange(40)))
        for _ in range(80)
    ]
    texts += [
        "\n" * 31,
        "\n" * 31,
        "\n" * 32,
        "\n" * 32,
        "\n".join(make_lines(1, 1) * 3),
    ]
    deduplicated_df = remove_duplicate_chunks(
        documents(spark, texts), ChunkingConfig(min_bytes=min_bytes)
    )
    assert rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(brute_force_duplicates(texts, min_bytes))
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        "tallyspan.llm.line_chunks._fingerprint", lambda chunk: F.xxhash64(chunk) % 3
    )
    texts = corpus()
    deduplicated_df = remove_duplicate_chunks(documents(spark, texts))
    assert rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(brute_force_duplicates(texts))
    )


def test_null_and_duplicate_ids(spark):
    text = "\n".join(make_lines(9, 1))
    other_text = "\n".join(make_lines(9, 2))
    docs = make_documents_with_ids(
        spark, [(None, text), (4, text), (4, text), (6, text), (6, other_text)]
    )
    actual = rows(remove_duplicate_chunks(docs), "doc_id", "text")
    assert actual == [(None, ""), (4, text), (4, text), (6, ""), (6, other_text)]
    assert rows(remove_duplicate_chunks(documents(spark, []))) == []


def test_very_long_texts(spark):
    text = "\n".join(f"this is line number {i}" for i in range(100_000))
    assert rows(
        remove_duplicate_chunks(documents(spark, [text, text])), "doc_id", "text"
    ) == [(0, text), (1, "")]


def test_deduplicated_lines_query(spark):
    doc_ids, texts = zip(*sorted(load_texts_by_id("sf0.01").items()))
    actual = rows(queries.deduplicated_lines(spark, data_dir("sf0.01")))
    assert [row[:2] for row in actual] == list(
        zip(doc_ids, brute_force_duplicates(texts))
    )
    assert all(
        (row[2] > 0) == (row[1] != text) and row[3] >= 2 * row[2]
        for row, text in zip(actual, texts)
    )
