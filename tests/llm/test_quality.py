from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyspan.llm import queries
from tallyspan.llm.kernels.repeats import build_suffix_array
from tallyspan.llm.quality import drop_repetitive, evaluate_repetition
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    load_texts_by_id,
    with_extra_columns,
    make_documents_with_ids,
    split_words,
)
from tests.support import data_dir, physical_plan, rows

COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept repeat_chars longest_repeat".split()


def find_repeated_windows(words, width):
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(windows)
    return [start for start, window in enumerate(windows) if counts[window] > 1]


def brute_force_quality(text):
    words = split_words(text)
    repeat_indices = {
        start + offset
        for start in find_repeated_windows(words, 5)
        for offset in range(5)
    }
    longest_repeat = 0
    step = 1 << len(repeat_indices).bit_length()
    while repeat_indices and (step := step // 2):
        longest_repeat += step * bool(
            find_repeated_windows(words, longest_repeat + step)
        )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = sum(map(len, words))
    repeat_chars = sum(len(words[i]) for i in repeat_indices)
    base_failed = len(words) < 10 or 5 * len(repeat_indices) > len(words)
    passes_filter = (
        not base_failed and 5 * repeat_chars <= word_chars and longest_repeat <= 100
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_indices),
        base_failed,
        passes_filter,
        repeat_chars,
        longest_repeat,
    )


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp_array = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp_array.tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n \n \na b\na b \n#|<\n#|<",
        "x " * 6,
        "x " * 5,
        "a b c d e",
        "a b c d e",
    ]
    texts += [
        make_random_text(seed * 3, seed, vocabulary=2 + seed % 4) for seed in range(40)
    ]
    actual = rows(evaluate_repetition(documents(spark, texts)), "doc_id", *COLUMNS)
    assert actual == [
        (doc_id, *brute_force_quality(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_threshold_rejects_independently(spark):
    passage = make_random_text(101, 1)
    long_words = " ".join(letter * 80 for letter in "abcde")
    texts = [
        f"{passage} {make_random_text(2000, 2)} {passage}",
        f"{long_words} {make_random_text(90, 3)} {long_words}",
        make_random_text(2000, 2),
    ]
    metrics_df = evaluate_repetition(documents(spark, texts))
    assert rows(metrics_df, "doc_id", "base_failed", "kept") == [
        (0, False, False),
        (1, False, False),
        (2, False, True),
    ]
    assert list(map(tuple, metrics_df.first().repeat_spans)) == [(0, 101), (2101, 2202)]


def test_very_long_texts(spark):
    metrics_df = evaluate_repetition(
        documents(spark, ["ab " * 1_000_000, make_random_text(400_000, 1)])
    )
    assert rows(metrics_df, "n_repeat_words", "longest_repeat", "kept") == [
        (0, 0, True),
        (1_000_000, 999_999, False),
    ]


def test_filter_preserves_columns_and_evaluates_udf_once(spark):
    docs = with_extra_columns(
        make_documents_with_ids(
            spark,
            [
                (None, make_random_text(20, 1)),
                (1, None),
                *[(2, make_random_text(20, 2))] * 2,
            ],
        ),
        "kept",
        "n_words",
    )
    filtered_df = drop_repetitive(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "kept") == [
        (None, "kept"),
        (2, "kept"),
        (2, "kept"),
    ]
    assert physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered_df)
    assert rows(evaluate_repetition(docs), "kept") == [
        (False,),
        (True,),
        (True,),
        (True,),
    ]
    assert rows(drop_repetitive(documents(spark, []))) == []


def test_repetition_verdicts_query(spark):
    expected = [
        (doc_id, *brute_force_quality(text))
        for doc_id, text in sorted(load_texts_by_id("sf0.001").items())
    ]
    assert rows(queries.repetition_verdicts(spark, data_dir("sf0.001"))) == expected
