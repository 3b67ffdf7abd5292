import math
from collections import Counter

import pytest

from tallyspan.jobs.classifiers import apply_word_model, train_word_model
from tallyspan.operators import words
from tallyspan.operators.word_model import get_unambiguous_labels
from tests import brute_force
from tests.support import assert_rows, make_df, physical_plan, rows

# Synthetic test data: irregular whitespace, a decomposed accent, a line separator and a character above U+FFFF.
TEXTS = [
    "a bb a",
    "a  cccccccccc ",
    "",
    "  ",
    " A",
    "x\ty",
    None,
    "é e\u0301 𝐙 p\u2028q r\ns\u00a0 ",
    "a bb a",
]
COUNTS = Counter(word for text in TEXTS for word in brute_force.split_words(text))


def make_documents_df(spark, texts):
    return make_df(spark, "doc_id long, text string", enumerate(texts))


@pytest.fixture
def documents(spark):
    return make_documents_df(spark, TEXTS)


def test_tokenize_splits_only_on_spaces_and_drops_trailing_empty_tokens(spark):
    assert rows(
        words.tokenize(
            make_documents_df(spark, ["a  b ", "", "  ", " A", "x\ty", None])
        )
    ) == [
        (0, 0, "a"),
        (0, 1, ""),
        (0, 2, "b"),
        (1, 0, ""),
        (3, 0, ""),
        (3, 1, "A"),
        (4, 0, "x\ty"),
    ]


def test_term_counts_need_no_shuffle(documents):
    counts = words.document_term_counts(documents)
    expected_counts = [Counter(brute_force.split_words(text)) for text in TEXTS]
    assert_rows(
        rows(counts),
        [
            (doc_id, *term)
            for doc_id, terms in enumerate(expected_counts)
            for term in terms.items()
        ],
    )
    assert "Exchange" not in physical_plan(counts)


def test_term_counts_handle_very_long_document(spark):
    text = " ".join(f"w{position % 60_000}" for position in range(120_000))
    assert {
        n
        for _, _, n in rows(
            words.document_term_counts(make_documents_df(spark, [text]))
        )
    } == {2}


@pytest.mark.parametrize("n_parts", [1, 7])
def test_plain_partitioned_and_salted_word_counts_match(documents, n_parts):
    assert_rows(rows(words.word_count(documents)), COUNTS.items())
    assert_rows(rows(words.word_count_partitioned(documents, n_parts)), COUNTS.items())
    assert_rows(
        rows(words.word_count_salted(documents, n_parts), "word", "n"), COUNTS.items()
    )


def test_salting_spreads_hot_key_across_buckets(spark):
    (hot_word,) = words.word_count_salted(
        make_documents_df(spark, ["hot hot"] * 700), 7
    ).collect()
    assert (hot_word.n, hot_word.n_documents, hot_word.n_buckets) == (1400, 700, 7)
    assert 200 <= hot_word.max_partial < 280


def test_average_word_length_uses_distinct_words_and_truncates(spark):
    assert rows(words.average_word_length(make_documents_df(spark, TEXTS[:6]))) == [
        (17, 6, 2)
    ]


def test_vocabulary_summary_measures_length_in_code_points(documents):
    n_chars = sum(map(len, COUNTS))
    assert rows(words.summarize_vocabulary(documents)) == [
        (9, COUNTS.total(), len(COUNTS), n_chars, n_chars // len(COUNTS))
    ]
    assert rows(words.distinct_word_count(documents)) == [(len(COUNTS),)]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_vocabulary_summary_handles_empty_vocabulary(spark, texts):
    assert rows(words.summarize_vocabulary(make_documents_df(spark, texts))) == [
        (len(texts), 0, 0, 0, None)
    ]


def test_word_length_distribution(spark):
    lengths = words.word_length_distribution(make_documents_df(spark, ["a a 𝐙  bb"]))
    assert rows(lengths) == [(0, 1, 1), (1, 2, 3), (2, 1, 1)]


def test_top_words_break_ties_by_code_point(spark):
    documents = make_df(
        spark, "publisher string, text string", [(None, "b b 𝐙 ～"), ("p", "z")]
    )
    assert rows(words.top_words(documents, ["publisher"], 2)) == [
        (None, 1, "b", 2),
        (None, 2, "～", 1),
        ("p", 1, "z", 1),
    ]


def test_word_counts_by_class_count_each_document_once_per_label(spark, either_plan):
    label_rows = [(0, "x"), (0, "x"), (0, ""), (1, "x"), (2, None), (9, "y")]
    counts = words.word_counts_by_class(
        make_documents_df(spark, ["a a b", "b", "c"]),
        make_df(spark, "record_id long, label string", label_rows),
    )
    assert_rows(
        rows(counts),
        [
            ("", "a", 2, 2 / 3),
            ("", "b", 1, 1 / 3),
            ("x", "a", 2, 0.5),
            ("x", "b", 2, 0.5),
        ],
    )


def test_conflicting_and_null_labels_are_excluded_from_training(spark):
    label_rows = [(1, "a"), (1, "a"), (1, None), (2, "a"), (2, "A"), (3, None)]
    records = make_df(spark, "record_id long, label string", label_rows)
    assert rows(get_unambiguous_labels(records)) == [(1, "a")]


@pytest.mark.parametrize(
    "training",
    [
        [
            ("big", "a a a b " * 40),
            ("big", "c"),
            ("mute", None),
            ("twin", "d e"),
            ("Twin", "e d"),
            ("few", "f"),
        ],
        [("wordless", None), ("silent", " ")],
        [],
    ],
)
def test_word_model_matches_naive_bayes_reference(
    spark, either_plan, tmp_path, training
):
    texts = ["a b", "d e d", "unseen", None, "", "c " * 9, "f a f f c d"]
    train_word_model(
        make_df(spark, "label string, text string", training), str(tmp_path)
    )

    class_sizes = Counter(label for label, _ in training)
    counts = {label: Counter() for label in class_sizes}
    for label, text in training:
        counts[label].update(brute_force.split_words(text))
    vocabulary = set().union(*counts.values())

    def score(text, label):
        known_words = (
            word for word in brute_force.split_words(text) if word in vocabulary
        )
        likelihoods = [
            (10 * counts[label][word] + 1)
            / (10 * counts[label].total() + len(vocabulary))
            for word in known_words
        ]
        return math.fsum(
            map(math.log, [class_sizes[label] / len(training), *likelihoods])
        )

    best_labels = (
        [
            max(sorted(class_sizes), key=lambda label: score(text, label))
            for text in texts
        ]
        if training
        else []
    )
    expected = [
        (doc_id, label, score(texts[doc_id], label))
        for doc_id, label in enumerate(best_labels)
    ]
    assert_rows(
        rows(apply_word_model(make_documents_df(spark, texts), str(tmp_path))), expected
    )
