"""Quality filters that reject documents that are too short or too repetitive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.llm.columns import map_batches, with_struct_fields
from tallyspan.llm.kernels.repeats import METRICS_SCHEMA, measure_texts


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy. A value exactly at a threshold passes."""

    min_words: int = 10
    # Minimum length, in words, for a sequence that occurs twice in a text to count as a repeat.
    min_repeat_words: int = 5
    # Maximum percentage of a text's words, and of their characters, that repeats may cover.
    max_word_percent: int = 20
    max_char_percent: int = 20
    # Maximum length of a single repeat, in words, regardless of text length.
    max_repeat_words: int = 100


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for each full text, in a single pass without a shuffle.

    Texts are split into words on ASCII whitespace, and maximal repeats are found with a suffix array. Added columns:

    - ``n_words``, ``word_chars``, ``n_symbols``, and ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    - ``repeat_spans``: the union of all repeats, including first occurrences, as half-open ranges of word positions.
    - ``n_repeat_words`` and ``repeat_chars``: the number of words and characters that these spans cover.
    - ``longest_repeat``: the length of the longest repeat in words, or 0 if there is none.
    - ``base_failed``: whether the text has too few words, or too many words in repeats.
    - ``kept``: whether the text satisfies all thresholds.

    A null or blank text has no words and is rejected. Each row is evaluated independently, including duplicates.
    """
    require_positive(min_repeat_words=rules.min_repeat_words)
    metrics = map_batches(
        partial(measure_texts, min_repeat_words=rules.min_repeat_words),
        METRICS_SCHEMA,
        "text",
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_word_percent * n_words
    )
    within_char_limit = 100 * F.col("repeat_chars") <= rules.max_char_percent * F.col(
        "word_chars"
    )
    passes_rules = (
        ~base_failed
        & within_char_limit
        & (F.col("longest_repeat") <= rules.max_repeat_words)
    )
    return with_struct_fields(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": passes_rules}
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_repetition``, with their columns unchanged."""
    return (
        evaluate_repetition(docs.select("text", F.struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )
