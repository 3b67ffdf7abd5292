"""Word frequencies and vocabulary statistics. ``functions.text.words`` defines what a word is.

Counts are summed within each task before they are shuffled, so a hot word costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.functions.text import term_counts, tokenize_words
from tallyspan.operators.partitions import assign_random_buckets, rebalance, row_count
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.ranking import top_per_group
from tallyspan.plans.reuse import materialize
from tallyspan.settings import DEFAULT_SEED


def tokenize(documents: DataFrame) -> DataFrame:
    """``doc_id, pos, word`` for every word occurrence, with positions from 0."""
    return documents.select(
        "doc_id", F.posexplode(tokenize_words(F.col("text"))).alias("pos", "word")
    )


def explode_words(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns and ``word`` for every word occurrence."""
    return documents.select(
        *keep, F.explode(tokenize_words(F.col("text"))).alias("word")
    )


def document_term_counts(documents: DataFrame) -> DataFrame:
    """``doc_id, word, n`` for every distinct word of every document. Nothing is shuffled."""
    return documents.select("doc_id", F.inline(term_counts(F.col("text"))))


def word_count(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``word, n`` for every distinct word. Works on streams too."""
    return (
        explode_words(documents, by).groupBy(*by, "word").agg(F.count("*").alias("n"))
    )


def word_count_partitioned(documents: DataFrame, n_partitions: int) -> DataFrame:
    """``word_count`` from the partial counts of evenly filled partitions, for input that arrives unevenly."""
    return word_count(rebalance(documents.select("text"), n_partitions))


def word_count_salted(
    documents: DataFrame, n_buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count words through random buckets, and show how far each word's load was spread.

    Returns ``word, n, n_documents, n_buckets, max_partial``: the last two are the buckets that received
    the word and its largest sum within one of them.
    """
    return (
        assign_random_buckets(
            document_term_counts(documents), ["doc_id", "word"], n_buckets, seed
        )
        .groupBy("bucket", "word")
        .agg(F.sum("n").alias("partial"), F.count("*").alias("n_documents"))
        .groupBy("word")
        .agg(
            F.sum("partial").alias("n"),
            F.sum("n_documents").alias("n_documents"),
            F.count("*").cast("int").alias("n_buckets"),
            F.max("partial").alias("max_partial"),
        )
    )


def distinct_word_count(documents: DataFrame) -> DataFrame:
    """One row: ``n``, the exact size of the vocabulary."""
    return row_count(explode_words(documents).distinct())


def summarize_vocabulary(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``n_documents, n_tokens, n_words, total_length, avg_length`` from one pass over the text.

    Lengths are in code points and refer to the distinct words. The average is truncated to a whole number,
    and null without words.
    """
    # Each document is counted at its first word. One without words leaves a single row of nulls.
    counts = (
        documents.select(
            *by, F.posexplode_outer(tokenize_words(F.col("text"))).alias("pos", "word")
        )
        .groupBy(*by, "word")
        .agg(
            F.count("word").alias("n"),
            F.count_if(F.zeroifnull("pos") == 0).alias("n_first"),
        )
    )
    return (
        counts.groupBy(*by)
        .agg(
            F.zeroifnull(F.sum("n_first")).alias("n_documents"),
            F.zeroifnull(F.sum("n")).alias("n_tokens"),
            F.count("word").alias("n_words"),
            F.zeroifnull(F.sum(F.length("word"))).alias("total_length"),
        )
        .withColumn("avg_length", F.expr("total_length DIV nullif(n_words, 0)"))
    )


def average_word_length(documents: DataFrame) -> DataFrame:
    """One row: ``total_length, n_words, avg_length`` of the distinct words."""
    return summarize_vocabulary(documents).select(
        "total_length", "n_words", "avg_length"
    )


def word_length_distribution(documents: DataFrame) -> DataFrame:
    """``word_length, n_words, n_tokens``: the distinct words of each length, and their occurrences."""
    return (
        word_count(documents)
        .groupBy(F.length("word").alias("word_length"))
        .agg(F.count("*").alias("n_words"), F.sum("n").alias("n_tokens"))
    )


def top_words(documents: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """``place, word, n`` for each group's ``limit`` most frequent words."""
    require_positive(limit=limit)
    top = top_per_group(word_count(documents, by), by, [F.desc("n"), "word"], limit)
    return top.select(*by, "place", "word", "n")


def word_counts_by_class(documents: DataFrame, records: DataFrame) -> DataFrame:
    """``label, word, n, word_share``. A document counts once for each label that records give it. Runs jobs."""
    labels = (
        records.filter("label IS NOT NULL")
        .select(F.col("record_id").alias("doc_id"), "label")
        .distinct()
    )
    counts = materialize(
        word_count(documents.select("doc_id", "text").join(labels, "doc_id"), ["label"])
    )
    totals = materialize(counts.groupBy("label").agg(F.sum("n").alias("n_tokens")))
    return (
        LookupTable(totals, ["label"])
        .join(counts)
        .selectExpr("label", "word", "n", "n / n_tokens AS word_share")
    )
