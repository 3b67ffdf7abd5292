"""Queries for word counts, vocabulary statistics and document classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspan.jobs.classifiers import apply_word_model, train_word_model
from tallyspan.jobs.incremental import merge_word_counts, split_latest_batch
from tallyspan.operators import estimates, partitions, words
from tallyspan.operators.word_model import get_unambiguous_labels
from tallyspan.plans.reuse import materialize
from tallyspan.session import new_temp_path, get_shuffle_partitions
from tallyspan.sources.tables import read_table


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in the corpus."""
    return partitions.row_count(_read_corpus(spark, data_dir))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into one row per word, with its document id and position."""
    return words.tokenize(_read_corpus(spark, data_dir))


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per document."""
    return words.document_term_counts(_read_corpus(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return words.word_count(_read_documents(spark, data_dir))


def word_count_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts after rebalancing the corpus across the shuffle partitions."""
    return words.word_count_partitioned(
        _read_corpus(spark, data_dir), get_shuffle_partitions(spark)
    )


def word_count_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts using 7 random salt buckets, and report each word's load distribution across them."""
    return words.word_count_salted(_read_corpus(spark, data_dir), n_buckets=7)


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct words in the corpus."""
    return words.distinct_word_count(_read_corpus(spark, data_dir))


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of the distinct words in the corpus."""
    return words.average_word_length(_read_corpus(spark, data_dir))


def vocabulary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus size, vocabulary size and average word length per language."""
    return words.summarize_vocabulary(_read_documents(spark, data_dir), ["lang"])


def top_words_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per publisher."""
    return words.top_words(_read_corpus(spark, data_dir), ["publisher"], limit=20)


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words and total tokens by word length."""
    return words.word_length_distribution(_read_corpus(spark, data_dir))


def word_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts per document class."""
    return words.word_counts_by_class(
        _read_corpus(spark, data_dir), read_table(spark, data_dir, "class_records")
    )


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts for the earlier batches, then incrementally merge in the latest batch."""
    earlier_batches_df, latest_batch_df = split_latest_batch(
        _read_corpus(spark, data_dir)
    )
    store_path = new_temp_path(spark, "word-counts")
    merge_word_counts(earlier_batches_df, store_path)
    return merge_word_counts(latest_batch_df, store_path)


def word_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier on unambiguously labeled documents, then predict missing or conflicting labels."""
    corpus_df = read_table(spark, data_dir, "corpus_lines", use_all_cores=True).select(
        "doc_id", "text"
    )
    labels_df = get_unambiguous_labels(read_table(spark, data_dir, "class_records"))
    documents_df = materialize(corpus_df.join(labels_df, "doc_id", "left"))
    store_path = new_temp_path(spark, "word-model")
    train_word_model(documents_df.filter("label IS NOT NULL"), store_path)
    return apply_word_model(
        documents_df.filter("label IS NULL").drop("label"), store_path
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-batch and cumulative vocabulary size."""
    return estimates.vocabulary_growth(_read_corpus(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, with count error within 0.015% of the total token count."""
    return estimates.frequent_words(
        _read_corpus(spark, data_dir), min_share=0.001, error=0.00015
    )


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", use_all_cores=True)
