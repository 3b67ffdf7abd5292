"""Queries that run the operators on full tables with production parameters. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.llm import bpe, chat
from tallyspan.llm.embedding_dedup import group_similar_embeddings
from tallyspan.llm.jaccard import group_by_jaccard_similarity
from tallyspan.llm.line_chunks import remove_duplicate_chunks
from tallyspan.llm.packing import pack_documents
from tallyspan.llm.pseudonyms import pseudonymize
from tallyspan.llm.quality import evaluate_repetition
from tallyspan.llm.sharding import assign_shards
from tallyspan.llm.token_counts import count_tokens
from tallyspan.llm.vocabularies import resolve_vocabulary_path
from tallyspan.sources.tables import read_table

N_SHARDS = 40
RECORD_HEADER_BYTES = 16
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1

# Spark redacts config values whose key contains "secret". The default is public and only suitable for demos.
SECRET_CONF_KEY = "spark.tallyspan.pseudonymSecret"
_DEMO_SECRET = "not a secret"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards with equal row counts, and return each document's shard and slot."""
    text_bytes = _text_or_empty().cast("binary")
    return assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), N_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_docs = evaluate_repetition(_read_documents(spark, data_dir))
    return evaluated_docs.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with multilingual byte-level BPE, and return digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        _read_documents(spark, data_dir),
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"),
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_vocabulary_path("byte_bpe_50k.json")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the number of values replaced."""
    pseudonymized_docs = pseudonymize(
        _read_documents(spark, data_dir), pseudonym_secret(spark)
    )
    return pseudonymized_docs.select(
        "doc_id", "text", F.size("pii_kinds").cast("long").alias("n_replaced")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.9, and select one per group to keep."""
    return group_similar_embeddings(
        spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), threshold=0.9
    )


def jaccard_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.85 over four-word shingles."""
    return group_by_jaccard_similarity(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the line chunks that occur earlier in the corpus, plus removal counts."""
    n_lines = F.aggregate(
        "removed_lines", F.lit(0).cast("long"), lambda acc, span: acc + span["n_lines"]
    )
    return remove_duplicate_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed_chunks"),
        n_lines.alias("n_removed_lines"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each piece's position and a checksum of its token ids."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the production vocabulary and sizes, adding a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs,
        resolve_vocabulary_path("word_bpe_49k.json"),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples, and compute per-conversation digests of turns and target text."""
    examples = chat.expand_examples(turns, keep_unanswered=True)
    # Aggregate single-partition conversations separately so that they avoid a second shuffle.
    return _compute_example_digests(examples.filter("NOT is_dealt_out")).unionByName(
        _compute_example_digests(examples.filter("is_dealt_out"))
    )


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, falling back to the demo secret with a warning."""
    secret = spark.conf.get(SECRET_CONF_KEY, _DEMO_SECRET)
    if secret == _DEMO_SECRET:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    return secret


def _compute_example_digests(examples: DataFrame) -> DataFrame:
    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    targets = F.sort_array(
        F.collect_list(F.struct("n_turns", chat.extract_target_text().alias("target")))
    )
    return (
        examples.withColumn(
            "turns", F.when(F.col("is_whole"), chat.parse_turns(F.col("text")))
        )
        .groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("long").alias("n_turns"),
            F.max(
                F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256)
            ).alias("turns_sha256"),
            F.array_join(targets["target"], "").alias("trained"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .withColumns(
            {
                "loss_chars": F.length("trained").cast("long"),
                "loss_sha256": F.sha2("trained", 256),
            }
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
            "n_examples",
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", use_all_cores=True).select(
        "doc_id", "text"
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))
