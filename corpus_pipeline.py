"""Five-stage pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT

Every stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns and keep
``n_chars``, if present, in sync with the text. Every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.llm.jaccard import drop_near_duplicates
from tallyspan.llm.line_chunks import remove_duplicate_chunks
from tallyspan.llm.pseudonyms import pseudonymize
from tallyspan.llm.quality import drop_repetitive
from tallyspan.llm.queries import pack_for_training, pseudonym_secret
from tallyspan.session import build_session, new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, shorter than ten words or repetitive."""
    return drop_repetitive(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and drop documents left with no words as a result."""
    deduplicated_df = remove_duplicate_chunks(_pack_row_with_text(docs))
    has_removed_lines = F.size("removed_lines") > 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    # Drop emptied rows with a generator, because a filter would make Spark evaluate the line removal twice per text.
    output_rows = F.when(~has_removed_lines, F.array("row")).when(
        F.col("text").rlike(r"\S"), F.array(updated_row)
    )
    return deduplicated_df.select(F.inline(output_rows))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving every row and the length of each text."""
    pseudonymized_df = pseudonymize(_pack_row_with_text(docs), pseudonym_secret(spark))
    return pseudonymized_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and pack its segments, with their ids, into sequences of 2,048 tokens."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory for the next stage to read."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    staging_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{staging_dir}/{name}")
    return docs


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Nest the input row in a struct so that columns added by an operator cannot overwrite the caller's columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
