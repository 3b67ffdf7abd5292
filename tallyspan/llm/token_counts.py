"""Exact token counts without running a tokenizer over the whole corpus.

A small set of distinct pre-tokens covers most of a corpus. Their token counts are broadcast as a compact hash table,
and the rest are encoded on demand and cached per worker. The corpus itself is never shuffled.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.llm.columns import map_batches
from tallyspan.llm.kernels.json_tokenizer import JsonTokenizer
from tallyspan.llm.kernels.lengths import (
    SUMMARY_SCHEMA,
    build_hash_table,
    count_texts,
    merge_summaries,
    summarize_texts,
)
from tallyspan.llm.vocabularies import broadcast_tokenizer

# At 36 bytes per entry, this caps the broadcast at 36 MB.
MAX_ENTRIES = 1_000_000

# Maximum number of partitions per summary, and of summaries per merge.
_FAN_IN = 16


def build_token_count_table(
    docs: DataFrame, tokenizer_path: str | Path, n_entries: int = 100_000
) -> np.ndarray:
    """Build a token count lookup table for the approximate top pre-tokens in ``docs``. Triggers Spark jobs.

    Each task reduces its texts to one bounded-size frequency summary, and these are merged by tree aggregation.
    """
    if not 1 <= n_entries <= MAX_ENTRIES:
        raise ValueError(
            f"n_entries must be between 1 and {MAX_ENTRIES}, got {n_entries}"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select("text")
    n_summaries = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        -(-texts.rdd.getNumPartitions() // _FAN_IN),
    )
    summarize = partial(summarize_texts, tokenizer=tokenizer, size=n_entries)
    merge = partial(merge_summaries, size=n_entries)
    summaries = texts.coalesce(n_summaries).mapInArrow(summarize, SUMMARY_SCHEMA)
    while n_summaries > _FAN_IN:
        n_summaries = -(-n_summaries // _FAN_IN)
        summaries = summaries.repartition(n_summaries).mapInArrow(merge, SUMMARY_SCHEMA)
    merged_pre_tokens = [
        summary["pre_tokens"].flatten()
        for summary in merge(summaries.toArrow().to_batches())
    ]
    top_pre_tokens = (
        merged_pre_tokens[0].cast(pa.binary())
        if merged_pre_tokens
        else pa.array([], pa.binary())
    )
    encoded = JsonTokenizer(Path(tokenizer_path).read_bytes()).encode_each(
        top_pre_tokens.to_pylist()
    )
    return build_hash_table(
        top_pre_tokens, np.array([len(ids) // 4 for ids in encoded])
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, table: np.ndarray | None = None
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full ``text`` of each row, using a JSON tokenizer.

    Counts match the tokenizer library: no special tokens are added, and any that appear in the text count as one token
    each. Null or empty text gives 0 for both, and rows are counted independently. Any ``build_token_count_table``
    result for the same tokenizer gives the same counts, so a table can be reused across corpora. If ``table`` is
    omitted, it is built from ``docs``, which triggers Spark jobs.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(
        build_token_count_table(docs, tokenizer_path) if table is None else table
    )
    kernel = partial(
        count_texts, tokenizer=broadcast_tokenizer(spark, tokenizer_path), table=table
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumn("n_bytes", n_bytes).withColumn(
        "n_tokens", map_batches(kernel, "long", "text")
    )
