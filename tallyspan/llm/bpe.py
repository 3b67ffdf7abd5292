"""Byte-level BPE with a ``.tiktoken`` rank file. Encoding, editing and decoding each take one pass with no shuffle.

Token ids match tiktoken's ``encode_ordinary`` with ``SPLIT_PATTERN``. Runtime is linear in the text length, even
within a very long word. Every row is processed independently, including duplicates.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspan.llm.columns import map_batches, with_struct_fields
from tallyspan.llm.kernels.prefix_bpe import (
    decode_ids,
    edit_encodings,
    encode_and_decode,
    encode_texts,
)
from tallyspan.llm.vocabularies import broadcast_file

_END_OF_TEXT_ID = (1 << 63) - 1


def encode(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, without special tokens. Null or empty text has no tokens."""
    kernel = partial(encode_texts, ranks=broadcast_file(docs.sparkSession, ranks_path))
    return docs.withColumn("ids", map_batches(kernel, "array<int>", "text"))


def decode(encoded: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. A null array is treated as empty; an unknown id fails the job."""
    kernel = partial(decode_ids, ranks=broadcast_file(encoded.sparkSession, ranks_path))
    return encoded.withColumn("decoded", map_batches(kernel, "binary", "ids"))


def round_trip(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    kernel = partial(
        encode_and_decode, ranks=broadcast_file(docs.sparkSession, ranks_path)
    )
    return with_struct_fields(
        docs, map_batches(kernel, "ids array<int>, decoded binary", "text")
    )


def edit(
    encoded: DataFrame,
    ranks_path: str | Path,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Update ``ids`` by replacing bytes ``start`` to ``end`` with ``replacement``, re-encoding only around the edit.

    Offsets are zero-based UTF-8 byte positions and should fall on character boundaries. A null offset or one past
    the end means the end of the text, and a null replacement is treated as empty.
    """
    kernel = partial(
        edit_encodings, ranks=broadcast_file(encoded.sparkSession, ranks_path)
    )
    ids = F.coalesce(F.col("ids"), F.array()).cast("array<int>")
    span = [
        F.coalesce(offset.cast("long"), F.lit(_END_OF_TEXT_ID))
        for offset in (start, end)
    ]
    new_bytes = F.coalesce(replacement, F.lit("")).cast("binary")
    return encoded.withColumn(
        "ids", map_batches(kernel, "array<int>", ids, *span, new_bytes)
    )


def append(encoded: DataFrame, ranks_path: str | Path, suffix: Column) -> DataFrame:
    """Update ``ids`` to match the encoding of the text with ``suffix`` appended."""
    return edit(encoded, ranks_path, F.lit(None), F.lit(None), suffix)
