"""Pack documents into fixed-capacity training sequences."""

from __future__ import annotations

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyspan.errors import require_positive
from tallyspan.llm.kernels.bins import ID_BYTES, PIECES_SCHEMA, pack_partition
from tallyspan.llm.vocabularies import broadcast_tokenizer


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int,
    end_id: int,
    max_waste: int = 24,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack the ids into sequences of at most ``capacity``.

    Pieces that fit ``k`` times into a sequence form a size class, and every ``k`` of them fill one sequence. Each task
    therefore packs its own partition in a streaming pass, with no shuffle. A document is split if it would overflow a
    sequence or leave more than ``max_waste`` tokens of its slot unused: 0 minimizes padding, and ``capacity``
    minimizes splitting.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens, the
    token ``ids`` as little-endian uint32 values, ``sequence_id`` and ``offset``. Other columns are dropped.
    A null or empty text produces only ``end_id``. Every row is packed, including those with a null or duplicate
    ``doc_id``, and empty input produces no pieces. Sequence assignment depends on the input's partitioning and row
    order, so pass a stored table: a retried task must read its rows in the same order.
    """
    require_positive(capacity=capacity)
    if max_waste < 0 or not 0 <= end_id < 1 << 32:
        raise ValueError(
            "max_waste must not be negative, and end_id must fit in 32 unsigned bits"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    kernel = partial(
        pack_partition,
        tokenizer=tokenizer,
        capacity=capacity,
        end_id=end_id,
        max_waste=max_waste,
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        kernel, from_arrow_schema(PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and piece ``lengths`` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )
