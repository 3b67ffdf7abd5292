"""Count tokens using a hash table of frequent pre-tokens, built from per-partition frequency summaries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tallyspan.llm.kernels.json_tokenizer import JsonTokenizer
from tallyspan.llm.kernels.pre_tokens import (
    hash_to_slots,
    get_or_build_per_worker,
    pack_uint64_words,
)
from tallyspan.llm.kernels.texts import sum_segments, iter_text_slices

SUMMARY_SCHEMA = "pre_tokens array<binary>, counts array<long>"

# Each slot stores the full pre-token and its byte length, so hash collisions never cause false matches.
SLOT_DTYPE = np.dtype(
    [("head", np.uint64), ("tail", np.uint64), ("n_tokens", np.uint16)]
)
_MAX_KEY_BYTES = 15

_MISSING = -1


def summarize_texts(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one ``SUMMARY_SCHEMA`` row with a partition's approximate top ``size`` short pre-tokens by frequency."""

    def count_pre_tokens(texts: pa.Array) -> pa.Table:
        pre_tokens, _ = get_or_build_per_worker(tokenizer, JsonTokenizer).cut(texts)
        counts = pa.table(
            {
                "pre_token": pre_tokens.dictionary,
                "n": np.bincount(pre_tokens.indices.to_numpy()),
            }
        )
        return counts.filter(
            pc.less_equal(pc.binary_length(pre_tokens.dictionary), _MAX_KEY_BYTES)
        )

    return _build_summary_batches(
        map(count_pre_tokens, iter_text_slices(batch["text"] for batch in batches)),
        size,
    )


def merge_summaries(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Merge ``SUMMARY_SCHEMA`` rows into a single row."""
    counts = (
        pa.table(
            {"pre_token": batch["pre_tokens"].flatten(), "n": batch["counts"].flatten()}
        )
        for batch in batches
    )
    return _build_summary_batches(counts, size)


def _build_summary_batches(
    count_tables: Iterable[pa.Table], size: int
) -> Iterator[pa.RecordBatch]:
    acc = []
    for counts in count_tables:
        totals = (
            pa.concat_tables([*acc, counts])
            .group_by("pre_token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        if len(totals) > size:
            totals = totals.take(
                np.argpartition(-totals["n_sum"].to_numpy(), size)[:size]
            )
        acc = [totals.rename_columns({"n_sum": "n"})]
    for top_k in acc:
        columns = [
            pa.ListArray.from_arrays([0, len(top_k)], top_k[name].combine_chunks())
            for name in ("pre_token", "n")
        ]
        yield pa.record_batch(columns, names=["pre_tokens", "counts"])


def build_hash_table(pre_tokens: pa.BinaryArray, n_tokens: np.ndarray) -> np.ndarray:
    """Build an open-addressing hash table of distinct short pre-tokens, with a load factor of at most 0.5."""
    table = np.zeros(2 * len(pre_tokens) + 1, SLOT_DTYPE)
    pending, head, tail, slots = _keys(pre_tokens, len(table))
    while len(pending):
        insertable = pending[table["tail"][slots[pending]] == 0]
        target_slots, first_indices = np.unique(slots[insertable], return_index=True)
        for field, values in zip(SLOT_DTYPE.names, (head, tail, n_tokens)):
            table[field][target_slots] = values[insertable[first_indices]]
        pending = np.setdiff1d(pending, insertable[first_indices], assume_unique=True)
        slots[pending] = (slots[pending] + 1) % len(table)
    return table


def probe_hash_table(table: np.ndarray, pre_tokens: pa.BinaryArray) -> np.ndarray:
    """Return the token count of each pre-token, or ``_MISSING`` (negative) if it is not in the table."""
    n_tokens = np.full(len(pre_tokens), _MISSING)
    pending, head, tail, slots = _keys(pre_tokens, len(table))
    while len(pending):
        entries = table[slots[pending]]
        is_hit = (entries["head"] == head[pending]) & (entries["tail"] == tail[pending])
        n_tokens[pending[is_hit]] = entries["n_tokens"][is_hit]
        pending = pending[~is_hit & (entries["tail"] != 0)]
        slots[pending] = (slots[pending] + 1) % len(table)
    return n_tokens


def _keys(pre_tokens: pa.BinaryArray, n_slots: int) -> tuple[np.ndarray, ...]:
    """Return the indices of pre-tokens that fit in a slot, plus every pre-token's two key halves and initial slot."""
    keys = pack_uint64_words(pre_tokens, 2)
    return np.flatnonzero(keys[:, 1]), *keys.T, hash_to_slots(keys, n_slots)


def count_texts(
    batches: Iterable[pa.Array], tokenizer: Broadcast, table: Broadcast
) -> Iterator[pa.Array]:
    """Count each text's tokens using the broadcast table, falling back to the worker's cache, then the tokenizer."""
    encoder = get_or_build_per_worker(tokenizer, JsonTokenizer)
    for texts in iter_text_slices(batches):
        pre_tokens, offsets = encoder.cut(texts)
        n_tokens = probe_hash_table(table.value, pre_tokens.dictionary)
        misses = np.flatnonzero(n_tokens == _MISSING)
        n_tokens[misses] = (
            pc.binary_length(
                encoder.cache.look_up(pre_tokens.dictionary.take(misses))
            ).to_numpy()
            // 4
        )
        yield pa.array(sum_segments(n_tokens[pre_tokens.indices.to_numpy()], offsets))
