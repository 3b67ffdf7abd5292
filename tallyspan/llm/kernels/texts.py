"""Helpers for slicing and splitting Arrow string arrays without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text processed at a time, since kernels need a dozen or so bytes of memory per input byte.
MAX_SLICE_BYTES = 2 << 20


def iter_slice_bounds(
    offsets: np.ndarray, size: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices whose ``offsets`` span at most ``size``. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.StringArray]:
    """Yield the texts in slices of bounded size, replacing nulls with empty strings."""
    for batch in batches:
        texts = batch.fill_null("") if batch.null_count else batch
        for row_slice in iter_slice_bounds(
            lengths_to_offsets(pc.binary_length(texts).to_numpy())
        ):
            yield texts[row_slice].cast(pa.string())
        # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()


def iter_row_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield record batch slices, each paired with its ``text`` column as returned by ``iter_text_slices``."""
    for batch in batches:
        start = 0
        for texts in iter_text_slices([batch["text"]]):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values within them."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words dictionary-encoded and each text's offset into them."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.dictionary_encode().filter(is_word)
    return words, lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
