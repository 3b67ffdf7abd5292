"""Split texts into pre-tokens, so that each distinct pre-token is tokenized only once.

Byte-level tokenizers never merge across a transition between letters, digits and other characters, or from any of these
to whitespace. Texts are split where such a boundary can be detected from ASCII bytes. Where detection would require
Unicode tables, the split is left to the tokenizer, so its own tables remain authoritative.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tallyspan.llm.kernels.texts import (
    unflatten_bytes,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
)

Value = TypeVar("Value")

_LETTER, _DIGIT, _OTHER, _APOSTROPHE, _SPACE, _UNKNOWN = range(6)

# For each byte class, the next-byte classes that guarantee a boundary. An apostrophe may start a contraction.
_BOUNDARY_RULES = {
    _LETTER: [_DIGIT, _OTHER, _APOSTROPHE, _SPACE],
    _DIGIT: [_LETTER, _OTHER, _APOSTROPHE, _SPACE],
    _OTHER: [_LETTER, _DIGIT, _SPACE],
    _APOSTROPHE: [_SPACE],
    _UNKNOWN: [_SPACE],
}
_CHARS_BY_CLASS = {
    _APOSTROPHE: "'",
    _LETTER: string.ascii_letters,
    _DIGIT: string.digits,
    _OTHER: string.punctuation,
    _SPACE: string.whitespace,
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class in _CHARS_BY_CLASS
            if chr(byte) in _CHARS_BY_CLASS[byte_class]
        ),
        _UNKNOWN,
    )
    for byte in range(256)
)
_BOUNDARY_TABLE = bytes(
    pair % 8 in _BOUNDARY_RULES.get(pair // 8, ()) for pair in range(256)
)

# Flags the second-to-last byte of each non-ASCII whitespace character, after which a whitespace run may continue.
_UNICODE_SPACE_MASK = np.isin(
    np.arange(256),
    [chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace()],
)

# Each cache uses 64 MB. A slot stores a pre-token of up to 23 bytes and a value of up to 39 bytes.
_CACHE_SLOTS = 1 << 20
_KEY_WORDS, _VALUE_WORDS = 3, 5


def pre_tokenize(
    texts: pa.Array, special_tokens: Sequence[bytes] = ()
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded pre-tokens and each text's offsets into them. ``special_tokens`` are never split."""
    data, offsets = flatten_bytes(texts)
    is_boundary = find_pre_token_boundaries(data.tobytes(), special_tokens)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def find_pre_token_boundaries(
    data: bytes, special_tokens: Sequence[bytes] = ()
) -> np.ndarray:
    """Flag the offsets from 0 to ``len(data)`` that end a pre-token regardless of context over two bytes away."""
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    class_pairs = byte_classes[:-1] * 8 + byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = np.frombuffer(
        class_pairs.tobytes().translate(_BOUNDARY_TABLE), bool
    )
    ambiguous = np.flatnonzero(class_pairs == _UNKNOWN * 8 + _SPACE)
    is_boundary[ambiguous + 1] = ~_UNICODE_SPACE_MASK[
        np.frombuffer(data, np.uint8)[ambiguous - 1]
    ]
    for token in special_tokens:
        for match in re.finditer(re.escape(token), data):
            is_boundary[match.start() + 1 : match.end()] = False
    return is_boundary


def concat_pre_token_values(
    values: pa.BinaryArray, pre_tokens: pa.DictionaryArray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Concatenate the values of each text's pre-tokens. ``values`` has one entry per distinct pre-token."""
    data, byte_offsets = flatten_bytes(values.take(pre_tokens.indices))
    return unflatten_bytes(data, byte_offsets[offsets])


def pack_uint64_words(strings: pa.BinaryArray, n_words: int) -> np.ndarray:
    """Pack each string into a uint64 row, with its length plus one in the last byte. Oversized strings become zeros."""
    data, offsets = flatten_bytes(strings)
    lengths, width = np.diff(offsets), 8 * n_words
    fits = lengths < width
    rows = np.zeros((len(lengths), width), np.uint8)
    rows[
        np.arange(width, dtype=np.uint8) < (lengths * fits).astype(np.uint8)[:, None]
    ] = data[np.repeat(fits, lengths)]
    rows[:, -1] = (lengths + 1) * fits
    return rows.view(np.uint64)


def unpack_uint64_words(words: np.ndarray) -> pa.BinaryArray:
    """Unpack rows produced by ``pack_uint64_words``. Only valid for strings that fit."""
    rows = np.ascontiguousarray(words).view(np.uint8)
    lengths = rows[:, -1] - 1
    return unflatten_bytes(
        rows[np.arange(rows.shape[1], dtype=np.uint8) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )


def hash_to_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    """Hash each packed key to a hash table slot index."""
    return (
        reduce(lambda hashes, word: splitmix64(hashes + word), keys.T, 0)
        % np.uint64(n_slots)
    ).astype(np.intp)


class PreTokenCache:
    """A fixed-size, direct-mapped cache of ``compute`` results. A slot collision evicts the existing entry."""

    def __init__(
        self, compute: Callable[[list[bytes]], list[bytes]], n_slots: int = _CACHE_SLOTS
    ):
        self._compute = compute
        self._slots = np.zeros((n_slots, _KEY_WORDS + _VALUE_WORDS), np.uint64)

    def look_up(self, pre_tokens: pa.BinaryArray) -> pa.BinaryArray:
        """Return the value of each pre-token, computing all cache misses in one call."""
        keys = pack_uint64_words(pre_tokens, _KEY_WORDS)
        slots = hash_to_slots(keys, len(self._slots))
        key_fits = keys[:, -1] != 0
        entries = self._slots[slots]
        is_hit = key_fits & (entries[:, :_KEY_WORDS] == keys).all(axis=1)
        misses = np.flatnonzero(~is_hit)
        computed = pa.array(
            self._compute(pre_tokens.take(misses).to_pylist()), pa.binary()
        )

        values = pack_uint64_words(computed, _VALUE_WORDS)
        is_cacheable = key_fits[misses] & (values[:, -1] != 0)
        self._slots[slots[misses[is_cacheable]]] = np.hstack([keys[misses], values])[
            is_cacheable
        ]
        result_indices = (
            np.where(is_hit, len(misses) + np.cumsum(is_hit), np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays(
            [computed, unpack_uint64_words(entries[is_hit, _KEY_WORDS:])]
        ).take(result_indices)


def get_or_build_per_worker(
    broadcast: Broadcast, factory: Callable[[bytes], Value]
) -> Value:
    """Apply ``factory`` to a broadcast file, caching the result on the broadcast so a worker's tasks share it."""
    state = broadcast.value
    if "built" not in state:
        state["built"] = factory(state["content"])
    return state["built"]
