"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. So of all tokens that end at a given
byte, exactly one can follow the last token of the preceding prefix. A table of these last tokens represents the
encodings of all prefixes, and appending bytes never changes an existing entry.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from os.path import commonprefix

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallyspan.llm.kernels.pre_tokens import (
    PreTokenCache,
    pre_tokenize,
    find_pre_token_boundaries,
    concat_pre_token_values,
    get_or_build_per_worker,
)
from tallyspan.llm.kernels.texts import (
    unflatten_bytes,
    flatten_bytes,
    iter_slice_bounds,
    iter_text_slices,
)

# Pre-tokenization pattern for byte-level vocabularies: contractions, letters, digits, other characters, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 17


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file: one base64-encoded token and its rank per line."""
    fields = content.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")
    return ranks


def read_tokens(content: bytes) -> pa.BinaryArray:
    """Return a rank file's tokens indexed by ID, with nulls for unused IDs."""
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


class Vocabulary:
    """Token ranks and pair compatibility checks. Bytes are stored as Latin-1 strings, as the matcher requires."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.matcher = ahocorasick.Automaton()
        for token in self.ranks:
            self.matcher.add_word(token, token)
        self.matcher.make_automaton()
        self.may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)
        self._history = cache(self._merge_history)

    def _may_follow(self, left: str, right: str) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        right_history = self._history(right)
        if not left or not right_history:
            return bool(right_history)
        left_history, i, j = self._history(left), 0, 0
        while True:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self.ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _merge_history(self, token: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first part, last part) per step, or an empty list if ``token`` is unreachable."""
        parts, history = list(token), []
        while len(parts) > 1:
            rank, i = min(
                (self.ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if rank == math.inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*history, (math.inf, token, token)]


class PrefixTable:
    """Tracks the last token of every prefix of a byte string, with incremental appends and rewrites."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._data = ""
        self._last = [""]

    def append(self, data: bytes) -> None:
        """Append ``data``, computing entries only for the new bytes."""
        last_tokens = self._last
        may_follow = self._vocabulary.may_follow
        n_encoded = len(self._data)
        self._data += data.decode("latin-1")
        for end, token in self._vocabulary.matcher.iter(
            self._data, max(0, n_encoded - self._vocabulary.longest)
        ):
            if end == n_encoded and may_follow(last_tokens[-len(token)], token):
                last_tokens.append(token)
                n_encoded += 1

    def rewrite(self, data: bytes) -> None:
        """Replace the contents with ``data``, reusing the entries for the common prefix."""
        prefix_length = len(commonprefix([self._data, data.decode("latin-1")]))
        self._data = self._data[:prefix_length]
        del self._last[prefix_length + 1 :]
        if prefix_length < len(data):
            self.append(data[prefix_length:])

    def ids(self) -> list[int]:
        """Return the token IDs of the current contents by backtracking from the last entry."""
        ids = []
        end = len(self._data)
        ranks = self._vocabulary.ranks
        while token := self._last[end]:
            ids.append(ranks[token])
            end -= len(token)
        return ids[::-1]


class TextEncoder:
    """Encodes each ``SPLIT_PATTERN`` match independently. A match that is in the vocabulary is never split."""

    def __init__(self, content: bytes):
        self._ranks = parse_ranks(content)
        self._table = PrefixTable(Vocabulary(self._ranks))
        self._split_familiar = regex.compile(SPLIT_PATTERN).findall
        self._split_any = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._cache = PreTokenCache(self._encode_new)
        self.tokens = read_tokens(content)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        pre_tokens, offsets = pre_tokenize(texts)
        data, byte_offsets = flatten_bytes(
            concat_pre_token_values(
                self._cache.look_up(pre_tokens.dictionary), pre_tokens, offsets
            )
        )
        return pa.ListArray.from_arrays(byte_offsets // 4, data.view(np.int32))

    def edit(
        self, ids: np.ndarray, start: int, end: int, replacement: bytes
    ) -> np.ndarray:
        """Return the token IDs after replacing bytes ``start`` to ``end``, re-encoding only nearby pre-tokens."""
        data, offsets = flatten_bytes(self.tokens.take(ids))
        original = data.tobytes()
        start = min(max(start, 0), len(original))
        end = min(max(end, start), len(original))
        boundaries = np.flatnonzero(find_pre_token_boundaries(original))
        left = boundaries[boundaries < start].max(initial=0)
        right = boundaries[boundaries > end + 1].min(initial=len(original))
        new_ids = np.frombuffer(
            self._encode_one(original[left:start] + replacement + original[end:right]),
            np.int32,
        )
        return np.concatenate(
            [
                ids[: np.searchsorted(offsets, left)],
                new_ids,
                ids[np.searchsorted(offsets, right) :],
            ]
        )

    def _encode_new(self, pre_tokens: list[bytes]) -> list[bytes]:
        # Sort so that consecutive pre-tokens share prefixes and reuse most prefix table entries.
        encoded = {
            pre_token: self._encode_one(pre_token) for pre_token in sorted(pre_tokens)
        }
        return [encoded[pre_token] for pre_token in pre_tokens]

    def _split(self, text: str) -> list[str]:
        """Split ``text``. ``regex`` is faster, but only ``tokenizers`` matches tiktoken on new Unicode characters."""
        if text.isascii() or text.isprintable():
            return self._split_familiar(text)
        return [match for match, _ in self._split_any(text)]

    def _encode_one(self, data: bytes) -> bytes:
        ids = array("i")
        for match in map(str.encode, self._split(data.decode(errors="replace"))):
            if match in self._ranks:
                ids.append(self._ranks[match])
            else:
                self._table.rewrite(match)
                ids.fromlist(self._table.ids())
        return ids.tobytes()


def encode_texts(
    batches: Iterable[pa.Array], ranks: Broadcast
) -> Iterator[pa.ListArray]:
    """Encode each text as a list of token IDs."""
    return map(
        get_or_build_per_worker(ranks, TextEncoder).encode, iter_text_slices(batches)
    )


def encode_and_decode(
    batches: Iterable[pa.Array], ranks: Broadcast
) -> Iterator[pa.StructArray]:
    """Round-trip each text, yielding its token ``ids`` and the ``decoded`` bytes."""
    tokens = get_or_build_per_worker(ranks, TextEncoder).tokens
    for ids in encode_texts(batches, ranks):
        yield pa.StructArray.from_arrays(
            [ids, _decode(ids, tokens)], ["ids", "decoded"]
        )


def edit_encodings(
    batches: Iterable[tuple[pa.Array, ...]], ranks: Broadcast
) -> Iterator[pa.ListArray]:
    """Apply ``TextEncoder.edit`` to each row of token IDs, start, end and replacement bytes."""
    encoder = get_or_build_per_worker(ranks, TextEncoder)
    for ids, *edits in batches:
        rows = zip(
            ids.to_numpy(zero_copy_only=False),
            *(column.to_pylist() for column in edits),
        )
        yield pa.array([encoder.edit(*row) for row in rows], pa.list_(pa.int32()))


def decode_ids(
    batches: Iterable[pa.ListArray], ranks: Broadcast
) -> Iterator[pa.BinaryArray]:
    """Decode each list of token IDs to bytes."""
    tokens = get_or_build_per_worker(ranks, read_tokens)
    return (
        _decode(ids[rows], tokens)
        for ids in batches
        for rows in iter_slice_bounds(ids.offsets.to_numpy())
    )


def _decode(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    token_bytes = tokens.take(ids.flatten())
    offsets = ids.offsets.to_numpy()
    if token_bytes.null_count:
        raise ValueError("an id is null or not in the vocabulary")
    data, byte_offsets = flatten_bytes(token_bytes)
    return unflatten_bytes(data, byte_offsets[offsets - offsets[0]])
