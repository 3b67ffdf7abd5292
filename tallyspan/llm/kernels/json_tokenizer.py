"""Wrap a tokenizer in the ``tokenizers`` JSON format to encode one pre-token at a time."""

from __future__ import annotations

import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyspan.llm.kernels.pre_tokens import (
    PreTokenCache,
    pre_tokenize,
    concat_pre_token_values,
)

_PLAIN_WORD_PATTERN = re.compile(" [A-Za-z]+")

# Covers every type of boundary that ``pre_tokenize`` splits on.
_VALIDATION_TEXT = (
    "It's 2048x,  (don't) e.g. a_b Plain words 1st 3.5%\tcafé's naïve.\n\nEnd'  é\n"
)


class JsonTokenizer:
    """Produces the same token IDs as ``tokenizers``, without added special tokens, truncation or padding."""

    def __init__(self, content: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._specials = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._model, self._spelling = self._tokenizer.model, self._find_spelling()
        self.cache = PreTokenCache(self.encode_each)

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Apply ``pre_tokenize`` without splitting special tokens."""
        return pre_tokenize(texts, self._specials)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token IDs of each text, packed as little-endian uint32 values."""
        pre_tokens, offsets = self.cut(texts)
        return concat_pre_token_values(
            self.cache.look_up(pre_tokens.dictionary), pre_tokens, offsets
        )

    def encode_each(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Return the token IDs of each pre-token, packed as in ``encode``, bypassing the cache."""
        return [
            array("I", self._ids(pre_token.decode(errors="replace"))).tobytes()
            for pre_token in pre_tokens
        ]

    def require_separable(self) -> None:
        """Raise ``ValueError`` if encoding a sample text whole and by pre-token gives different token IDs."""
        if self.encode(pa.array([_VALIDATION_TEXT])).to_pylist() != self.encode_each(
            [_VALIDATION_TEXT.encode()]
        ):
            raise ValueError(
                "the tokenizer does not split between letters, digits, other characters and spaces"
            )

    def _ids(self, text: str) -> list[int]:
        # Fast path: normalizing and splitting are several times slower than merging, and only remap a plain word.
        if self._spelling and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _find_spelling(self) -> dict[int, str] | None:
        """Map ASCII letters and a leading space to the model's alphabet, or return None if the fast path is unsafe."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = string.ascii_letters
        if not pre_tokenizer or any(
            re.fullmatch(b"[ a-z]+", special.lower()) for special in self._specials
        ):
            return None
        normalized = normalizer.normalize_str(f" {word}") if normalizer else f" {word}"
        (pre_token, _), *remaining = pre_tokenizer.pre_tokenize_str(normalized)
        space = pre_token[: -len(word)]
        letters = pre_token[-len(word) :]
        if remaining or letters.lower() != word.lower():
            return None
        return str.maketrans({" ": space, **dict(zip(word, letters))})
