"""Detect repeated word sequences within texts, using one suffix array per slice of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyspan.llm.kernels.texts import (
    flatten_bytes,
    lengths_to_offsets,
    sum_segments,
    split_words,
    iter_text_slices,
)

# Characters that indicate leftover markup and spam.
SYMBOLS = b"#*$%&|<>"

METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeat_chars long,
    longest_repeat long, repeat_spans array<struct<start long, end long>>
"""


def measure_texts(
    batches: Iterable[pa.Array], min_repeat_words: int
) -> Iterator[pa.StructArray]:
    """Compute the ``METRICS_SCHEMA`` fields for each text."""
    for texts in iter_text_slices(batches):
        words, offsets = split_words(texts)
        char_offsets = lengths_to_offsets(
            pc.utf8_length(words.dictionary).to_numpy()[words.indices.to_numpy()]
        )
        starts, ends = find_maximal_repeats(
            compute_repeat_lengths(words.indices.to_numpy(), offsets), min_repeat_words
        )
        longest_repeat = np.zeros(len(texts), np.int64)
        np.maximum.at(
            longest_repeat,
            np.searchsorted(offsets, starts, side="right") - 1,
            ends - starts,
        )

        starts, ends = _merge_intervals(starts, ends)
        span_offsets = np.searchsorted(starts, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        metrics = {
            "n_words": np.diff(offsets),
            "word_chars": np.diff(char_offsets[offsets]),
            "n_symbols": _count_symbols(texts),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": sum_segments(ends - starts, span_offsets),
            "repeat_chars": sum_segments(
                char_offsets[ends] - char_offsets[starts], span_offsets
            ),
            "longest_repeat": longest_repeat,
            "repeat_spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans
            ),
        }
        yield pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def compute_repeat_lengths(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in the same text.

    This equals the depth of the innermost longest-common-prefix (LCP) interval containing the word's suffix.
    """
    # Give each text a disjoint alphabet and a unique sentinel, so matches cannot cross text boundaries.
    sentinels = np.arange(len(offsets) - 1, dtype=np.int64) << 32
    symbols = np.insert(
        np.repeat(sentinels, np.diff(offsets)) + word_ids + 1, offsets[1:], sentinels
    )
    suffix_array, lcp = build_suffix_array(symbols)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return np.delete(lengths, offsets[1:] + np.arange(len(sentinels)))


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest-common-prefix (LCP) length of each suffix with the next.

    The last symbol must be unique. Uses prefix doubling, re-sorting only the suffixes that are still tied each round.
    """
    suffix_array = np.arange(len(symbols))
    positions = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    keys = symbols
    rounds = []
    while len(positions):
        key_order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffix_array[positions][key_order]
        key_changed = np.diff(keys[key_order]) != 0
        is_group_start = np.append(True, key_changed)
        is_group_end = np.append(key_changed, True)
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start)
        width = 1 << len(rounds)
        rounds.append((width, rank, positions[~is_group_end].astype(np.int32)))
        tied = ~(is_group_start & is_group_end)
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = (rank[suffixes].astype(np.int64) << 32) + rank[suffixes + width]

    lcp = np.zeros(len(symbols) - 1, np.int64)
    for width, rank, tied in reversed(rounds):
        n_matched = lcp[tied]
        lcp[tied] += width * (
            rank[suffix_array[tied] + n_matched]
            == rank[suffix_array[tied + 1] + n_matched]
        )
    return suffix_array, lcp


def find_maximal_repeats(
    lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of repeats not contained in a longer repeat, both in ascending order."""
    starts = np.flatnonzero(
        (lengths >= min_length) & (np.diff(lengths, prepend=0) >= 0)
    )
    return starts, starts + lengths[starts]


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    overlaps = np.flatnonzero(starts[1:] < ends[:-1])
    return np.delete(starts, overlaps + 1), np.delete(ends, overlaps)


def _count_symbols(texts: pa.StringArray) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    line_ids = lines.values.dictionary_encode().indices.to_numpy()
    keys = np.sort(
        ((lines.value_parent_indices().to_numpy().astype(np.int64) << 32) + line_ids)[
            is_nonblank
        ]
    )
    return np.bincount(keys[1:][np.diff(keys) == 0] >> 32, minlength=len(texts))
