"""Word shingle sets, PartEnum signatures, and exact Jaccard comparison between blocks of sets.

See Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyspan.llm.kernels.forest import build_star_edges
from tallyspan.llm.kernels.texts import (
    flatten_bytes,
    splitmix64,
    iter_row_slices,
    split_words,
)

SIGNATURES_SCHEMA = "signature long, doc_id long, needed long"
BANDS_SCHEMA = "array<struct<signatures array<long>, needed long>>"
SHINGLE_SETS_SCHEMA = (
    "doc_id long, cell long, n_shingles long, digest binary, shingles binary"
)

# Minimum ratio between the maximum set sizes of consecutive bands.
_BAND_GROWTH = Fraction(3, 2)

# Multiplier on the number of parts needed to guarantee one shared signature, so that similar sets share several.
_SIGNATURE_SURPLUS_RATIO = Fraction(11, 10)

# Sets are compared as binary incidence matrices, in chunks of this many shingle columns.
_CHUNK_COLUMNS = 4096


def iter_shingle_sets(texts: pa.StringArray, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.indices.to_numpy()
    ]
    # Zero-pad each text so that shingles never cross into the next one.
    padded = np.insert(hashes, np.repeat(offsets[1:], width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        shingles = splitmix64(shingles + padded[i : i + len(shingles)])
    for start, n_words in zip(
        (offsets[:-1] + width * np.arange(len(texts))).tolist(),
        np.diff(offsets).tolist(),
    ):
        yield _sorted_unique(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )


class PartEnum:
    """Signature scheme in which any two sets with Jaccard similarity of at least ``threshold`` share a signature.

    Sets are grouped into bands by size, and a set is also signed in the next band if it could have a match there.
    Each band splits the hash range into parts, and each part into thirds. Every pair of thirds in a part forms a
    signature, so it takes two differing shingles to change all signatures of a part. Similar sets have too few
    differences for that to happen in every part.
    """

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        self._bands: list[tuple[int, int]] = []
        max_size = 1
        while max_size < 1 << 40:
            self._bands.append(
                (
                    max_size,
                    math.ceil(
                        _SIGNATURE_SURPLUS_RATIO
                        * (self._max_differences(max_size) + 1)
                        / 2
                    ),
                )
            )
            max_size = math.ceil(max_size * max(_BAND_GROWTH, 1 / threshold))

    def sign(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the set's signatures for each of its bands, with the number a similar set in that band must share."""
        size = len(shingles)
        max_differences = self._max_differences(len(shingles))
        for max_size, n_parts in self._bands:
            if 0 < size <= max_size:
                yield self._sign_in_band(shingles, max_size, n_parts, max_differences)
            if size + max_differences <= max_size:
                return

    def _max_differences(self, size: int) -> int:
        """Return the maximum Hamming distance from a set of this size to a similar set.

        The bound is reached by the largest superset that still meets the threshold.
        """
        return size * self._threshold.denominator // self._threshold.numerator - size

    @staticmethod
    def _sign_in_band(
        shingles: np.ndarray, band: int, n_parts: int, max_differences: int
    ) -> tuple[np.ndarray, int]:
        buckets = (((shingles >> 32) * (3 * n_parts)) >> 32).astype(np.intp)
        sums = np.zeros(3 * n_parts, np.uint64)
        np.add.at(sums, buckets, shingles)
        sums = sums.reshape(3, n_parts)
        nonempty = np.bincount(buckets, minlength=3 * n_parts).reshape(3, n_parts) > 0
        bucket_ids = np.arange(3 * n_parts, dtype=np.uint64) + np.uint64(band << 24)
        signatures = (sums.sum(axis=0) - sums).ravel() + bucket_ids
        # Signatures that cover no shingles match unrelated sets, so keep them only if all the others could differ.
        n_nonempty = nonempty.sum(axis=0)
        min_matches = int(np.minimum(n_nonempty, 2).sum()) - max_differences
        if min_matches > 0:
            signatures = signatures[(n_nonempty > nonempty).ravel()]
        return signatures.view(np.int64), max(min_matches, 1)


def sign_texts(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield ``SIGNATURES_SCHEMA`` rows for each text.

    When several texts in a slice share a signature, they all emit a variant salted with their smallest id, and only
    that id also emits the original. Each unsalted signature is therefore emitted once per slice, however many texts
    have it.
    """
    scheme = PartEnum(threshold)
    for docs, texts in iter_row_slices(batches):
        shingle_sets = sorted(
            zip(docs["doc_id"].to_pylist(), iter_shingle_sets(texts, width)),
            key=itemgetter(0),
        )
        band_rows = [
            (*band, doc_id)
            for doc_id, shingles in shingle_sets
            for band in scheme.sign(shingles)
        ]
        if not band_rows:
            continue
        band_signatures, min_matches, doc_ids = zip(*band_rows)
        lengths = list(map(len, band_signatures))
        signatures = np.concatenate(band_signatures)
        min_matches = np.repeat(min_matches, lengths)
        doc_ids = np.repeat(doc_ids, lengths)
        _, first_idx, inverse, counts = np.unique(
            signatures, return_index=True, return_inverse=True, return_counts=True
        )
        salts = splitmix64(
            doc_ids[first_idx].view(np.uint64) + signatures[first_idx].view(np.uint64)
        ).view(np.int64) * (counts > 1)
        representatives = first_idx[counts > 1]
        yield pa.record_batch(
            {
                "signature": signatures ^ salts[inverse],
                "doc_id": doc_ids,
                "needed": min_matches,
            }
        )
        yield pa.record_batch(
            {
                "signature": signatures[representatives],
                "doc_id": doc_ids[representatives],
                "needed": min_matches[representatives],
            }
        )


def describe_texts(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one ``SHINGLE_SETS_SCHEMA`` row per text. Shingles and digest are null for texts without a ``cell``."""
    for docs, texts in iter_row_slices(batches):
        shingle_sets = list(iter_shingle_sets(texts, width))
        has_cell = docs["cell"].is_valid().to_pylist()
        serialized = [
            shingles.tobytes() if keep and len(shingles) else None
            for shingles, keep in zip(shingle_sets, has_cell)
        ]
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [
                    shingles and xxhash.xxh3_128_digest(shingles)
                    for shingles in serialized
                ],
                pa.binary(),
            ),
            "shingles": pa.array(serialized, pa.binary()),
        }
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "cell": docs["cell"], **columns}
        )


def sign_blocks(
    batches: Iterable[pa.ListArray], threshold: Fraction
) -> Iterator[pa.ListArray]:
    """Yield one ``BANDS_SCHEMA`` value per block, holding the ``PartEnum.sign`` output for all of its sets."""
    scheme = PartEnum(threshold)
    bands_type = pa.list_(
        pa.struct({"signatures": pa.list_(pa.int64()), "needed": pa.int64()})
    )

    def sign_block(members: pa.StructArray) -> list[tuple[np.ndarray, int]]:
        _, shingles, sizes = _unpack_members(members)
        return [
            band
            for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
            for band in scheme.sign(shingle_set)
        ]

    for blocks in batches:
        yield pa.array([sign_block(block.values) for block in blocks], bands_type)


def link_tiles(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting all similar sets in each tile. If ``others`` is null, the block is self-joined."""
    for tiles in batches:
        edges = [
            _link_similar_sets(
                members.values,
                others.values if others.is_valid else members.values,
                threshold,
            )
            for members, others in zip(tiles["members"], tiles["others"])
        ]
        if edges:
            yield pa.record_batch(
                [np.concatenate(endpoints) for endpoints in zip(*edges)],
                names=["node", "root"],
            )


def _link_similar_sets(
    left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    (left_ids, left_shingles, left_sizes), (right_ids, right_shingles, right_sizes) = (
        _unpack_members(left),
        _unpack_members(right),
    )
    shared = np.intersect1d(
        _sorted_unique(left_shingles),
        _sorted_unique(right_shingles),
        assume_unique=True,
    )
    intersection_sizes = np.zeros((len(left_ids), len(right_ids)), np.int64)
    chunk_iters = _iter_incidence_chunks(
        left_shingles, left_sizes, shared
    ), _iter_incidence_chunks(right_shingles, right_sizes, shared)
    for left_chunk, right_chunk in zip(*chunk_iters):
        intersection_sizes += (left_chunk @ right_chunk.T).astype(np.int64)
    union_sizes = left_sizes[:, None] + right_sizes - intersection_sizes
    rows, columns = np.nonzero(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    return build_star_edges(left_ids[rows], right_ids[columns])


def _iter_incidence_chunks(
    shingles: np.ndarray, sizes: np.ndarray, vocab: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of sets against the sorted shingles in ``vocab``, one chunk of columns at a time."""
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(vocab), _CHUNK_COLUMNS):
        columns = vocab[start : start + _CHUNK_COLUMNS]
        in_range = np.flatnonzero((shingles >= columns[0]) & (shingles <= columns[-1]))
        column_idx = np.searchsorted(columns, shingles[in_range])
        is_match = columns[column_idx] == shingles[in_range]
        matrix = np.zeros((len(sizes), len(columns)), np.float32)
        matrix[set_idx[in_range[is_match]], column_idx[is_match]] = 1
        yield matrix


def _unpack_members(
    members: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(members.field("shingles").cast(pa.binary()))
    return (
        members.field("id").to_numpy(),
        data.view(np.uint64),
        np.diff(offsets).astype(np.int64) // 8,
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Equivalent to ``np.unique``, but several times faster on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
