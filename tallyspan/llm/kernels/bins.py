"""Harmonic bin packing of one task's documents. See Lee and Lee, "A simple on-line bin-packing algorithm", 1985."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext

from tallyspan.llm.kernels.json_tokenizer import JsonTokenizer
from tallyspan.llm.kernels.pre_tokens import get_or_build_per_worker
from tallyspan.llm.kernels.texts import iter_row_slices

ID_BYTES = 4

PIECES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)

# A sequence id stores a per-task counter in this many low bits, and the partition id in the high bits.
_COUNT_BITS = 36


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def iter_piece_lengths(n_tokens: int, capacity: int, max_waste: int) -> Iterator[int]:
    """Yield lengths that split a document so that no piece wastes more than ``max_waste`` tokens of its slot.

    A piece of size class ``k`` fits ``k`` times into a bin and occupies a slot of ``capacity // k`` tokens. If that
    would waste too much space, a piece is split off that exactly fills a slot of the next size class.
    """
    while n_tokens:
        size_class = capacity // n_tokens
        within_waste_limit = (
            size_class > 0 and capacity // size_class - n_tokens <= max_waste
        )
        length = n_tokens if within_waste_limit else capacity // (size_class + 1)
        yield length
        n_tokens -= length


class HarmonicBinPacker:
    """Online bin packer with one open bin per size class. A bin of class ``k`` closes once it holds ``k`` pieces."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: dict[int, list[DocumentPiece]] = defaultdict(list)

    def add(self, pieces: Iterable[DocumentPiece]) -> Iterator[list[DocumentPiece]]:
        """Add pieces and yield each bin as it fills."""
        for piece in pieces:
            size_class = self._capacity // piece.length
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)

    def leftovers(self) -> list[list[DocumentPiece]]:
        """Return the pieces from all open bins, repacked using first-fit decreasing."""
        bins, free_space = [], []
        for piece in sorted(
            (piece for open_bin in self._open.values() for piece in open_bin),
            key=lambda p: -p.length,
        ):
            bin_index = next(
                (i for i, free in enumerate(free_space) if piece.length <= free),
                len(bins),
            )
            if bin_index == len(bins):
                bins.append([])
                free_space.append(self._capacity)
            bins[bin_index].append(piece)
            free_space[bin_index] -= piece.length
        return bins


def pack_partition(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    max_waste: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize, split and pack the documents of one partition into ``PIECES_SCHEMA`` rows."""
    encoder = get_or_build_per_worker(tokenizer, JsonTokenizer)
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    packer = HarmonicBinPacker(capacity)
    sequence_ids = count(TaskContext.get().partitionId() << _COUNT_BITS)

    def tokenize_and_split(
        doc_ids: pa.Array, texts: pa.Array
    ) -> Iterator[DocumentPiece]:
        for doc_id, text_ids in zip(
            doc_ids.to_pylist(), encoder.encode(texts).to_pylist()
        ):
            ids, start = text_ids + eos_bytes, 0
            n_tokens = len(ids) // ID_BYTES
            for length in iter_piece_lengths(n_tokens, capacity, max_waste):
                yield DocumentPiece(
                    doc_id,
                    start,
                    length,
                    n_tokens,
                    ids[start * ID_BYTES : (start + length) * ID_BYTES],
                )
                start += length

    def to_record_batches(
        closed_bins: Iterable[list[DocumentPiece]],
    ) -> Iterator[pa.RecordBatch]:
        rows = []
        for pieces in closed_bins:
            sequence_id, offset = next(sequence_ids), 0
            for piece in pieces:
                rows.append((*piece, sequence_id, offset))
                offset += piece.length
        if rows:
            yield pa.record_batch(list(zip(*rows)), PIECES_SCHEMA)

    for docs, texts in iter_row_slices(batches):
        yield from to_record_batches(
            packer.add(tokenize_and_split(docs["doc_id"], texts))
        )
    yield from to_record_batches(packer.leftovers())
