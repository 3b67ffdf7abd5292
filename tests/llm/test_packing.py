import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyspan.llm import queries
from tallyspan.llm.kernels.bins import (
    HarmonicBinPacker,
    DocumentPiece,
    iter_piece_lengths,
)
from tallyspan.llm.packing import assemble_sequences, pack_documents
from tallyspan.llm.vocabularies import resolve_vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    make_random_text,
    load_texts_by_id,
    with_extra_columns,
    make_documents_with_ids,
)
from tests.support import data_dir, physical_plan, rows


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path("word_bpe_49k.json")


def reference_token_ids(tokenizer_path, id_text_pairs):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in id_text_pairs
    }


def check_sequence_lengths(pieces, capacity):
    """Assert that sequences are contiguous and within capacity, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@given(st.integers(1, 10_000), st.integers(1, 2048), st.integers(0, 64))
def test_unused_space_per_slot_is_within_max_waste(n_tokens, capacity, max_waste):
    lengths = list(iter_piece_lengths(n_tokens, capacity, max_waste))
    assert sum(lengths) == n_tokens
    assert all(
        0 <= capacity // (capacity // length) - length <= max_waste
        for length in lengths
    )


@given(st.lists(st.integers(1, 12), max_size=80))
def test_closed_bin_piece_count_matches_size_class(lengths):
    packer = HarmonicBinPacker(12)
    closed_bins = list(
        packer.add(
            DocumentPiece(doc_id, 0, length, length, b"")
            for doc_id, length in enumerate(lengths)
        )
    )
    assert all(
        {12 // piece.length for piece in pieces} == {len(pieces)}
        for pieces in closed_bins
    )
    all_bins = [*closed_bins, *packer.leftovers()]
    assert sorted(piece.doc_id for pieces in all_bins for piece in pieces) == list(
        range(len(lengths))
    )
    assert all(sum(piece.length for piece in pieces) <= 12 for pieces in all_bins)


def test_every_token_is_packed_exactly_once(spark, path):
    texts = [*EDGE_CASE_TEXTS, *make_fuzz_texts(1500), make_random_text(20_000, 1)]
    docs = with_extra_columns(
        documents(spark, texts), "start", "length", "offset", "ids"
    )
    packed_df = pack_documents(docs, path, capacity=64, end_id=1, max_waste=2)
    pieces = packed_df.toArrow().to_pylist()
    expected = reference_token_ids(path, enumerate(texts))
    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(reassembled[piece["doc_id"]]) and piece[
            "doc_tokens"
        ] == len(expected[piece["doc_id"]])
        reassembled[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert reassembled == expected
    check_sequence_lengths(pieces, 64)
    assert "Exchange" not in physical_plan(packed_df)


def test_packs_and_assembles_null_and_duplicate_rows(spark, path):
    docs = make_documents_with_ids(
        spark, [(None, "a b"), (7, None), (7, None)]
    ).coalesce(1)
    pieces = pack_documents(docs, path, capacity=8, end_id=1, max_waste=8)
    assert rows(pieces, "doc_id", "start", "length") == [
        (None, 0, 3),
        (7, 0, 1),
        (7, 0, 1),
    ]
    ((token_ids, lengths),) = rows(
        assemble_sequences(pieces, 8, pad_id=300), "ids", "lengths"
    )
    assert np.frombuffer(token_ids, "<u4").tolist() == [
        *reference_token_ids(path, [(0, "a b")])[0],
        1,
        1,
        300,
        300,
        300,
    ]
    assert lengths == [3, 1, 1]
    assert rows(pack_documents(documents(spark, []), path, 8, 1)) == []


def test_packed_pieces_query(spark, path):
    token_ids_by_doc = reference_token_ids(path, load_texts_by_id("sf0.01").items())
    pieces = queries.packed_pieces(spark, data_dir("sf0.01")).toArrow().to_pylist()
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    lengths = check_sequence_lengths(pieces, 2048)
    assert (
        sum(lengths)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.98 * 2048 * len(lengths)
    )
