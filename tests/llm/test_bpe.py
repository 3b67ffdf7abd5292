import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspan.llm import bpe, queries
from tallyspan.llm.kernels.prefix_bpe import (
    SPLIT_PATTERN,
    PrefixTable,
    TextEncoder,
    Vocabulary,
    parse_ranks,
)
from tallyspan.llm.vocabularies import resolve_vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    make_random_text,
    load_texts_by_id,
    with_extra_columns,
)
from tests.support import data_dir, make_df, physical_plan, rows


@pytest.fixture(scope="module")
def ranks():
    return resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    token_ranks = parse_ranks(ranks.read_bytes())
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    ).encode_ordinary


def merge_by_rank(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=12), max_size=4),
)
def test_prefix_table_matches_reference_for_any_ranking(tokens, pieces):
    token_ranks = {
        token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])
    }
    appended = PrefixTable(Vocabulary(token_ranks))
    rewritten = PrefixTable(Vocabulary(token_ranks))
    prefix = b""
    for piece in map(str.encode, pieces):
        prefix += piece
        appended.append(piece)
        rewritten.rewrite(piece)
        assert appended.ids() == merge_by_rank(prefix, token_ranks)
        assert rewritten.ids() == merge_by_rank(piece, token_ranks)


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(3000),
        make_random_text(400_000, 1, vocabulary=500),
    ]
    result = bpe.decode(
        bpe.encode(
            with_extra_columns(documents(spark, texts), "ids", "decoded"), ranks
        ),
        ranks,
    )
    expected = [
        (doc_id, library(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert rows(result, "doc_id", "ids", "decoded") == expected
    assert (
        rows(bpe.round_trip(documents(spark, texts), ranks), "doc_id", "ids", "decoded")
        == expected
    )
    assert "Exchange" not in physical_plan(result)


def test_pretokenization_matches_tiktoken_for_every_character(ranks, library):
    # The omitted Unicode planes have no letters, digits or spaces. A contraction stays intact only after one of those.
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f" {char}'s" for char in characters[i : i + 256])
        for i in range(0, len(characters), 256)
    ]
    encoded = TextEncoder(ranks.read_bytes()).encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[1])) for text, ids in zip(texts, encoded) if ids != library(text)
    ] == []


def test_incremental_edits_match_full_reencoding(ranks, library):
    encoder = TextEncoder(ranks.read_bytes())
    rng = random.Random(0)
    for text, inserted in zip(
        make_fuzz_texts(4000, seed=1), make_fuzz_texts(4000, seed=2)
    ):
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        inserted = inserted[: rng.randrange(4)]
        byte_range = len(text[:start].encode()), len(text[:end].encode())
        edited = encoder.edit(
            np.array(library(text), np.int32), *byte_range, inserted.encode()
        )
        assert edited.tolist() == library(text[:start] + inserted + text[end:])


def test_append_and_edit(spark, ranks, library):
    values = [
        (0, "some inter", "national news"),
        (1, None, "new"),
        (2, "as it was", None),
    ]
    encoded = bpe.encode(
        make_df(spark, "doc_id long, text string, more string", values), ranks
    )
    appended = rows(bpe.append(encoded, ranks, F.col("more")), "doc_id", "ids")
    assert appended == [
        (doc_id, library((text or "") + (suffix or "")))
        for doc_id, text, suffix in values
    ]
    edited = rows(
        bpe.edit(encoded, ranks, F.lit(3), F.lit(5), F.lit("X")), "doc_id", "ids"
    )
    assert edited == list(enumerate(map(library, ["somXinter", "X", "as X was"])))


def test_decode_null_empty_and_invalid_ids(spark, ranks):
    assert rows(
        bpe.decode(make_df(spark, "ids array<int>", [(None,), ([],)]), ranks), "decoded"
    ) == [(b"",), (b"",)]
    assert rows(bpe.decode(bpe.encode(documents(spark, []), ranks), ranks)) == []
    with pytest.raises(Exception, match="not in the vocabulary"):
        rows(bpe.decode(make_df(spark, "ids array<int>", [([1, None],)]), ranks))


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        parse_ranks(base64.b64encode(b"a") + b" 0\n")


def test_round_trip_query_matches_tiktoken(spark, library):
    def compute_digests(text):
        ids = library(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in sorted(load_texts_by_id("sf0.01").items())
    ]
    assert rows(queries.bpe_round_trip(spark, data_dir("sf0.01"))) == expected
