import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallyspan.llm import queries
from tallyspan.llm.kernels.lengths import build_hash_table, probe_hash_table
from tallyspan.llm.kernels.pre_tokens import PreTokenCache
from tallyspan.llm.token_counts import count_tokens, build_token_count_table
from tallyspan.llm.vocabularies import resolve_vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    make_random_text,
    load_texts_by_id,
    with_extra_columns,
)
from tests.support import data_dir, physical_plan, rows


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path("byte_bpe_50k.json")


def reference_token_counts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (len((text or "").encode()), len(encoding.ids))
        for text, encoding in zip(texts, encodings)
    ]


@given(
    st.dictionaries(st.binary(min_size=1, max_size=15), st.integers(0, 15)),
    st.lists(st.binary(min_size=1)),
)
def test_hash_table_lookups_match_dict(entries, extra_keys):
    table = build_hash_table(
        pa.array(list(entries), pa.binary()), np.array(list(entries.values()))
    )
    lookup_keys = [*entries, *extra_keys, *(key + b"\0" for key in entries)]
    assert probe_hash_table(table, pa.array(lookup_keys, pa.binary())).tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


@given(
    st.lists(
        st.lists(st.text("a\0", min_size=1, max_size=30).map(str.encode), unique=True)
    )
)
def test_cache_returns_correct_values_despite_slot_collisions(batches):
    cache = PreTokenCache(lambda keys: [key[1:] * 2 for key in keys], n_slots=3)
    for keys in batches * 2:
        assert cache.look_up(pa.array(keys, pa.binary())).to_pylist() == [
            key[1:] * 2 for key in keys
        ]


def test_cache_computes_a_short_pre_token_once():
    computed = []
    keys = pa.array([b"short", b"long" * 6])
    cache = PreTokenCache(lambda missing: computed.extend(missing) or missing)
    assert cache.look_up(keys) == cache.look_up(keys) == keys
    assert computed == [b"short", b"long" * 6, b"long" * 6]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(3000),
        make_random_text(450_000, 1, vocabulary=500),
    ]
    counts_df = count_tokens(
        with_extra_columns(documents(spark, texts), "n_tokens", "n_bytes"),
        resolve_vocabulary_path(name),
    )
    actual = [row[1:] for row in rows(counts_df, "doc_id", "n_bytes", "n_tokens")]
    assert actual == reference_token_counts(resolve_vocabulary_path(name), texts)
    assert "Exchange" not in physical_plan(counts_df)


def test_lookup_table_stores_most_frequent_pre_tokens_without_changing_counts(
    spark, path, monkeypatch
):
    monkeypatch.setattr("tallyspan.llm.token_counts._FAN_IN", 2)
    texts = [
        f"{make_random_text(1, seed)} often often often twice twice"
        for seed in range(30)
    ]
    table = build_token_count_table(
        documents(spark, texts).repartition(5), path, n_entries=2
    )
    assert probe_hash_table(table, pa.array([b" often", b" twice", b"w"])).tolist() == [
        1,
        1,
        -1,
    ]
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), path, table)
    assert [
        row[1:] for row in rows(counts_df, "doc_id", "n_bytes", "n_tokens")
    ] == reference_token_counts(path, EDGE_CASE_TEXTS)


def test_empty_table_and_null_text(spark, path):
    assert rows(count_tokens(documents(spark, []), path)) == []
    assert rows(count_tokens(documents(spark, [None]), path)) == [(0, None, 0, 0)]


def test_rejects_unsupported_pre_tokenizer(spark, path, tmp_path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="does not split"):
        count_tokens(documents(spark, ["a"]), tmp_path / "prefixed.json")


def test_token_counts_query(spark, path):
    doc_ids, texts = zip(*sorted(load_texts_by_id("sf0.01").items()))
    expected = [
        (doc_id, *counts, counts[1] > 1024)
        for doc_id, counts in zip(doc_ids, reference_token_counts(path, texts))
    ]
    assert rows(queries.token_counts(spark, data_dir("sf0.01"))) == expected
