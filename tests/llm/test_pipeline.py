import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    make_random_text,
    with_extra_columns,
    make_documents_with_ids,
)
from tests.support import data_dir, rows

# A published test number, not a real card.
CARD_NUMBER = "4111111111111111"


def test_each_stage_produces_expected_output(spark, tmp_path):
    footer = "\n".join(make_random_text(6, seed) for seed in range(100, 130))
    texts = {
        1: f"{make_random_text(300, 1)}\n{footer}",
        2: f"{make_random_text(300, 2)}\n{footer}",
        3: f"{make_random_text(300, 1)}\n{footer}",
        4: make_random_text(200, 4),
        5: make_random_text(200, 4) + " more",
        6: f"{make_random_text(50, 6)} {CARD_NUMBER}",
        7: "spam and eggs " * 30,
        8: None,
        9: "",
        None: make_random_text(20, 9),
    }
    docs = make_documents_with_ids(spark, [*texts.items(), (6, texts[6])]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = with_extra_columns(
        docs, "kept", "removed_lines", "component_id", "pii_kinds", "length"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter(
                "n_chars != length(text) OR pii_kinds != 'pii_kinds'"
            ).isEmpty()
        )
        stage_outputs.append(dict(rows(docs, "doc_id", "text")))

    filtered, chunk_deduplicated, doc_deduplicated, pseudonymized = stage_outputs
    assert filtered == {doc_id: texts[doc_id] for doc_id in (None, 1, 2, 3, 4, 5, 6)}
    assert (
        set(chunk_deduplicated) == {None, 1, 2, 4, 5, 6}
        and chunk_deduplicated[1] == texts[1]
        and chunk_deduplicated[2].count("\n") < 8
    )
    assert doc_deduplicated == {
        doc_id: text for doc_id, text in chunk_deduplicated.items() if doc_id != 5
    }
    assert (
        CARD_NUMBER not in pseudonymized[6]
        and {**pseudonymized, 6: texts[6]} == doc_deduplicated
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert rows(pieces.filter("start = 0"), "doc_id") == [
        (None,),
        (1,),
        (2,),
        (4,),
        (6,),
    ]


def test_empty_table(spark, tmp_path):
    make_documents_with_ids(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_most_documents_are_retained_and_fully_packed(spark):
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001"))
    totals = pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("packed"))
    assert (
        totals.count() == pytest.approx(170, abs=20)
        and totals.filter("packed != doc_tokens").isEmpty()
    )
