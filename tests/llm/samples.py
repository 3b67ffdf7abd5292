"""Sample texts and DataFrames shared by the tests. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_df, run_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n",
    "one",
    "one",
    "It's  2048x (don't)   'S 'll e.g.\n\n  a_b 3.5%  ",
    "no break   wide　   \x85 line \x1c\x1f \x00 nul",
    "café café ΣΟΦΟΣ İstanbul ß ≮ naïve's",
    "日本語のテキスト、句読点。🙂🙃 𝐙ed",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>x <|ENDOFTEXT|> <|endoftext",
    "a" * 5000 + " " * 300 + "=" * 777 + "1" * 300,
]

_TEXT_FRAGMENTS = [
    *"aabetT's  \n\t.,!-_09",
    "'ll",
    "  ",
    "é",
    "ß",
    " ",
    " ",
    "́",
    "日",
    "🙂",
    "\x00",
    "<|endoftext|>",
]


def make_fuzz_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short random texts that exercise every pairing of adjacent character classes."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    ]


def make_random_text(n_words: int, seed: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, pairs) -> DataFrame:
    return make_df(spark, "doc_id long, text string", pairs)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus columns with edge-case names or types."""
    string_columns = {
        name: F.lit(name)
        for name in ("row", "_row", "_salt", "_fields", "count", "hash", "a.b", *names)
    }
    return df.withColumns(
        {**string_columns, "tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def load_texts_by_id(scale: str) -> dict[int, str]:
    table = run_sql("SELECT doc_id, text FROM documents", data_dir(scale))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
