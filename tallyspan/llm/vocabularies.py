"""Helpers for locating tokenizer files and broadcasting them to executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from tallyspan.llm.kernels.json_tokenizer import JsonTokenizer

# Several times the size of the largest published vocabulary file.
_MAX_FILE_BYTES = 256 << 20


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory) / name


def broadcast_file(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast a local vocabulary file for ``get_or_build_per_worker``, so executors do not need it on disk."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast({"content": Path(path).read_bytes()})


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast:
    """Validate that a JSON tokenizer can encode each pre-token independently, then broadcast its file."""
    JsonTokenizer(Path(path).read_bytes()).require_separable()
    return broadcast_file(spark, path)
