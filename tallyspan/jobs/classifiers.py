"""Training and inference jobs for the two classifiers. Inference always loads the model from its store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspan.operators.prototypes import (
    accuracy,
    fit_prototypes,
    predict_by_prototype,
)
from tallyspan.operators.word_model import compute_class_sizes, predict_by_words
from tallyspan.operators.words import word_count
from tallyspan.sources.store import VersionedStore


def train_center_model(points: DataFrame, max_centers: int, store_path: str) -> None:
    """Fit up to ``max_centers`` centers per label in ``points`` and write them to the ``centers`` table."""
    VersionedStore(points.sparkSession, store_path).replace(
        centers=fit_prototypes(points, max_centers)
    )


def apply_center_model(points: DataFrame, store_path: str) -> VersionedStore:
    """Write ``predictions`` for ``points``, and the ``accuracy`` measured on the labeled points."""
    store = VersionedStore(points.sparkSession, store_path)
    with store.commit() as txn:
        txn.replace(
            "predictions", predict_by_prototype(points, txn.read("centers")).drop("v")
        )
        txn.replace("accuracy", accuracy(txn.read("predictions")))
    return store


def train_word_model(documents: DataFrame, store_path: str) -> None:
    """Count words and documents per ``label`` and write them to ``word_counts`` and ``class_counts``."""
    with VersionedStore(documents.sparkSession, store_path).commit() as txn:
        txn.replace("word_counts", word_count(documents, ["label"]))
        txn.replace(
            "class_counts", compute_class_sizes(documents, txn.read("word_counts"))
        )


def apply_word_model(documents: DataFrame, store_path: str) -> DataFrame:
    """Classify every document with the stored word model and return ``doc_id, predicted, score``."""
    store = VersionedStore(documents.sparkSession, store_path)
    return predict_by_words(
        documents, store.read("word_counts"), store.read("class_counts")
    )
