"""A naive Bayes classifier made of word counts and class counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.functions.text import term_counts
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.ranking import rank_rows
from tallyspan.plans.reuse import materialize

# An occurrence outweighs the smoothing that every word gets by this factor.
_OCCURRENCE_WEIGHT = 10

# No real word contains a space. Every document gets this one, to meet classes that share no word with it.
_ALL_DOCUMENTS_TOKEN = " "

_CHUNK_SIZE = 32
_MAX_BROADCAST_WORDS = 10_000


def get_unambiguous_labels(records: DataFrame) -> DataFrame:
    """``doc_id, label`` of the ids to which the records give exactly one distinct label."""
    return (
        records.filter("label IS NOT NULL")
        .groupBy(F.col("record_id").alias("doc_id"))
        .agg(F.min("label").alias("label"), F.max("label").alias("last_label"))
        .filter("label = last_label")
        .drop("last_label")
    )


def compute_class_sizes(training: DataFrame, word_counts: DataFrame) -> DataFrame:
    """``label, n_documents, n_tokens`` from labeled documents and their counts of ``label, word, n``."""
    return (
        training.selectExpr("label", "1L AS n_documents", "0L AS n_tokens")
        .unionByName(
            word_counts.selectExpr("label", "0L AS n_documents", "n AS n_tokens")
        )
        .groupBy("label")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )


def predict_by_words(
    documents: DataFrame, word_counts: DataFrame, classes: DataFrame
) -> DataFrame:
    """``doc_id, predicted, score`` for every document, if there is a class. Runs jobs.

    A class scores the log of its share of documents plus, for each occurrence of a known word,
    ``ln((10c + 1) / (10t + V))``: ``c`` counts the word in the class, ``t`` all words in it, and ``V`` is the
    size of the vocabulary.

    Classes are scored a *chunk* at a time, as the slots of one array. The numerator is 1 for a word that a
    class lacks, so a word is joined only with the chunks in which it occurs, and with the first, which counts it.
    """
    slots = materialize(
        rank_rows(classes, [F.desc("n_tokens"), "label"]).selectExpr(
            *classes.columns,
            f"(place - 1) DIV {_CHUNK_SIZE} AS chunk",
            f"int((place - 1) % {_CHUNK_SIZE}) AS slot",
        )
    )
    placed = LookupTable(
        slots, ["label"], n_training=F.zeroifnull(F.sum("n_documents"))
    )
    n_slots = max(1, min(placed.totals.n_rows, _CHUNK_SIZE))
    weights = materialize(
        _compute_word_weights(placed.join(word_counts), slots, n_slots)
    )
    model = LookupTable(
        weights,
        ["word"],
        n_words=F.expr("count_if(chunk = 0 AND frequency IS NOT NULL)"),
    )

    marker = F.struct(
        F.lit(_ALL_DOCUMENTS_TOKEN).alias("word"), F.lit(0).cast("long").alias("n")
    )
    terms = documents.select(
        "doc_id", F.inline(F.array_append(term_counts(F.col("text")), marker))
    )
    evidence = (
        (model.join(terms) if model.is_small else _join_large_model(terms, weights))
        .groupBy("doc_id", "chunk")
        .agg(
            _build_slot_array(
                "sum(n * coalesce(get(weights, {slot}), 0))", n_slots
            ).alias("evidence"),
            F.sum("n").alias("n"),
        )
        .withColumn("n_known", F.max("n").over(Window.partitionBy("doc_id")))
    )

    prior = F.log(F.col("n_documents") / max(1, placed.totals.n_training)).alias(
        "prior"
    )
    denominator = F.log(
        _OCCURRENCE_WEIGHT * F.col("n_tokens") + model.totals.n_words
    ).alias("denominator")
    chunks = slots.groupBy("chunk").agg(
        F.collect_list(F.struct("slot", "label", prior, denominator)).alias("classes")
    )
    return (
        LookupTable(materialize(chunks), ["chunk"])
        .join(evidence)
        .groupBy("doc_id")
        .agg(F.min(F.array_min(F.transform("classes", _sortable_score))).alias("best"))
        .select("doc_id", "best.predicted", "best.score")
    )


def _compute_word_weights(
    word_counts: DataFrame, slots: DataFrame, n_slots: int
) -> DataFrame:
    """``word, chunk, weights, frequency``: the log numerators of a word, without trailing zeros."""
    numerators = _build_slot_array(
        f"ln({_OCCURRENCE_WEIGHT} * sum(if(slot = {{slot}}, n, 0)) + 1)", n_slots
    )
    own = "struct(chunk, slot, n)"
    in_first = "struct(0L AS chunk, 0 AS slot, 0L AS n)"
    entries = word_counts.selectExpr(
        "word", f"inline(if(chunk = 0, array({own}), array({own}, {in_first})))"
    )
    weights = entries.groupBy("word", "chunk").agg(
        F.slice(numerators, 1, F.max("slot") + 1).alias("weights"),
        F.sum("n").alias("frequency"),
    )
    markers = slots.filter("slot = 0").select(
        F.lit(_ALL_DOCUMENTS_TOKEN).alias("word"), "chunk"
    )
    return weights.unionByName(markers, allowMissingColumns=True)


def _join_large_model(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Join the commonest words apart. They make up most terms, which need no shuffle if those words are broadcast."""
    by_frequency = weights.filter("chunk = 0").orderBy(F.desc("frequency"), "word")
    common = LookupTable(
        materialize(by_frequency.limit(_MAX_BROADCAST_WORDS).select("word")), ["word"]
    )
    common_terms = LookupTable(materialize(common.join(weights)), ["word"]).join(terms)
    return common_terms.unionByName(
        LookupTable(weights, ["word"]).join(
            materialize(common.join(terms, "left_anti"))
        )
    )


def _build_slot_array(expression: str, n_slots: int) -> Column:
    return F.expr(
        f"array({', '.join(expression.format(slot=slot) for slot in range(n_slots))})"
    )


def _sortable_score(class_: Column) -> Column:
    """A document's score for a class, in a struct that sorts the best class first."""
    denominators = F.zeroifnull(F.col("n_known") * class_["denominator"])
    score = class_["prior"] + F.col("evidence")[class_["slot"]] - denominators
    # Scores that differ only through the order of summation are ties.
    return F.struct(
        (-F.rint(score * 1e9)).alias("rank"),
        class_["label"].alias("predicted"),
        score.alias("score"),
    )
