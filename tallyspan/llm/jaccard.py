"""Exact groups of near-duplicate documents, by the Jaccard similarity of their word shingles.

1. Every text is reduced to PartEnum signatures. One that shares too few of them with all others has no partner.
2. The remaining texts keep their shingle sets, equal sets only once, packed in bounded blocks of likely partners.
3. Where likely partners fill several blocks, these are compared along a tree and packed again by component.
4. Blocks that share one of their sets' rarer signatures are compared exactly, unless they lie in one component
   already. So a huge group costs about its size times its stragglers, and only spanning links leave a task.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.llm.columns import map_batches
from tallyspan.llm.components import with_components
from tallyspan.llm.kernels.forest import LINKS_SCHEMA
from tallyspan.llm.kernels.shingles import (
    BANDS_SCHEMA,
    SHINGLE_SETS_SCHEMA,
    SIGNATURES_SCHEMA,
    describe_texts,
    link_tiles,
    sign_blocks,
    sign_texts,
)
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.reuse import materialize, materialize_and_release
from tallyspan.settings import BLOCK_BYTES

# However small the sets, a block holds about this many at most, which bounds the matrix of their similarities.
_BLOCK_SETS = 1024

# In the tree over the blocks of a large cell, a block has this many children.
_BRANCHES = 8


def group_by_jaccard_similarity(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """For every row, ``doc_id``, ``n_shingles``, and the smallest id that links reach as ``component_id``. Runs jobs.

    Words are runs between ASCII white space, with A to Z in lower case. Two documents link if their sets of shingles,
    held as 64-bit hashes, have a similarity of at least ``threshold``. A text with too few words is one shingle. A
    null or blank text has none and links with nothing. Rows with the same id are one document with the links of all
    its texts. A row without id links with nothing and has a null component. Other columns are ignored.
    """
    require_positive(shingle_words=shingle_words)
    if not 0.01 <= threshold <= 1:
        raise ValueError(f"threshold must be between 0.01 and 1, got {threshold}")
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    suspects = LookupTable(
        materialize(_find_candidates(texts, shingle_words, similarity)), ["doc_id"]
    )
    marked = suspects.join_sparse(texts, "left")
    described = materialize(
        marked.mapInArrow(
            partial(describe_texts, width=shingle_words), SHINGLE_SETS_SCHEMA
        )
    )
    links = _build_similarity_edges(
        described.filter(F.col("digest").isNotNull()), similarity
    )
    return with_components(described.select("doc_id", "n_shingles"), "doc_id", links)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row of each of the ``jaccard_groups``, that with the smallest id, and all rows without an id. Runs jobs.

    Columns are unchanged. Of several rows with that id, one with the least text stays.
    """
    groups = group_by_jaccard_similarity(docs, shingle_words, threshold).filter(
        F.col("doc_id").isNotNull()
    )
    fates = groups.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")
    ).count()
    exceptions = materialize(fates.filter("NOT stays OR count > 1").drop("count"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    single = LookupTable(exceptions.select("doc_id"), ["doc_id"]).join_sparse(
        rows, "left_anti"
    )
    repeated = LookupTable(
        exceptions.filter("stays").select("doc_id"), ["doc_id"]
    ).join_sparse(rows, "left_semi")
    least = repeated.groupBy("doc_id").agg(
        F.min_by("row", F.struct("row.text")).alias("row")
    )
    return single.unionByName(least).select("row.*")


def _find_candidates(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """The ids that may have a partner, each with a ``cell``: a guess at its group, which only guides the packing.

    The hub of a signature is its smallest id. A text follows the hub at which it has shared enough to have a partner.
    """
    signing = partial(sign_texts, width=shingle_words, threshold=threshold)
    signatures = texts.filter(F.col("doc_id").isNotNull()).mapInArrow(
        signing, SIGNATURES_SCHEMA
    )
    alike = Window.partitionBy("signature")
    shared = signatures.withColumns(
        {"hub": F.min("doc_id").over(alike), "n": F.count("*").over(alike)}
    ).filter("n > 1")
    so_far = F.sum("count").over(Window.partitionBy("doc_id", "needed").orderBy("hub"))
    by_hub = (
        shared.groupBy("doc_id", "needed", "hub")
        .count()
        .repartition("doc_id")
        .withColumn("n_shared", so_far)
    )
    hubs = materialize_and_release(
        by_hub.filter("n_shared >= needed")
        .groupBy("doc_id")
        .agg(F.min("hub").alias("hub"))
    )
    return with_components(hubs.select("doc_id"), "doc_id", hubs).withColumnRenamed(
        "component_id", "cell"
    )


def _build_similarity_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Links that connect exactly the documents that all links between ``sets`` connect."""
    share = F.greatest(
        8 * F.min("n_shingles") / BLOCK_BYTES.of(sets.sparkSession),
        F.lit(1 / _BLOCK_SETS),
    )
    firsts = [
        F.min("doc_id").alias("id"),
        F.min("cell").alias("cell"),
        share.alias("block_share"),
    ]
    distinct = materialize(sets.groupBy("digest").agg(*firsts))
    copies = LookupTable(distinct.select("digest", "id"), ["digest"]).join(
        sets.select("digest", "doc_id")
    )
    links = copies.select("doc_id", "id")

    layout = _assign_blocks(distinct.withColumn("component_id", F.col("id")))
    crowds = layout.filter("n_parts > 1")
    if not crowds.isEmpty():
        tree = crowds.select(
            "block", F.xxhash64("cell", F.expr(f"part DIV {_BRANCHES}")).alias("other")
        )
        known = materialize(
            _compare(
                _build_blocks(sets, crowds), tree.filter("block != other"), threshold
            )
        )
        layout = _assign_blocks(_regroup_by_component(distinct, known))
        links = links.union(known)
    blocks = _build_blocks(sets, layout)
    return links.union(
        _compare(
            blocks,
            _find_unconnected_block_pairs(_build_block_signatures(blocks, threshold)),
            threshold,
        )
    )


def _assign_blocks(distinct: DataFrame) -> DataFrame:
    """Add a ``block`` to each distinct set. A cell gets as many, ``n_parts``, as its size needs."""
    parted = _with_part_counts(distinct, "cell").withColumn(
        "part", F.pmod(F.xxhash64("digest"), F.col("n_parts"))
    )
    return parted.withColumn("block", F.xxhash64("cell", "part"))


def _with_part_counts(distinct: DataFrame, key: str) -> DataFrame:
    large = (
        distinct.groupBy(key)
        .agg(F.ceil(F.sum("block_share")).alias("n_parts"))
        .filter("n_parts > 1")
    )
    return (
        LookupTable(materialize(large), [key])
        .join(distinct, "left")
        .fillna({"n_parts": 1})
    )


def _regroup_by_component(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """The sets with their ``component_id``. A component that exceeds a block gets a cell of its own."""
    labeled = _with_part_counts(
        materialize(with_components(distinct, "id", links)), "component_id"
    )
    cell = F.when(F.col("n_parts") > 1, F.xxhash64("component_id")).otherwise(
        F.col("cell")
    )
    return labeled.withColumn("cell", cell).drop("n_parts")


def _build_blocks(sets: DataFrame, layout: DataFrame) -> DataFrame:
    """A row per block: its ``members``, and a ``label`` that blocks share only if they lie wholly in one component."""
    places = LookupTable(
        layout.select("digest", "id", "block", "component_id"), ["digest", "id"]
    )
    placed = places.join_sparse(
        sets.select("digest", F.col("doc_id").alias("id"), "shingles")
    )
    is_pure = F.min("component_id") == F.max("component_id")
    label = F.struct(
        is_pure.alias("is_pure"),
        F.when(is_pure, F.min("component_id")).otherwise(F.col("block")),
    )
    members = F.collect_set(F.struct("id", "shingles"))
    return materialize(
        placed.groupBy("block").agg(members.alias("members"), label.alias("label"))
    )


def _build_block_signatures(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Signatures that bring all partners together, with a row for each ``block`` and its ``label``.

    A set must share several signatures with a partner, so it can spare all but one of that number. It spares those in
    the most blocks, which come from boilerplate. Of signatures that are left in the very same blocks, one is enough.
    """
    bands = map_batches(
        partial(sign_blocks, threshold=threshold), BANDS_SCHEMA, "members"
    )
    signed = materialize(blocks.select("block", "label", bands.alias("bands")))
    in_blocks = signed.select(
        F.explode(F.array_distinct(F.flatten("bands.signatures"))).alias("signature")
    )
    frequencies = LookupTable(
        materialize(in_blocks.groupBy("signature").count().filter("count > 1")),
        ["signature"],
    )

    each_band = signed.select(
        "block", "label", F.posexplode("bands").alias("at", "band")
    )
    each = each_band.select(
        "block",
        "label",
        "at",
        "band.needed",
        F.explode("band.signatures").alias("signature"),
    )
    commonest_first = Window.partitionBy("block", "at").orderBy(
        F.desc("count"), "signature"
    )
    ranked = frequencies.join(each).withColumn(
        "rank", F.row_number().over(commonest_first)
    )
    rarer = materialize(
        ranked.filter("rank >= needed").select("signature", "block", "label").distinct()
    )

    span = [
        F.min("block").alias("first"),
        F.count("*").alias("n_blocks"),
        F.bit_xor("block").alias("blocks"),
    ]
    spans = rarer.groupBy("signature").agg(*span).filter("n_blocks > 1")
    distinct = spans.groupBy("first", "n_blocks", "blocks").agg(
        F.min("signature").alias("signature")
    )
    return materialize(
        LookupTable(materialize(distinct.select("signature")), ["signature"]).join(
            rarer
        )
    )


def _find_unconnected_block_pairs(signatures: DataFrame) -> DataFrame:
    """Blocks with a common signature and different labels. Those of its commonest label are never paired up."""
    commonest = signatures.groupBy("signature", "label").count().groupBy("signature")
    majorities = LookupTable(
        materialize(commonest.agg(F.max_by("label", "count").alias("majority"))),
        ["signature"],
    )
    outsiders = majorities.join(signatures).filter("label != majority")
    outsiders = materialize(
        outsiders.selectExpr("signature", "block AS other", "label AS other_label")
    )
    pairs = (
        LookupTable(outsiders, ["signature"])
        .join(signatures)
        .filter("label != other_label")
    )
    return pairs.select(
        F.least("block", "other").alias("block"),
        F.greatest("block", "other").alias("other"),
    )


def _compare(blocks: DataFrame, tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """The links within every block, and between the two blocks of every tile."""
    sides = tiles.distinct().select(
        F.struct("*").alias("tile"), F.explode(F.array("block", "other")).alias("block")
    )
    sent = LookupTable(materialize(sides), ["block"]).join_sparse(
        blocks.select("block", "members")
    )
    pairs = (
        sent.repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list("members").alias("pair"))
    )
    between = pairs.select(
        F.get("pair", 0).alias("members"), F.get("pair", 1).alias("others")
    )
    within = blocks.filter("NOT label.is_pure").select("members")
    both = between.unionByName(within, allowMissingColumns=True)
    return both.mapInArrow(partial(link_tiles, threshold=threshold), LINKS_SCHEMA)
