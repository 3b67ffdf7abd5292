"""Removing runs of lines that repeat anywhere in a corpus.

Texts are cut into chunks of lines where a rolling hash over the lines' hashes has a local minimum. A cut depends
only on the few lines around it, so a passage is cut alike wherever it stands and whatever is inserted before it.
At its ends, though, the cuts depend on foreign lines. So the shortest removable chunks that start and that end at
every line are compared too. These overlap, and cover a repeated passage from its first line to its last.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspan.errors import require_positive
from tallyspan.functions.binding import let
from tallyspan.llm.columns import unique_column_name, with_struct_fields
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.reuse import materialize

# These stand for a row even where ids are null or repeated. Rows that agree on them have the same text.
_ROW_KEY_COLUMNS = ["id", "version"]
_NULL_ID_SENTINEL = (1 << 63) - 1


@dataclass(frozen=True)
class ChunkingConfig:
    """How texts are cut, and which chunks may be removed."""

    # The rolling hash covers this many lines.
    window: int = 2
    # A cut has the least hash within this many lines to either side, so chunks average 2 * radius + 1 lines.
    radius: int = 1
    # Smaller chunks, such as two closing braces, repeat by chance and always stay.
    min_bytes: int = 32


def remove_duplicate_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from ``text`` every run of at least two lines and ``min_bytes`` that also starts earlier. Runs jobs.

    Earlier means by ``doc_id``, nulls last, then by line. Hashes propose what to remove, and nothing goes unless its
    bytes equal those of an earlier chunk. Runs may overlap, but the first occurrence of a line in the corpus always
    stays. Adds ``removed_lines``, an array of each unbroken removed stretch's ``first`` line, from 0, and ``n_lines``.
    Every row stays, even if nothing is left of its text. Null, empty and one-line texts do not change. Rows with the
    same id and text count as one document and get the same result.
    """
    require_positive(window=chunking.window, radius=chunking.radius)
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )
    suspects = LookupTable(
        materialize(_find_duplicate_candidates(rows, chunking)), _ROW_KEY_COLUMNS
    )
    marked = _join_candidate_chunks(rows, suspects)
    checked = LookupTable(
        materialize(_find_false_positives(marked)), _ROW_KEY_COLUMNS
    ).join(marked, "left", skewed=False)

    def goes(chunk: Column) -> Column:
        return chunk["is_copy"] & ~F.coalesce(
            F.array_contains("spared", _span_key(chunk)), F.lit(False)
        )

    spans = _merge_spans(F.filter("chunks", goes))
    removed = unique_column_name(docs, "removed")
    planned = checked.select("row", F.coalesce(spans, F.array()).alias(removed)).select(
        "row.*", removed
    )
    text = F.when(
        F.size(removed) > 0, _remove_spans(F.col("text"), F.col(removed))
    ).otherwise(F.col("text"))
    return with_struct_fields(
        planned, F.struct(text.alias("text"), F.col(removed).alias("removed_lines"))
    ).drop(removed)


def chunk_spans(lines: Column, chunking: ChunkingConfig) -> Column:
    """The chunks of an array of lines, as ``first`` and ``n_lines``. Only a text of one line has a chunk of one."""

    def rolling(hashes: Column) -> Column:
        def ending_at(_: Column, at: Column) -> Column:
            window = [
                F.coalesce(F.get(hashes, at - age), F.lit(0))
                for age in range(chunking.window)
            ]
            return reduce(
                lambda total, one: total.bitwiseXOR(one),
                map(_rotate_left, window, range(chunking.window)),
            )

        return F.transform(hashes, ending_at)

    def firsts(scores: Column) -> Column:
        def is_cut(at: Column) -> Column:
            rivals = [
                F.get(scores, at + step)
                for step in range(-chunking.radius, chunking.radius + 1)
                if step
            ]
            return (at == 0) | (
                at.between(2, F.size(lines) - 2) & (scores[at] < F.least(*rivals))
            )

        return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_cut)

    def spans(cuts: Column) -> Column:
        def span(first: Column, at: Column) -> Column:
            end = F.coalesce(F.get(cuts, at + 1), F.size(lines))
            return F.struct(first.alias("first"), (end - first).alias("n_lines"))

        return F.transform(cuts, span)

    return let(
        let(let(F.transform(lines, lambda line: F.xxhash64(line)), rolling), firsts),
        spans,
    )


def _find_minimal_spans(lines: Column, min_bytes: int) -> Column:
    """The shortest runs of at least two lines and ``min_bytes`` that start at each line, and that end at each.

    Any longer run is the union of those within it: a line too near its end to start one lies in the one ending there.
    """

    def spans(sizes: Column) -> Column:
        def shortest(at: Column, step: int) -> Column:
            def run_of(n_lines: Column, n_bytes: Column) -> Column:
                return F.struct(n_lines.alias("n_lines"), n_bytes.alias("n_bytes"))

            def longer(run: Column) -> Column:
                return run_of(
                    run["n_lines"] + 1,
                    run["n_bytes"] + 1 + F.get(sizes, at + step * run["n_lines"]),
                )

            def grown(run: Column, _: Column) -> Column:
                return F.when(run["n_bytes"] < min_bytes, longer(run)).otherwise(run)

            def placed(run: Column) -> Column:
                first = F.least(at, at + step * (run["n_lines"] - 1))
                return F.when(
                    run["n_bytes"] >= min_bytes, _make_span(first, run["n_lines"])
                )

            pair = longer(run_of(F.lit(1), sizes[at]))
            # Every further line adds a byte at least. Beyond the ends of the text, the size of a run is null.
            n_steps = F.least(
                F.greatest(min_bytes - pair["n_bytes"], F.lit(0)), F.size(sizes)
            )
            return F.aggregate(F.array_repeat(at, n_steps), pair, grown, placed)

        starting = F.transform(sizes, lambda _, at: shortest(at, 1))
        ending = F.transform(sizes, lambda _, at: shortest(at, -1))
        return F.filter(F.concat(starting, ending), lambda span: span.isNotNull())

    return let(F.transform(lines, lambda line: F.octet_length(line)), spans)


def _get_candidate_spans(lines: Column, chunking: ChunkingConfig) -> Column:
    """Both kinds of chunk, each span once. On structs instead of keys, ``array_distinct`` takes quadratic time."""
    spans = F.concat(
        chunk_spans(lines, chunking), _find_minimal_spans(lines, chunking.min_bytes)
    )
    keys = F.array_distinct(F.transform(spans, _span_key))
    return F.transform(
        keys,
        lambda key: _make_span(
            F.shiftright(key, 32).cast("int"), (key % (1 << 32)).cast("int")
        ),
    )


def _make_span(first: Column, n_lines: Column) -> Column:
    return F.struct(first.alias("first"), n_lines.alias("n_lines"))


def _span_key(span: Column) -> Column:
    return F.shiftleft(span["first"].cast("long"), 32) + span["n_lines"]


def _fingerprint(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _find_duplicate_candidates(rows: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """For each row that has any, the ``chunks`` whose hash occurs more than once. Only hashes are shuffled."""

    def hashed(lines: Column) -> Column:
        def with_hash(span: Column) -> Column:
            def if_removable(chunk: Column) -> Column:
                is_removable = (span["n_lines"] > 1) & (
                    F.octet_length(chunk) >= chunking.min_bytes
                )
                return F.when(is_removable, _fingerprint(chunk))

            return span.withField("hash", let(_chunk_text(lines, span), if_removable))

        return F.transform(_get_candidate_spans(lines, chunking), with_hash)

    chunks = rows.select(
        *_ROW_KEY_COLUMNS, F.inline(let(F.split("row.text", "\n"), hashed))
    )
    chunks = materialize(chunks.filter(F.col("hash").isNotNull()))
    place = F.struct(*_ROW_KEY_COLUMNS, "first")
    repeated = (
        chunks.groupBy("hash")
        .agg(F.min(place).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    found = LookupTable(materialize(repeated.drop("n")), ["hash"]).join(chunks)
    chunk = F.struct("first", "n_lines", (place != F.col("original")).alias("is_copy"))
    return found.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(chunk)).alias("chunks")
    )


def _join_candidate_chunks(rows: DataFrame, suspects: LookupTable) -> DataFrame:
    """All rows with their suspect ``chunks``, fit to be read twice. Rows that surely have none stay where they lie."""
    if suspects.is_small:
        return suspects.join(rows, "left")
    likely, clear = suspects.sift(rows)
    return materialize(suspects.join(likely, "left", skewed=False)).unionByName(
        clear, allowMissingColumns=True
    )


def _find_false_positives(marked: DataFrame) -> DataFrame:
    """For each row that has any, the span keys of chunks that look like copies but are the first of their bytes."""

    def with_bytes(lines: Column) -> Column:
        return F.transform(
            "chunks",
            lambda chunk: chunk.withField(
                "bytes", _chunk_text(lines, chunk).cast("binary")
            ),
        )

    chunks = marked.filter(F.col("chunks").isNotNull()).select(
        *_ROW_KEY_COLUMNS, F.inline(let(F.split("row.text", "\n"), with_bytes))
    )
    chunk = F.struct(
        *_ROW_KEY_COLUMNS,
        _span_key(F.struct("first", "n_lines")).alias("key"),
        "is_copy",
    )
    earliest = (
        chunks.groupBy("bytes").agg(F.min(chunk).alias("chunk")).select("chunk.*")
    )
    return (
        earliest.filter("is_copy")
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(F.collect_list("key").alias("spared"))
    )


def _merge_spans(spans: Column) -> Column:
    """The unbroken stretches of lines that ``spans`` cover, in order."""

    def stretches(covered: Column) -> Column:
        def edges(step: int) -> Column:
            return F.filter(
                covered,
                lambda line, at: ~F.get(covered, at + step).eqNullSafe(line + step),
            )

        return F.zip_with(
            edges(-1), edges(1), lambda first, last: _make_span(first, last - first + 1)
        )

    numbers = F.flatten(
        F.transform(spans, lambda span: _line_numbers(span["first"], span["n_lines"]))
    )
    return let(F.sort_array(F.array_distinct(numbers)), stretches)


def _chunk_text(lines: Column, span: Column) -> Column:
    return F.array_join(
        F.transform(
            _line_numbers(span["first"], span["n_lines"]), lambda at: lines[at]
        ),
        "\n",
    )


def _remove_spans(text: Column, removed: Column) -> Column:
    """The lines before, between and after the sorted ``removed`` spans."""

    def remaining(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(removed, lambda span: span["first"] + span["n_lines"]), 0
        )
        ends = F.array_append(removed["first"], F.size(lines))
        kept = F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: _line_numbers(start, end - start)
            )
        )
        return F.array_join(F.transform(kept, lambda at: lines[at]), "\n")

    return let(F.split(text, "\n"), remaining)


def _line_numbers(first: Column, n_lines: Column) -> Column:
    """Lines are fetched by number because ``slice``, inside a lambda, copies the whole array on every call."""
    return F.transform(F.array_repeat(first, n_lines), lambda start, step: start + step)


def _rotate_left(bits: Column, places: int) -> Column:
    return F.shiftleft(bits, places).bitwiseOR(F.shiftrightunsigned(bits, -places % 64))
