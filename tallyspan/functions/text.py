"""Column expressions for tokenizing text and parsing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspan.functions.binding import let

# A record id consists only of an optional sign and ASCII digits.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def tokenize_words(text: Column) -> Column:
    """Split ``text`` on U+0020 spaces, without normalizing the tokens.

    Empty tokens are kept unless they are trailing. An empty string yields one empty token; null
    and all-space text yield no tokens.
    """
    trimmed = F.rtrim(text)
    return F.when((trimmed != "") | (text == ""), F.split(trimmed, " ")).otherwise(
        F.array()
    )


def term_counts(text: Column) -> Column:
    """Return the per-row term frequencies of ``text`` as an array of ``(word, n)`` structs."""

    def run_length_encode(sorted_words: Column) -> Column:
        # Out-of-bounds indices return null, so both ends of the array count as run boundaries.
        boundaries = F.filter(
            F.sequence(F.lit(0), F.size(sorted_words)),
            lambda i: ~F.get(sorted_words, i).eqNullSafe(F.get(sorted_words, i - 1)),
        )
        return let(
            boundaries,
            lambda offsets: F.transform(
                F.filter(offsets, lambda start: start < F.size(sorted_words)),
                lambda start, run_index: F.struct(
                    F.get(sorted_words, start).alias("word"),
                    (F.get(offsets, run_index + 1) - start).cast("long").alias("n"),
                ),
            ),
        )

    return let(F.sort_array(tokenize_words(text)), run_length_encode)


def parse_record_id(line: Column) -> Column:
    """Parse the first space-separated field of ``line`` as a 64-bit integer, returning null if it is invalid."""
    field = F.substring_index(line, " ", 1)
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("long"))


def parse_label(line: Column) -> Column:
    """Return the second space-separated field of ``line``, or null if only spaces follow the first."""
    return F.get(F.split(F.rtrim(line), " ", 3), 1)
