r"""Convert conversations into training examples, one per assistant turn.

A turn is serialized as ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. Within roles and texts, these three
control tags are escaped with a backslash after the ``<``, even if backslashes are already there: ``</turn>`` becomes
``<\/turn>``. This prevents text from injecting a turn, leaves everything else unchanged, and is always reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.functions.binding import let

TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"

_CONTROL_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"

# Conversations with more examples than this are split into chunks of this size and repartitioned across tasks.
_EXAMPLES_PER_CHUNK = 64


def expand_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per ``target_role`` turn, with all earlier turns as context and loss only on that turn's text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns ``conv_id``, the
    example's ``n_turns``, ``is_whole`` (whether it spans the full conversation), its ``text``, and the loss mask as
    the code point range ``[loss_start, loss_end)``. With ``keep_unanswered``, a conversation that ends in another
    role's turn produces an extra example with an empty mask, so that no turn is dropped. A conversation's examples
    stay in one partition, unless there are enough to be repartitioned across tasks, which sets ``is_dealt_out``.

    Null roles and texts are treated as empty. Turns are ordered by number, nulls last, then by role and text;
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Empty input produces no examples.
    Each example contains its full context, so a conversation must fit in a single Spark value.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), role, text
    )
    serialized_turn = F.concat(
        F.lit(TURN), escape(role), F.lit(TEXT), escape(text), F.lit(END)
    )
    turns_with_offsets = turns.select(
        "conv_id",
        F.row_number().over(turn_window).cast("long").alias("n_turns"),
        F.sum(F.length(serialized_turn))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("end"),
        F.when(role == target_role, F.length(escape(text))).alias("loss_chars"),
        serialized_turn.alias("written"),
    )

    def is_example_end(metadata: Column) -> Column:
        return metadata["loss_chars"].isNotNull() | (
            F.lit(keep_unanswered) & (metadata["n_turns"] == F.size("turns"))
        )

    turn = F.struct(F.struct("n_turns", "end", "loss_chars").alias("mark"), "written")
    conversations = (
        turns_with_offsets.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").alias("all_turns"),
            F.filter("turns.mark", is_example_end).alias("marks"),
            F.array_join("turns.written", "").alias("transcript"),
        )
    )
    is_long = F.size("marks") > _EXAMPLES_PER_CHUNK
    unsplit = conversations.filter(~is_long).withColumn("is_dealt_out", F.lit(False))
    chunks = unsplit.unionByName(
        _explode_example_chunks(conversations.filter(is_long)).withColumn(
            "is_dealt_out", F.lit(True)
        )
    )
    loss_end = F.col("end") - len(END)
    return chunks.select(
        "conv_id", "all_turns", "transcript", "is_dealt_out", F.inline("marks")
    ).select(
        "conv_id",
        "n_turns",
        (F.col("n_turns") == F.col("all_turns")).alias("is_whole"),
        F.left("transcript", F.col("end").cast("int")).alias("text"),
        (loss_end - F.coalesce("loss_chars", F.lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_dealt_out",
    )


def escape(text: Column) -> Column:
    """Escape all control tags in ``text``."""
    return F.regexp_replace(text, "<" + _CONTROL_TAG_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\" + _CONTROL_TAG_LOOKAHEAD, "<")


def parse_turns(example_text: Column) -> Column:
    """Parse an example's text into an array of structs with each turn's original ``role`` and ``text``."""

    def parse_fields(parts: Column) -> Column:
        role = F.substr(parts[0], F.lit(len(TURN) + 1))
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    serialized_turns = F.filter(F.split(example_text, END), lambda turn: turn != "")
    return F.transform(
        serialized_turns, lambda turn: let(F.split(turn, TEXT), parse_fields)
    )


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape(F.substring("text", start + 1, end - start))


def _explode_example_chunks(conversations: DataFrame) -> DataFrame:
    """Explode to one row per chunk of examples, truncate the transcript at the chunk's end, and repartition."""
    chunk_starts = F.sequence(F.lit(1), F.size("marks"), F.lit(_EXAMPLES_PER_CHUNK))
    chunks = conversations.withColumn(
        "marks",
        F.explode(
            F.transform(
                chunk_starts, lambda start: F.slice("marks", start, _EXAMPLES_PER_CHUNK)
            )
        ),
    )
    prefix_length = F.element_at("marks", -1)["end"].cast("int")
    return chunks.withColumn(
        "transcript", F.left("transcript", prefix_length)
    ).repartition("conv_id", prefix_length)
