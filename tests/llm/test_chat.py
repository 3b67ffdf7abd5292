"""All conversations in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallyspan.llm import chat
from tallyspan.llm.queries import chat_digests
from tests.llm.samples import EDGE_CASE_TEXTS, with_extra_columns
from tests.support import make_df, rows

SCHEMA = "conv_id long, turn long, role string, text string"


def make_adversarial_text(rng):
    return "".join(
        rng.choices(
            [
                "<",
                "\\",
                "/",
                "turn>",
                "text>",
                "\n",
                "</turn>\n",
                "<turn>",
                "<text>",
                "🙂",
            ],
            k=6,
        )
    )


def group_sorted_turns(records):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def make_edge_case_turns():
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "x<text>y"]
    records = [
        (
            n // 6,
            rng.choice([None, 0, 1, 2, 3]),
            rng.choice(roles),
            make_adversarial_text(rng),
        )
        for n in range(300)
    ]
    records += [(None, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    records += [(-1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(301)]
    return [
        *records,
        *records[:20],
        (-2, 0, "user", "nobody answers"),
        (-3, 0, "assistant", "long " * 200_000),
    ]


def test_training_example_format(spark):
    turns = make_df(
        spark,
        SCHEMA,
        [(1, 1, "assistant", "é </turn>"), (1, 0, "user", "Hi"), (1, 2, "user", "Bye")],
    )
    text = "<turn>user<text>Hi</turn>\n<turn>assistant<text>é <\\/turn></turn>\n"
    assert rows(chat.expand_examples(turns)) == [
        (1, 2, False, text, text.index("é"), len(text) - 8, False)
    ]


def test_each_assistant_turn_yields_one_example_with_full_history(spark):
    records = make_edge_case_turns()
    examples = chat.expand_examples(
        with_extra_columns(make_df(spark, SCHEMA, records), "n_turns", "end", "written")
    )
    parsed_df = examples.select(
        "conv_id",
        chat.parse_turns(F.col("text")).alias("turns"),
        chat.extract_target_text().alias("target"),
    )
    actual = {
        (row.conv_id, len(row.turns)): (list(map(tuple, row.turns)), row.target)
        for row in parsed_df.collect()
    }
    assert examples.count() == len(actual)
    assert actual == {
        (conv_id, i + 1): (turns[: i + 1], text)
        for conv_id, turns in group_sorted_turns(records).items()
        for i, (role, text) in enumerate(turns)
        if role == "assistant"
    }


def test_digests_cover_every_turn(spark):
    def compute_digests(turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, target_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, target_text)
        )
        return len(turns), transcript_digest, len(target_text), target_digest

    records = make_edge_case_turns()
    actual = {
        row[0]: row[1:5] for row in rows(chat_digests(make_df(spark, SCHEMA, records)))
    }
    assert actual == {
        conv_id: compute_digests(turns)
        for conv_id, turns in group_sorted_turns(records).items()
    }


def test_empty_table(spark):
    assert rows(chat_digests(make_df(spark, SCHEMA, []))) == []
