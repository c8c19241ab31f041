"""Tests that conversation formatting round-trips losslessly for arbitrary text.

All chat turns are synthetic test data.
"""

import hashlib
import random

from playshelf.llm.chat import (
    TURN_START,
    audit_conversations,
    format_conversations,
    parse_turns,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<",
    "|",
    "\\",
    "\\n",
    "<\\|",
    "\n",
    "é😀",
    "assistant",
]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def expected_audit(turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    ]
    return len(turns), digests[0], len(loss_text), digests[1]


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é<|x"), (1, 0, "user", "😀")]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.text
        == "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\né<\\|x<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é<\\|x"]


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)

    def random_text(max_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    conversations = {
        n: [(random_text(2), random_text(9)) for _ in range(rng.randint(1, 6))]
        for n in range(300)
    }
    conversations[300] = [("assistant", "long " * 400_000)]
    rows = [
        (n, turn, *message)
        for n, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows)))
    )
    for row in formatted_df.collect():
        assert parse_turns(row.text) == conversations[row.conv_id]
        assert (
            row.text.count(TURN_START)
            == row.text.count("<|") / 2
            == len(conversations[row.conv_id])
        )
    actual = {
        row.conv_id: row[1:5] for row in audit_conversations(formatted_df).collect()
    }
    assert actual == {n: expected_audit(turns) for n, turns in conversations.items()}


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "x")] * 2 + [(None, 0, "assistant", None)]
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[("assistant", "x")] * 2,
        ("user", "last"),
    ]
    audit_df = audit_conversations(format_conversations(make_turns_df(spark, rows)))
    assert {row.conv_id: row[1:5] for row in audit_df.collect()} == {
        1: expected_audit(expected_turns),
        None: expected_audit([("assistant", "")]),
    }


def test_splits_long_conversation_into_bounded_rows(spark, large_scale_plans):
    rows = [(1, min(n, 40), "assistant", f"{n:03}") for n in range(100)]
    formatted_df = format_conversations(make_turns_df(spark, rows), turns_per_row=4)
    assert (
        max(
            len(parse_turns(text))
            for (text,) in collect_sorted_tuples(formatted_df, "text")
        )
        == 4
    )
    (audit_row,) = audit_conversations(formatted_df).collect()
    assert audit_row[1:5] == expected_audit([row[2:] for row in rows])


def test_empty_input(spark):
    assert audit_conversations(format_conversations(make_turns_df(spark, []))).isEmpty()
