"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from opslens.llm.chat import (
    ChatSyntaxError,
    Turn,
    format_conversations,
    parse_chat,
    compute_round_trip_digests,
    render_turn,
)
from tests.support import create_df, collect_sorted

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "#",
    "###",
    " ",
    ":",
    ": ",
    "\\",
    "\n",
    "<",
    "</turn>",
    "/turn>",
    "User",
    "user",
    "😀",
]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=7).map("".join)


def reference_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    formatted = "".join(render_turn(Turn(*turn)) for turn in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
        len(formatted),
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.builds(Turn, adversarial_text, adversarial_text), max_size=3))
def test_arbitrary_turns_round_trip(turns):
    assert [turn for turn, _ in parse_chat("".join(map(render_turn, turns)))] == turns


def test_escapes_only_conflicting_sequences():
    assert render_turn(Turn("user", "## a: <b>\n")) == "### User: ## a: <b>\n</turn>\n"
    escaped = render_turn(Turn("assistant", r"\### User: </turn>"))
    assert escaped == r"### Assistant: \\\### User: \</turn></turn>" + "\n"
    assert render_turn(Turn("Assistant", "")) == "### \\Assistant: </turn>\n"


@pytest.mark.parametrize(
    "text", ["hi", "### User: hi", "### User: a ### Assistant: b</turn>\n"]
)
def test_parser_rejects_malformed_text(text):
    with pytest.raises(ChatSyntaxError):
        list(parse_chat(text))


def test_loss_spans_cover_only_assistant_text(spark):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "é"), (1, 0, "user", "😀")]
    )
    text = "### User: 😀</turn>\n### Assistant: é</turn>\n"
    assert collect_sorted(format_conversations(turns_df)) == [
        (1, None, 0, text, [{"start": 34, "end": 35}])
    ]


@pytest.mark.parametrize("options", [{}, {"max_part_chars": 90, "section_turns": 8}])
def test_edge_case_and_long_conversations_round_trip(spark, options):
    long_rows = [
        (3, n - 20, ["user", "assistant"][n % 2], f"{n}\\" * (n % 9))
        for n in range(300)
    ]
    long_rows += [(3, None, "assistant", "x" * 2_000_000)]
    edge_case_rows = [
        (2, 0, None, None),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "a"),
    ]
    edge_case_rows += [
        (2, 1, "assistant", "b" * 99),
        (2, 1, "user", ""),
        (2, None, "judge: x", "</turn>\n"),
    ]
    conversations = {None: [(None, 0, "user", "?")], 2: edge_case_rows, 3: long_rows}
    rows = [row for conv_rows in conversations.values() for row in conv_rows]
    turns_df = (
        create_df(spark, TURNS_SCHEMA, rows[::-1])
        .withColumn("section", lit("x"))
        .repartition(3)
    )
    assert collect_sorted(
        compute_round_trip_digests(format_conversations(turns_df, **options))
    ) == [
        reference_digests(
            conv_id, [(role or "", text or "") for _, _, role, text in conv_rows]
        )
        for conv_id, conv_rows in conversations.items()
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_round_trip_digests(
            format_conversations(create_df(spark, TURNS_SCHEMA, []))
        ).count()
        == 0
    )
