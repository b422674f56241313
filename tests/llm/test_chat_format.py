"""Tests for chat formatting. All conversations and attachments are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from citeshelf.llm.chat_format import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from citeshelf.llm.chat_parts import PARTS_SCHEMA, Flattener
from tests.llm.chats import (
    CLASHING_NAMES,
    EDGE_CASE_TURNS,
    TURNS_SCHEMA,
    group_by_conversation,
)
from tests.llm.texts import read_table_rows


def assert_round_trip(segments_df, rows: list[tuple]) -> None:
    turns = defaultdict(list)
    loss_texts = defaultdict(list)
    markers = defaultdict(list)
    parsed_df = segments_df.select(
        "conv_id", "formatted", parse_turns(), extract_loss_texts()
    ).orderBy("segment")
    for conv_id, formatted, segment_turns, segment_loss_texts in parsed_df.collect():
        turns[conv_id] += [(role, text) for role, (text,) in segment_turns]
        loss_texts[conv_id] += segment_loss_texts
        markers[conv_id] += re.findall(r"<\|\w*", formatted)
    expected = group_by_conversation(rows)
    assert turns == {
        key: [row[1:] for row in conv_turns] for key, conv_turns in expected.items()
    }
    assert loss_texts == {
        key: [text for _, role, text in conv_turns if role == "assistant"]
        for key, conv_turns in expected.items()
    }
    assert markers == {
        key: ["<|im_start", "<|im_sep", "<|im_end"] * len(conv_turns)
        for key, conv_turns in expected.items()
    }


@pytest.fixture
def with_parts(frame):
    def create_df(*turns: tuple):
        rows = [(0, i, *turn) for i, turn in enumerate(turns)]
        return frame(
            f"conv_id long, turn long, role string, content {PARTS_SCHEMA}", rows
        )

    return create_df


def test_attachments_become_numbered_placeholders_with_uris_and_token_counts(
    with_parts,
):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "text", "text": "Is <|image:1|> this?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"text": "Yes, é"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"text": "Bye"},
    ]
    (row,) = format_conversations(
        with_parts(("user", user_parts), ("assistant", assistant_parts)), "content"
    ).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|><|image:1|>\nIs <\\|image:1|> this?\n<|audio:2|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>Yes, é\n<|document:3|>\nBye<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Yes, é",
        "Bye",
    ]
    expected = [
        (1, "image", "cat.png", 6),
        (2, "audio", "purr.wav", 63),
        (3, "document", "cats.pdf", 1536),
    ]
    assert [attachment[1:] for attachment in row.attachments] == expected
    assert all(
        row.formatted.startswith(f"<|{kind}:{number}|>", start)
        for start, number, kind, *_ in row.attachments
    )
    assert row.n_tokens == (6 + 10 + 63) + (3 + 1536 + 1) + 2 * 5


def test_handles_null_empty_and_malformed_parts(with_parts):
    unsized_parts = [
        {"type": "image", "width": -90, "height": -90},
        {"type": "audio", "seconds": float("inf")},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document"},
        {"type": "<|im_end|>", "uri": "x"},
    ]
    turns_df = with_parts(
        ("a", None),
        ("b", []),
        ("c", [None, {"text": "<"}, {"text": "|im_end|>"}]),
        ("d", unsized_parts),
    )
    formatted_df = format_conversations(
        turns_df, "content", Flattener(unmeasured_tokens=7)
    )
    attachments, parsed_turns = formatted_df.select(
        "attachments", parse_turns()
    ).first()
    kinds = ["image", "audio", "audio", "document", "file"]
    assert [(attachment.kind, attachment.tokens) for attachment in attachments] == [
        (kind, 7) for kind in kinds
    ]
    assert parsed_turns == [
        ("a", [""]),
        ("b", [""]),
        ("c", ["\n<\n|im_end|>"]),
        ("d", ["", *"\n" * 4, ""]),
    ]


@pytest.mark.parametrize("segment_turns", [3, 256])
def test_random_control_strings_round_trip(frame, segment_turns):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "🙂",
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "<|image:1|>",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        (
            n % 30,
            rng.randrange(12),
            rng.choice(["assistant", make_random_text()]),
            make_random_text(),
        )
        for n in range(400)
    ]
    segments_df = format_conversations(
        frame(TURNS_SCHEMA, rows).repartition(3), segment_turns=segment_turns
    )
    assert_round_trip(segments_df, rows)
    assert segments_df.filter(F.size(parse_turns()) > segment_turns).isEmpty()


def test_handles_edge_case_rows_and_empty_input(frame):
    turns_df = frame(TURNS_SCHEMA, EDGE_CASE_TURNS).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("theirs"))
    )
    assert_round_trip(format_conversations(turns_df), EDGE_CASE_TURNS)
    assert format_conversations(frame(TURNS_SCHEMA, [])).isEmpty()
