"""Tests for chat formatting and parsing. All conversations are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sirenlake.llm import chat
from sirenlake.sources.literals import create_literal_df
from tests.support import physical_plan


def text(content: str | None) -> dict:
    return {"type": "text", "text": content}


@pytest.fixture
def turns(spark):
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
    )
    ddl = f"conv_id long, turn long, role string, parts array<struct<{fields}>>"
    extra_columns = dict.fromkeys(
        ["content", "end", "flat", "formatted", "segment"], lit("theirs")
    )
    return lambda rows: create_literal_df(
        spark, rows, StructType.fromDDL(ddl)
    ).withColumns(extra_columns)


def test_formats_parts_as_ordered_placeholders_with_uris_and_token_counts(turns):
    question = [
        text("Compare "),
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        text(" to "),
        {"type": "document", "uri": "b.pdf", "pages": 2},
        {"type": "image", "uri": "c.png"},
        {"type": "hologram", "uri": "d"},
    ]
    answer = [text("Voilà"), {"type": "audio", "uri": "e.wav", "seconds": 1.5}]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question)]

    [conversation] = chat.format_conversations(turns(rows)).collect()

    assert conversation.formatted == (
        "<|im_start|>user<|im_sep|>Compare <|image|> to <|document|><|image|><|file|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>Voilà<|audio|><|im_end|>\n"
    )
    assert conversation.attachments == [
        ("image", "a.png", 3),
        ("document", "b.pdf", 1536),
        ("image", "c.png", 256),
        ("file", "d", 256),
        ("audio", "e.wav", 38),
    ]
    assert conversation.expanded_tokens == 3 + 1536 + 256 + 256 + 38 + 2 + 1 + 2
    [(start, length)] = conversation.loss_spans
    assert (
        conversation.formatted.encode()[start : start + length].decode()
        == "Voilà<|audio|>"
    )


def test_special_tokens_are_escaped_and_text_round_trips(turns):
    fragments = [
        "",
        "<",
        "|",
        "\\",
        "<\\",
        "|im_end|>\n",
        "<|im_start|>",
        "<|image|>",
        "é😀\n",
        "$1",
    ]
    cases = list(product(fragments, repeat=3))
    rows = [
        (conv_id, turn, role, [text(a), text(b + c)])
        for conv_id, (a, b, c) in enumerate(cases)
        for turn, role in enumerate([a + b, "assistant", "assistant"])
    ]

    conversations = chat.parse_conversations(
        chat.format_conversations(turns(rows))
    ).collect()

    assert len(conversations) == len(cases)
    for conversation in conversations:
        a, b, c = cases[conversation.conv_id]
        assert conversation.turns == [
            (role, a + b + c) for role in [a + b, *["assistant"] * 2]
        ]
        assert conversation.loss_text == 2 * (a + b + c)
        assert conversation.formatted.count("<|") == 9


def test_turn_order_is_deterministic_with_nulls_ties_duplicates_and_long_texts(turns):
    long_text = "word " * 200_000
    rows = [
        (None, None, "assistant", [text("last")]),
        (None, 2, "user", [text("b")]),
        (None, 2, "user", [text("a")]),
        (None, 2, "user", [text("a")]),
        (None, 1, None, None),
        (None, 0, "assistant", [None, text(None), {"text": long_text}]),
    ]
    [conversation] = chat.parse_conversations(
        chat.format_conversations(turns(rows))
    ).collect()
    assert [turn.text for turn in conversation.turns] == [
        long_text,
        "",
        "a",
        "a",
        "b",
        "last",
    ]
    assert (
        conversation.turns[1].role == ""
        and conversation.loss_text == f"{long_text}last"
    )
    assert (
        chat.parse_conversations(chat.format_conversations(turns([]))).collect() == []
    )


def test_segments_concatenate_to_full_conversation(turns):
    turns_df = turns(
        [(1, i, ["user", "assistant"][i % 2], [text(str(i))]) for i in range(1000)]
    )
    conversation = chat.parse_conversations(chat.format_conversations(turns_df)).first()
    segments = sorted(
        chat.parse_conversations(
            chat.format_conversations(turns_df, turns_per_segment=64)
        ).collect()
    )
    assert max(len(segment.turns) for segment in segments) == 64
    assert "".join(segment.formatted for segment in segments) == conversation.formatted
    assert "".join(segment.loss_text for segment in segments) == conversation.loss_text


def test_custom_visitor_overrides_image_placeholder(turns):
    class FixedSizeImageVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return self.placeholder("picture", part, lit(576))

    turns_df = turns([(1, 0, "user", [{"type": "image", "uri": "a"}])])
    [conversation] = chat.format_conversations(
        turns_df, FixedSizeImageVisitor()
    ).collect()
    assert conversation.attachments == [("picture", "a", 576)]


def test_formatting_uses_one_shuffle_and_no_python_udfs(turns):
    plan = physical_plan(
        chat.parse_conversations(chat.format_conversations(turns([(1, 0, "user", [])])))
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert not re.search("Python|Pandas|Arrow", plan)
