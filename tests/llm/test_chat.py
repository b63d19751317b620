"""Test that formatted conversations round-trip exactly. All turns and URIs are synthetic."""

import random

from parcelproof.llm import chat
from parcelproof.llm.chat import (
    PART_SCHEMA,
    PartVisitor,
    format_conversations,
    to_text_messages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_df,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
)
INJECTION_FRAGMENTS = [
    *"<>/\\\n$é📦",
    "</turn>",
    "<turn>",
    "<role>",
    "</role>",
    "<image/>",
    "turn>",
    "$1",
]


def parse_formatted_chats(formatted) -> dict:
    parsed = formatted.selectExpr(
        "conv_id", chat.parse_turns(), chat.extract_masked_texts()
    )
    return {
        conv_id: (list(map(tuple, turns)), loss_texts)
        for conv_id, turns, loss_texts in parsed.collect()
    }


def test_formats_attachments_as_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Is <image/> a < b?"},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "text", "text": "Sí"},
    ]
    messages = make_df(
        spark, MESSAGES_SCHEMA, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    formatted = format_conversations(messages)
    (row,) = formatted.collect()
    assert row.formatted == (
        "<turn><role>user</role>Is <\\image/> a < b?\n<image/>\n<audio/></turn>\n"
        "<turn><role>assistant</role><document/>\nSí</turn>\n"
    )
    assert list(map(tuple, row.attachments)) == [
        (0, "image", "cat.png", 6),
        (0, "audio", "purr.wav", 38),
        (1, "document", "cats.pdf", 1024),
    ]
    assert row.expanded_tokens == 2 * 6 + 9 + 1 + 6 + 38 + 1024
    ((start, length),) = row.loss_spans
    assert row.formatted.encode()[start : start + length].decode() == "<document/>\nSí"
    assert_native_plan(formatted)


def test_handles_incomplete_and_unknown_parts(spark):
    parts = [
        None,
        {"type": "image", "width": -28, "height": -28},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "clip.mp4"},
        {"text": "untyped"},
    ]
    messages = make_df(
        spark,
        MESSAGES_SCHEMA,
        [(1, 0, "user", parts), (1, 1, None, None), (1, 2, "x", [])],
    )
    formatted = format_conversations(
        with_conflicting_columns(messages, "segment part content tokens"),
        PartVisitor(default_tokens=9),
    )
    expected_text = "\n<image/>\n<audio/>\n<document/>\nuntyped"
    assert parse_formatted_chats(formatted) == {
        1: ([("user", expected_text), ("", ""), ("x", "")], [])
    }
    assert [attachment.tokens for attachment in formatted.first().attachments] == [
        9,
        9,
        9,
    ]


def test_prevents_tag_injection_in_text_and_role(spark):
    rng = random.Random(1)

    def generate_injection():
        return "".join(rng.choices(INJECTION_FRAGMENTS, k=rng.randint(0, 8)))

    texts = [*EDGE_CASE_TEXTS, *(generate_injection() for _ in range(1500))]
    rows = [
        (n % 50, n, rng.choice(["assistant", generate_injection()]), t)
        for n, t in enumerate(texts)
    ]
    formatted = format_conversations(
        to_text_messages(make_df(spark, TURNS_SCHEMA, rows)), segment_turns=None
    )
    actual = parse_formatted_chats(formatted)
    for conv_id in range(50):
        turns = [(role, text or "") for _, _, role, text in rows[conv_id::50]]
        assert actual[conv_id] == (
            turns,
            [text for role, text in turns if role == "assistant"],
        )


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    ordered = [(0, "assistant", "a")] * 2 + [(0, "assistant", "b"), (0, "user", "a")]
    ordered += [(1, "assistant", ""), (None, "user", "z")]
    turns = make_df(spark, TURNS_SCHEMA, [(None, *turn) for turn in reversed(ordered)])
    formatted = format_conversations(
        to_text_messages(with_conflicting_columns(turns, "parts")), segment_turns=None
    )
    assert parse_formatted_chats(formatted) == {
        None: ([turn[1:] for turn in ordered], ["a", "a", "b", ""])
    }


def test_splits_long_conversation_into_segments(spark):
    turns = spark.range(2500).selectExpr(
        "1 conv_id", "id turn", "'user' role", "STRING(id) text"
    )
    segments = format_conversations(to_text_messages(turns)).selectExpr(
        "segment", chat.parse_turns()
    )
    actual = [
        [int(turn.text) for turn in parsed] for _, parsed in sorted(segments.collect())
    ]
    assert actual == [
        list(range(start, min(start + 1024, 2500))) for start in (0, 1024, 2048)
    ]


def test_handles_empty_input(spark):
    assert format_conversations(make_df(spark, MESSAGES_SCHEMA, [])).collect() == []
