"""Tests for conversation formatting and round-trip parsing. All turns are synthetic test data."""

import random

from pyspark.sql.functions import array, col, lit

from furrow.llm.chat import (
    PART_FIELDS,
    content_part,
    digest_conversations,
    format_conversations,
    read_turns,
    extract_span_text,
)
from tests.llm.corpus import sha256

PART_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PART_FIELDS.items())
TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def make_part(part_type: str | None, **fields) -> dict:
    return {"type": part_type, **fields}


def test_attachments_become_numbered_placeholders(frame):
    user_parts = [
        make_part("text", text="😀 <image 1>?"),
        make_part("image", uri="a.png", width=57, height=28),
        make_part("AUDIO", uri="b.wav", seconds=1.5),
    ]
    pdf_part = make_part("document", uri="c.pdf", pages=2)
    assistant_parts = [
        make_part(None, text="See"),
        pdf_part,
        make_part("text", text="!"),
    ]
    turns_df = frame(
        TURNS_SCHEMA, [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<turn user>\n😀 &lt;image 1&gt;?<image 1><audio 2></turn>\n"
        "<turn assistant>\nSee<document 3>!</turn>\n"
    )
    assert [
        (a.kind, a.uri, a.tokens, row.text[a.start : a.end]) for a in row.attachments
    ] == [
        ("image", "a.png", 3, "<image 1>"),
        ("audio", "b.wav", 38, "<audio 2>"),
        ("document", "c.pdf", 2048, "<document 3>"),
    ]
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["See", "!"]
    assert (row.n_turns, row.n_tokens) == (2, 4 + 3 + 1 + 1 + 3 + 38 + 2048)


def test_arbitrary_text_round_trips_across_segments(frame):
    rng = random.Random(0)
    fragments = [
        "</turn>\n",
        "<turn user>\n",
        "&lt;",
        "&amp;",
        "&",
        "\\",
        ">\n",
        "😀",
        "\n",
        "a",
        " ",
    ]
    roles = ["user", "assistant", ">\nassistant"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(300)
    ]
    turns.append(("assistant", "long <text> " * 50_000))
    turns_df = frame(
        "turn long, role string, said string", [(n, *t) for n, t in enumerate(turns)]
    )
    turns_df = turns_df.withColumns(
        {"conv_id": lit(1), "parts": array(content_part("text", text=col("said")))}
    )
    formatted_df = format_conversations(turns_df, segment_turns=64).orderBy("segment")
    text_col = col("text")
    parsed = formatted_df.select(
        read_turns(text_col), extract_span_text(col("loss_spans"), text_col)
    ).collect()
    assert len(parsed) == 5
    assert [tuple(turn) for segment, _ in parsed for turn in segment] == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert "".join(loss_text for _, loss_text in parsed) == assistant_text


def test_handles_nulls_ties_and_column_name_collisions(frame):
    text_parts = [[make_part("text", text=text)] for text in ("b", "a", None)]
    malformed_parts = [
        None,
        make_part("video"),
        make_part("audio", seconds=float("nan")),
        make_part("image", width=-4),
    ]
    rows = [
        (None, 0, "user", text_parts[0]),
        (None, 0, "user", text_parts[1]),
        (None, 0, "user", text_parts[1]),
        (None, None, "user", text_parts[2]),
        (None, -1, None, None),
        (None, 2, "user", malformed_parts),
    ]
    turns_df = frame(TURNS_SCHEMA, rows).selectExpr(
        "*", "0 AS text", "0 AS segment", "0 AS pieces"
    )
    (segment,) = format_conversations(turns_df).collect()
    assert segment.text == (
        "<turn >\n</turn>\n" + "<turn user>\na</turn>\n" * 2 + "<turn user>\nb</turn>\n"
        "<turn user>\n<document 1><audio 2><image 3></turn>\n<turn user>\n</turn>\n"
    )
    assert [attachment.tokens for attachment in segment.attachments] == [1024, 1, 1]
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_segment_size_is_bounded_with_duplicate_or_null_turn_numbers(
    frame, many_partitions
):
    hot_keys = [(1, 0), (1, None), (None, 3)]
    turns = [(*key, f"{n // 2:03}") for key in hot_keys for n in range(100)] + [
        (2, 0, "alone")
    ]
    turns_df = frame(
        TURNS_SCHEMA,
        [(c, t, "user", [make_part("text", text=text)]) for c, t, text in turns],
    )
    formatted_df = format_conversations(turns_df.repartition(5), segment_turns=16)
    segments_df = formatted_df.withColumn("turns", read_turns(col("text"))).orderBy(
        "segment"
    )
    rows = segments_df.collect()
    assert len(rows) == 13 + 7 + 1 and max(row.n_turns for row in rows) == 16
    for conv_id in (1, 2, None):
        parsed_texts = [
            turn.text for row in rows if row.conv_id == conv_id for turn in row.turns
        ]
        assert parsed_texts == [
            text for turn_conv_id, _, text in turns if turn_conv_id == conv_id
        ]


def test_placeholder_numbering_continues_across_segments(frame):
    turn_keys = [(1, turn) for turn in range(300)] + [(2, 0), (2, 1000)]
    turns_df = frame(
        TURNS_SCHEMA,
        [(*key, "user", [make_part("image", uri=f"{key[1]}")]) for key in turn_keys],
    )
    formatted_df = format_conversations(turns_df)
    *long_conv_rows, short_conv_row = formatted_df.orderBy(
        "conv_id", "segment"
    ).collect()
    placeholders = [
        (a.uri, row.text[a.start : a.end])
        for row in long_conv_rows
        for a in row.attachments
    ]
    assert len(long_conv_rows) == 3 and placeholders == [
        (f"{n}", f"<image {n + 1}>") for n in range(300)
    ]
    assert (
        short_conv_row.text
        == "<turn user>\n<image 1></turn>\n<turn user>\n<image 2></turn>\n"
    )
    full_text = "".join(f"user\n<image {n + 1}>\n" for n in range(300))
    assert digest_conversations(formatted_df).orderBy("conv_id").first()[1:3] == (
        300,
        sha256(full_text),
    )
