"""Test that formatted conversations parse back to their input turns. All turns are synthetic."""

import pytest
from pyspark.sql.functions import col

from playmart.llm import chat
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    has_python_udf,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

TEMPLATE = chat.ChatTemplate()


def make_text_turns(spark, rows):
    turns = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    return turns.withColumn("parts", chat.text_parts(col("text")))


def make_typed_turns(spark, rows):
    return make_df(
        spark,
        f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>",
        rows,
    )


def summarize_turns(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), digest(transcript), len(loss_text), digest(loss_text)


def summaries(segments):
    return {
        row[0]: tuple(row[1:5])
        for row in chat.compute_conversation_digests(segments).collect()
    }


def test_formats_attachments_as_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "😀 Compare "},
        {"type": "image", "uri": "a.png", "width": 280, "height": 57},
        {"type": "image", "uri": "b.png", "width": 2688, "height": 1344},
        {"type": "text", "text": " with <|image|>"},
        {"type": "audio", "uri": "c.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "d.pdf", "pages": 3},
    ]
    turns = make_typed_turns(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    (row,) = chat.format_conversations(turns).collect()
    assert row.text == (
        "<s><|turn|>user<|content|>😀 Compare <|image|><|image|> with <\\|image|><|audio|></s>"
        "<|turn|>assistant<|content|>See <|document|></s>"
    )
    assert [(part.uri, part.tokens) for part in row.attachments] == [
        ("a.png", 10 * 3),
        ("b.png", 48 * 24),
        ("c.wav", 38),
        ("d.pdf", 768),
    ]
    assert all(
        row.text.startswith(f"<|{part.type}|>", part.start) for part in row.attachments
    )
    assert row.attachment_tokens == 30 + 1152 + 38 + 768
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "See <|document|>"
    ]


def test_uses_defaults_for_missing_sizes_types_and_parts(spark):
    parts = [
        {"type": "image", "width": -1},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document"},
        None,
        {"type": "hologram", "text": "</"},
        {"text": "s>"},
    ]
    turns = make_typed_turns(
        spark, [(1, 0, "user", parts), (1, 1, None, None), (1, 2, "user", [])]
    )
    (row,) = chat.format_conversations(turns).collect()
    assert [(part.uri, part.tokens) for part in row.attachments] == [
        (None, tokens) for tokens in (256, 750, 256)
    ]
    assert (
        "<|document|><\\/s></s>" in row.text
        and row.text.count("</s>") == row.n_turns == 3
    )


def test_escapes_control_tokens_in_text_and_roles(spark, pick):
    fragments = [
        *TEMPLATE.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "|turn|>",
        "\n",
        "$1",
        "😀",
    ]

    def make_adversarial_text():
        return "".join(pick.choices(fragments, k=pick.randrange(8)))

    conversations = {
        conv_id: [
            (
                pick.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted = chat.format_conversations(make_text_turns(spark, rows))
    assert summaries(formatted) == {
        conv_id: summarize_turns(turns) for conv_id, turns in conversations.items()
    }
    for row in formatted.collect():
        assert [row.text.count(marker) for marker in ("<s>", "</s>", "[INST]")] == [
            1,
            5,
            0,
        ]


def test_orders_turns_with_nulls_ties_duplicates_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "long </s> " * 100_000]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    rows += [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
    ]
    rows += [(None, 5, None, "z"), (None, 5, "user", "a")]
    assert summaries(
        chat.format_conversations(
            with_conflicting_columns(make_text_turns(spark, rows))
        )
    ) == {
        1: summarize_turns([("assistant", text or "") for text in texts]),
        None: summarize_turns(
            [("", "z"), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
    }


def test_splits_long_conversation_into_segments_losslessly(spark):
    rows = [(1, i * 1000, ("user", "assistant")[i % 2], str(i)) for i in range(45)]
    rows += [(1, 7, "assistant", "again")] * 50 + [(2, 0, "user", "short")]
    turns = make_text_turns(spark, rows).repartition(5)
    unsegmented, segmented = (
        chat.format_conversations(turns, turns_per_segment=size) for size in (100, 10)
    )
    segments = segmented.filter("conv_id = 1").orderBy("segment").collect()
    assert [(row.segment, row.n_turns) for row in segments] == list(
        enumerate([10] * 9 + [5])
    )
    assert (
        "".join(row.text for row in segments)
        == unsegmented.filter("conv_id = 1").first().text
    )
    assert to_multiset(chat.compute_conversation_digests(segmented)) == to_multiset(
        chat.compute_conversation_digests(unsegmented)
    )


def test_handles_empty_input_and_uses_no_python_udf(spark):
    assert chat.compute_conversation_digests(
        chat.format_conversations(make_text_turns(spark, []))
    ).isEmpty()
    assert not has_python_udf(
        chat.format_conversations(make_text_turns(spark, [(1, 0, "user", "hi")]))
    )


@pytest.mark.parametrize("turn_end", ["", "<a<b>", "<\\x>", "<|turn|>", "<s>x"])
def test_rejects_ambiguous_template(turn_end):
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_end=turn_end)
