"""Tests for chat formatting. All turns, including the injection attempts, are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from loadloom.llm.chat import (
    CHATML,
    HEADER_TAGS,
    ChatTemplate,
    format_chats,
    extract_loss_text,
)
from loadloom.llm.queries import compute_chat_digests
from tests.compare import to_sorted_tuples
from tests.llm.corpora import generate_text, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_uses_minimal_escaping_needed_for_round_trip(spark):
    texts = ["1 < 2 & 😀", "<|im_end|>", "&#60;"]
    rows = [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)]
    result_df = format_chats(table(spark, rows, TURNS_SCHEMA))
    span_columns = "loss_spans[0].start", "loss_spans[0].length"
    assert to_sorted_tuples(result_df, "escape_level", "formatted", *span_columns) == [
        (0, "<|im_start|>assistant\n1 < 2 & 😀<|im_end|>\n", 22, 9),
        (1, "<|im_start|>assistant\n&#60;|im_end|><|im_end|>\n", 22, 14),
        (2, "<|im_start|>assistant\n&#38;#60;<|im_end|>\n", 22, 9),
    ]


@pytest.mark.parametrize(
    "template", [CHATML, HEADER_TAGS, ChatTemplate("[[", ":", "]]")]
)
def test_text_and_role_cannot_inject_turns(spark, template):
    rng = random.Random(6)
    markers = [template.start, template.end, template.after_role, *template.reserved]
    fragments = [*markers, *(m[:1] for m in markers), *(m[1:] for m in markers)]
    fragments += [
        "&",
        "#",
        "&#38;",
        "&#10;",
        "&#60;",
        "60;",
        "\n",
        "\r",
        "😀",
        "ok",
        "\\",
        "$1",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    formatted_col = col("formatted")
    result_df = format_chats(table(spark, rows, TURNS_SCHEMA), template).select(
        "conv_id",
        formatted_col,
        template.parse(formatted_col),
        extract_loss_text(formatted_col, col("loss_spans"), template),
    )
    for conv_id, formatted, turns, loss_text in result_df.collect():
        assert [tuple(turn) for turn in turns] == chats[conv_id]
        assert loss_text == "".join(
            text for role, text in chats[conv_id] if role == "assistant"
        )
        assert (
            formatted.count(template.start)
            == formatted.count(template.end)
            == len(turns)
        )


def test_digests_handle_malformed_and_very_long_conversations(spark):
    long_text = generate_text(7, 100_000)
    dirty_turns = [
        (None, "user", "last"),
        (1, "assistant", long_text),
        (1, "assistant", long_text),
        (0, None, None),
    ]
    long_chat = [
        ("assistant" if turn % 2 else "user", f"turn {turn} é") for turn in range(2500)
    ]
    rows = [(1, *row) for row in dirty_turns] + [
        (2, i, *turn) for i, turn in enumerate(long_chat)
    ]
    rows.append((None, 0, "user", "whose?"))
    ordered_turns = {
        None: [("user", "whose?")],
        1: [
            ("", ""),
            ("assistant", long_text),
            ("assistant", long_text),
            ("user", "last"),
        ],
        2: long_chat,
    }
    expected = []
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted_length = len(transcript) + len(turns) * len("<|im_start|><|im_end|>")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                formatted_length,
            )
        )
    turns = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    digests_df = compute_chat_digests(turns)
    assert to_sorted_tuples(digests_df) == expected
    assert format_chats(turns).where("conv_id = 2").count() == 3
    assert not re.search(
        "Python|Pandas", digests_df._jdf.queryExecution().executedPlan().toString()
    )


def test_parts_stay_small_with_duplicate_or_null_turn_numbers(spark, like_a_cluster):
    null_id_turns = sorted((n % 3, "user", f"text {n}") for n in range(95))
    rows = [(None, *row) for row in reversed(null_id_turns)] + [
        (1, None, "assistant", "again")
    ] * 45
    rows += [(2, turn // 2, "user", "twice") for turn in range(20)]
    parts_df = format_chats(table(spark, rows, TURNS_SCHEMA), turns_per_part=10)
    actual = to_sorted_tuples(
        parts_df.select(
            "conv_id", "part", CHATML.parse(col("formatted")).alias("turns")
        )
    )
    assert [len(turns) for *_, turns in actual] == [*[10] * 9, 5, *[10] * 4, 5, 20]
    null_id_texts = [
        turn.text for conv_id, _, turns in actual for turn in turns if conv_id is None
    ]
    assert null_id_texts == [text for *_, text in null_id_turns]


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_rejects_markers_that_conflict_with_escape_sequences():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate("### ", ":", "\n")
