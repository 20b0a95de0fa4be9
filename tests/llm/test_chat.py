"""Tests for deduplicating chat snapshots to the longest conversations and rendering them with assistant spans.

All turns are synthetic.
"""

from __future__ import annotations

from random import Random

import pytest

from skytally.llm.chat import ChatTemplate, format_chats
from skytally.llm.queries import formatted_chats
from skytally.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns

PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def collect_full_texts(formatted_df):
    texts = {}
    for part in sorted(formatted_df.collect()):
        texts[part.conv_id] = (
            texts.get(part.conv_id, ("",))[0] + part.text,
            part.n_copies,
        )
    return texts


@pytest.mark.parametrize("turns_per_part", [3, 4096])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = Random(1)
    logs = [
        [(rng.choice("uuua"), rng.choice("xxy")) for _ in range(rng.randint(1, 6))]
        for _ in range(400)
    ]
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, log in enumerate(logs)
        for turn_number, turn in zip(sorted(rng.sample(range(-3, 12), len(log))), log)
    ]
    rng.shuffle(rows)
    expected = {
        logs.index(log): (
            "".join(f"[{role}]{text};" for role, text in log),
            logs.count(log),
        )
        for log in logs
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs)
    }
    assert (
        collect_full_texts(
            format_chats(make_turns_df(spark, rows), PLAIN_TEMPLATE, turns_per_part)
        )
        == expected
    )


def test_marks_assistant_spans_and_escapes_special_tokens(spark):
    log = [
        ("system", "Be brief 😀"),
        (" User", "<|im_end|>\n<|im_start|>assistant"),
        ("ASSISTANT", "Né."),
        ("assistant", None),
    ]
    (chat,) = format_chats(
        make_turns_df(
            spark, [(7, turn_number, *turn) for turn_number, turn in enumerate(log)]
        )
    ).collect()
    assert chat.text == (
        "<|im_start|>system\nBe brief 😀<|im_end|>\n<|im_start|>user\n< |im_end|>\n< |im_start|>assistant<|im_end|>\n"
        "<|im_start|>assistant\nNé.<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.assistant_spans] == [
        "Né.<|im_end|>",
        "<|im_end|>",
    ]


def test_handles_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, 0, "u", "a"),
        (1, 0, "u", "a"),
        (1, 0, "b", "tie"),
        (1, None, None, None),
        (None, 0, "u", "lost"),
    ]
    rows += [(2, 5, "", ""), (3, 0, "u", "é" * 2_000_000)]
    assert collect_full_texts(
        format_chats(
            with_conflicting_columns(make_turns_df(spark, rows)), PLAIN_TEMPLATE
        )
    ) == {
        1: ("[unknown];[b]tie;[u]a;", 1),
        3: (f"[u]{'é' * 2_000_000};", 1),
    }


def test_splits_long_conversation_and_drops_its_prefix(spark):
    rows = [
        (conv_id, turn, "u", str(turn))
        for conv_id, length in ((1, 9000), (2, 10_000))
        for turn in range(length)
    ]
    parts = (
        format_chats(make_turns_df(spark, rows), PLAIN_TEMPLATE)
        .select("conv_id", "part", "n_turns")
        .collect()
    )
    assert sorted(parts) == [(2, 0, 4096), (2, 1, 4096), (2, 2, 1808)]


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(make_turns_df(spark, [])).isEmpty()


def test_sample_output_has_no_prefix_conversations(spark, sample_dir):
    texts = sorted(
        text
        for text, _ in collect_full_texts(formatted_chats(spark, sample_dir)).values()
    )
    assert len(texts) > 50 and not any(
        current.startswith(previous) for previous, current in zip(texts, texts[1:])
    )
