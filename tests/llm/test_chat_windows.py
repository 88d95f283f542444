"""Test chat windows against a sequential packing reference implementation. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import lit, regexp_count

from martworks.llm import chat_windows
from martworks.llm.chat_windows import (
    MARKER_TOKENS,
    format_windows,
    parse_windows,
    transcript_digests,
)
from tests.building import create_df
from tests.comparing import assert_rows_equal, executed_plan
from tests.llm.corpus import assert_no_python_udfs, prose, with_conflicting_columns


def turns(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def count_stars(text):
    return regexp_count(text, lit(r"\*"))


def pack_turn_numbers(conversation, budget, history, chapter_tokens):
    """Return each window's repeated turn indices, new turn indices and token count (asterisks plus marker tokens)."""
    token_counts = [text.count("*") + MARKER_TOKENS for _, text in conversation]
    windows = []
    for i, token_count in enumerate(token_counts):
        if windows:
            repeated, new = windows[-1]
            same_chapter = (
                sum(token_counts[: new[0]]) // chapter_tokens
                == sum(token_counts[:i]) // chapter_tokens
            )
            if (
                same_chapter
                and sum(token_counts[turn] for turn in repeated + new) + token_count
                <= budget
            ):
                new.append(i)
                continue
        system = [0] if i and conversation[0][0] == "system" else []
        history_budget = min(
            history, budget - token_count - token_counts[0] * len(system)
        )
        history_start = i
        while (
            history_start > len(system)
            and sum(token_counts[history_start - 1 : i]) <= history_budget
        ):
            history_start -= 1
        windows.append((system + list(range(history_start, i)), [i]))
    return [
        (repeated, new, sum(token_counts[turn] for turn in repeated + new))
        for repeated, new in windows
    ]


def test_later_windows_repeat_system_turn_and_history_outside_loss_mask(spark):
    chat = [
        ("system", "Be kind"),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "So long"),
    ]
    windows = format_windows(
        turns(spark, [(1, i, *turn) for i, turn in enumerate(chat)]),
        budget=20,
        history=5,
    )
    system, hi, hello, bye, so_long = (
        f"<turn>{role}<text>{text}</turn>" for role, text in chat
    )
    expected = [
        (1, 0, 0, 16, system + hi + hello, [((system + hi + hello).index("Hello"), 5)]),
        (1, 3, 2, 16, system + hello + bye, []),
        (
            1,
            4,
            2,
            17,
            system + bye + so_long,
            [((system + bye + so_long).index("So long"), 7)],
        ),
    ]
    assert_rows_equal(windows, expected)
    assert_no_python_udfs(windows)
    assert executed_plan(windows).count("Exchange hashpartitioning") == 1


def test_sliced_conversations_match_sequential_packing(
    spark, small_slices, monkeypatch
):
    monkeypatch.setattr(chat_windows, "_BUDGETS_PER_CHAPTER", 4)
    rng, rows, expected = random.Random(1), [], []
    for conv_id, size in enumerate([1, 2, 5, 9, 9, 9, 40, 300]):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "system"], k=size
        )
        conversation = [
            (role, f"{i}" + "*" * rng.choice([0, 1, 2, 4, 9, 20, 50]))
            for i, role in enumerate(roles)
        ]
        rows += [(conv_id, 3 * i, *turn) for i, turn in enumerate(conversation)]
        for repeated, new, tokens in pack_turn_numbers(conversation, 40, 14, 160):
            text = "".join(
                "<turn>{}<text>{}</turn>".format(*conversation[i])
                for i in repeated + new
            )
            targets = [conversation[i][1] for i in new if roles[i] == "assistant"]
            expected.append((conv_id, new[0], len(repeated), tokens, text, targets))
    rng.shuffle(rows)
    windows = parse_windows(format_windows(turns(spark, rows), 40, 14, count_stars))
    assert_rows_equal(windows.drop("loss_spans", "new_turns"), expected)


def test_embedded_markers_and_edge_case_rows_round_trip(spark):
    rng = random.Random(2)
    parts = [
        "<turn>",
        "</turn>",
        "<text>",
        "\\",
        "<",
        "/",
        "turn>",
        "<\\turn>",
        "$1",
        "\n",
        "😀",
        "assistant",
    ]
    adversarial_texts = [
        "".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(200)
    ]
    conversations = {
        1: [
            (i, rng.choice(["assistant", text]), text)
            for i, text in enumerate(adversarial_texts)
        ],
        2: [
            (0, None, None),
            (1, "assistant", None),
            *[(2, "assistant", "a")] * 2,
            (2, "user", "b"),
            (None, "a", "z"),
        ],
        3: [
            (0, "system", prose(3000, 1)),
            (1, "assistant", prose(30_000, 2)),
            (2, "assistant", ""),
        ],
        None: [(-1, "user", "no id")],
    }
    expected = []
    for conv_id, conversation in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conversation
        )
        targets = "".join(
            text or "" for _, role, text in conversation if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, targets)
        ]
        expected.append(
            (conv_id, len(conversation), digests[0], len(targets), digests[1])
        )
    rows = [
        (conv_id, *turn)
        for conv_id, conversation in conversations.items()
        for turn in reversed(conversation)
    ]
    assert_rows_equal(
        transcript_digests(format_windows(turns(spark, rows), 100, 30)).drop(
            "formatted_chars"
        ),
        expected,
    )


def test_empty_input_returns_no_windows(spark):
    assert transcript_digests(format_windows(turns(spark, []))).isEmpty()


def test_history_must_be_less_than_budget(spark):
    with pytest.raises(ValueError, match="history"):
        format_windows(turns(spark, []), budget=10, history=10)
