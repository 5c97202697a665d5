"""Tests for reply trees and chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from listpanel.llm.chat import ChatTemplate, format_chats
from listpanel.llm.queries import chat_round_trip
from listpanel.llm.reply_trees import select_best_branches
from tests.building import make_df
from tests.comparing import assert_same_rows

MESSAGES_SCHEMA = "conv_id LONG, message_id LONG, parent_id LONG, role STRING, text STRING, score DOUBLE"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_best_branches_match_brute_force(spark, tiny_cells):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, max_lookback in enumerate([1, 2, 4, 30]):
        parents = [
            None,
            *(rng.randrange(max(n - max_lookback, 0), n) for n in range(1, 18)),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (conv_id, n, parent, "user", str(n), scores[n])
            for n, parent in enumerate(parents)
        ]
        paths = [[0]]
        for n, parent in enumerate(parents[1:], start=1):
            paths.append([*paths[parent], n])
        means = {
            n: sum(scores[m] for m in path) / len(path) for n, path in enumerate(paths)
        }
        top_leaves = sorted(set(means) - set(parents), key=lambda n: (-means[n], n))[:3]
        expected += [
            (conv_id, k + 1, means[n], [*map(str, paths[n])])
            for k, n in enumerate(top_leaves)
        ]
    result = select_best_branches(make_df(spark, MESSAGES_SCHEMA, rows), branches=3)
    assert_same_rows(
        result.select("conv_id", "branch", "score", "turns.text"), expected
    )


def test_format_chats_handles_nulls_duplicates_orphans_and_cycles(spark):
    rows = [
        (None, 1, None, None, None, None),
        (None, 2, 1, "assistant", "a&", None),
    ] * 2
    rows += [(1, 5, 404, "user", "orphan", 1.0), (1, None, 5, "user", "no id", 9.0)]
    rows += [(2, 1, 2, "user", "cycle", 0.0), (2, 2, 1, "user", "cycle", 0.0)]
    rows += [(2, 3, 2, "user", "below a cycle", 0.0)]
    messages = make_df(spark, MESSAGES_SCHEMA, rows).withColumns(
        {"node": lit(1), "content": lit(2)}
    )
    empty_turn = "<|im_start|><|im_sep|><|im_end|>"
    assistant_turn = "<|im_start|>assistant<|im_sep|>a&#38;<|im_end|>"
    expected = [
        (None, 1, 0.0, empty_turn + assistant_turn, [{"start": 63, "end": 69}]),
        (1, 1, 1.0, "<|im_start|>user<|im_sep|>orphan<|im_end|>", []),
    ]
    assert_same_rows(format_chats(messages), expected)
    assert format_chats(messages.limit(0)).collect() == []


def test_template_escapes_control_tokens_and_round_trips(spark):
    template, rng = ChatTemplate(), random.Random(2)
    control_tokens = [
        template.turn_start,
        template.text_start,
        template.turn_end,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        "&",
        "&#38;",
        "&#60;",
        "/s>",
        "<",
        "[",
        "|im_end|>",
        "\n",
        "𠮷",
        "\ufeff",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(3)]
        for _ in range(200)
    ]
    turns = make_df(
        spark, "turns ARRAY<STRUCT<role: STRING, text: STRING>>", zip(chats)
    )
    rendered = turns.withColumn("r", template.render(col("turns"))).select(
        "turns", "r.*"
    )
    formatted = col("formatted")
    masked = template.masked_texts(formatted, col("loss_spans"))
    for chat, formatted_text, parsed, loss_texts in rendered.select(
        "turns", formatted, template.parse(formatted), masked
    ).collect():
        assert [formatted_text.count(token) for token in control_tokens] == [
            3,
            3,
            3,
            0,
            0,
            0,
            0,
            0,
        ]
        assert parsed == chat
        assert loss_texts == [content for role, content in chat if role == "assistant"]


def test_round_trip_orders_rows_by_turn(spark):
    long_text = "𠮷 " * 100_000
    rows = [
        (7, None, "assistant", "last"),
        (7, 2, "assistant", long_text),
        (7, 0, "user", None),
    ]
    rows += [(7, 2, "assistant", "b"), (7, 2, "assistant", "b")]
    result = chat_round_trip(
        make_df(spark, "conv_id LONG, turn INT, role STRING, text STRING", rows)
    )
    assistant_texts = ["b", "b", long_text, "last"]
    transcript = "user\n\n" + "".join(
        f"assistant\n{text}\n" for text in assistant_texts
    )
    assert result.first()[:5] == (
        7,
        5,
        sha256_hex(transcript),
        200_006,
        sha256_hex("".join(assistant_texts)),
    )


def test_round_trip_preserves_all_turns_of_long_conversation(spark):
    rows = [(1, n, ["user", "assistant"][n % 2], str(n)) for n in range(3_000)]
    result = chat_round_trip(
        make_df(spark, "conv_id LONG, turn INT, role STRING, text STRING", rows)
    )
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    assert result.first()[:3] == (1, 3_000, sha256_hex(transcript))


def test_template_requires_bracketed_control_tokens():
    with pytest.raises(ValueError, match="brackets"):
        ChatTemplate(turn_end="###")
