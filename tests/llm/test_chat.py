"""Tests for chat training windows. All conversations are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import length, lit, substr, transform

from tests.build import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS
from wattline.llm.chat import WindowConfig, build_training_windows
from wattline.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, unescape

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def naive_chat_windows(
    turns: list[tuple[str, str]], config: WindowConfig
) -> list[tuple]:
    """Return (index of first new turn, number of repeated turns, turns) for each window."""

    def count_tokens(window_turns: list[tuple[str, str]]) -> int:
        return sum(len(text) + 2 for _, text in window_turns)

    system_turns = turns[:1] if turns[0][0] == "system" else []
    windows = [(0, 0, turns[: len(system_turns) + 1])]
    for i in range(len(system_turns) + 1, len(turns)):
        if (
            i % config.section_turns
            and count_tokens([*windows[-1][2], turns[i]]) <= config.tokens
        ):
            windows[-1][2].append(turns[i])
            continue
        history = turns[max(len(system_turns), i - config.history_turns) : i]
        history_budget = min(
            config.history_tokens,
            config.tokens - count_tokens([*system_turns, turns[i]]),
        )
        while history and count_tokens(history) > history_budget:
            history.pop(0)
        windows.append(
            (i, len(system_turns + history), [*system_turns, *history, turns[i]])
        )
    return windows


def extract_loss_texts():
    return transform(
        "loss_spans", lambda s: unescape(substr("text", s.start + 1, s.length))
    )


def test_splits_conversation_with_system_turn_history_and_loss_mask(spark):
    messages = zip(
        ["system", *["user", "assistant"] * 2], ["S", "q1", "a😀", "q2", "a2"]
    )
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)]
    )
    windows_df = build_training_windows(
        turns_df, WindowConfig(tokens=12, history_tokens=6), tokens=lit(1)
    )
    assert collect_sorted(
        windows_df, "first_turn", "text", "loss_spans", "repeated_turns", "n_tokens"
    ) == [
        (
            0,
            "<s>[SYS]S[/SYS][INST]q1[/INST][REPLY]a😀</s>[INST]q2[/INST]",
            [(37, 2)],
            0,
            12,
        ),
        (
            4,
            "<s>[SYS]S[/SYS][REPLY]a😀</s>[INST]q2[/INST][REPLY]a2</s>",
            [(50, 2)],
            3,
            12,
        ),
    ]


@pytest.mark.parametrize("section_turns", [7, 256])
def test_windows_match_naive_implementation(spark, section_turns, without_broadcasts):
    rng = random.Random(0)
    config = WindowConfig(60, 25, 3, section_turns)

    def make_turn() -> tuple[str, str]:
        role = rng.choice(["system", "user", "assistant", "assistant", "tool"])
        return role, "".join(rng.choices("abc", k=rng.choice([0, 3, 8, 15, 30, 70])))

    conversations = {
        n: [make_turn() for _ in range(600 if n == 0 else n)] for n in range(30)
    }
    rows = [
        (conv_id, i**3, *t)
        for conv_id, turns in conversations.items()
        for i, t in enumerate(turns)
    ]
    rng.shuffle(rows)
    windows_df = build_training_windows(
        make_df(spark, TURNS_SCHEMA, rows).repartition(5), config, length("text")
    )
    parsed_df = windows_df.withColumns(
        {"turns": parse_turns("text"), "learnt": extract_loss_texts()}
    )
    by_conversation = groupby(
        parsed_df.orderBy("conv_id", "first_turn").collect(), lambda w: w.conv_id
    )
    actual = {conv_id: list(group) for conv_id, group in by_conversation}
    for conv_id, turns in conversations.items():
        actual_windows = [
            (w.first_turn, w.repeated_turns, w.turns) for w in actual[conv_id]
        ]
        assert actual_windows == naive_chat_windows(turns, config)
        replies = [text for role, text in turns if role == "assistant"]
        assert [text for window in actual[conv_id] for text in window.learnt] == replies
        for window in actual[conv_id]:
            assert window.n_tokens == sum(len(text) + 2 for _, text in window.turns)
            assert window.is_last == (window is actual[conv_id][-1])
            assert window.over_budget == (window.n_tokens > 60)


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(c[1:] for c in CONTROL_STRINGS),
        *"[<\\\n",
        "\\\\",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)]
    texts += [
        *filter(None, EDGE_CASE_TEXTS),
        "[" + "\\" * 100_000 + "INST]",
        "long " * 200_000,
    ]
    messages = [
        (rng.choice(["user", "assistant", rng.choice(texts)[:40]]), t) for t in texts
    ]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(n, 0, *turn) for n, turn in enumerate(messages)]
    )
    parsed_df = build_training_windows(turns_df).select("conv_id", parse_turns("text"))
    assert collect_sorted(parsed_df) == [(n, [turn]) for n, turn in enumerate(messages)]
    for (escaped,) in turns_df.select(escape("text")).collect():
        assert not any(control in escaped for control in CONTROL_STRINGS)


def test_orders_turns_with_nulls_ties_and_duplicates(spark):
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 1, None, None)]
    rows += [(None, 1, "assistant", "a")] * 20
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["count", "tokens"], lit("x"))
    )
    windows_df = build_training_windows(
        turns_df, WindowConfig(history_turns=1, section_turns=4)
    )
    parsed_rows = (
        windows_df.orderBy("first_turn")
        .select(parse_turns("text"), "repeated_turns")
        .collect()
    )
    assert [
        turn
        for window_turns, num_repeated in parsed_rows
        for turn in window_turns[num_repeated:]
    ] == [
        ("", ""),
        *[("assistant", "a")] * 20,
        ("user", "b"),
        ("user", "last"),
    ]


def test_empty_input_returns_no_windows_and_plan_has_no_python_udfs(spark):
    assert build_training_windows(make_df(spark, TURNS_SCHEMA, [])).isEmpty()
    windows_df = build_training_windows(
        make_df(spark, TURNS_SCHEMA, [(1, 0, "system", "alone")])
    )
    assert collect_sorted(windows_df, "text", "loss_spans") == [
        ("<s>[SYS]alone[/SYS]", [])
    ]
    assert "Python" not in windows_df._jdf.queryExecution().executedPlan().toString()
