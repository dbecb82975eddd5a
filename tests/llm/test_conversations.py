"""Tests that compare conversation repair with an exhaustive search over edits. All chat turns are synthetic."""

import re
from itertools import product
from operator import add
from random import Random

import pytest
from hypothesis import given, strategies

from riskloom.llm.conversations import (
    CHAT_GRAMMAR,
    repair_conversations,
    build_repair_report,
    explode_repaired_messages,
)
from riskloom.llm.role_grammar import ACCEPT, EditCosts, RoleGrammar, find_best_path
from tests.comparing import rows_of
from tests.llm.plain_repair import build_reference_report

SCHEMA = "conv_id long, turn long, role string, text string"


def enumerate_repairs(initials: str, violations: str) -> list[tuple[int, str]]:
    """Return the cost and audit string of every valid edit script with at most two consecutive inserts."""
    inserts = [
        (3 * len(added), "I" * len(added), added)
        for added in ("", "u", "a", "ua", "au")
    ]
    steps, scripts = [inserts], [(0, "", "")]
    for initial, violation in zip(initials, violations):
        penalty = 3 * (violation == "t")
        keep_or_relabel = (
            []
            if violation == "b"
            else [
                (penalty, "K", initial),
                (penalty + 3, "R", "u"),
                (penalty + 3, "R", "a"),
            ]
        )
        steps += [[(4, "D", ""), *keep_or_relabel], inserts]
    for choices in steps:
        extended_scripts = (
            tuple(map(add, script, choice)) for script in scripts for choice in choices
        )
        scripts = [
            script
            for script in extended_scripts
            if re.fullmatch("s?(ua)*u?", script[2])
        ]
    return [
        (cost, audit)
        for cost, audit, roles in scripts
        if re.fullmatch("(s?(ua)+)?", roles)
    ]


def collect_repair_report(segments) -> dict:
    return {
        conv_id: tuple(metrics)
        for conv_id, *metrics in build_repair_report(segments).collect()
    }


@pytest.fixture(scope="module")
def odd_messages() -> list[tuple]:
    rng = Random(1)
    roles = (
        ["user"] * 5
        + ["assistant"] * 5
        + ["system", "system", "tool", "User", "usr", "", None, "\U0001f600"]
    )
    texts = [
        "Yes.",
        "Why? \n",
        "No!",
        "cut off",
        "cut. off",
        "",
        " \t\v",
        None,
        " ",
        "Très bien…",
        "x:y\nz.",
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, turn, turn, turn, turn + 1, -turn]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, -1, 2**62, *range(150)]
        for turn in range(rng.choice([1, 2, 3, 5, 8, 25]))
    ]
    rows = [
        (*row[:3], f"{i} {row[3]}") if row[3] and i % 2 else row
        for i, row in enumerate(rows)
    ]
    return rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))


def test_parser_finds_min_cost_repair_and_breaks_ties_by_audit():
    for size in range(4):
        for initials, violations in product(
            map("".join, product("suax", repeat=size)), product("-tb", repeat=size)
        ):
            assert CHAT_GRAMMAR.repairs(initials, violations)[ACCEPT][:2] == min(
                enumerate_repairs(initials, violations)
            )


@given(
    strategies.lists(
        strategies.tuples(*map(strategies.sampled_from, ("suuaax", "---tb"))),
        min_size=1,
        max_size=30,
    )
)
def test_segmented_repair_matches_full_repair(symbols):
    full_repair = CHAT_GRAMMAR.repairs(*zip(*symbols))[ACCEPT]
    for size in (1, 2, 7):
        segments = [
            (*zip(*symbols[i : i + size]), i + size >= len(symbols))
            for i in range(0, len(symbols), size)
        ]
        states = find_best_path(CHAT_GRAMMAR.passages(*segment) for segment in segments)
        repairs = [
            CHAT_GRAMMAR.repairs(*inputs, start, is_last)[end]
            for (*inputs, is_last), start, end in zip(segments, states, states[1:])
        ]
        assert (
            sum(repair.cost for repair in repairs),
            "".join(repair.audit for repair in repairs),
        ) == full_repair[:2]


@pytest.mark.parametrize("size", [256, 3], ids=["whole", "in segments"])
def test_report_matches_reference_on_edge_cases(spark, odd_messages, as_if_large, size):
    conflicting_columns = (
        f"'x' AS {name}"
        for name in ("key", "messages", "segment", "cost", "said", "origin")
    )
    messages = spark.createDataFrame(odd_messages, SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    assert collect_repair_report(
        repair_conversations(messages, segment_messages=size)
    ) == build_reference_report(odd_messages)


def test_repair_preserves_message_turns_and_texts(spark):
    conversation = [
        ("system", "Be brief"),
        ("user", "Hi!"),
        ("tool", "Hello."),
        ("user", "Hi!"),
        ("user", "Bye!" * 2_500_000),
    ]
    messages = spark.createDataFrame(
        [(7, 2 * turn, *message) for turn, message in enumerate(conversation)], SCHEMA
    )
    segments = repair_conversations(messages)
    assert rows_of(segments.drop("messages")) == [
        (7, 0, 1, 4, 0, 1, 1, 3, 13, "KKRDKI")
    ]
    expected = [
        (0, *conversation[0]),
        (2, *conversation[1]),
        (4, "assistant", "Hello."),
        (8, *conversation[4]),
        (None, "assistant", ""),
    ]
    assert [row[3:] for row in rows_of(explode_repaired_messages(segments))] == expected


def test_skewed_conversation_with_duplicate_turns_is_segmented(spark, as_if_large):
    rows = [
        (i // 4 + 1, i % 4, ("user", "assistant")[i % 2], f"Line {i}.")
        for i in range(6_000)
    ]
    rows += [(0, 5, "user", "Again.")] * 2_000 + [
        (0, turn, "ua"[turn % 7 % 2], f"{turn}.") for turn in range(1_000)
    ]
    segments = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert rows_of(segments.where("conv_id = 0"), "segment segments") == [
        (segment, 12) for segment in range(12)
    ]
    assert collect_repair_report(segments) == build_reference_report(rows)


def test_custom_grammar_allows_tool_calls(spark):
    rules = {
        "Chat": ["", "Answered"],
        "Answered": ["Asked a"],
        "Asked": ["u", "Answered u", "Answered t"],
    }
    grammar = RoleGrammar(rules, ("user", "assistant", "tool"), EditCosts(insert=1))
    roles = ["user", "assistant", "tool", "tool", "assistant"]
    rows = [("a name", turn, role, f"{turn}.") for turn, role in enumerate(roles)]
    messages = spark.createDataFrame(
        rows, "conv_id string, turn int, role string, text string"
    )
    assert rows_of(
        repair_conversations(messages, grammar, 2).groupBy().sum("illegal", "cost")
    ) == [(1, 1)]
    with pytest.raises(ValueError):
        RoleGrammar({"Chat": ["", "Nested"], "Nested": ["u a", "u Nested a"]})


def test_empty_input_returns_empty_report(spark):
    report = build_repair_report(
        repair_conversations(spark.createDataFrame([], SCHEMA))
    )
    assert (
        report.isEmpty()
        and [dtype for _, dtype in report.dtypes] == ["bigint"] * 7 + ["string"] * 2
    )
