"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest

from coverline.llm import audits, turn_edits
from coverline.llm.conversation_repair import repair_conversations, build_repair_report
from coverline.llm.turn_edits import END, START, EditCosts
from coverline.runtime import materialize, create_small_dataframe
from tests.llm.support import with_clashing_columns, split_words
from tests.support import sort_rows, collect_sorted_rows

ROLES = ("user", "assistant")


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return create_small_dataframe(spark, rows, schema).coalesce(2)


def brute_force_repair(turns, faults, costs=EditCosts()):
    """Search all edit sequences for the cheapest repair, breaking ties by smallest audit string."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (position, initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        candidates = [(costs.insert, "I", 0, [(role, "")]) for role in ROLES]
        if position < len(turns):
            candidates.append((costs.delete, "D", 1, []))
        if position < len(turns) and faults[position] not in "bd":
            penalty, text = (
                costs.truncated * (faults[position] == "t"),
                turns[position][1],
            )
            candidates.append((penalty, "K", 1, [turns[position]]))
            candidates += [
                (costs.rerole + penalty, "R", 1, [(role, text)]) for role in ROLES
            ]
        for edit_cost, edit, step, new_turns in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + step,
                    (*repaired, *new_turns),
                ),
            )


def expected_report(conv_id, rows):
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    turns = [row[2:] for row in rows]
    turn_numbers = {row[1] for row in rows} - {None}

    def classify_fault(i, text):
        if not split_words(text):
            return "b"
        return (
            "d"
            if turns[i] in turns[:i]
            else "t" if split_words(text)[-1][-1] not in ".!?" else "-"
        )

    faults = [classify_fault(i, text) for i, (_, text) in enumerate(turns)]
    cost, audit, repaired = brute_force_repair(turns, faults)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        conv_id,
        gaps,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        digest,
    )


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(1, 9, 2, 1), EditCosts(7, 2, 1, 2)],
)
def test_edits_are_optimal_for_all_short_conversations(costs):
    for length in range(4):
        for rows in product(product("sua?", "-dt"), repeat=length):
            initials, faults = ("".join(row[field] for row in rows) for field in (0, 1))
            actual = turn_edits.edits(initials, faults, START, END, costs)
            assert (actual["cost"], actual["audit"]) == brute_force_repair(
                rows, faults, costs
            )[:2]


@pytest.mark.parametrize("modulus", [1, 3, audits.MODULUS])
def test_breaks_ties_correctly_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audits, "MODULUS", modulus)
    rng = random.Random(modulus)
    for length in range(0, 300, 5):
        initials, faults = (
            "".join(rng.choices(alphabet, k=length)) for alphabet in ("uuas", "---dt")
        )
        actual = turn_edits.edits(initials, faults, START, END, EditCosts())
        assert (
            actual["audit"]
            == brute_force_repair([(role, "") for role in initials], faults)[1]
        )


@pytest.mark.parametrize("turns_per_part", [1, 3, 512])
def test_report_matches_brute_force_for_any_part_size(spark, turns_per_part):
    rng = random.Random(7)
    texts = [
        None,
        "",
        " \t\x0b",
        "\xa0",
        "Yes.",
        "Yes. \n",
        "No",
        "a.b",
        "Why?",
        "Ok!\n.",
        "é:🏈!",
    ]
    roles = [*ROLES, *ROLES, "system", "agent", "User", "", None]

    def make_turn(length):
        turn = rng.choice([None, *range(-2, 2 * length)])
        return turn, rng.choice(roles), rng.choice([*texts, *[f"{rng.random()}."] * 9])

    conversations = {
        conv_id: [make_turn(conv_id % 12) for _ in range(conv_id % 12)]
        for conv_id in range(300)
    }
    conversations |= {
        None: [make_turn(400) for _ in range(400)],
        -1: [(0, "user", "long. " * 400_000)] * 2,
    }
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    rng.shuffle(rows)
    malformed_df = with_clashing_columns(make_turns_df(spark, rows))
    ids_df = create_small_dataframe(
        spark, [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    report_df = build_repair_report(
        repair_conversations(malformed_df, turns_per_part=turns_per_part), ids_df
    )
    assert collect_sorted_rows(report_df) == sort_rows(
        expected_report(*item) for item in conversations.items()
    )


def test_returns_repaired_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", "Hi?"),
        ("user", "Hi?"),
    ]
    turns += [("tool", "Four."), ("user", "And then")]
    (part,) = repair_conversations(
        make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    ).collect()
    assert (part.faults, part.audit, part.cost) == ("---d-t", "KIKKDRD", 14)
    assert part.repaired == [
        turns[0],
        ("user", ""),
        *turns[1:3],
        ("assistant", "Four."),
    ]
    assert build_repair_report(repair_conversations(make_turns_df(spark, []))).isEmpty()


def test_repairs_large_conversation_in_bounded_parts(spark):
    role_expr = "IF(id % 2 = 0 OR id = 30001, 'user', 'assistant') role"
    turns_df = spark.range(60_000).selectExpr(
        "1 conv_id", "id turn", role_expr, "concat(id, '.') text"
    )
    parts = repair_conversations(turns_df).drop("repaired").collect()
    assert max(len(part.initials) for part in parts) == 512
    assert (
        "".join(part.audit for part in sorted(parts))
        == "K" * 30_001 + "R" + "K" * 29_998
    )


def test_repairs_rows_with_duplicate_turn_numbers_in_bounded_parts(spark):
    conversations = {
        1: [(None, ROLES[i % 2], f"{i % 150}.") for i in range(400)],
        2: [
            (0, "user", "Hi."),
            *[(1, "assistant", "Again.")] * 500,
            (2, "user", "Stop!"),
        ],
        None: [
            (i // 100, ROLES[i % 3 == 0], f"{i}{'.' * (i % 7)}") for i in range(300)
        ],
        3: [(0, "user", "Short?"), (1, "assistant", "Yes.")],
    }
    turns_df = make_turns_df(
        spark,
        [(conv_id, *row) for conv_id, turns in conversations.items() for row in turns],
    )
    parts_df = materialize(repair_conversations(turns_df, turns_per_part=16))
    assert (
        max(len(initials) for (initials,) in collect_sorted_rows(parts_df, "initials"))
        == 16
    )
    expected = sort_rows(expected_report(*item) for item in conversations.items())
    assert collect_sorted_rows(build_repair_report(parts_df)) == expected
