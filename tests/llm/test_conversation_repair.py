"""Tests that conversation repair matches an exhaustive search. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perkmill.llm import conversation_repair
from perkmill.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from perkmill.llm.tasks import edit_search
from perkmill.llm.tasks.edit_search import FINAL_STATE, SILENT, SegmentCost, EditCosts
from tests.llm.rows import create_df_with_extra_columns
from tests.support import assert_rows_equal, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SPEAKER_ROLES = ("user", "assistant")


def find_faults(turns):
    seen, faults = set(), ""
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        faults += (
            "b"
            if not last_char
            else "d" if (role, text) in seen else "-" if last_char in ".!?" else "t"
        )
        seen.add((role, text))
    return faults


def find_optimal_repair(turns, faults, costs=EditCosts()):
    """Try every edit on every candidate repair, keeping the cheapest candidate per final role."""

    def prune(candidates, pattern):
        best_by_last_role = {}
        for candidate in sorted(candidates, key=lambda candidate: candidate[:2]):
            if re.fullmatch(
                pattern,
                initials := "".join(role[:1] or "?" for role, _ in candidate[2]),
            ):
                best_by_last_role.setdefault(initials[-1:], candidate)
        return list(best_by_last_role.values())

    def combine_edits(*choices):
        return [
            (sum(costs), "".join(audits), sum(output_turns, ()))
            for costs, audits, output_turns in (
                zip(*steps) for steps in product(*choices)
            )
        ]

    inserts = [
        (costs.insert * count, "I" * count, tuple((role, "") for role in roles))
        for count in range(3)
        for roles in product(SPEAKER_ROLES, repeat=count)
    ]
    candidates = [(0, "", ())]
    for (role, text), fault in zip(turns, faults):
        edits, penalty = [(costs.delete, "D", ())], costs.truncated * (fault == "t")
        if fault not in "bd":
            edits += [(penalty, "K", ((role, text),))]
            edits += [
                (costs.rerole + penalty, "R", ((new_role, text),))
                for new_role in SPEAKER_ROLES
            ]
        candidates = prune(combine_edits(candidates, inserts, edits), "s?(ua)*u?")
    return prune(combine_edits(candidates, inserts), "(s?(ua)+)?")[0]


def brute_force_repairs(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        faults = find_faults(turns)
        cost, audit, repaired_turns = find_optimal_repair(turns, faults)
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        yield conv_id, gaps, *map(
            faults.count, "bdt"
        ), invalid_transitions, cost, audit, digest


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(*map(st.sampled_from, ["uuaast", "---bdt"])), min_size=1, max_size=14
    ),
    st.just(EditCosts()) | st.builds(EditCosts, *[st.integers(1, 6)] * 4),
    st.integers(1, 5),
)
def test_full_and_segmented_searches_find_optimal_repair(rows, costs, part_size):
    initials, faults = map("".join, zip(*rows))
    expected = find_optimal_repair([(role, "") for role in initials], faults, costs)[:2]
    assert (
        edit_search.repair(initials, faults, SILENT, FINAL_STATE, costs)[:2] == expected
    )

    parts = [
        (initials[i : i + part_size], faults[i : i + part_size])
        for i in range(0, len(rows), part_size)
    ]
    last_index = len(parts) - 1
    segment_costs = [
        edit_search.crossings(*part, i == last_index, costs)
        for i, part in enumerate(parts)
    ]
    [best_route] = [
        route
        for route in edit_search.find_best_routes(segment_costs)
        if route.ends == (SILENT, FINAL_STATE)
    ]
    boundary_states = pairwise(best_route.states)
    repairs = [
        edit_search.repair(*part, *states, costs)
        for part, states in zip(parts, boundary_states)
    ]
    assert (sum(r.cost for r in repairs), "".join(r.audit for r in repairs)) == expected

    merged_costs = [
        SegmentCost(*route.ends, route.cost)
        for route in edit_search.find_best_routes(segment_costs)
    ]
    full_costs = edit_search.crossings(initials, faults, True, costs)
    assert merged_costs == sorted(
        full_costs, key=lambda segment_cost: segment_cost.start
    )


def test_repairs_example_conversation(spark):
    turns = [(0, "system", "Be brief."), (1, "user", "Hi!"), (1, "user", "Hi!")]
    turns += [(2, "user", "Hello."), (5, "user", " \n"), (6, "user", "Why?")]
    parts_df = repair_conversations(
        create_df_with_extra_columns(spark, TURNS_SCHEMA, [(7, *row) for row in turns])
    )
    assert [tuple(turn) for turn in parts_df.first().turns] == [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (None, "assistant", ""),
        (2, "user", "Hello."),
        (6, "assistant", "Why?"),
    ]
    report_df = build_repair_report(parts_df).drop("repaired_sha256")
    assert collect_tuples(report_df) == [(7, 2, 1, 1, 0, 4, 14, "KKDIKDR")]


@pytest.mark.parametrize(
    ("part_rows", "section_parts"), [(3, 1024), (64, 1024), (3, 5)]
)
def test_matches_brute_force_on_skewed_input_with_edge_cases(
    spark, monkeypatch, part_rows, section_parts
):
    monkeypatch.setattr(conversation_repair, "_SECTION_PARTS", section_parts)
    rng = random.Random(0)
    roles = [*SPEAKER_ROLES * 6, "system", "tool", "admin", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\v",
        "Same.",
        "cut",
        "é😀?\r\n",
        "\u00a0",
        "long " * 20_000 + ".",
    ]
    rows = [
        (
            0 if rng.random() < 1 / 3 else rng.choice([None, *range(1, 120)]),
            None if rng.random() < 0.05 else rng.randrange(-5, 200),
            rng.choice(roles),
            rng.choice(edge_case_texts) if rng.random() < 0.25 else f"Turn {i}.",
        )
        for i in range(900)
    ]
    rows += [*rows[:20], (500, None, None, None)]
    parts_df = repair_conversations(
        create_df_with_extra_columns(spark, TURNS_SCHEMA, rows), part_rows=part_rows
    )
    assert collect_tuples(parts_df, "max(length(initials))") == [(part_rows,)]
    assert_rows_equal(build_repair_report(parts_df), brute_force_repairs(rows))


def test_repaired_turns_are_numbered_consecutively_across_parts(spark):
    rng = random.Random(1)
    conversations = {
        None: [
            (rng.choice(SPEAKER_ROLES), f"Turn {rng.randrange(12)}.") for _ in range(40)
        ],
        1: [("assistant", "Hello."), ("user", "Hi.")],
        2: [("user", "")],
    }
    rows, expected = [], []
    for conv_id, turns in conversations.items():
        repaired_turns = find_optimal_repair(turns, find_faults(turns))[2]
        rows += [(conv_id, 3 * i, *turn) for i, turn in enumerate(turns)]
        expected += [(conv_id, i, *turn) for i, turn in enumerate(repaired_turns)]
    parts_df = repair_conversations(
        create_df_with_extra_columns(spark, TURNS_SCHEMA, rows), part_rows=4
    )
    assert_rows_equal(extract_repaired_turns(parts_df), expected)


def test_empty_input_returns_no_rows(spark):
    parts_df = repair_conversations(create_df_with_extra_columns(spark, TURNS_SCHEMA))
    assert (
        build_repair_report(parts_df).count()
        == extract_repaired_turns(parts_df).count()
        == 0
    )


def test_rejects_zero_edit_cost(spark):
    with pytest.raises(ValueError, match="positive"):
        repair_conversations(
            create_df_with_extra_columns(spark, TURNS_SCHEMA), EditCosts(insert=0)
        )
