"""Tests for conversation repair against exhaustive search. All turns are synthetic test data."""

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from furrow.llm.alignment import END, START, EditCosts, find_best_alignment
from furrow.llm.repair import repair_conversations, repaired_turns, summarize_repairs
from tests.comparison import rows
from tests.llm.corpus import sha256

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_NAMES = {"u": "user", "a": "assistant"}


def enumerate_repairs(turn_codes: str, costs: EditCosts, cost=0, edits="", roles=""):
    """Yield each edit script giving a valid conversation with at most two consecutive inserts."""
    if not re.fullmatch("s?(ua)*u?", roles):
        return
    if not turn_codes and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, edits, roles
    transitions = (
        []
        if edits.endswith("II")
        else [(turn_codes, costs.insert, "I", role) for role in "ua"]
    )
    if turn_codes:
        transitions.append((turn_codes[1:], costs.delete, "D", ""))
    if turn_codes and turn_codes[0] != "-":
        penalty = costs.truncated * turn_codes[0].isupper()
        transitions.append((turn_codes[1:], penalty, "K", turn_codes[0].lower()))
        transitions += [
            (turn_codes[1:], penalty + costs.rerole, "R", role) for role in "ua"
        ]
    for remaining, edit_cost, edit, role in transitions:
        yield from enumerate_repairs(
            remaining, costs, cost + edit_cost, edits + edit, roles + role
        )


def reference_summary(turns: list[tuple]) -> tuple:
    """Compute a conversation's repair summary by dynamic programming over (turn, last role)."""
    turns = [(number, role or "", text or "") for number, role, text in turns]
    turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
    next_roles = {"": "su", "s": "u", "u": "a", "a": "u"}
    seen = set()
    defects = []
    best_by_role = {"": (0, "", ())}

    def expand_with_inserts() -> list[tuple]:
        scripts = frontier = list(best_by_role.items())
        for _ in range(2):
            frontier = [
                (
                    next_role,
                    (cost + 3, edits + "I", (*lines, ROLE_NAMES[next_role] + ":")),
                )
                for last_role, (cost, edits, lines) in frontier
                for next_role in next_roles[last_role][-1]
            ]
            scripts = scripts + frontier
        return scripts

    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        defect = (
            "b"
            if not last_char
            else "d" if (role, text) in seen else "t" * (last_char not in ".!?")
        )
        seen.add((role, text))
        defects.append(defect)
        candidates = defaultdict(list)
        for last_role, (cost, edits, lines) in expand_with_inserts():
            candidates[last_role].append((cost + 4, edits + "D", lines))
            for next_role in next_roles[last_role] if defect in ("", "t") else "":
                keep_cost = cost + 3 * len(defect)
                if role[:1] == next_role:
                    candidates[next_role].append(
                        (keep_cost, edits + "K", (*lines, f"{role}:{text}"))
                    )
                if next_role != "s":
                    candidates[next_role].append(
                        (
                            keep_cost + 3,
                            edits + "R",
                            (*lines, f"{ROLE_NAMES[next_role]}:{text}"),
                        )
                    )
        best_by_role = {
            last_role: min(scripts) for last_role, scripts in candidates.items()
        }

    cost, edits, lines = min(
        script for last_role, script in expand_with_inserts() if last_role in ("", "a")
    )
    turn_numbers = {number for number, _, _ in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    return (
        n_gaps,
        *map(defects.count, "bdt"),
        n_invalid_transitions,
        cost,
        edits,
        sha256("\n".join(lines)),
    )


def make_edge_case_turns() -> list[tuple]:
    rng, turns = random.Random(5), []
    roles = ["user", "assistant"] * 4 + ["system", "tool", "usher", "", None]
    for conv_id, length in [
        *enumerate(rng.choices(range(1, 10), k=120)),
        (None, 5),
        (-1, 150),
    ]:
        for number in range(length):
            texts = [
                f"é{rng.random()}{suffix}" for suffix in (".", "? \n", "!", "", "\xa0")
            ]
            text = rng.choice([*texts, *texts, "Yes.", "Yes.", "", " \x0b", None])
            turn = rng.choice([2 * number, 2 * number, number, None])
            turns.append((conv_id, turn, rng.choice(roles), text))
    turns += [
        (-2, 0, "user", "long " * 200_000 + "."),
        *[(-3, 1, "user", "Again.")] * 40,
    ]
    return turns + [(-4, number, "user", "") for number in range(40)] + turns[:20]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 5), EditCosts(9, 2, 1, 0)]
)
def test_banded_alignment_finds_lexicographically_first_min_cost_script(costs):
    short_cases = (
        "".join(turn_codes)
        for n in range(4)
        for turn_codes in product("suaxSUA-", repeat=n)
    )
    long_cases = (
        "".join(random.Random(seed).choices("suuaaxUA-", k=5)) for seed in range(8)
    )
    for turn_codes in [*random.Random(1).sample(list(short_cases), 200), *long_cases]:
        assert find_best_alignment(turn_codes, START, END, costs) == min(
            enumerate_repairs(turn_codes, costs)
        ), turn_codes


@pytest.mark.parametrize("page_turns", [3, 32, 1000])
def test_summaries_match_python_reference_at_any_page_size(frame, page_turns):
    conversations = defaultdict(list)
    for conv_id, *turn in make_edge_case_turns():
        conversations[conv_id].append(turn)
    colliding_cols = dict.fromkeys(
        ["key", "page", "count", "shape", "edits", "cost"], lit("x")
    )
    turns_df = frame(TURNS_SCHEMA, make_edge_case_turns()).withColumns(colliding_cols)
    summaries = summarize_repairs(
        repair_conversations(turns_df, page_turns=page_turns)
    ).collect()
    assert len(summaries) == len(conversations)
    for conv_id, *summary in summaries:
        assert tuple(summary) == reference_summary(conversations[conv_id]), conv_id


def test_repaired_turns_alternate_user_and_assistant(frame):
    turns = [
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because."),
    ]
    turns_df = frame(
        TURNS_SCHEMA, [(1, number, *turn) for number, turn in enumerate(turns)]
    )
    assert [
        turn[2:] for turn in rows(repaired_turns(repair_conversations(turns_df)))
    ] == [
        ("user", ""),
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("assistant", "Because."),
    ]


def test_repaired_turns_are_numbered_without_gaps_across_pages(frame):
    turns_df = frame(TURNS_SCHEMA, make_edge_case_turns())
    multi_page_df, single_page_df = (
        repaired_turns(repair_conversations(turns_df, page_turns=n)) for n in (8, 1000)
    )
    assert (repaired := rows(multi_page_df)) == rows(single_page_df)
    turn_numbers_by_conv = defaultdict(list)
    for conv_id, number, *_ in repaired:
        turn_numbers_by_conv[conv_id].append(number)
    assert all(
        numbers == list(range(len(numbers)))
        for numbers in turn_numbers_by_conv.values()
    )
    assert max(map(len, turn_numbers_by_conv.values())) > 8


def test_empty_input_returns_no_rows_and_zero_insert_cost_raises(frame):
    assert summarize_repairs(repair_conversations(frame(TURNS_SCHEMA, []))).count() == 0
    with pytest.raises(ValueError, match="insertion"):
        repair_conversations(frame(TURNS_SCHEMA, []), EditCosts(insert=0))
