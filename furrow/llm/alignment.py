"""Find the minimum-cost edits that make a page of turns match the role grammar ``(s?(ua)+)?``.

Turns are aligned to the target role sequence of each feasible length using the Wagner-Fischer
algorithm (1974). The best cost so far prunes most lengths and restricts the rest to a diagonal band
(Ukkonen, 1985). The DP tables are computed over suffixes, so the backtrace starts at the first turn
and finds the lexicographically smallest minimum-cost edit script (the audit string).

A page is encoded as a ``shape`` with one character per turn: the role initial ``s``, ``u`` or
``a``, or ``x`` for any other role. Uppercase marks truncated text, and ``-`` marks a turn that must
be deleted. A state is the last role initial of the repaired conversation so far, or :data:`START`
or :data:`END`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple

START, END, DOOMED = "^", "$", "-"
_STATES = START + "sua"


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the penalty for keeping a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class StateTransition(NamedTuple):
    """A transition between two states across one or more pages, with its minimum cost."""

    before: str
    after: str
    cost: int


def _target_roles(from_state: str, to_state: str, length: int) -> str | None:
    """Return the unique valid role sequence of this length between two states, or None."""
    alternating = ("au" if from_state == "u" else "ua") * length
    prefixes = ["", "s"] if from_state == START else [""]
    accepting_states = START + "a" if to_state == END else to_state
    candidates = ((prefix + alternating)[:length] for prefix in prefixes)
    return next(
        (roles for roles in candidates if (from_state + roles)[-1] in accepting_states),
        None,
    )


def _align(
    roles: str,
    delete_costs: Sequence[int],
    target: str,
    band: range,
    is_last: bool,
    costs: EditCosts,
) -> tuple[float, str]:
    """Return the cost and edit script of the best alignment with diagonals ``i - j`` in ``band``."""
    n, m = len(roles), len(target)
    # A system turn cannot be created by an insertion or a role change.
    insert_costs = [inf if role == "s" else costs.insert for role in target]
    rerole_costs = [inf if role == "s" else costs.rerole for role in target]
    # Insertions after a page's last turn belong to the next page, if there is one.
    dp_row = [sum(insert_costs[j:]) if is_last or j == m else inf for j in range(m + 1)]
    edits = [["I"] * (m + 1) for _ in range(n + 1)]
    for i in reversed(range(n)):
        next_row, dp_row = dp_row, [inf] * (m + 1)
        for j in range(min(m, i - band.start), max(-1, i - band.stop), -1):
            cost, edit = delete_costs[i] + next_row[j], "D"
            if j < m:
                if (insert_cost := insert_costs[j] + dp_row[j + 1]) < cost:
                    cost, edit = insert_cost, "I"
                is_match = roles[i] == target[j]
                if (
                    diagonal_cost := next_row[j + 1]
                    + (0 if is_match else rerole_costs[j])
                ) < cost:
                    cost = diagonal_cost
                    edit = "K" if is_match else "R"
            dp_row[j], edits[i][j] = cost, edit

    edit_script, i, j = [], 0, 0
    while (i, j) != (n, m) and dp_row[0] < inf:
        edit_script.append(edits[i][j])
        i, j = i + (edit_script[-1] != "I"), j + (edit_script[-1] != "D")
    return dp_row[0], "".join(edit_script)


def _with_forced_deletions(edit_script: str, shape: str) -> str:
    """Merge forced deletions into the edit script, before any insertion at the same position."""
    edits, merged = iter(edit_script), []
    for symbol in shape:
        merged.append("D" if symbol == DOOMED else next(edits))
        while merged[-1] == "I":
            merged.append(next(edits))
    return "".join([*merged, *edits])


def find_best_alignment(
    shape: str, from_state: str, to_state: str, costs: EditCosts
) -> tuple[float, str, str]:
    """Return the cost, edit script and target roles of a page's best repair between two states."""
    filtered_shape = shape.replace(DOOMED, "")
    roles = filtered_shape.lower()
    n = len(filtered_shape)
    # Apply the truncation penalty up front, and cancel it out if the turn is deleted.
    penalties = [costs.truncated * symbol.isupper() for symbol in filtered_shape]
    delete_costs = [costs.delete - penalty for penalty in penalties]
    min_delete_costs = [0, *accumulate(sorted(delete_costs))]

    best = inf, "", ""
    for length in sorted(range(2 * n + 3), key=lambda length: abs(length - n)):
        if (target := _target_roles(from_state, to_state, length)) is None:
            continue
        length_diff = n - length
        feasible_deletions = [
            num_deleted
            for num_deleted in range(max(length_diff, 0), n + 1)
            if min_delete_costs[num_deleted]
            + costs.insert * (num_deleted - length_diff)
            <= best[0]
        ]
        if feasible_deletions:
            band = range(
                length_diff - feasible_deletions[-1], feasible_deletions[-1] + 1
            )
            best = min(
                best,
                (
                    *_align(roles, delete_costs, target, band, to_state == END, costs),
                    target,
                ),
            )
    if best[0] == inf:
        return best
    fixed_cost = sum(penalties) + costs.delete * shape.count(DOOMED)
    return best[0] + fixed_cost, _with_forced_deletions(best[1], shape), best[2]


def compute_transitions(
    shape: str, is_first: bool, is_last: bool, costs: EditCosts
) -> list[StateTransition]:
    """Return a page's feasible state transitions, sorted lexicographically by edit script."""
    candidates = (
        (edit_script, StateTransition(from_state, to_state, cost))
        for from_state in (START if is_first else _STATES)
        for to_state in (END if is_last else _STATES)
        for cost, edit_script, _ in [
            find_best_alignment(shape, from_state, to_state, costs)
        ]
    )
    return [transition for _, transition in sorted(candidates) if transition.cost < inf]


def chain_transitions(
    pages: Sequence[Sequence[StateTransition]],
) -> dict[StateTransition, str]:
    """Compose the :func:`compute_transitions` results of consecutive pages.

    Return the minimum-cost transition for each start and end state, mapped to its state path.
    """
    paths = {StateTransition(state, state, 0): state for state in _STATES}
    for page in pages:
        candidates = [
            (
                StateTransition(prefix.before, step.after, prefix.cost + step.cost),
                states + step.after,
            )
            for prefix, states in paths.items()
            for step in page
            if step.before == prefix.after
        ]
        best_indices = {}
        for index in sorted(
            range(len(candidates)), key=lambda index: candidates[index][0].cost
        ):
            best_indices.setdefault(candidates[index][0][:2], index)
        paths = dict(candidates[index] for index in sorted(best_indices.values()))
    return paths
