"""Edits that repair a conversation's role sequence, modelled as state machine transitions.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Each row is represented by two characters: its role's initial and its fault code.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from coverline.llm.audits import Transition, find_min_cost_paths

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# Maps each state to its expected role and next state.
_ROLE_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_INSERTS_TO_END = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free; a retained truncated row adds ``truncated``."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Edits must cost at least 1, and a truncated row at least 0"
            )


def compute_segment_transitions(
    initials: str, faults: str, costs: EditCosts
) -> list[Transition]:
    """Collapse a segment of rows into one minimum-cost transition per entry and exit state.

    Each label is a single letter that preserves the sort order of the underlying edit sequences.
    """
    steps = _steps(initials, faults, costs)
    ranked_paths = sorted(
        ([transition.label for transition in path.moves()], entry, exit, path.cost)
        for entry in _ROLE_TRANSITIONS
        for exit, path in find_min_cost_paths(entry, steps).items()
    )
    return [
        Transition(*fields, chr(ord("a") + rank))
        for rank, (_, *fields) in enumerate(ranked_paths)
    ]


def find_best_path(
    segments: Sequence[Sequence[Transition]], costs: EditCosts
) -> list[tuple[int, int]]:
    """Return each segment's entry and exit state in the conversation's minimum-cost repair."""
    transitions = find_min_cost_paths(START, [*segments, _end_transitions(costs)])[
        END
    ].moves()
    entry_states = [transition.entry for transition in transitions[:-1]]
    return list(zip(entry_states, [*entry_states[1:], END]))


def edits(initials: str, faults: str, entry: int, exit: int, costs: EditCosts) -> dict:
    """Return the ``cost``, ``audit`` and ``turns`` of a segment's best repair between two states.

    Each turn is a pair of its source row index (None if inserted) and new role (None if unchanged).
    """
    steps = _steps(initials, faults, costs) + [_end_transitions(costs)] * (exit == END)
    best_path = find_min_cost_paths(entry, steps)[exit]
    transitions, turns = best_path.moves(), []
    for row_index, transition in enumerate(transitions):
        state = transition.entry
        for edit in transition.label.removesuffix("D"):
            role, state = _ROLE_TRANSITIONS[state]
            turns.append(
                (None if edit == "I" else row_index, None if edit == "K" else role)
            )
    return {
        "cost": best_path.cost,
        "audit": "".join(transition.label for transition in transitions),
        "turns": turns,
    }


def _steps(initials: str, faults: str, costs: EditCosts) -> list[list[Transition]]:
    rows = list(zip(initials, faults))
    transitions_by_row = {row: list(_row_transitions(*row, costs)) for row in set(rows)}
    return [transitions_by_row[row] for row in rows]


def _row_transitions(
    initial: str, fault: str, costs: EditCosts
) -> Iterator[Transition]:
    """Yield the candidate transitions for one row.

    Two cases are never optimal and are omitted: two inserts before the row reach the same expected
    role at a higher cost, and insert-then-delete sorts after the equivalent delete-then-insert.
    """
    retention_cost = costs.truncated * (fault == TRUNCATED)
    for entry in _ROLE_TRANSITIONS:
        yield Transition(entry, entry, costs.delete, "D")
        if fault in (BLANK, DUPLICATE):
            continue
        if entry == START and initial == "s":
            yield Transition(entry, AFTER_SYSTEM, retention_cost, "K")
        for inserts, state in (("", entry), ("I", _ROLE_TRANSITIONS[entry][1])):
            role, exit = _ROLE_TRANSITIONS[state]
            edit, edit_cost = ("K", 0) if initial == role[0] else ("R", costs.rerole)
            yield Transition(
                entry,
                exit,
                len(inserts) * costs.insert + edit_cost + retention_cost,
                inserts + edit,
            )


def _end_transitions(costs: EditCosts) -> list[Transition]:
    return [
        Transition(state, END, n * costs.insert, "I" * n)
        for state, n in _INSERTS_TO_END.items()
    ]
