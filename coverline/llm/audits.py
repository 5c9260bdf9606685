"""Viterbi search for minimum-cost trellis paths, with ties broken lexicographically by label.

Each path is an ``AuditPath``: a node in a persistent linked list that shares its prefix with the
paths it branched from. Extending a path never copies that prefix, and binary lifting compares two
paths in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

# Rolling hash parameters: a Mersenne prime modulus and any base larger than the encoded labels.
MODULUS = 2**61 - 1
_BASE = 1_000_003


class Transition(NamedTuple):
    """A trellis edge. Labels leaving the same ``entry`` state in a step must be prefix-free."""

    entry: int
    exit: int
    cost: int
    label: str


class AuditPath:
    """A path ending in ``move``. ``ancestors[k]`` is the path minus its last ``2 ** k`` moves."""

    __slots__ = ("ancestors", "cost", "hash", "move")

    def __init__(
        self, parent: AuditPath | None = None, move: Transition | None = None
    ) -> None:
        self.move = move
        self.cost = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.cost = parent.cost + move.cost
            self.hash = (
                parent.hash * _BASE + int.from_bytes(move.label.encode())
            ) % MODULUS
            self.ancestors.append(parent)
            while len(jump_table := self.ancestors[-1].ancestors) >= len(
                self.ancestors
            ):
                self.ancestors.append(jump_table[len(self.ancestors) - 1])

    def moves(self) -> list[Transition]:
        """Return the path's transitions in order from first to last."""
        moves, node = [], self
        while node.ancestors:
            moves.append(node.move)
            node = node.ancestors[0]
        return moves[::-1]

    def precedes(self, other: AuditPath) -> bool:
        """Return whether this path's labels sort lexicographically before those of ``other``.

        Both paths must have the same length and root. Binary lifting ascends both while their
        rolling hashes differ, stopping just after their longest common prefix. Equal prefixes share
        a node, so distinct parents indicate a hash collision and the search continues from them.
        """
        node = self
        while True:
            for k in reversed(range(len(node.ancestors))):
                if (
                    k < len(node.ancestors)
                    and node.ancestors[k].hash != other.ancestors[k].hash
                ):
                    node = node.ancestors[k]
                    other = other.ancestors[k]
            if node.ancestors[0] is other.ancestors[0]:
                return node.move.label < other.move.label
            node = node.ancestors[0]
            other = other.ancestors[0]


def find_min_cost_paths(
    start: int, steps: Iterable[Iterable[Transition]]
) -> dict[int, AuditPath]:
    """Return the minimum-cost path to each reachable final state, using one transition per step."""
    paths = {start: AuditPath()}
    for moves in steps:
        next_paths: dict[int, AuditPath] = {}
        for move in moves:
            prefix = paths.get(move.entry)
            best = next_paths.get(move.exit)
            if prefix is None or (best and best.cost < prefix.cost + move.cost):
                continue
            candidate = AuditPath(prefix, move)
            if best is None or candidate.cost < best.cost or candidate.precedes(best):
                next_paths[move.exit] = candidate
        paths = next_paths
    return paths
