"""Minimum-cost repair of a conversation's role sequence using Viterbi search.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
The state tracks progress through that pattern. Each row is one *step*, consumed by a *transition*:
Keep, Rerole or Delete, optionally preceded by one Insert. Two consecutive Inserts are never needed,
as they would return to the same expected role. Cost ties are broken by the lexicographically
smallest string of edit initials.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

# Cost of each edit, and the additional penalty for retaining a truncated row.
EDIT_COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATION_COST = 3

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

CLOSING_ROLES = {
    START: (),
    AFTER_SYSTEM: ("user", "assistant"),
    AFTER_USER: ("assistant",),
    AFTER_ASSISTANT: (),
}
"""Turns to append to complete a conversation that ends in each state."""

# Upper bound on the difference in remaining cost between any two states: one Insert to align the
# expected role plus the Delete of a misplaced system turn, or else two closing Inserts.
_MAX_COST_GAP = EDIT_COSTS[INSERT] + max(EDIT_COSTS[DELETE], EDIT_COSTS[INSERT])


class Edit(NamedTuple):
    """A single edit operation. ``role`` is the role assigned by an Insert or Rerole."""

    initial: str
    role: str | None
    cost: int


class Transition(NamedTuple):
    edits: tuple[Edit, ...]
    state: int
    cost: int


TransitionTable = Sequence[Sequence[Transition]]
"""Outgoing transitions for each state, sorted by their edits in ascending order."""


def get_row_transitions(role: str, fault: str | None) -> TransitionTable:
    """Return the transition table for a row. Only the first letter of ``role`` is used."""
    return _ROW_TRANSITIONS.get((role[:1], fault)) or _ROW_TRANSITIONS["", fault]


@dataclass(slots=True)
class _Node:
    """The last node of a path. ``references`` counts its children, plus one while a survivor."""

    parent: "_Node | None"
    move: Transition
    cost: int
    references: int = 1


class SurvivorTree:
    """A backpointer tree holding the best path into each state, with dead branches pruned.

    Transitions up to the common ancestor of all survivors are final. They are emitted and freed,
    so the tree stores only unresolved steps, which are never truncated.

    Survivors are sorted by their edits. No transition's edits are a prefix of another's, so paths
    are ordered by parent and then by last transition. Choosing the earlier of two tied candidates
    is therefore equivalent to comparing their full unresolved suffixes, without traversing them.
    """

    def __init__(self, state: int = START):
        self._survivors = [_Node(None, Transition((), state, 0), 0)]
        self._open_steps: deque[list[_Node]] = deque()

    @property
    def unresolved_steps(self) -> int:
        return len(self._open_steps)

    def advance(self, table: TransitionTable) -> list[Transition]:
        """Advance one step and return a transition for each newly resolved step, oldest first."""
        best_by_state = {}
        candidates = (
            (node, transition)
            for node in self._survivors
            for transition in table[node.move.state]
        )
        for rank, (node, transition) in enumerate(candidates):
            cost = node.cost + transition.cost
            if (
                transition.state not in best_by_state
                or cost < best_by_state[transition.state][1]
            ):
                best_by_state[transition.state] = (rank, cost, node, transition)

        # Without pruning, the path that deletes every row would survive and no step would resolve.
        prune_threshold = (
            min(entry[1] for entry in best_by_state.values()) + _MAX_COST_GAP + 1
        )
        previous, self._survivors = self._survivors, []
        for _, cost, node, transition in sorted(best_by_state.values()):
            if cost < prune_threshold:
                node.references += 1
                self._survivors.append(_Node(node, transition, cost))
        for node in previous:
            _release_node(node)
        self._open_steps.append(self._survivors)
        return self._settle()

    def outcomes(self) -> list[Transition]:
        """Summarize all steps so far as one transition per surviving state, omitting the edits."""
        return [Transition((), node.move.state, node.cost) for node in self._survivors]

    def best_final_state(self) -> int:
        """Return the final state of the lowest-cost path, assuming there are no more rows."""

        def total_cost(node: _Node) -> int:
            return node.cost + EDIT_COSTS[INSERT] * len(CLOSING_ROLES[node.move.state])

        return min(self._survivors, key=total_cost).move.state

    def finish(self, state: int) -> list[Transition]:
        """Keep only the survivor in ``state`` and return its remaining transitions."""
        for node in self._survivors:
            if node.move.state != state:
                _release_node(node)
        return self._settle()

    def _settle(self) -> list[Transition]:
        resolved = []
        while self._open_steps:
            live_nodes = [node for node in self._open_steps[0] if node.references]
            if len(live_nodes) > 1:
                break
            self._open_steps.popleft()
            live_nodes[0].parent = None
            resolved.append(live_nodes[0].move)
        return resolved


def _release_node(node: _Node | None) -> None:
    while node:
        node.references -= 1
        node = None if node.references else node.parent


def _next_expected_role(state: int) -> tuple[str, int]:
    """Return the next expected role in a user/assistant pair and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _single_edits(
    state: int, role_initial: str, fault: str | None
) -> list[tuple[Edit, int]]:
    edits = [(Edit(DELETE, None, EDIT_COSTS[DELETE]), state)]
    if fault not in (BLANK, DUPLICATE):
        expected_role, next_state = _next_expected_role(state)
        penalty = TRUNCATION_COST * (fault == TRUNCATED)
        edits.append(
            (Edit(REROLE, expected_role, EDIT_COSTS[REROLE] + penalty), next_state)
        )
        keep = Edit(KEEP, None, EDIT_COSTS[KEEP] + penalty)
        if role_initial == expected_role[0]:
            edits.append((keep, next_state))
        elif (state, role_initial) == (START, "s"):
            edits.append((keep, AFTER_SYSTEM))
    return edits


def _build_transitions(
    state: int, role_initial: str, fault: str | None
) -> list[Transition]:
    expected_role, next_state = _next_expected_role(state)
    insert = Edit(INSERT, expected_role, EDIT_COSTS[INSERT])
    return sorted(
        Transition((*prefix, edit), to_state, edit.cost + insert.cost * len(prefix))
        for prefix, from_state in (((), state), ((insert,), next_state))
        for edit, to_state in _single_edits(from_state, role_initial, fault)
    )


_ROW_TRANSITIONS = {
    (initial, fault): [_build_transitions(state, initial, fault) for state in STATES]
    for initial in ("s", "u", "a", "")
    for fault in (None, *FAULTS)
}
