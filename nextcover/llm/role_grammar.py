"""Minimum-cost repair of conversation role sequences using generalised LR (GLR) parsing (Tomita, 1985).

    conversation -> empty | dialogue | s dialogue
    dialogue     -> exchange | dialogue exchange
    exchange     -> u a

The terminals are the initials of system, user and assistant. Besides shifting a turn unchanged, the parser may delete
it, shift it with a different role, or shift an inserted turn before it. All alternatives are explored in parallel on a
graph-structured stack: parses in the same state share one top node, whose edges point to the shared stacks below it.
Each edge keeps only its lowest-cost repair, with ties broken by audit string.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
NEW_ROLES = {"u": "user", "a": "assistant"}

# LR(0) automaton for the grammar. Each state is named after the prefix of its production that has been consumed.
_TRANSITIONS = {
    "start": {"s": "s", "u": "u", "exchange": "exchange", "dialogue": "dialogue"},
    "s": {"u": "u", "exchange": "exchange", "dialogue": "s dialogue"},
    "u": {"a": "u a"},
    "dialogue": {"u": "u", "exchange": "dialogue exchange"},
    "s dialogue": {"u": "u", "exchange": "dialogue exchange"},
}
_REDUCTIONS = {
    "u a": ("exchange", 2),
    "exchange": ("dialogue", 1),
    "dialogue exchange": ("dialogue", 2),
}
_ACCEPTING_STATES = {"start", "dialogue", "s dialogue"}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus a penalty for retaining a truncated turn. Keeping a turn otherwise costs nothing."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and the surcharge at least 0"
            )


class Turn(NamedTuple):
    """Parser input for one turn: its role initial, whether it must be deleted, and whether it is truncated."""

    initial: str
    must_go: bool
    is_truncated: bool


class Stack(NamedTuple):
    """Immutable parser stack: a state and a link to the stack below, which multiple parses may share."""

    state: str
    below: "Stack | None"

    def shifted(self, symbol: str) -> "Stack | None":
        """Return the stack after shifting ``symbol`` and applying any reductions, or None if it is not valid here."""
        if (state := _TRANSITIONS[self.state].get(symbol)) is None:
            return None
        stack = Stack(state, self)
        if state not in _REDUCTIONS:
            return stack
        nonterminal, rhs_length = _REDUCTIONS[state]
        for _ in range(rhs_length):
            stack = stack.below
        return stack.shifted(nonterminal)


class Repair(NamedTuple):
    """An edit sequence and its cost. ``audit`` has one letter per edit and ``roles`` one initial per output turn."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, edit: str, cost: int, role: str = "") -> "Repair":
        """Return a copy of this repair with one edit appended."""
        return Repair(self.cost + cost, self.audit + edit, self.roles + role)


class _Tops:
    """Frontier of the graph-structured stack: one top node per state, with the best repair for each outgoing edge."""

    def __init__(self):
        self._edges: dict[str, dict[Stack | None, Repair]] = {}

    def merge(self, stack: Stack, repair: Repair) -> bool:
        """Store a parse if it is the best so far for its edge, and return whether it was stored."""
        edges = self._edges.setdefault(stack.state, {})
        if is_best := stack.below not in edges or repair < edges[stack.below]:
            edges[stack.below] = repair
        return is_best

    def __iter__(self) -> Iterator[tuple[Stack, Repair]]:
        for state, edges in self._edges.items():
            for below, repair in edges.items():
                yield Stack(state, below), repair

    def insert_turns(self, costs: EditCosts) -> None:
        """Extend the frontier with the parses reachable by inserting turns."""
        worklist = list(self)
        while worklist:
            stack, repair = worklist.pop()
            for role in NEW_ROLES:
                if next_stack := stack.shifted(role):
                    parse = next_stack, repair.then(INSERT, costs.insert, role)
                    if self.merge(*parse):
                        worklist.append(parse)

    def after(self, turn: Turn, costs: EditCosts) -> "_Tops":
        """Return the frontier reached by deleting ``turn``, keeping it or changing its role."""
        next_frontier = _Tops()
        penalty = costs.truncated * turn.is_truncated
        edits_by_role = dict.fromkeys(NEW_ROLES, (REROLE, costs.rerole)) | {
            turn.initial: (KEEP, 0)
        }
        for stack, repair in self:
            next_frontier.merge(stack, repair.then(DELETE, costs.delete))
            for role, (edit, cost) in edits_by_role.items():
                if not turn.must_go and (next_stack := stack.shifted(role)):
                    next_frontier.merge(
                        next_stack, repair.then(edit, cost + penalty, role)
                    )
        return next_frontier


def _find_reachable_stacks(start: Stack) -> tuple[Stack, ...]:
    reachable = [start]
    for stack in reachable:
        reachable += [
            next_stack
            for role in "sua"
            if (next_stack := stack.shifted(role)) and next_stack not in reachable
        ]
    return tuple(reachable)


STACKS = _find_reachable_stacks(Stack("start", None))
"""All stacks reachable at a turn boundary, starting with the empty stack. Left recursion keeps this set small."""


def find_min_cost_repairs(
    start: Stack, turns: Iterable[Turn], is_end: bool, costs: EditCosts
) -> dict[Stack, Repair]:
    """Return the minimum-cost repair for each stack reachable from ``start`` by consuming ``turns``.

    If ``is_end`` marks the end of the conversation, turns may be appended and only the best accepting parse is returned.
    """
    frontier = _Tops()
    frontier.merge(start, Repair())
    for turn in turns:
        frontier.insert_turns(costs)
        frontier = frontier.after(turn, costs)
    if not is_end:
        return dict(frontier)
    frontier.insert_turns(costs)
    accepting_parses = (
        (stack, repair)
        for stack, repair in frontier
        if stack.state in _ACCEPTING_STATES
    )
    return dict([min(accepting_parses, key=lambda parse: parse[1])])
