"""Minimum-cost repair of conversation role sequences using generalized LR (GLR) parsing.

The grammar's LR(0) automaton has conflicts, and each row can be kept, reassigned to another role, deleted or preceded
by an inserted row. The parser explores all alternatives at once on a graph-structured stack. In this grammar the top
state determines what may follow, so only the stack with the lowest (cost, audit) is retained for each top state.

Rows are represented by two parallel strings with one character per row: role initials and fault codes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from itertools import product
from typing import NamedTuple

START, END = "^", "$"
ASSIGNABLE_ROLES = {"u": "user", "a": "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATED_COST = 5

# A Conversation is empty, or a Dialogue after an optional system turn. A Dialogue is one or more Exchanges.
GRAMMAR = {"G": ["C" + END], "C": ["", "D", "sD"], "D": ["E", "DE"], "E": ["ua"]}

# Maps each possible top-of-stack symbol at a row boundary to the shortest input that reaches it.
ENTRIES = {START: "", "s": "s", "u": "u", "a": "ua"}

Item = tuple[str, str, int]

# A transition across a segment of rows: (top symbol on entry, top symbol on exit, repair cost).
Transition = tuple[str, str, int]


@dataclass(frozen=True, eq=False)
class Stack:
    """Graph-structured stack node. Identical push sequences yield the same node and share everything `below` it."""

    symbol: str
    state: frozenset[Item]
    below: Stack | None


class Repair(NamedTuple):
    """An edit sequence and its cost.

    `audit` has one letter per action (Keep, Rerole, Delete or Insert), and `roles` holds the resulting role initials.
    """

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, cost: int, action: str, role: str = "") -> Repair:
        return Repair(self.cost + cost, self.audit + action, self.roles + role)


Head = tuple[Stack, Repair]


def _closure(items: set[Item]) -> frozenset[Item]:
    expected = {body[dot : dot + 1] for _, body, dot in items}
    predicted = {
        (symbol, body, 0) for symbol in expected for body in GRAMMAR.get(symbol, ())
    }
    return frozenset(items) if predicted <= items else _closure(items | predicted)


_BOTTOM = Stack(START, _closure({("G", *GRAMMAR["G"], 0)}), None)


@cache
def _push(stack: Stack, symbol: str) -> Stack | None:
    kernel_items = {
        (head, body, dot + 1)
        for head, body, dot in stack.state
        if body[dot : dot + 1] == symbol
    }
    return Stack(symbol, _closure(kernel_items), stack) if kernel_items else None


def _reduce(stack: Stack) -> Iterator[Stack]:
    """Yield the stack and every stack reachable from it by reductions."""
    yield stack
    for head, body, dot in stack.state:
        if dot == len(body):
            yield from _reduce(
                _push(reduce(lambda node, _: node.below, body, stack), head)
            )


@cache
def _shift(stack: Stack, symbol: str) -> tuple[Stack, ...]:
    return tuple(filter(None, (_push(reduced, symbol) for reduced in _reduce(stack))))


def _merge_heads(heads: Iterable[Head]) -> list[Head]:
    best_by_state: dict[frozenset[Item], Head] = {}
    for stack, repair in heads:
        if stack.state not in best_by_state or repair < best_by_state[stack.state][1]:
            best_by_state[stack.state] = stack, repair
    return list(best_by_state.values())


def _apply_action(
    heads: list[Head], roles: Iterable[str], cost: int, action: str
) -> Iterator[Head]:
    for role in roles:
        for stack, repair in heads:
            yield from (
                (shifted, repair.then(cost, action, role))
                for shifted in _shift(stack, role)
            )


def _with_insertions(heads: list[Head]) -> list[Head]:
    extended = _merge_heads(
        [*heads, *_apply_action(heads, ASSIGNABLE_ROLES, INSERT_COST, "I")]
    )
    return heads if extended == heads else _with_insertions(extended)


@lru_cache(maxsize=1 << 14)
def cheapest_repairs(
    initials: str, faults: str, entry: str = START
) -> dict[str, Repair]:
    """Return the minimum-cost repair from `entry` to each top-of-stack symbol reachable after these rows.

    Insertions after the last row are made only to reach END. Otherwise they belong to the next segment.
    """
    heads = [
        (
            reduce(lambda stack, role: _shift(stack, role)[0], ENTRIES[entry], _BOTTOM),
            Repair(),
        )
    ]
    for initial, fault in zip(initials, faults):
        heads = _with_insertions(heads)
        candidates = [(stack, repair.then(DELETE_COST, "D")) for stack, repair in heads]
        if fault not in (BLANK, DUPLICATE):
            penalty = TRUNCATED_COST if fault == TRUNCATED else 0
            candidates += _apply_action(heads, initial, penalty, "K")
            candidates += _apply_action(
                heads, ASSIGNABLE_ROLES.keys() - {initial}, penalty + REROLE_COST, "R"
            )
        heads = _merge_heads(candidates)
    accepted = min(
        repair for stack, repair in _with_insertions(heads) if _shift(stack, END)
    )
    return {stack.symbol: repair for stack, repair in heads} | {END: accepted}


def crossings(initials: str, faults: str) -> list[Transition]:
    """Return the (entry, exit, cost) transitions for all `cheapest_repairs` of a segment, sorted by audit string."""
    repairs = (
        (entry, *result)
        for entry in ENTRIES
        for result in cheapest_repairs(initials, faults, entry).items()
    )
    return [
        (entry, exit, repair.cost)
        for entry, exit, repair in sorted(repairs, key=lambda result: result[2].audit)
    ]


def joined(
    earlier: Sequence[Transition], later: Sequence[Transition]
) -> list[Transition]:
    """Compose the transitions of two consecutive segments, as returned by `crossings`.

    No extendable audit string is a prefix of another, so combined audits sort by their first part, then their second.
    """
    candidates = []
    for order, ((entry, left_exit, cost), (right_entry, exit, right_cost)) in enumerate(
        product(earlier, later)
    ):
        if left_exit == right_entry:
            candidates.append((cost + right_cost, order, entry, exit))
    best = {
        (entry, exit): (order, cost)
        for cost, order, entry, exit in sorted(candidates, reverse=True)
    }
    return [
        (*endpoints, best[endpoints][1]) for endpoints in sorted(best, key=best.get)
    ]


def cheapest_route(
    segments: Sequence[Sequence[Transition]], first: str = START, last: str = END
) -> list[str]:
    """Return the top-of-stack symbol at every segment boundary of the minimum-cost repair, including both ends.

    `segments` holds the transitions of consecutive segments, as returned by `crossings`.
    """
    remaining_costs, best_exits = {last: 0}, []
    for segment in reversed(segments):
        costs, exits = {}, {}
        for entry, exit, cost in segment:
            if exit in remaining_costs and (
                entry not in costs or cost + remaining_costs[exit] < costs[entry]
            ):
                costs[entry], exits[entry] = cost + remaining_costs[exit], exit
        remaining_costs = costs
        best_exits.append(exits)
    path = [first]
    for exits in reversed(best_exits):
        path.append(exits[path[-1]])
    return path
