"""A generalised LR (GLR) parser that finds the minimum-cost edits to make a role sequence match this grammar:

    conversation -> nothing | dialogue
    dialogue     -> exchange | system exchange | dialogue exchange
    exchange     -> user assistant

Each row can be kept, assigned another role or deleted, and a row can be inserted before it, so the parser tracks many
stacks at once in a graph-structured stack. Stacks with the same top state parse the remaining input identically, so
they are merged into one node that takes their minimum cost.

Each row is one token: ``s`` (system), ``u`` (user), ``a`` (assistant) or ``o`` (other), in upper case if its text is
truncated, or ``FORCED_DELETE`` if the row must be deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

FORCED_DELETE = "x"

# LR(0) automaton for the grammar. The four named states are shift states, which expect the next role.
START, SYSTEM, USER, DIALOGUE = range(4)
_TRANSITIONS = {
    START: {"s": SYSTEM, "u": USER, "exchange": 5, "dialogue": DIALOGUE},
    SYSTEM: {"u": USER, "exchange": 6},
    USER: {"a": 4},
    DIALOGUE: {"u": USER, "exchange": 7},
}
_REDUCTIONS = {
    4: ("exchange", 2),
    5: ("dialogue", 1),
    6: ("dialogue", 2),
    7: ("dialogue", 2),
}
_ACCEPTING = (START, DIALOGUE)

# Shortest role sequence that reaches each shift state.
STACK_TOPS = {START: "", SYSTEM: "s", USER: "u", DIALOGUE: "ua"}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but a truncated row incurs the ``truncated`` penalty unless deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if self.insert <= 0:
            raise ValueError(
                "Inserting a turn must cost something, or there is no cheapest repair."
            )


class Repair(NamedTuple):
    """An edit sequence, stored as its total cost and one-letter edit codes. Lower in tuple order is better."""

    cost: int = 0
    audit: str = ""

    def then(self, other: Repair) -> Repair:
        """Return this repair with the edits from ``other`` appended."""
        return Repair(self.cost + other.cost, self.audit + other.audit)


class _Link(NamedTuple):
    total: Repair
    span: Repair
    below: _Node | None


class _Node(NamedTuple):
    state: int
    best: Repair
    links: dict[int | None, _Link]


class _GraphStructuredStack:
    """A graph-structured stack, stored as its top nodes. Each top node has one link per predecessor state."""

    def __init__(self):
        self.tops: dict[int, _Node] = {}

    @classmethod
    def waiting_in(cls, state: int) -> _GraphStructuredStack:
        """Create a single zero-cost stack with ``state`` on top."""
        stacks = cls()
        stacks.merge(START, _Link(Repair(), Repair(), None))
        for role in STACK_TOPS[state]:
            [top], stacks = stacks.tops.values(), cls()
            stacks.push(top, role, Repair())
        return stacks

    def merge(self, state: int, link: _Link) -> bool:
        """Add ``link`` to the top node for ``state`` and return whether it was added.

        The link is skipped if an existing link to the same predecessor state is at least as good.
        """
        links = self.tops[state].links if state in self.tops else {}
        prev_state = None if link.below is None else link.below.state
        if prev_state in links and links[prev_state].total <= link.total:
            return False
        links = links | {prev_state: link}
        self.tops[state] = _Node(
            state, min(candidate.total for candidate in links.values()), links
        )
        return True

    def push(self, node: _Node, symbol: str, span: Repair) -> bool:
        """Shift a symbol and apply the resulting reductions along every path. Return whether any top node changed."""
        state = _TRANSITIONS[node.state].get(symbol)
        if state in _REDUCTIONS:
            head, length = _REDUCTIONS[state]
            return any(
                [
                    self.push(base, head, path_span)
                    for base, path_span in _iter_paths(node, length - 1, span)
                ]
            )
        return state is not None and self.merge(
            state, _Link(node.best.then(span), span, node)
        )

    def insert(self, costs: EditCosts) -> None:
        """Add all stacks reachable by inserting turns."""
        insertion = Repair(costs.insert, "I")
        changed = True
        while changed:
            changed = any(
                [
                    self.push(top, role, insertion)
                    for top in list(self.tops.values())
                    for role in "ua"
                ]
            )

    def read(self, token: str, costs: EditCosts) -> _GraphStructuredStack:
        """Return the stacks after consuming one row or a run of ``FORCED_DELETE`` rows."""
        next_stacks = _GraphStructuredStack()
        deletion = Repair(costs.delete * len(token), "D" * len(token))
        truncation_penalty = costs.truncated if token.isupper() else 0
        for top in self.tops.values():
            for link in top.links.values():
                next_stacks.merge(
                    top.state,
                    _Link(
                        link.total.then(deletion), link.span.then(deletion), link.below
                    ),
                )
            if FORCED_DELETE not in token:
                next_stacks.push(top, token.lower(), Repair(truncation_penalty, "K"))
                for role in "ua":
                    next_stacks.push(
                        top, role, Repair(truncation_penalty + costs.rerole, "R")
                    )
        return next_stacks


def _iter_paths(
    node: _Node, length: int, span: Repair
) -> Iterator[tuple[_Node, Repair]]:
    if not length:
        yield node, span
        return
    for link in node.links.values():
        yield from _iter_paths(link.below, length - 1, link.span.then(span))


@lru_cache(maxsize=8192)
def cheapest_repairs(entry: int, tokens: str, costs: EditCosts) -> dict[int, Repair]:
    """Return the minimum-cost repair for each state reachable by parsing ``tokens`` from state ``entry``."""
    stacks = _GraphStructuredStack.waiting_in(entry)
    # Consume forced deletions as one run: inserting after it costs the same as inside it, and the audit sorts first.
    for token in re.findall(f"{FORCED_DELETE}+|.", tokens):
        stacks.insert(costs)
        stacks = stacks.read(token, costs)
    return {state: top.best for state, top in stacks.tops.items()}


@lru_cache
def cheapest_ending(top: int, costs: EditCosts) -> Repair:
    """Return the minimum-cost insertions that complete a conversation from state ``top``."""
    stacks = _GraphStructuredStack.waiting_in(top)
    stacks.insert(costs)
    return min(stacks.tops[state].best for state in _ACCEPTING if state in stacks.tops)
