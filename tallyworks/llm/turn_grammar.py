"""Find the minimum-cost edits that make a conversation well formed, using four-state Viterbi.

A conversation is well formed if its role initials match `(s?(ua)+)?`: an optional system turn
followed by user/assistant pairs. Each turn is encoded as one symbol: its role initial (`x` for any
other role), in upper case if its text is truncated, or `DEAD_MARKER` if it must be deleted.

A cost vector holds the minimum remaining cost from each state. Only differences between states
affect a decision, so vectors are normalized to a minimum of 0. Vectors that differ by a constant are
then equal, and because any state can reach another with a few inserts, the number of distinct
vectors is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

DEAD_MARKER = "-"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINAL_STATES = (START, AFTER_ASSISTANT)

CostVector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; retaining a truncated turn adds the `truncated` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert, self.truncated + 1) < 1:
            raise ValueError(
                "Every edit must cost at least 1, and truncation at least 0"
            )


class Edit(NamedTuple):
    """An edit operation: (D)elete, (I)nsert, (K)eep or (R)erole, with the `role` it assigns, if any."""

    letter: str
    cost: int
    state: int
    role: str | None = None


class Viterbi:
    """Computes backward costs and traces the optimal edit path. Each distinct step is memoized."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.at_end: CostVector = (0, 2 * costs.insert, costs.insert, 0)
        self._steps: dict[
            tuple[str, CostVector], tuple[CostVector, list[list[Edit]]]
        ] = {}

    def backward(self, symbols: str, end_costs: CostVector) -> list[CostVector]:
        """Return the cost vector before each symbol, followed by `end_costs`."""
        vectors = [end_costs]
        for symbol in reversed(symbols):
            vectors.append(self._step(symbol, vectors[-1])[0])
        return vectors[::-1]

    def fix_up(
        self, symbols: str, vector: CostVector, cache: Mapping[CostVector, CostVector]
    ) -> CostVector:
        """Propagate `vector` backward through `symbols` and return the cost vector before the first one.

        `cache` holds the result of a speculative run from `at_end`. It is returned as soon as the two
        runs differ only by a constant, since they cannot diverge again.
        """
        speculative = self.at_end
        for symbol in reversed(symbols):
            if vector == speculative:
                return cache[self.at_end]
            vector = self._step(symbol, vector)[0]
            speculative = self._step(symbol, speculative)[0]
        return vector

    def trace(
        self, symbols: str, state: int, end_costs: CostVector, is_last: bool
    ) -> list[Edit]:
        """Return the minimum-cost edits from `state`, breaking ties lexicographically by edit letter."""
        edits = []
        for symbol, vector in zip(symbols, self.backward(symbols, end_costs)[1:]):
            edits += self._step(symbol, vector)[1][state]
            state = edits[-1].state
        while is_last and state not in FINAL_STATES:
            edits.append(Edit("I", self.costs.insert, *_next_expected_turn(state)))
            state = edits[-1].state
        return edits

    def _step(
        self, symbol: str, next_costs: CostVector
    ) -> tuple[CostVector, list[list[Edit]]]:
        """Return the cost vector before `symbol` and, for each state, the best edit path consuming it."""
        if (symbol, next_costs) not in self._steps:

            def path_cost(path: list[Edit]) -> int:
                return sum(edit.cost for edit in path) + next_costs[path[-1].state]

            paths = [
                min(self._ways(symbol, state), key=lambda p: (path_cost(p), p))
                for state in STATES
            ]
            min_cost = min(map(path_cost, paths))
            self._steps[symbol, next_costs] = (
                tuple(path_cost(path) - min_cost for path in paths),
                paths,
            )
        return self._steps[symbol, next_costs]

    def _ways(self, symbol: str, state: int) -> Iterator[list[Edit]]:
        """Yield the edit paths consuming `symbol`. A second insert would only cycle back to the same role."""
        insert = Edit("I", self.costs.insert, *_next_expected_turn(state))
        yield from ([edit] for edit in self._edits_of(symbol, state))
        yield from ([insert, edit] for edit in self._edits_of(symbol, insert.state))

    def _edits_of(self, symbol: str, state: int) -> Iterator[Edit]:
        yield Edit("D", self.costs.delete, state)
        if symbol == DEAD_MARKER:
            return
        penalty, (next_state, role) = (
            self.costs.truncated * symbol.isupper(),
            _next_expected_turn(state),
        )
        yield Edit("R", penalty + self.costs.rerole, next_state, role)
        if symbol.lower() == role[0]:
            yield Edit("K", penalty, next_state)
        elif symbol.lower() == "s" and state == START:
            yield Edit("K", penalty, AFTER_SYSTEM)


def _next_expected_turn(state: int) -> tuple[int, str]:
    """Return the resulting state and the role of the next expected user or assistant turn."""
    return (
        (AFTER_ASSISTANT, "assistant") if state == AFTER_USER else (AFTER_USER, "user")
    )
