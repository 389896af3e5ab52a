"""Find the minimum-cost edits that make roles alternate, using dynamic programming over runs of equal symbols.

Each row is encoded as one symbol: ``s``, ``u``, ``a`` or ``o`` for a system, user, assistant or other role, in upper
case if its text is truncated, or ``DOOMED`` if it must be deleted. ``END`` follows the last row. A symbol's transition
is a 4 x 4 cost matrix between the states of the pattern ``(s?(ua)+)?``. A run of n equal symbols is processed by binary
exponentiation, with one min-plus power of that matrix for each set bit of n.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import groupby
from math import inf
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DOOMED, END = "x", "$"

# The one-letter edit codes used in audit strings, their costs, and the penalty for retaining a truncated row.
DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]


class Path(NamedTuple):
    """An edit sequence and its end state. Paths compare by cost, with ties broken by the ASCII order of ``audit``."""

    cost: float
    audit: str
    state: int


class MinPlusSolver:
    """Shortest-path solver that memoises matrix powers and subpaths. Few are distinct, so most steps hit the cache."""

    def __init__(self) -> None:
        self.power = cache(self._power)
        self._ahead = lru_cache(2**16)(self._costs_before)
        self._unrolled = lru_cache(2**16)(self._unroll)

    def solve(
        self, symbols: str, start_state: int = START, end_state: int = START
    ) -> Path:
        """Return the optimal path through ``symbols`` between two states, with infinite cost if none exists."""
        return self.paths_to(symbols, end_state, [start_state])[0]

    def paths_to(
        self, symbols: str, end_state: int, start_states: Sequence[int] = STATES
    ) -> list[Path]:
        """Compute each step's cost-to-go in a backward pass, then reconstruct the optimal path per start state."""
        steps, cost_to_go = [], tuple(
            0 if state == end_state else inf for state in STATES
        )
        for symbol, run in groupby(reversed(symbols)):
            length = len(list(run))
            for exponent in range(length.bit_length()):
                if length >> exponent & 1:
                    steps.append((symbol, exponent, cost_to_go))
                    cost_to_go = self._ahead(symbol, exponent, cost_to_go)

        def reconstruct_path(state: int) -> Path:
            cost, audits = 0, []
            for step in reversed(steps):
                step_cost, audit, state = self._unrolled(*step, state)
                cost += step_cost
                audits.append(audit)
            return Path(cost, "".join(audits), state)

        return [
            (
                reconstruct_path(state)
                if cost_to_go[state] < inf
                else Path(inf, "", end_state)
            )
            for state in start_states
        ]

    def _power(self, symbol: str, exponent: int) -> Matrix:
        """Return the transition matrix for a run of ``2 ** exponent`` equal symbols."""
        if exponent:
            half = self.power(symbol, exponent - 1)
            return tuple(
                zip(*(_min_plus_matvec(half, column) for column in zip(*half)))
            )
        transitions = [list(_enumerate_transitions(symbol, state)) for state in STATES]
        return tuple(
            tuple(
                min((t.cost for t in row if t.state == target), default=inf)
                for target in STATES
            )
            for row in transitions
        )

    def _costs_before(self, symbol: str, exponent: int, cost_to_go: Vector) -> Vector:
        """Return the cost-to-go before a step, minus its minimum, since only relative costs affect the path chosen."""
        costs = _min_plus_matvec(self.power(symbol, exponent), cost_to_go)
        return (
            costs if min(costs) == inf else tuple(cost - min(costs) for cost in costs)
        )

    def _unroll(
        self, symbol: str, exponent: int, cost_to_go: Vector, state: int
    ) -> Path:
        if not exponent:
            return min(
                _enumerate_transitions(symbol, state),
                key=lambda t: (t.cost + cost_to_go[t.state], t.audit),
            )
        first_half = self._unrolled(
            symbol, exponent - 1, self._ahead(symbol, exponent - 1, cost_to_go), state
        )
        second_half = self._unrolled(symbol, exponent - 1, cost_to_go, first_half.state)
        return Path(
            first_half.cost + second_half.cost,
            first_half.audit + second_half.audit,
            second_half.state,
        )


def next_state(state: int) -> int:
    """Return the state after the next expected user or assistant turn."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def summarize_segment(
    solver: MinPlusSolver, symbols: str
) -> list[list[tuple[float, int]]]:
    """Return the optimal path's (cost, audit rank) for each start and end state. Audits are ranked per start state."""
    paths = zip(*(solver.paths_to(symbols, end_state) for end_state in STATES))
    return [
        [(path.cost, sum(other.audit < path.audit for other in row)) for path in row]
        for row in paths
    ]


def find_boundary_states(
    summaries: Sequence[Sequence[Sequence[tuple[float, int]]]],
) -> list[int]:
    """Return the states before, between and after consecutive segments on the optimal path through all of them."""
    costs_to_go = [tuple(0 if state == START else inf for state in STATES)]
    for summary in reversed(summaries[1:]):
        costs_to_go.append(
            _min_plus_matvec(
                [[cost for cost, _ in row] for row in summary], costs_to_go[-1]
            )
        )
    states = [START]
    for summary, cost_to_go in zip(summaries, reversed(costs_to_go)):
        states.append(
            min(
                (cost + cost_to_go[target], rank, target)
                for target, (cost, rank) in enumerate(summary[states[-1]])
            )[-1]
        )
    return states


def _min_plus_matvec(matrix: Sequence[Sequence[float]], vector: Vector) -> Vector:
    return tuple(
        min(cost + value for cost, value in zip(row, vector)) for row in matrix
    )


def _enumerate_transitions(symbol: str, state: int) -> Iterator[Path]:
    """Yield the transitions that consume one symbol. More than two insertions before it are never optimal."""
    role = symbol.lower()
    penalty = TRUNCATED_COST * symbol.isupper()
    for n_inserted in range(3):
        cost = n_inserted * EDIT_COSTS[INSERT]
        audit = n_inserted * INSERT
        if symbol != END:
            yield Path(cost + EDIT_COSTS[DELETE], audit + DELETE, state)
        elif state in (START, AFTER_ASSISTANT):
            yield Path(cost, audit, START)
        if symbol not in (END, DOOMED):
            edit = KEEP if role == ("a" if state == AFTER_USER else "u") else REROLE
            yield Path(
                cost + EDIT_COSTS[edit] + penalty, audit + edit, next_state(state)
            )
            if role == "s" and state == START:
                yield Path(
                    cost + EDIT_COSTS[KEEP] + penalty, audit + KEEP, AFTER_SYSTEM
                )
        state = next_state(state)
