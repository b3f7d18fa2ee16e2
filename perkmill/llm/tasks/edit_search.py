"""Iterative-deepening A* (IDA*) search for the minimum-cost edits that make turns alternate.

A conversation segment is encoded as two strings with one character per row: the role's initial and
the fault code (``b`` blank, ``d`` duplicate, ``t`` truncated, anything else no fault). The edits are
Delete, Insert, Keep and Rerole, and an edit script is a string of their initials. A search node is
a row index and a conversation state; it alone determines which role is inserted or assigned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

SILENT, BRIEFED, ASKED, ANSWERED = STATES = range(4)

# Used only as a goal: the conversation ends here, so it must be empty or end on an assistant turn.
FINAL_STATE = 4

VALID_ROLE_PAIRS = ("su", "ua", "au")

_DISCARDABLE_FAULTS = "bd"


class EditCosts(NamedTuple):
    """The cost of each edit and the penalty for retaining a truncated row. All must be positive."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3


class Repair(NamedTuple):
    """``turns`` holds each output turn's source row (None if inserted) and new role (None if kept)."""

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


class SegmentCost(NamedTuple):
    """The minimum cost of repairing a segment from state ``start`` to state ``goal``."""

    start: int
    goal: int
    cost: int


class Route(NamedTuple):
    """A path across segments. ``states`` holds each segment's start state, then the end state."""

    states: bytes
    cost: int

    @property
    def ends(self) -> tuple[int, int]:
        """The route's start and goal states."""
        return self.states[0], self.states[-1]


class EditSearch:
    """IDA* search over one segment from any state to a fixed goal. Memoizes failed nodes' bounds."""

    def __init__(self, initials: str, faults: str, goal: int, costs: EditCosts):
        self.initials = initials
        self.faults = faults
        self.goal = goal
        self.costs = costs
        self.accepted = (SILENT, ANSWERED) if goal == FINAL_STATE else (goal,)
        self.estimates = self._estimates()
        self.failed: dict[tuple[int, int], float] = {}

    def cheapest(self, start: int) -> tuple[int, str] | None:
        """Return the minimum cost and its alphabetically first edit script; None if unreachable."""
        while (bound := self._least_cost(0, start)) < math.inf:
            if (edit_script := self._descend(0, start, bound)) is not None:
                return int(bound), edit_script
        return None

    def _descend(self, row: int, state: int, budget: float) -> str | None:
        if self._least_cost(row, state) > budget:
            return None
        if row == len(self.initials) and state in self.accepted:
            return ""
        next_bound = math.inf
        for edit, cost, *successor in self._moves(row, state):
            if (
                remaining_edits := self._descend(*successor, budget - cost)
            ) is not None:
                return edit + remaining_edits
            next_bound = min(next_bound, cost + self._least_cost(*successor))
        self.failed[row, state] = next_bound
        return None

    def _least_cost(self, row: int, state: int) -> float:
        if self.goal < ASKED and state > self.goal:
            return math.inf
        return self.failed.get((row, state), self.estimates[row])

    def _moves(self, row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Yield ``(edit, cost, next_row, next_state)`` for each valid edit, alphabetically."""
        costs, (role, next_state) = self.costs, _next_turn(state)
        if row == len(self.initials):
            # An insertion between two segments belongs to the later one.
            if self.goal == FINAL_STATE:
                yield "I", costs.insert, row, next_state
            return
        yield "D", costs.delete, row + 1, state
        yield "I", costs.insert, row, next_state
        if self.faults[row] in _DISCARDABLE_FAULTS:
            return
        penalty = costs.truncated if self.faults[row] == "t" else 0
        if self.initials[row] == role[0]:
            yield "K", penalty, row + 1, next_state
            return
        if self.initials[row] == "s" and state == SILENT:
            yield "K", penalty, row + 1, BRIEFED
        yield "R", costs.rerole + penalty, row + 1, next_state

    def _estimates(self) -> list[int]:
        """Compute the heuristic: a lower bound on the remaining cost from each row.

        Each fault has a minimum cost. In addition, consecutive usable rows with an invalid role
        pair need an edit, and conflicts that share no row need separate edits.
        """
        costs, n_rows = self.costs, len(self.initials)
        cost_by_fault = dict.fromkeys(_DISCARDABLE_FAULTS, costs.delete) | {
            "t": min(costs.truncated, costs.delete)
        }
        row_costs = [cost_by_fault.get(fault, 0) for fault in self.faults]
        fault_bounds = [0] * (n_rows + 1)
        conflict_bounds = [0] * (n_rows + 1)
        next_row = None
        for row in reversed(range(n_rows)):
            fault_bounds[row] = fault_bounds[row + 1] + row_costs[row]
            conflict_bounds[row] = conflict_bounds[row + 1]
            if self.faults[row] in _DISCARDABLE_FAULTS:
                continue
            if (
                next_row
                and self.initials[row] + self.initials[next_row] not in VALID_ROLE_PAIRS
            ):
                extra_delete_cost = costs.delete - max(
                    row_costs[row], row_costs[next_row]
                )
                fix_cost = min(costs.insert, costs.rerole, extra_delete_cost)
                conflict_bounds[row] = max(
                    conflict_bounds[row], fix_cost + conflict_bounds[next_row + 1]
                )
            next_row = row
        return [
            faults + conflicts
            for faults, conflicts in zip(fault_bounds, conflict_bounds)
        ]


@lru_cache(maxsize=4096)
def repair(
    initials: str, faults: str, start: int, goal: int, costs: EditCosts
) -> Repair:
    """Return the minimum-cost repair of a segment. ``goal`` must be reachable from ``start``."""
    cost, edit_script = EditSearch(initials, faults, goal, costs).cheapest(start)
    turns, row, state = [], 0, start
    for edit in edit_script:
        if edit != "D":
            role, next_state = _next_turn(state)
            turns.append((None if edit == "I" else row, None if edit == "K" else role))
            state = BRIEFED if edit == "K" and initials[row] == "s" else next_state
        row += edit != "I"
    return Repair(cost, edit_script, turns)


@lru_cache(maxsize=4096)
def crossings(
    initials: str, faults: str, is_last: bool, costs: EditCosts
) -> list[SegmentCost]:
    """Return a segment's minimum cost for each feasible start/goal pair, sorted by edit script."""
    results = []
    for goal in [FINAL_STATE] if is_last else STATES:
        search = EditSearch(initials, faults, goal, costs)
        for start in STATES:
            if best := search.cheapest(start):
                results.append((best[1], SegmentCost(start, goal, best[0])))
    return [segment_cost for _, segment_cost in sorted(results)]


def find_best_routes(segments: Iterable[Sequence[SegmentCost]]) -> list[Route]:
    """Return the best route for each start/goal pair, ordered by edit script within each start.

    No edit script of a segment is a prefix of another, so the first segment in which two equal-cost
    routes differ determines their alphabetical order. The routes can therefore be used as the
    segment costs of one merged segment.
    """
    routes = [Route(bytes([state]), 0) for state in STATES]
    for segment in segments:
        candidates = [
            Route(route.states + bytes([goal]), route.cost + cost)
            for route in routes
            for start, goal, cost in segment
            if start == route.states[-1]
        ]
        best: dict[tuple[int, int], Route] = {}
        for route in sorted(candidates, key=lambda route: route.cost):
            best.setdefault(route.ends, route)
        routes = [route for route in candidates if best[route.ends] is route]
    return routes


def _next_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)
