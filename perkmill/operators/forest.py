"""Traversal of parent-child hierarchies of any depth using pointer doubling.

``parents`` has one row per ``node``, with a null ``parent`` for a root; every parent is a node too.
Each iteration doubles the distance covered, so a chain of a million edges takes twenty iterations.
Cycles are allowed: once an iteration resolves no new nodes, the rest can never reach a root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.plans.lineage import LoopState
from perkmill.plans.skew import skew_join


def find_roots(parents: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth``; both are null if its parent chain enters a cycle."""

    def advance(state: DataFrame, _distance: int) -> DataFrame:
        next_hops = state.selectExpr(
            "node AS reached", "struct(reached, depth, climbing) AS beyond"
        )
        updated = skew_join(state.filter("climbing"), next_hops, "reached").selectExpr(
            "node",
            "parent",
            "beyond.reached AS reached",
            "depth + beyond.depth AS depth",
            "beyond.climbing AS climbing",
        )
        return state.filter("NOT climbing").unionByName(updated)

    initial_state = parents.selectExpr(
        "node",
        "parent",
        "coalesce(parent, node) AS reached",
        "nvl2(parent, 1L, 0L) AS depth",
        "parent IS NOT NULL AS climbing",
    )
    return _run_pointer_doubling(initial_state, advance).selectExpr(
        "node",
        "parent",
        "IF(climbing, NULL, reached) AS root",
        "int(IF(climbing, NULL, depth)) AS depth",
    )


def compute_subtree_stats(parents: DataFrame) -> DataFrame:
    """Compute ``children``, ``descendants`` and ``height`` for each node that reaches a root."""

    def advance(state: DataFrame, distance: int) -> DataFrame:
        """Propagate each node's partial stats to its ancestor exactly ``distance`` levels up."""
        updates = (
            state.filter("climbing")
            .groupBy(F.expr("ancestor AS node"))
            .agg(
                F.expr("sum(descendants + 1) AS more"),
                F.expr(f"max(height) + {distance} AS higher"),
            )
        )
        next_hops = state.selectExpr("node AS ancestor", "ancestor AS further")
        return skew_join(
            state.join(updates, "node", "left"), next_hops, "ancestor"
        ).selectExpr(
            "node",
            "further AS ancestor",
            "further IS NOT NULL AS climbing",
            "coalesce(more, 0) AS children" if distance == 1 else "children",
            "descendants + coalesce(more, 0) AS descendants",
            "coalesce(higher, height) AS height",
        )

    initial_state = parents.selectExpr(
        "node",
        "parent AS ancestor",
        "parent IS NOT NULL AS climbing",
        "0L AS children",
        "0L AS descendants",
        "0 AS height",
    )
    return (
        _run_pointer_doubling(initial_state, advance)
        .filter("NOT climbing")
        .drop("ancestor", "climbing")
    )


def _run_pointer_doubling(
    initial_state: DataFrame, advance: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    loop_state = LoopState("forest")
    state, active_count = loop_state.store_counted(initial_state, where="climbing")
    distance, previous_count = 1, None
    while active_count and active_count != previous_count:
        previous_count = active_count
        state, active_count = loop_state.store_counted(
            advance(state, distance), where="climbing"
        )
        distance *= 2
    return state
