"""PageRank for graphs in which most paths are short."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.operators.keyed import having_key, union_all
from perkmill.plans.lineage import (
    LoopState,
    materialize,
    materialize_counted,
    materialize_observed,
)
from perkmill.plans.skew import skew_join

_STEPS_PER_PASS = 4


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` per ``node`` after exactly ``iterations`` steps from a uniform start.

    Scores propagate along the distinct ``edges`` from ``source`` to ``target``. Mass lost to
    damping or dangling nodes is redistributed uniformly across all nodes.

    Every uniform contribution propagates identically, so one unit per node is pushed along the
    edges and the scores are a weighted sum of the resulting *frontiers*. The frontier at step k
    contains only nodes at the end of a path of length k. Unlike the full score vector, it shrinks
    with each step, as does the set of active edges.
    """
    edges = materialize(edges.select("source", "target"), "edges")
    source_weights = edges.groupBy("source").agg(
        F.expr(f"{damping}D / count(*) AS share")
    )
    edge_state = LoopState("routes")
    active_edges = edge_state.store(
        skew_join(edges, source_weights, "source").withColumnRenamed("source", "node")
    )
    nodes = edges.selectExpr(
        "explode(array(source, target)) AS node", "1D AS amount"
    ).distinct()
    frontier, node_count = materialize_counted(nodes, "wave")

    frontiers = [frontier.withColumn("step", F.lit(0))]
    masses = [float(node_count)]
    while masses[-1] and len(masses) <= iterations:
        if len(frontiers) > 1:
            active_edges = edge_state.store(
                having_key(active_edges, frontier, ["node"])
            )
        steps = range(len(masses), min(len(masses) + _STEPS_PER_PASS, iterations + 1))
        batch, mass_by_step = materialize_observed(
            union_all(_propagate_scores(frontier, active_edges, steps)),
            "waves",
            **{
                f"step_{step}": f"coalesce(sum(IF(step = {step}, amount, 0)), 0)"
                for step in steps
            },
        )
        frontiers.append(batch)
        masses += [mass_by_step[f"step_{step}"] for step in steps]
        frontier = batch.filter(f"step = {steps[-1]}")

    weights = F.lit(_uniform_contributions(masses, iterations)[::-1])
    score = F.sum(F.col("amount") * F.get(weights, "step"))
    return union_all(frontiers).groupBy("node").agg(score.alias("score"))


def _propagate_scores(
    frontier: DataFrame, active_edges: DataFrame, steps: range
) -> Iterator[DataFrame]:
    for step in steps:
        frontier = (
            skew_join(active_edges, frontier, "node", "inner")
            .groupBy(F.expr("target AS node"))
            .agg(F.expr("sum(amount * share) AS amount"))
        )
        yield frontier.withColumn("step", F.lit(step))


def _uniform_contributions(masses: list[float], iterations: int) -> list[float]:
    """Compute the score added to every node initially and at each step so that scores sum to 1."""
    contributions: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass for weight, mass in zip(reversed(contributions), masses[1:])
        )
        contributions.append((1 - propagated_mass) / max(masses[0], 1))
    return contributions
