"""Connected and strongly connected components of a ``source``/``target`` edge list."""

from __future__ import annotations

import itertools

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.operators import subgraphs
from perkmill.operators.keyed import having_key, union_all
from perkmill.plans.lineage import LoopState, materialize
from perkmill.plans.skew import skew_join, split_hot_keys

cloudpickle.register_pickle_by_value(subgraphs)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another node with the smallest node in its ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", whose iteration count grows logarithmically with component size. Between
    iterations, each task flattens its partition's edges into stars, which avoids most iterations.
    """
    links = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS parent"
    )
    link_state = LoopState("links")
    label_state = LoopState("labels")
    while True:
        by_parent = links.hint("rebalance", "parent")
        links = link_state.store(
            by_parent.mapInArrow(subgraphs.flatten_to_stars, links.schema)
        )
        labels, unconverged_count = label_state.store_counted(
            links.selectExpr("explode(array(node, parent)) AS node", "parent")
            .groupBy("node")
            .agg(F.expr("min(parent) AS component"), F.expr("max(parent) AS other")),
            where="component != other",
        )
        if not unconverged_count:
            return labels.drop("other")
        links = _small_star(_large_star(links, labels))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a multi-node cycle with the smallest node in its ``component``.

    Every cycle lies within one weakly connected component. After trimming dead ends, most of these
    are small enough to solve in a single task. Larger ones are split by forward and backward
    reachability, and the process repeats on the resulting subgraphs.
    """
    results = []
    edges = materialize(
        edges.filter("source != target").select("source", "target").distinct()
    )
    while True:
        edges = materialize(_trim_dead_ends(_trim_dead_ends(edges)), "core")
        weak_components = connected_components(edges)
        labeled_edges = skew_join(
            edges, weak_components.toDF("source", "island"), "source"
        )
        small, large, _ = split_hot_keys(labeled_edges, ["island"])
        results.append(
            small.groupBy("island").applyInArrow(
                subgraphs.cycles_among, weak_components.schema
            )
        )
        if large is None:
            return union_all(results)
        resolved, edges = _split_by_reachability(
            materialize(large.drop("island"), "large")
        )
        results.append(resolved)


def _large_star(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Redirect each link from its parent to the parent's smallest neighbour."""
    parent_labels = labels.selectExpr("node AS parent", "component")
    return (
        skew_join(links, parent_labels, "parent")
        .selectExpr("node", "component AS parent")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its parents to the smallest of those parents."""
    min_parents = links.groupBy("node").agg(F.expr("min(parent) AS least"))
    return (
        skew_join(links, min_parents, "node")
        .selectExpr("IF(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    edges_with_predecessor = having_key(
        edges, edges.selectExpr("target AS source"), ["source"]
    )
    return having_key(
        edges_with_predecessor, edges.selectExpr("source AS target"), ["target"]
    )


def _split_by_reachability(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the resolved components and the candidate edges for the remaining ones.

    Nodes in a strongly connected component share the same top-ranked ancestor and descendant.
    Those for which both are the same node form exactly that node's component.
    """
    upstream = _top_ancestors(edges).toDF("node", "upstream")
    reversed_edges = edges.selectExpr("target AS source", "source AS target")
    downstream = _top_ancestors(reversed_edges).toDF("node", "downstream")
    reachability = materialize(upstream.join(downstream, "node"), "reach")

    members = reachability.filter("upstream = downstream")
    component_stats = members.groupBy("upstream").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS n")
    )
    resolved = skew_join(members, component_stats.filter("n > 1"), "upstream", "inner")

    unresolved = reachability.filter("upstream != downstream")
    labeled_edges = skew_join(
        edges, unresolved.withColumnRenamed("node", "source"), "source", "inner"
    )
    candidate_edges = having_key(
        labeled_edges,
        unresolved.withColumnRenamed("node", "target"),
        ["target", "upstream", "downstream"],
    )
    return resolved.select("node", "component"), materialize(
        candidate_edges.select("source", "target")
    )


def _top_ancestors(edges: DataFrame) -> DataFrame:
    """Find each node's top-ranked ancestor, including itself, under a pseudo-random ordering.

    Labels propagate along the edges and along one shortcut per node, from an ancestor whose
    distance doubles each iteration. This avoids one iteration per edge on long chains or cycles.
    """
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    shortcut_state = LoopState("leaps")
    label_state = LoopState("labels")
    labels, node_count = label_state.store_counted(
        nodes.selectExpr("node", "struct(xxhash64(node) AS rank, node) AS top")
    )
    for iteration in itertools.count():
        if iteration % node_count.bit_length() == 0:
            random_source_sql = (
                f"min_by(source, xxhash64(source, target, {iteration})) AS source"
            )
            shortcuts = edges.groupBy("target").agg(F.expr(random_source_sql))
        else:
            next_hops = shortcuts.selectExpr("target AS source", "source AS further")
            shortcuts = skew_join(shortcuts, next_hops, "source", "inner").selectExpr(
                "target", "further AS source"
            )
        shortcuts = shortcut_state.store(shortcuts)
        source_labels = labels.selectExpr("node AS source", "top")
        messages = skew_join(
            edges.unionByName(shortcuts), source_labels, "source"
        ).selectExpr("target AS node", "top")
        labels, changed_count = label_state.store_counted(
            union_all([labels.selectExpr("node", "top", "top AS before"), messages])
            .groupBy("node")
            .agg(F.expr("min(top) AS top"), F.expr("min(before) AS before")),
            where="top != before",
        )
        if not changed_count:
            return labels.selectExpr("node", "top.node AS top")
