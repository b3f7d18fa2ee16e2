"""Referral graph analytics: sponsor chains, downlines, networks, rings and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.operators.components import (
    connected_components,
    strongly_connected_components,
)
from perkmill.operators.forest import compute_subtree_stats, find_roots
from perkmill.operators.keyed import first_per_key, having_key, union_all
from perkmill.operators.pagerank import page_rank
from perkmill.plans.lineage import materialize
from perkmill.plans.skew import skew_join
from perkmill.referrals.records import get_valid_links


def get_sponsors(records: DataFrame) -> DataFrame:
    """Return each linked customer as ``node``, with their earliest inviter as ``parent``."""
    parent_candidates = _get_invitation_edges(records).selectExpr(
        "created_at", "stack(2, invitee, inviter, inviter, NULL) AS (node, parent)"
    )
    order_by = ["parent IS NULL", "created_at IS NULL", "created_at", "parent"]
    return first_per_key(parent_candidates, ["node"], order_by).drop("created_at")


def build_sponsor_chains(records: DataFrame) -> DataFrame:
    """Return each customer's sponsor, the root of their referral chain and their depth in it."""
    return find_roots(get_sponsors(records)).toDF(
        "customer_id", "sponsor_id", "root_id", "depth"
    )


def compute_downlines(records: DataFrame) -> DataFrame:
    """Count each sponsor's direct referrals, total downline and number of generations."""
    subtrees = compute_subtree_stats(get_sponsors(records)).filter("children > 0")
    return subtrees.toDF("customer_id", "direct", "downline", "generations")


def find_referral_networks(
    records: DataFrame, referrals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find connected components in the undirected graph of links and delivered partner referrals."""
    links = get_valid_links(records).select("inviter", "invitee").distinct()
    links = skew_join(
        links, customers.selectExpr("id AS inviter", "iin AS agent_iin"), "inviter"
    )
    links = skew_join(
        links, customers.selectExpr("id AS invitee", "iin AS referral_iin"), "invitee"
    )
    edges = materialize(
        union_all([links, referrals.filter("delivery")])
        .filter("agent_iin != referral_iin")
        .selectExpr(
            "least(agent_iin, referral_iin) AS source",
            "greatest(agent_iin, referral_iin) AS target",
        )
        .distinct(),
        "ties",
    )
    members = connected_components(edges).toDF("iin", "network_id")
    sizes = members.groupBy("network_id").agg(F.expr("count(*) AS network_size"))
    contact_counts = (
        edges.selectExpr("explode(array(source, target)) AS iin")
        .groupBy("iin")
        .agg(F.expr("count(*) AS contacts"))
    )
    return skew_join(members, sizes, "network_id").join(contact_counts, "iin")


def find_referral_rings(records: DataFrame) -> DataFrame:
    """Find customers who collect rewards through referral cycles or self-referrals."""
    edges = materialize(
        get_valid_links(records)
        .selectExpr("inviter AS source", "invitee AS target")
        .dropna()
        .distinct()
    )
    self_loops = edges.filter("source = target").selectExpr(
        "source AS node", "source AS component"
    )
    members = materialize(
        union_all([strongly_connected_components(edges), self_loops])
        .groupBy(F.expr("node AS customer_id"))
        .agg(F.expr("min(component) AS ring_id"))
    )
    outgoing_edges = skew_join(
        edges, members.toDF("source", "ring_id"), "source", "inner"
    )
    ring_edges = having_key(
        outgoing_edges, members.toDF("target", "ring_id"), ["target", "ring_id"]
    )
    sizes = ring_edges.groupBy("ring_id").agg(
        F.expr("count(DISTINCT source) AS ring_size"), F.expr("count(*) AS ring_links")
    )
    return skew_join(members, sizes, "ring_id").select(
        *members.columns, "ring_size", "ring_links"
    )


def compute_influence_scores(records: DataFrame) -> DataFrame:
    """Score customer influence with PageRank over invitee-to-inviter edges."""
    edges = (
        _get_invitation_edges(records)
        .selectExpr("invitee AS source", "inviter AS target")
        .distinct()
    )
    invitee_counts = edges.groupBy(F.expr("target AS node")).agg(
        F.expr("count(*) AS invitees")
    )
    return (
        page_rank(edges)
        .join(invitee_counts, "node", "left")
        .selectExpr("node AS customer_id", "score", "coalesce(invitees, 0) AS invitees")
    )


def _get_invitation_edges(records: DataFrame) -> DataFrame:
    return get_valid_links(records).filter("inviter != invitee")
