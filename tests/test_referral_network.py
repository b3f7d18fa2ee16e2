"""Test graph jobs against Python references on deep chains, cycles, a large star and sample data."""

import random
from collections import Counter, defaultdict

import pytest

from perkmill.operators.components import (
    connected_components,
    strongly_connected_components,
)
from perkmill.plans.skew import HOT_KEY_ROWS_CONF
from perkmill.referrals import network, queries
from perkmill.session import changed_settings
from tests.support import assert_rows_equal, create_df, records

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
VALID_LINKS_SQL = """SELECT DISTINCT customer_id_hi AS a, customer_id AS b FROM referral_records
                WHERE kind = 'link' AND NOT is_error AND a + b IS NOT NULL"""


@pytest.fixture
def edges():
    rng = random.Random(11)
    ids = rng.sample(range(10_000), 700)
    chain = ids[:150]
    ring = ids[150:220]
    star = ids[220:500]
    random_nodes = ids[500:]
    edge_list = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        (ring[5], random_nodes[0]),
    ]
    edge_list += [(star[0], leaf) for leaf in star]
    edge_list += [
        (rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(260)
    ]
    return edge_list + edge_list[::9]


def create_links_df(spark, edges):
    """Create referral links timestamped in ``edges`` order, plus invalid links to be ignored."""
    rows = [
        {
            "customer_id_hi": a,
            "customer_id": b,
            "created_at": f"{2000 + n}-01-01",
            "is_error": False,
        }
        for n, (a, b) in enumerate([*edges, (None, edges[0][0]), (edges[0][0], None)])
    ]
    rows += [
        {"customer_id_hi": -1, "customer_id": -2, "is_error": flag}
        for flag in (True, None)
    ]
    return create_df(
        spark, "referral_records", [{"kind": "link", **row} for row in rows]
    )


def compute_reachability(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        visited, frontier = set(), neighbours[start]
        while frontier:
            visited |= frontier
            frontier = {b for a in frontier for b in neighbours[a]} - visited
        reachable[start] = visited
    return reachable


def expected_components(edges):
    return compute_reachability(
        [pair for a, b in edges if a != b for pair in ((a, b), (b, a))]
    )


def expected_rings(edges):
    reachable = compute_reachability(edges)
    rings = {
        a: {b for b in reachable[a] if a in reachable[b]}
        for a in reachable
        if a in reachable[a]
    }
    return [
        (
            node,
            min(ring),
            len(ring),
            sum(a in ring and b in ring for a, b in set(edges)),
        )
        for node, ring in rings.items()
    ]


def expected_influence(edges):
    pairs = {(a, b) for a, b in edges if a != b}
    in_degree = Counter(b for _, b in pairs)
    out_degree = Counter(a for a, _ in pairs)
    nodes = {*in_degree, *out_degree}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes - set(in_degree)) / len(nodes)
        )
        for a, b in pairs:
            contributions[a] += scores[b] / in_degree[b]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, scores[node], out_degree[node]) for node in nodes]


def expected_ancestry(edges):
    """Return each customer's sponsor and sponsor chain. A chain that reaches a cycle is None."""
    sponsors = {b: a for a, b in reversed(edges) if a != b}
    ancestry = {}
    for node in {node for a, b in edges if a != b for node in (a, b)}:
        chain = [node]
        while chain[-1] in sponsors and len(chain) <= len(edges):
            chain.append(sponsors[chain[-1]])
        ancestry[node] = None if chain[-1] in sponsors else chain
    return sponsors, ancestry


def test_connected_components_across_partitions(spark, edges):
    with changed_settings(spark, NO_COALESCE_SETTINGS):
        result = connected_components(
            create_df(spark, "source bigint, target bigint", edges)
        )
    assert_rows_equal(
        result,
        [
            (node, min(component))
            for node, component in expected_components(edges).items()
        ],
    )


def test_strongly_connected_components_above_hot_key_threshold(spark, edges):
    with changed_settings(spark, {HOT_KEY_ROWS_CONF: 60}):
        result = strongly_connected_components(
            create_df(spark, "source bigint, target bigint", edges)
        )
    assert_rows_equal(
        result,
        [
            (node, ring_id)
            for node, ring_id, size, _ in expected_rings(edges)
            if size > 1
        ],
    )


def test_referral_rings(spark, edges):
    assert_rows_equal(
        network.find_referral_rings(create_links_df(spark, edges)),
        expected_rings(edges),
    )


def test_influence_scores(spark, edges):
    assert_rows_equal(
        network.compute_influence_scores(create_links_df(spark, edges)),
        expected_influence(edges),
    )


def test_influence_scores_on_shallow_forest(spark):
    edges = [(1, 2), (1, 3), (4, 3), (3, 5)]
    assert_rows_equal(
        network.compute_influence_scores(create_links_df(spark, edges)),
        expected_influence(edges),
    )


def test_sponsor_chains(spark, edges):
    sponsors, ancestry = expected_ancestry(edges)
    expected = [
        (node, sponsors.get(node), chain and chain[-1], chain and len(chain) - 1)
        for node, chain in ancestry.items()
    ]
    assert_rows_equal(
        network.build_sponsor_chains(create_links_df(spark, edges)), expected
    )


def test_downlines(spark, edges):
    depths_by_ancestor = defaultdict(list)
    for chain in filter(None, expected_ancestry(edges)[1].values()):
        for depth, ancestor in enumerate(chain[1:], 1):
            depths_by_ancestor[ancestor].append(depth)
    expected = [
        (node, depths.count(1), len(depths), max(depths))
        for node, depths in depths_by_ancestor.items()
    ]
    assert_rows_equal(
        network.compute_downlines(create_links_df(spark, edges)), expected
    )


class TestOnTheDataFolder:
    def pairs(self, folder, sql):
        return [tuple(row.values()) for row in records(folder, sql)]

    def test_referral_rings(self, spark, folder):
        assert_rows_equal(
            queries.referral_rings(spark, folder),
            expected_rings(self.pairs(folder, VALID_LINKS_SQL)),
        )

    def test_referral_influence(self, spark, folder):
        assert_rows_equal(
            queries.referral_influence(spark, folder),
            expected_influence(self.pairs(folder, VALID_LINKS_SQL)),
        )

    def test_referral_networks(self, spark, folder):
        undirected_edges = self.pairs(
            folder,
            f"""SELECT DISTINCT least(a, b), greatest(a, b) FROM (
                    SELECT x.iin AS a, y.iin AS b FROM ({VALID_LINKS_SQL}) l
                    JOIN app_customers x ON x.id = l.a JOIN app_customers y ON y.id = l.b
                    UNION SELECT agent_iin, referral_iin FROM partner_referrals WHERE delivery
                ) WHERE a != b""",
        )
        degrees = Counter(iin for edge in undirected_edges for iin in edge)
        expected = [
            (iin, min(members), len(members), degrees[iin])
            for iin, members in expected_components(undirected_edges).items()
        ]
        assert_rows_equal(queries.referral_networks(spark, folder), expected)
