"""Test URL filtering by allow/block list, falling back to mined rules. All URLs are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from perkmill.llm import queries
from perkmill.llm.url_filter import (
    MiningSettings,
    apply_url_list,
    classify_urls,
    mine_rules,
)
from tests.llm import plain
from tests.llm.rows import create_df_with_extra_columns
from tests.support import assert_rows_equal, data_dir, collect_tuples

EXAMPLES_SCHEMA = "url string, blocked boolean"


def examples(seed, count):
    """Yield (url, blocked) rows, blocking one host token and a pair of otherwise benign tokens."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["news", "free", "shop", "casino", "wiki"])
        path_segment = rng.choice(["pills", "books", "sport"])
        url = f"https://{host}.example/{path_segment}/{rng.randrange(10**6)}?q=casino"
        yield url, host == "casino" or (host, path_segment) == ("free", "pills")


def brute_force_rules(rows, settings):
    """Compute the expected rules by counting every token combination in each URL."""
    total_counts = Counter()
    blocked_counts = Counter()
    for url, label in rows:
        host, path = re.match(r"https://([^/]*)([^?]*)", url).groups()
        tokens = [f"host:{word}" for word in host.split(".")]
        tokens = sorted(tokens + [f"path:{word}" for word in path[1:].split("/")])
        for size in range(1, settings.max_items + 1):
            for itemset in combinations(tokens, size):
                total_counts[itemset] += 1
                blocked_counts[itemset] += label
    min_count = max(
        settings.min_count, settings.min_support * sum(label for _, label in rows)
    )
    candidates = {
        itemset
        for itemset in total_counts
        if blocked_counts[itemset] >= min_count
        and blocked_counts[itemset] / total_counts[itemset] >= settings.min_confidence
    }
    return [
        (
            " ".join(itemset),
            blocked_counts[itemset],
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in candidates
        if all(
            candidates.isdisjoint(combinations(itemset, size))
            for size in range(len(itemset))
        )
    ]


def run_rule_mining(spark, rows, settings):
    rules_df = mine_rules(
        create_df_with_extra_columns(spark, EXAMPLES_SCHEMA, rows), settings
    )
    return rules_df.selectExpr("array_join(items, ' ')", "support", "confidence")


def test_url_list_parses_host_and_path_and_uses_longest_match(spark):
    cases = [
        (
            "HTTP://A.Example.ORG/es/X?q#f",
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
        ("x://com/de/a\nb://c", "com", "/de/a\nb://c", "com/de/", "block"),
        ("://É.com/fr/#/de/", "É.com", "/fr/", "com/fr/", "allow"),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    result_df = apply_url_list(
        create_df_with_extra_columns(spark, "url string", cases), queries.URL_LIST
    )
    assert_rows_equal(result_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(url, blocked != (rng.random() < 0.1)) for url, blocked in examples(0, 600)]
    settings = MiningSettings(min_count=10, min_confidence=0.8)
    expected = brute_force_rules(rows, settings)
    assert_rows_equal(run_rule_mining(spark, rows, settings), expected)
    assert {row[0] for row in expected} == {"host:casino", "host:free path:pills"}


def test_mines_rule_from_least_predictive_tokens_of_long_urls(spark):
    slug = "/".join(f"w{i}" for i in range(14))
    rows = [(f"https://free.example/pills/{slug}", True)] * 10
    rows += [(f"https://news.example/books/{slug}", False)] * 3
    rows += [
        ("https://free.example/books", False),
        ("https://news.example/pills", False),
    ] * 20
    rules_df = mine_rules(create_df_with_extra_columns(spark, EXAMPLES_SCHEMA, rows))
    actual_df = rules_df.selectExpr("array_join(items, ' ')", "support", "confidence")
    assert_rows_equal(actual_df, brute_force_rules(rows, MiningSettings()))
    classified_df = classify_urls(
        create_df_with_extra_columns(
            spark, "url string", [("https://free.test/pills",)]
        ),
        [],
        rules_df,
    )
    assert collect_tuples(classified_df, "verdict", "mined_rule") == [
        ("block", "host:free path:pills")
    ]


@pytest.mark.parametrize("max_items", [2, 3, 4])
def test_mined_rules_match_brute_force_for_long_and_short_urls(spark, max_items):
    rng = random.Random(2)
    rows = list(examples(0, 200))
    for _ in range(150):
        words = rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(4, 20))
        blocked = {"a", "b"} <= set(words) or {"v", "w", "x"} <= set(words)
        rows += [("https://wiki.example/" + "/".join(words), blocked)] * rng.randint(
            1, 2
        )
    settings = MiningSettings(min_count=8, max_items=max_items)
    expected = brute_force_rules(rows, settings)
    assert_rows_equal(run_rule_mining(spark, rows, settings), expected)
    assert {len(row[0].split()) for row in expected} == set(range(1, max_items + 1))
    assert {"host:free path:pills", "path:a path:b"} <= {row[0] for row in expected}


def test_mines_all_rules_from_url_with_a_thousand_benign_tokens(spark):
    words = [f"t{i}" for i in range(1000)]
    slug = "/".join(words)
    rows = [
        (f"https://free.example/{slug}", True),
        (f"https://news.example/{slug}", False),
    ] * 3
    rows += [("https://free.example/books", False)] * 3
    expected = [(f"host:free path:{word}", 3, 1.0) for word in words]
    assert_rows_equal(run_rule_mining(spark, rows, MiningSettings()), expected)


def test_classifies_unseen_urls_despite_edge_case_training_rows(spark):
    long_url = "http://long.example/" + "/".join(f"t{i}" for i in range(2000))
    edge_case_rows = [
        (None, True),
        ("", True),
        ("http://wiki.example/", None),
        *[(long_url, True)] * 9,
    ]
    rules_df = mine_rules(
        create_df_with_extra_columns(
            spark, EXAMPLES_SCHEMA, [*examples(0, 400), *edge_case_rows]
        )
    )
    eval_rows = [*examples(1, 200), (None, False), (None, False), (long_url, True)]
    eval_rows += [("http://casino.org/", False), ("http://wiki.com/de/", True)]
    classified_df = classify_urls(
        create_df_with_extra_columns(spark, EXAMPLES_SCHEMA, eval_rows),
        queries.URL_LIST,
        rules_df,
    )
    assert_rows_equal(classified_df.selectExpr("url", "verdict = 'block'"), eval_rows)


def test_min_hosts_requires_blocked_examples_from_distinct_hosts(spark):
    rows = [("https://lone.example/es", True)] * 50
    rows += [(f"https://{host}.example/pills", True) for host in ("a", "b", "c")]
    rows += [(f"https://{host}.example/es", False) for host in ("d", "e")]
    rows += [
        (f"https://{host}.example/books", False) for host in ("a", "b", "lone")
    ] * 20
    assert_rows_equal(
        run_rule_mining(spark, rows, MiningSettings(min_hosts=3)),
        [("path:pills", 3, 1.0)],
    )
    assert ("path:es", 50, 50 / 52) in collect_tuples(
        run_rule_mining(spark, rows, MiningSettings())
    )


def test_only_url_list_applies_without_training_examples(spark):
    rules_df = mine_rules(create_df_with_extra_columns(spark, EXAMPLES_SCHEMA))
    pages_df = create_df_with_extra_columns(
        spark, "url string", [("http://a.net/",), ("http://a.com/de/",)]
    )
    assert collect_tuples(
        classify_urls(pages_df, queries.URL_LIST, rules_df), "verdict"
    ) == [("allow",), ("block",)]
    assert (
        classify_urls(
            create_df_with_extra_columns(spark, "url string"), [], rules_df
        ).count()
        == 0
    )


def test_url_verdicts_query_classifies_all_pages_and_generalizes_to_unlisted_hosts(
    spark,
):
    classified_rows = queries.url_verdicts(spark, data_dir("sf0.1")).collect()
    assert collect_tuples(classified_rows, "page_id") == collect_tuples(
        plain.table("pages", "sf0.1"), "page_id"
    )
    unlisted_rows = [row for row in classified_rows if row.rule is None]
    assert {row.verdict for row in unlisted_rows if row.path.startswith("/es/")} == {
        "block"
    }
    assert {row.verdict for row in unlisted_rows if row.path.startswith("/fr/")} == {
        "allow"
    }


def test_url_verdicts_query_matches_brute_force(spark):
    pages = []
    total_counts = Counter()
    blocked_counts = Counter()
    blocked_hosts = defaultdict(set)
    for page in plain.table("pages", "sf0.1"):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (page["url"] or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_entries = [
            (domain + path_prefix, verdict)
            for verdict, domain, path_prefix in queries.URL_LIST
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        rule, verdict = max(
            matching_entries, key=lambda entry: len(entry[0]), default=(None, None)
        )
        words = [re.findall(r"[^\W_]+", part.lower()) for part in (host, path)]
        tokens = sorted({(part, word) for part in (0, 1) for word in words[part]})
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets if rule else [])
        for itemset in itemsets if verdict == "block" else []:
            blocked_counts[itemset] += 1
            blocked_hosts[itemset].add(host)
        pages.append((page["page_id"], host, path, rule, verdict, itemsets))
    min_count = max(3, 0.01 * sum(page[4] == "block" for page in pages))
    rules = {
        itemset
        for itemset in blocked_counts
        if blocked_counts[itemset] >= max(min_count, 0.9 * total_counts[itemset])
    }
    rules = {itemset for itemset in rules if len(blocked_hosts[itemset]) >= 3}
    expected = [
        (*page, verdict or ("allow" if rules.isdisjoint(itemsets) else "block"))
        for *page, verdict, itemsets in pages
    ]
    classified_df = queries.url_verdicts(spark, data_dir("sf0.1"))
    assert_rows_equal(
        classified_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )
