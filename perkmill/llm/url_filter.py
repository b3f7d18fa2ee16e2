"""Allow or block URLs using a curated list, falling back to association rules for unlisted URLs.

A URL's host runs from its first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
Its path runs from there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
Its tokens are the alphanumeric runs in the host and path, such as ``host:shop`` and ``path:en``.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.llm.frames import attach
from perkmill.llm.runtime import store
from perkmill.operators.keyed import union_all
from perkmill.plans.sizing import broadcast_if_small, fixed_partition_count
from perkmill.plans.skew import skew_join

_RULES_SCHEMA = "items array<string>, anchor string, support long, confidence double"

# FP-growth enumerates every subset of a frequent itemset, so longer baskets are mined level-wise.
_MAX_SHORT_BASKET_TOKENS = 12


class ListEntry(NamedTuple):
    """An ``allow`` or ``block`` verdict for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for turning itemsets of at most ``max_items`` tokens into blocking rules.

    A rule must match at least a ``min_support`` fraction and ``min_count`` of the blocked examples,
    and at least a ``min_confidence`` fraction of its matches must be blocked. The blocked matches
    must span ``min_hosts`` distinct hosts, to avoid generalizing from a single site.
    """

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.9
    max_items: int = 3
    min_hosts: int = 1


def apply_url_list(pages: DataFrame, entries: Sequence[ListEntry]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching entry.

    ``rule`` and ``verdict`` are null if no entry matches. On a length tie, ``block`` wins.
    """
    host, path = F.col("host"), F.col("path")
    ranked_entries = sorted(
        entries, key=lambda e: (len(e.host + e.path), e), reverse=True
    )
    match_exprs = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{entry.host}")
            & path.startswith(entry.path),
            F.array(F.lit(entry.host + entry.path), F.lit(entry.verdict)),
        )
        for entry in ranked_entries
    ]
    best_match = F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    return _with_host_and_path(pages).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def mine_rules(
    examples: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine blocking rules from all examples, given as ``url`` and a boolean ``blocked`` label.

    Returns each rule's ``items``, ``support`` (number of matching blocked examples), ``confidence``
    and ``anchor`` (its rarest item). Supersets of other rules are pruned. Duplicate rows are
    counted separately, and rows with a null label are ignored. Empty input produces no rules.
    """
    spark = examples.sparkSession
    labelled = _with_host_and_path(
        examples.select("url", "blocked").dropna(subset="blocked")
    )
    baskets = store(
        labelled.select(_url_tokens().alias("tokens"), "blocked", "host"), "baskets"
    )
    n_blocked = baskets.filter("blocked").count()
    min_support_count = max(
        1, settings.min_count, math.ceil(settings.min_support * n_blocked)
    )
    if n_blocked < min_support_count:
        return store(spark.createDataFrame([], _RULES_SCHEMA), "rules")

    token_stats = _compute_support_and_confidence(
        baskets.select(F.explode("tokens").alias("token"), "blocked"), "token"
    )
    frequent = token_stats.filter(F.col("support") >= min_support_count).orderBy(
        F.desc("confidence"), "token"
    )
    frequent_rows = frequent.collect()
    # The collect above is bounded by the average tokens per URL divided by min_support.
    # A token that is a rule on its own cannot be part of a larger minimal rule.
    rule_tokens = [
        row.token for row in frequent_rows if row.confidence >= settings.min_confidence
    ]
    candidate_tokens = [
        row.token for row in frequent_rows if row.confidence < settings.min_confidence
    ]
    singletons = spark.range(1).select(
        F.explode(_string_array_literal(rule_tokens)).alias("token")
    )
    itemset_dfs = [singletons.selectExpr("array(token) AS items")]
    itemset_dfs += _candidate_itemsets(
        _filter_basket_tokens(baskets, candidate_tokens),
        n_blocked,
        min_support_count,
        settings,
    )
    itemsets = union_all(itemset_dfs).filter(F.size("items") <= settings.max_items)

    rarest_first = [
        row.token
        for row in sorted(frequent_rows, key=lambda r: r.support / r.confidence)
    ]
    candidates = itemsets.select(
        F.sort_array("items").alias("items"),
        F.array_intersect(_string_array_literal(rarest_first), "items")[0].alias(
            "anchor"
        ),
    ).distinct()
    scored = _compute_support_and_confidence(
        _match_rules(baskets, store(candidates, "candidates")), "items", "anchor"
    )
    confident_rules = store(
        scored.filter(F.col("confidence") >= settings.min_confidence), "confident"
    )
    redundant_rules = _match_rules(
        confident_rules.selectExpr("items AS tokens"), confident_rules
    ).filter("tokens != items")
    minimal_rules = confident_rules.join(
        redundant_rules.selectExpr("tokens AS items"), "items", "left_anti"
    )
    return _filter_by_min_hosts(
        store(minimal_rules, "rules"), baskets, settings.min_hosts
    )


def classify_urls(
    pages: DataFrame, entries: Sequence[ListEntry], rules: DataFrame
) -> DataFrame:
    """Add the :func:`apply_url_list` columns and ``mined_rule``, with a ``verdict`` for every row.

    An unlisted URL is blocked if it contains all items of any rule in ``rules``. ``mined_rule``
    then lists the items of the highest-confidence match. Other unlisted URLs, including nulls, are
    allowed. Duplicate rows are kept, and input columns pass through unless overwritten by name.
    """
    with_verdicts = apply_url_list(pages, entries)
    unlisted = with_verdicts.filter("rule IS NULL").select(
        "host", "path", _url_tokens().alias("tokens")
    )
    rule_matches = (
        _match_rules(unlisted, rules)
        .groupBy("host", "path")
        .agg(
            F.expr(
                "array_join(max(struct(confidence, support, items)).items, ' ') AS mined_rule"
            )
        )
    )
    return attach(
        with_verdicts, store(rule_matches, "caught"), ["host", "path"]
    ).withColumn(
        "verdict", F.expr("coalesce(verdict, IF(mined_rule IS NULL, 'allow', 'block'))")
    )


def _candidate_itemsets(
    baskets: DataFrame, n_blocked: int, min_support_count: int, settings: MiningSettings
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate ``items`` covering all rules the baskets' tokens can form.

    If a rule has a token absent from all long blocked baskets, its support comes entirely from the
    short ones, where FP-growth finds it. Other rules are mined level-wise over all baskets.
    """
    blocked = baskets.filter("blocked")
    is_long = f"size(tokens) > {_MAX_SHORT_BASKET_TOKENS}"
    n_partitions = fixed_partition_count(baskets.sparkSession)
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5) / n_blocked, numPartitions=n_partitions
    )
    yield fp_growth.fit(
        blocked.selectExpr(f"IF({is_long}, array(), tokens) AS items")
    ).freqItemsets.select("items")

    long_basket_tokens = (
        blocked.filter(is_long)
        .select(F.explode("tokens").alias("token"))
        .distinct()
        .collect()
    )
    if long_basket_tokens:
        yield from _mine_itemsets_by_level(
            _filter_basket_tokens(baskets, [row.token for row in long_basket_tokens]),
            min_support_count,
            settings,
        )


def _mine_itemsets_by_level(
    baskets: DataFrame, min_support_count: int, settings: MiningSettings
) -> Iterator[DataFrame]:
    """Yield frequent, high-confidence ``items`` of each size, including all minimal rules.

    An itemset is a prefix (``stem``) plus a ``last`` token. As in Apriori, two frequent itemsets
    that share a prefix and are not yet rules are joined into a longer candidate. The candidate is
    pruned if it matches as many allowed examples as either parent: any extension of that parent is
    at least as frequent and as confident as the same extension of the candidate.
    """
    keys = ["stem", "last"]
    is_rule = F.expr("support / (support + misses)") >= settings.min_confidence
    basket_counts = baskets.groupBy("tokens").agg(
        F.expr("count_if(blocked) AS blocked"),
        F.expr("count_if(NOT blocked) AS allowed"),
    )
    indexed_baskets = store(
        basket_counts.withColumn("basket", F.monotonically_increasing_id()), "distinct"
    )
    basket_columns = ["basket", "blocked", "allowed"]
    occurrences = indexed_baskets.selectExpr(
        *basket_columns,
        "CAST(array() AS array<string>) AS stem",
        "explode(tokens) AS last",
        "CAST(NULL AS long) AS part_misses",
    )
    for size in range(1, settings.max_items + 1):
        itemset_stats = occurrences.groupBy(*keys).agg(
            F.expr("sum(blocked) AS support"),
            F.expr("sum(allowed) AS misses"),
            F.expr("coalesce(sum(allowed) < min(part_misses), true) AS narrower"),
        )
        frequent = store(
            itemset_stats.filter(f"support >= {min_support_count} AND narrower"),
            "level",
        )
        yield frequent.filter(is_rule).selectExpr("array_append(stem, last) AS items")

        extendable = frequent.filter(~is_rule).select(*keys, "misses")
        if size == settings.max_items or extendable.isEmpty():
            return
        parents = store(
            skew_join(occurrences.drop("part_misses"), extendable, keys, "inner"),
            "growing",
        )
        # Force a sort-merge join: these rows compress too well to size a broadcast from their files.
        parents = parents.repartition(
            fixed_partition_count(parents.sparkSession), "basket", "stem"
        ).hint("merge")
        other_parents = parents.selectExpr(
            "basket", "stem", "last AS other", "misses AS other_misses"
        )
        pairs = parents.join(other_parents, ["basket", "stem"]).filter("last < other")
        occurrences = pairs.selectExpr(
            *basket_columns,
            "array_append(stem, last) AS stem",
            "other AS last",
            "least(misses, other_misses) AS part_misses",
        )


def _filter_by_min_hosts(
    rules: DataFrame, baskets: DataFrame, min_hosts: int
) -> DataFrame:
    """Keep rules whose blocked examples span at least ``min_hosts`` distinct hosts.

    This is safe after pruning supersets, since a superset of a rejected rule would also fail.
    """
    if min_hosts <= 1:
        return rules
    rule_hosts = (
        _match_rules(baskets.filter("blocked"), rules)
        .select("items", "host")
        .distinct()
    )
    qualifying_rules = (
        rule_hosts.groupBy("items").count().filter(f"count >= {min_hosts}")
    )
    return store(rules.join(qualifying_rules, "items", "left_semi"), "widespread")


def _filter_basket_tokens(baskets: DataFrame, tokens: Sequence[str]) -> DataFrame:
    return baskets.withColumn(
        "tokens", F.array_intersect(_string_array_literal(tokens), "tokens")
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose items are a subset of its ``tokens``.

    Anchors act as an inverted index: a rule is only tested against rows that contain its anchor.
    """
    return (
        df.withColumn("anchor", F.explode("tokens"))
        .join(broadcast_if_small(rules), "anchor")
        .filter("size(array_except(items, tokens)) = 0")
    )


def _compute_support_and_confidence(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.expr("count_if(blocked) AS support"),
        F.expr("count_if(blocked) / count(*) AS confidence"),
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": lower_host, "path": path})


def _url_tokens() -> Column:
    token_exprs = (
        rf"transform(regexp_extract_all(lower({part}), r'[\pL\pN]+', 0), word -> '{part}:' || word)"
        for part in ("host", "path")
    )
    return F.expr(f"array_union({', '.join(token_exprs)})")


def _string_array_literal(tokens: Sequence[str]) -> Column:
    """Build an array of any length from a single literal. Tokens must not contain spaces."""
    return F.array_remove(F.split(F.lit(" ".join(tokens)), " "), "")
