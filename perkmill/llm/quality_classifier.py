"""Document quality scoring with a small set of interpretable rules over text statistics.

Implements RuleFit (Friedman and Popescu, "Predictive Learning via Rule Ensembles"): every path from
the root of a shallow tree is a candidate rule, and lasso logistic regression selects among them.
The fitted model is a column expression, so scoring is one scan with no Python UDF or shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.llm.frames import temp_column_name
from perkmill.llm.runtime import store
from perkmill.llm.text_statistics import text_statistics
from perkmill.operators.keyed import having_key
from perkmill.plans.barriers import with_column_once

FEATURES = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "symbol_ratio",
    "stop_word_ratio",
    "distinct_word_ratio",
    "capital_ratio",
    "digit_ratio",
    "dup_line_ratio",
)

# Matches a branch in a tree's debug string. The indentation encodes its depth.
_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A predicate comparing a statistic to a bound with ``<=`` or ``>``."""

    statistic: str
    comparison: str
    bound: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, a value in [0, 1] computed only from the full ``text``.

        Null text is scored as an empty string. All rows and other columns are preserved.
        """
        stats_col = temp_column_name()
        required_stats = [
            "n_words",
            *(condition.statistic for rule in self.weights for condition in rule),
        ]
        terms = [
            f"IF({_rule_to_sql(rule, stats_col)}, {w!r}D, 0D)"
            for rule, w in self.weights.items()
        ]
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        return (
            with_column_once(docs, stats_col, text_statistics(required_stats))
            .withColumn("score", F.expr(f"1 / (1 + exp(-({log_odds})))"))
            .drop(stats_col)
        )

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows scoring at least ``min_score``, unchanged."""
        scored = self.score(docs.selectExpr("struct(*) AS row", "text"))
        return scored.filter(F.col("score") >= min_score).select("row.*")


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 16,
    max_depth: int = 3,
    l1_penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_examples`` labelled documents are sampled by ID hash. Duplicate rows count once.
    Null IDs, labels other than 0 or 1, and IDs with conflicting labels or texts are ignored. If
    either class is missing, the model predicts the smoothed class prior (0.5 with no examples).
    A higher ``l1_penalty`` selects fewer rules.
    """
    examples = _sample_training_examples(docs, labels, max_examples, seed)
    class_counts = dict(examples.groupBy("label").count().collect())
    prior = RuleEnsemble(
        math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)), {}
    )
    if len(class_counts) < 2:
        return prior

    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=512, seed=seed
    ).fit(_with_features(examples, [f"statistics.{name}" for name in FEATURES]))
    rules = sorted(
        {
            rule
            for tree in forest.trees
            for rule in extract_tree_rules(tree.toDebugString)
        }
    )
    if not rules:
        return prior

    lasso = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    ).fit(
        _with_features(examples, [_rule_to_sql(rule, "statistics") for rule in rules])
    )
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Parse a tree's ``toDebugString`` and yield the path conditions of each non-root node."""
    path: list[Condition] = []
    for indent, feature, comparison, bound in _BRANCH_PATTERN.findall(debug_string):
        path[len(indent) :] = [
            Condition(FEATURES[int(feature)], comparison, float(bound))
        ]
        # Keep the last condition per statistic and operator, since it has the tightest bound.
        yield tuple(sorted({condition[:2]: condition for condition in path}.values()))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return the ``label`` and ``statistics`` of the sampled documents in deterministic order."""
    consistent_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        having_key(consistent_labels, docs, ["doc_id"]).orderBy(sample_key).limit(limit)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .transform(with_column_once, "measured", text_statistics(FEATURES))
        .groupBy("doc_id", "label")
        .agg(F.min("measured").alias("statistics"), F.max("measured").alias("other"))
        .filter("statistics = other")
    )
    return store(
        examples.orderBy(sample_key).limit(limit).select("label", "statistics"),
        "examples",
    )


def _with_features(examples: DataFrame, feature_exprs: list[str]) -> DataFrame:
    cast_exprs = ", ".join(f"double({expr})" for expr in feature_exprs)
    vector = array_to_vector(F.expr(f"array({cast_exprs})"))
    return examples.coalesce(1).select("label", vector.alias("features"))


def _rule_to_sql(rule: Rule, stats_col: str) -> str:
    return " AND ".join(
        f"{stats_col}.{name} {op} {bound!r}D" for name, op, bound in rule
    )
