"""Shared helpers for the probability models: target encoding and logistic regression.

Training and scoring rows share one DataFrame. Its ``label`` column is 0 or 1 for training rows and
null for rows to be scored, which prevents later outcomes from leaking into the scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.plans.lineage import materialize_observed
from perkmill.plans.skew import skew_join

# Positive label rate, Laplace-smoothed to stay strictly between 0 and 1 even with no labels.
BASE_RATE = "(coalesce(sum(label), 0) + 1) / (count(label) + 2)"


def with_group_mean(
    df: DataFrame,
    key_col: str,
    value_col: str,
    output_col: str,
    prior: float,
    prior_weight: int,
) -> DataFrame:
    """Add ``output_col``, the smoothed leave-one-out mean of ``value_col`` per ``key_col``.

    Small groups are smoothed with ``prior_weight`` pseudo-observations of ``prior``, which is also
    the fallback for unseen or null keys. Excluding each row's own value keeps the feature
    comparable between training and scoring rows.
    """
    group_stats = df.groupBy(key_col).agg(
        F.expr(f"sum({value_col}) AS _sum"), F.expr(f"count({value_col}) AS _n")
    )
    leave_one_out_sql = f"""(_sum - coalesce({value_col}, 0) + {prior * prior_weight!r}D)
                 / (_n - int({value_col} IS NOT NULL) + {prior_weight})"""
    mean_sql = f"coalesce({leave_one_out_sql}, {prior!r}D)"
    return (
        skew_join(df, group_stats, key_col)
        .withColumn(output_col, F.expr(mean_sql))
        .drop("_sum", "_n")
    )


def log_odds(probability: str) -> str:
    """Return a SQL expression for the log-odds (logit) of ``probability``."""
    return f"ln({probability} / (1 - {probability}))"


def score_unlabelled(
    df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression on the labelled rows and score the unlabelled ones.

    Returns the ``keep`` columns and a ``score`` from 0 to 1. ``features`` must be non-null numeric
    SQL expressions. If the training data has fewer than two classes, every row gets the base rate.
    """
    features_sql = ", ".join(f"double({feature})" for feature in features)
    features_df, metrics = materialize_observed(
        df.selectExpr(*keep, "label", f"array({features_sql}) AS features"),
        "features",
        varies="min(label) < max(label)",
        base_rate=BASE_RATE,
    )
    unlabelled_df = features_df.filter("label IS NULL")
    if not metrics["varies"]:
        return unlabelled_df.select(*keep, F.lit(metrics["base_rate"]).alias("score"))
    train_df = features_df.filter("label IS NOT NULL").select(
        "label", array_to_vector(F.col("features")).alias("features")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(train_df)
    terms = [
        f"{float(weight)!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients)
    ]
    logit_sql = " + ".join([f"{model.intercept!r}D", *terms])
    return unlabelled_df.selectExpr(*keep, f"1 / (1 + exp(-({logit_sql}))) AS score")
