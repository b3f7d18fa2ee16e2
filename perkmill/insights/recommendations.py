"""Partner recommendations using item-based collaborative filtering.

Partners are compared by the cosine similarity of their columns in the sparse client-partner matrix.
Candidates are scored by their similarity to the partners a client already buys from. The
implementation uses only joins and aggregations, so it does not limit the number of partners.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.ledger.rows import purchases
from perkmill.operators.keyed import top_n_per_key, union_all
from perkmill.plans.lineage import materialize
from perkmill.plans.sizing import fixed_partition_count
from perkmill.plans.skew import skew_join
from perkmill.sources.lookups import Lookups

# Clients with more partners than this have their rows split into blocks of about this size.
_PARTNERS_PER_BLOCK = 256


def recommend_partners(
    ledger: DataFrame, lookups: Lookups, cutoff: date, top_n: int = 3
) -> DataFrame:
    """Rank up to ``top_n`` new partners per client, based on purchases before ``cutoff``.

    A candidate's score is the weighted sum of its similarities to the client's existing partners.
    If too few candidates have a score, falls back to the most popular partners that the client has
    not bought from.
    """
    past_purchases = purchases(ledger).filter(f"tran_day < date'{cutoff}'")
    interactions = materialize(
        lookups.flag(past_purchases, "partner_rate", "channel_type", "is_partner")
        .filter("is_partner")
        .groupBy("cli_code", F.col("channel_type").alias("partner"))
        .agg(F.expr("log1p(count(*)) AS weight")),
        "history",
    )
    interaction_blocks = materialize(_assign_blocks(interactions), "tastes")
    similarities = materialize(
        _compute_partner_similarity(interaction_blocks), "likeness"
    )
    partial_scores = skew_join(
        interaction_blocks, similarities, "partner", "inner"
    ).selectExpr("cli_code", "other AS partner", "weight * likeness AS vote")
    candidates = (
        union_all(
            [partial_scores, _get_popular_candidates(interactions, top_n), interactions]
        )
        .groupBy("cli_code", "partner")
        .agg(
            F.expr("round(sum(vote), 9) AS score"),
            F.expr("min(rank) AS rank"),
            F.expr("count(weight) AS tried"),
        )
        .filter("tried = 0")
    )
    ranked = top_n_per_key(
        candidates, ["cli_code"], "score DESC, rank NULLS LAST, partner", top_n
    )
    return ranked.select("cli_code", "place", "partner")


def _assign_blocks(interactions: DataFrame) -> DataFrame:
    """Add each row's ``block`` ID and its client's block count, ``blocks``.

    Rows in a block are co-located so that scores can be partially aggregated before the shuffle.
    """
    block_counts = interactions.groupBy("cli_code").agg(
        F.expr(f"ceil(count(*) / {_PARTNERS_PER_BLOCK}) AS blocks")
    )
    return (
        skew_join(interactions, block_counts, "cli_code")
        .withColumn("block", F.expr("pmod(xxhash64(partner), blocks)"))
        .repartition(
            fixed_partition_count(interactions.sparkSession), "cli_code", "block"
        )
    )


def _compute_partner_similarity(interaction_blocks: DataFrame) -> DataFrame:
    """Compute the cosine similarity (``likeness``) of each pair of partners with a common client.

    Each pair of a client's blocks has its own join key, which spreads skewed clients across tasks.
    """
    norms = interaction_blocks.groupBy("partner").agg(
        F.expr("sqrt(sum(weight * weight)) AS norm")
    )
    normalised = skew_join(interaction_blocks, norms, "partner").selectExpr(
        "cli_code",
        "block",
        "explode(sequence(0, blocks - 1))",
        "partner",
        "weight / norm",
    )
    join_keys = ["cli_code", "block", "other_block"]
    num_partitions = fixed_partition_count(interaction_blocks.sparkSession)
    left = normalised.toDF("cli_code", "block", "other_block", "partner", "x")
    right = normalised.toDF("cli_code", "other_block", "block", "other", "y")
    # This self-join has high fan-out, so Spark must not coalesce partitions or broadcast a side.
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return (
        pairs.filter("partner != other")
        .groupBy("partner", "other")
        .agg(F.expr("round(sum(x * y), 9) AS likeness"))
    )


def _get_popular_candidates(interactions: DataFrame, top_n: int) -> DataFrame:
    """Return enough of the most popular partners per client to include ``top_n`` new ones."""
    # The unpartitioned window is safe: its input has only one row per partner in the lookup.
    rank_sql = "row_number() OVER (ORDER BY count DESC, partner) AS rank"
    popularity_ranks = (
        interactions.groupBy("partner").count().selectExpr("partner", rank_sql)
    )
    candidate_ranks = (
        interactions.groupBy("cli_code")
        .count()
        .selectExpr("cli_code", f"explode(sequence(1, count + {top_n})) AS rank")
    )
    return skew_join(candidate_ranks, popularity_ranks, "rank", "inner")
