"""Temperature-based source mixing within a token budget.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1
preserves the corpus distribution, and 0 makes it uniform. Documents are hashed into blocks, and
each epoch over a source visits its blocks in a new permutation until the source's quota is reached.

The plan has one row per source. Sampling depends only on that row and the document ID, so texts
are not shuffled as long as the plan is small enough to broadcast.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.llm.frames import attach, temp_column_name, with_exclusive_prefix_sums
from perkmill.llm.runtime import store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixTarget:
    """Target size and source balance of a mixture.

    ``budget``: total tokens; defaults to the corpus size if None.
    ``entropy``: target entropy of the weights, normalized by that of a uniform distribution.
    ``max_epochs``: maximum passes over any source. Overrides ``entropy``, with a warning.
    The smallest source hits this limit first, so merge tiny sources into larger ones beforehand.
    """

    budget: int | None = None
    entropy: float = 0.98
    max_epochs: float = 4.0


@dataclass(frozen=True)
class Mixture:
    """A mixture plan and the normalized ``entropy`` of its weights.

    ``sources`` contains the ``tokens``, ``weight`` and ``quota`` of each source.
    """

    exponent: float
    entropy: float
    sources: DataFrame
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with its ``position``.

        Ordering by ``position`` interleaves the blocks of all sources according to their weights.
        Existing ``epoch`` and ``position`` columns are overwritten; all others pass through.
        """
        plan_col = temp_column_name()
        plan = F.col(plan_col)
        docs_with_plan = attach(
            docs,
            self.sources.select("source", F.struct("*").alias(plan_col)),
            ["source"],
        )
        doc_key = _document_random_key(self.seed)
        block_key = _block_sort_key(doc_key, plan.blocks, plan.full_epochs, self.seed)
        in_partial_epoch = (block_key < plan.last_turn) | (
            block_key == plan.last_turn
        ) & (doc_key <= plan.last_draw)
        num_epochs = plan.full_epochs + F.when(in_partial_epoch, 1).otherwise(0)
        sampled_docs = docs_with_plan.withColumn(
            "epoch",
            F.explode(
                F.when(
                    num_epochs > 0, F.sequence(F.lit(0).cast("long"), num_epochs - 1)
                )
            ),
        )
        epoch_fraction = (
            _block_sort_key(doc_key, plan.blocks, F.col("epoch"), self.seed) / 2.0**64
            + 0.5
        )
        position = (F.col("epoch") + epoch_fraction) * plan.tokens / plan.quota
        return sampled_docs.withColumn("position", position).drop(plan_col)


def plan_mixture(
    token_counts: DataFrame,
    target: MixTarget = MixTarget(),
    block_tokens: int = 2**16,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture from per-document ``token_counts`` (``doc_id``, ``source``, ``n_tokens``).

    No source exceeds its quota or falls short by more than one document, so a document larger than
    the quota is never sampled. Rows with the same ID, including null, are included or excluded
    together. A null source is treated as a separate source. Null or negative counts are treated as
    0, and sources with no tokens are dropped. Empty input returns an empty mixture.
    """
    doc_sizes = store(
        token_counts.select(
            "source",
            _document_random_key(seed).alias("draw"),
            F.expr("greatest(n_tokens, 0L) AS n_tokens"),
        ),
        "sizes",
    )
    num_blocks = F.expr(f"ceil(sum(greatest(n_tokens, 1)) / {block_tokens}) AS blocks")
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), num_blocks
    )
    source_totals = source_totals.filter("tokens > 0")
    # Safe to collect: n tokens give fewer than sqrt(2n) distinct totals for any number of sources.
    histogram = dict(source_totals.groupBy("tokens").count().collect())
    budget = _token_budget(histogram, target)
    exponent = choose_exponent(histogram, target)
    entropy = _normalized_entropy(histogram, exponent)
    if entropy < target.entropy - 1e-9:
        logger.warning(
            "the weights reach an entropy of only %.4f, or a source of %d tokens would repeat more "
            "than %g times",
            entropy,
            min(histogram),
            target.max_epochs,
        )
    total_weight = math.fsum(
        tokens**exponent * num_sources for tokens, num_sources in histogram.items()
    )
    raw_weight = F.pow("tokens", F.lit(exponent))
    sources = store(
        source_totals.withColumn(
            "weight", F.try_divide(raw_weight, F.lit(total_weight))
        )
        .withColumn("quota", F.floor(raw_weight * (budget / (total_weight or 1))))
        .withColumn("full_epochs", F.expr("quota DIV tokens")),
        "sources",
    )
    cutoffs = _last_epoch_cutoffs(attach(doc_sizes, sources, ["source"], "inner"), seed)
    return Mixture(
        exponent, entropy, store(attach(sources, cutoffs, ["source"]), "mixture"), seed
    )


def choose_exponent(histogram: Mapping[int, int], target: MixTarget) -> float:
    """Return the largest exponent that meets the target entropy, raised to respect ``max_epochs``.

    ``histogram`` maps each token count to the number of sources with that count.
    """
    if not histogram:
        return 1.0
    tokens, source_counts = np.array(sorted(histogram.items()), float).T
    budget = _token_budget(histogram, target)
    if budget > target.max_epochs * (tokens @ source_counts):
        raise ValueError(
            f"{target.max_epochs} epochs of the corpus cannot fill {budget} tokens"
        )

    def meets_entropy_target(exponent: float) -> bool:
        return _normalized_entropy(histogram, exponent) >= target.entropy - 1e-12

    def is_within_epoch_limit(exponent: float) -> bool:
        weights = tokens**exponent / (tokens**exponent @ source_counts)
        return (budget * weights / tokens).max() <= target.max_epochs

    return max(
        _bisect(meets_entropy_target, 0.0, 1.0),
        _bisect(is_within_epoch_limit, 1.0, 0.0),
    )


def _normalized_entropy(histogram: Mapping[int, int], exponent: float) -> float:
    """Return the entropy of the source weights divided by that of a uniform distribution."""
    if sum(histogram.values()) < 2:
        return 1.0
    tokens, source_counts = np.array(sorted(histogram.items()), float).T
    weights = tokens**exponent / (tokens**exponent @ source_counts)
    return float(
        -(weights * np.log(weights)) @ source_counts / math.log(source_counts.sum())
    )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value closest to ``target`` satisfying ``predicate``, which holds at ``feasible``."""
    if predicate(target):
        return target
    while abs(target - feasible) > 1e-12:
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _token_budget(histogram: Mapping[int, int], target: MixTarget) -> int:
    if target.budget is not None:
        return target.budget
    return sum(tokens * num_sources for tokens, num_sources in histogram.items())


def _last_epoch_cutoffs(docs_with_plan: DataFrame, seed: int) -> DataFrame:
    """Find the block that exhausts each source's quota and the last document in it that fits."""
    block_key = _block_sort_key(
        F.col("draw"), F.col("blocks"), F.col("full_epochs"), seed
    )
    candidate_docs = docs_with_plan.filter("quota % tokens > 0").select(
        "source",
        block_key.alias("last_turn"),
        "draw",
        "n_tokens",
        F.expr("quota % tokens AS rest"),
    )
    block_sizes = candidate_docs.groupBy("source", "last_turn", "rest").agg(
        F.sum("n_tokens").alias("size")
    )
    cutoff_blocks = (
        with_exclusive_prefix_sums(block_sizes, ["source"], ["last_turn"], spent="size")
        .filter("spent <= rest AND rest < spent + size")
        .selectExpr("source", "last_turn", "rest - spent AS rest")
    )
    cumulative_tokens = "sum(size) OVER (PARTITION BY source ORDER BY draw)"
    cutoffs = (
        attach(
            candidate_docs,
            store(cutoff_blocks, "blocks"),
            ["source", "last_turn"],
            "inner",
        )
        .groupBy("source", "last_turn", "rest", "draw")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("fits", F.expr(f"{cumulative_tokens} <= rest"))
        .groupBy("source", "last_turn")
        .agg(F.expr("max(draw) FILTER (WHERE fits) AS last_draw"))
    )
    return store(cutoffs, "cuts")


def _document_random_key(seed: int) -> Column:
    """Return a seeded hash that determines a document's block and its order within the block."""
    return F.xxhash64(F.lit(seed), "doc_id")


def _block_sort_key(
    doc_key: Column, num_blocks: Column, epoch: Column, seed: int
) -> Column:
    """Return the sort key that orders a source's blocks within an epoch."""
    return F.xxhash64(F.lit(seed), "source", epoch, F.pmod(doc_key, num_blocks))
