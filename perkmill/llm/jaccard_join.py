"""Find near-duplicate text pairs and groups with an exact Jaccard join on word shingles.

1. Hash each text's shingle set to a *node* ID in one scan, collapsing exact duplicates.
2. Count shingle frequencies in a second scan and drop shingles that occur in only one node. This
   prunes most nodes, which have too few shingles left to reach the threshold.
3. Build signatures from each remaining node's rarest shingles: rare ones individually, frequent
   ones in pairs or triples. Matching nodes always share a signature, while boilerplate alone
   rarely produces one.
4. Compare the nodes that share a signature with a representative pivot node. This connects a group
   of near-duplicates in time linear in its size.
5. If a signature's nodes still span multiple components, compare them in bounded-size blocks so
   that no cross-component edge is missed.

Enumerating all matching pairs skips step 4 and treats each node as its own component in step 5.
Texts are never shuffled. Results are exact except for 64-bit hash collisions of shingles or sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from perkmill.llm.frames import attach
from perkmill.llm.runtime import ship_package, store
from perkmill.llm.tasks import shingles, signatures
from perkmill.operators.components import connected_components
from perkmill.operators.subgraphs import flatten_to_stars
from perkmill.plans.sizing import estimated_bytes, fixed_partition_count
from perkmill.plans.skew import skew_join

# Shingles above this fraction of all postings are hot keys, so at most 2**20 are broadcast.
_HOT_SHINGLE_FRACTION = 2**-20

# Per-set overhead added to the shingle count when sizing blocks. Bounds the sets per block.
_SET_WEIGHT = 256

_LINK_BYTES_PER_TASK = 8 * 2**20
_ROW_KEY = ["doc_id", "text_key"]


@dataclass(frozen=True)
class JaccardSettings:
    """Texts match if the Jaccard similarity of their ``shingle_words``-grams is >= ``threshold``.

    The other settings affect only performance. A shingle whose set frequency exceeds the first of
    ``class_limits`` is used in pair signatures, and above the second in triples. Shingles in at
    most ``cold_frequency`` sets are never treated as hot keys. Each task counts about
    ``bucket_shingles`` shingles at a time, or compares two blocks of about ``block_shingles``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (16, 1024)
    cold_frequency: int = 1000
    bucket_shingles: int = 2**21
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.exact_threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so rounding cannot drop pairs exactly on the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6)


@dataclass(frozen=True)
class SimilarTexts:
    """All matching pairs in a corpus. Rows with identical shingle sets are collapsed in ``pairs``.

    ``members`` contains each row's ``doc_id``, ``n_shingles`` and ``set_id`` (null if the text has
    no words). ``pairs`` has one row per pair of matching sets, with their ``similarity``. One side
    is described by ``set_id``, its minimum ``doc_id`` and its number of ``copies``; the other uses
    the same columns prefixed with ``other_``. The smaller ``doc_id`` comes first, with nulls last.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows each row directly matches.

        Exact duplicates are included. Pairs are aggregated map-side, so they are never
        materialized or shuffled.
        """
        near_matches = self.pairs.selectExpr(
            "stack(2, set_id, other_copies, other_set_id, copies) AS (set_id, alike)"
        )
        exact_matches = self.members.where("set_id IS NOT NULL").selectExpr(
            "set_id", "1L AS alike"
        )
        counts = (
            near_matches.union(exact_matches)
            .groupBy("set_id")
            .agg(F.expr("sum(alike) - 1 AS n_links"))
        )
        return skew_join(self.members, counts, "set_id").selectExpr(
            *self.members.columns, "coalesce(n_links, 0) AS n_links"
        )


def find_similar_texts(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> SimilarTexts:
    """Find all matching pairs with a similarity self-join.

    Tokenization and edge cases follow :func:`find_near_duplicate_groups`. Distinct texts that are
    all mutually similar produce a quadratic number of pairs. If only group membership is needed,
    use :func:`find_near_duplicate_groups`, which avoids enumerating them.
    """
    shingle_stats = _compute_shingle_stats(docs, settings.shingle_words)
    doc_stats = shingle_stats.where("size IS NOT NULL")
    node_stats = doc_stats.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    sets = _build_signature_sets(docs, shingle_stats, settings)
    inverted_index = _build_inverted_index(sets).withColumn("component", F.col("node"))
    threshold = settings.exact_threshold
    pairs = _group_by_block_pair(
        inverted_index, sets.join(node_stats, "node"), settings.block_shingles
    ).applyInArrow(
        lambda block_pair: signatures.pair_blocks(block_pair, threshold),
        from_arrow_schema(signatures.PAIRS_SCHEMA),
    )
    return SimilarTexts(
        doc_stats.selectExpr("doc_id", "size AS n_shingles", "node AS set_id"), pairs
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum ID).

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle
    width yields one shingle. A null or blank text yields none and matches nothing. Matching uses
    only the text: duplicate rows each get an output row, and ``component_id`` is null only if the
    group has no non-null ID. Extra columns are ignored, and empty input returns an empty result.
    """
    return _assign_groups(docs, settings).selectExpr(
        "doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the lowest-ID row of each group from :func:`find_near_duplicate_groups`, unchanged."""
    duplicate_keys = store(
        _assign_groups(docs, settings)
        .groupBy(*_ROW_KEY, "leader")
        .count()
        .withColumn(
            "leads", F.expr("doc_id <=> leader.doc_id AND text_key = leader.text_key")
        )
        .where("count > 1 OR NOT leads")
        .select(*_ROW_KEY, "leads"),
        "disputed",
    )
    keyed_docs = _select_with_row_key(docs, "struct(*) AS row")
    unique_leaders = attach(keyed_docs, duplicate_keys, _ROW_KEY, "left_anti").select(
        "row.*"
    )
    duplicate_leader_keys = duplicate_keys.where("leads")
    if duplicate_leader_keys.isEmpty():
        return unique_leaders
    deduplicated_leaders = attach(
        keyed_docs, duplicate_leader_keys, _ROW_KEY, "left_semi"
    ).dropDuplicates(_ROW_KEY)
    return unique_leaders.union(deduplicated_leaders.select("row.*"))


def _select_with_row_key(docs: DataFrame, payload: str) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_key", payload
    )


def _assign_groups(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each row's key and ``size``, with its group's canonical row key as ``leader``."""
    shingle_stats = _compute_shingle_stats(docs, settings.shingle_words)
    sets = _build_signature_sets(docs, shingle_stats, settings)
    inverted_index = _build_inverted_index(sets)
    components = _find_components(
        _find_pivot_edges(inverted_index, sets, settings.exact_threshold)
    )
    labelled_index = attach(inverted_index, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    cross_component_edges = _find_cross_component_edges(labelled_index, sets, settings)
    if not cross_component_edges.isEmpty():
        components = _find_components(cross_component_edges.union(components))

    doc_components = attach(
        shingle_stats.where("size IS NOT NULL"), components, ["node"]
    ).selectExpr(
        *_ROW_KEY,
        "size",
        "coalesce(component, node, xxhash64(doc_id, text_key)) AS component",
    )
    leader = F.expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, text_key)) AS leader"
    )
    return skew_join(
        doc_components, doc_components.groupBy("component").agg(leader), "component"
    )


def _compute_shingle_stats(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's key, ``node`` and ``size``, plus extra rows for candidate hot shingles."""
    ship_package(docs.sparkSession)
    shingle_stats = _select_with_row_key(docs, "text").mapInArrow(
        lambda batches: shingles.census(batches, shingle_words),
        shingles.SHINGLE_STATS_SCHEMA,
    )
    return store(shingle_stats, "census")


def _build_inverted_index(sets: DataFrame) -> DataFrame:
    return sets.selectExpr(
        "node", "size", "inline(arrays_zip(signatures, reaches)) AS (signature, reach)"
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, contracting stored edges per partition first to cut iterations."""
    num_partitions = 1 + estimated_bytes(edges) // _LINK_BYTES_PER_TASK
    return connected_components(
        edges.coalesce(num_partitions).mapInArrow(flatten_to_stars, edges.schema)
    )


def _build_signature_sets(
    docs: DataFrame, shingle_stats: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the nodes that could have a match, with their shared shingles and signatures."""
    spark = docs.sparkSession
    total_shingles = shingle_stats.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        fixed_partition_count(spark),
        math.ceil(total_shingles / settings.bucket_shingles),
    )
    hot_shingle_counts = (
        shingle_stats.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
        .where(
            F.col("frequency")
            > max(settings.cold_frequency, total_shingles * _HOT_SHINGLE_FRACTION)
        )
        .toArrow()
        .sort_by("shingle")
    )
    hot_shingles = spark.sparkContext.broadcast(
        shingles.HotShingles(
            *(column.to_numpy() for column in hot_shingle_counts.columns)
        )
    )
    shingle_words = settings.shingle_words
    class_limits = settings.class_limits
    threshold = settings.exact_threshold
    postings = docs.select("text").mapInArrow(
        lambda batches: shingles.build_shingle_postings(
            batches, shingle_words, hot_shingles.value, num_buckets
        ),
        shingles.POSTINGS_SCHEMA,
    )
    shared_shingles = postings.groupBy("bucket").applyInArrow(
        lambda rows: shingles.group_shared_shingles_by_node(
            rows, hot_shingles.value, num_buckets
        ),
        shingles.SHARED_SHINGLES_SCHEMA,
    )
    set_sizes = (
        shingle_stats.where("node IS NOT NULL")
        .selectExpr(f"pmod(node, {num_buckets}) AS bucket", "node", "size")
        .distinct()
    )
    signature_sets = (
        shared_shingles.groupBy("bucket")
        .cogroup(set_sizes.groupBy("bucket"))
        .applyInArrow(
            lambda rows, sizes: signatures.compute_set_signatures(
                rows, sizes, threshold, class_limits
            ),
            signatures.SETS_SCHEMA,
        )
    )
    return store(signature_sets, "sets")


def _find_pivot_edges(
    inverted_index: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Match each signature's nodes against its pivot, the node maximizing ``reach - size``."""
    pivot_expr = F.expr("max(struct(reach - size AS room, node, size, reach)) AS pivot")
    pivots = (
        inverted_index.groupBy("signature")
        .agg(pivot_expr, F.count("*").alias("n"))
        .where("n > 1")
    )
    candidates = (
        skew_join(inverted_index, pivots, "signature", "inner")
        .where("node != pivot.node AND size <= pivot.reach AND pivot.size <= reach")
        .selectExpr(
            "least(node, pivot.node) AS source", "greatest(node, pivot.node) AS target"
        )
        .distinct()
    )
    source_sets = sets.selectExpr("node AS source", "size", "shingles")
    target_sets = sets.selectExpr(
        "node AS target", "size AS other_size", "shingles AS others"
    )
    numerator, denominator = threshold.as_integer_ratio()
    overlap = "bigint(size(array_intersect(shingles, others)))"
    edges = (
        skew_join(
            skew_join(candidates, source_sets, "source", "inner"),
            target_sets,
            "target",
            "inner",
        )
        .where(
            f"{numerator + denominator} * {overlap} >= {numerator} * (size + other_size)"
        )
        .select("source", "target")
    )
    return store(edges, "links")


def _find_cross_component_edges(
    inverted_index: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return edges connecting all components that have matching members."""
    threshold = settings.exact_threshold
    edges = _group_by_block_pair(
        inverted_index, sets, settings.block_shingles
    ).applyInArrow(
        lambda block_pair: signatures.link_blocks(block_pair, threshold),
        "source long, target long",
    )
    return store(edges, "links")


def _group_by_block_pair(
    inverted_index: DataFrame, sets: DataFrame, block_shingles: int
) -> GroupedData:
    """Group sets by block pair. Each cross-component match appears in exactly one group."""
    blocked_index = _assign_blocks(inverted_index, block_shingles)
    block_stats = blocked_index.groupBy(
        "signature", F.col("block").alias("other_block")
    ).agg(
        F.expr("min(component) AS first_component"),
        F.expr("max(component) AS last_component"),
        F.expr("min(size) AS least_size"),
        F.expr("max(reach) AS best_reach"),
    )
    candidates = (
        skew_join(blocked_index, block_stats, "signature", "inner")
        .where("component != first_component OR component != last_component")
        .where("size <= best_reach AND least_size <= reach")
        .selectExpr(
            "least(block, other_block) AS low",
            "greatest(block, other_block) AS high",
            "block",
            "node",
            "component",
        )
        .distinct()
    )
    candidate_sets = skew_join(
        candidates, sets.drop("signatures", "reaches"), "node", "inner"
    )
    return candidate_sets.groupBy("low", "high")


def _assign_blocks(inverted_index: DataFrame, block_shingles: int) -> DataFrame:
    """Return index entries for signatures that span components, with one ``block`` per node.

    Each node is blocked by its highest-weight signature, which concentrates candidates in few
    blocks. That signature's largest component gets dedicated blocks, which do not need to be
    compared with each other.
    """
    spanning_signatures = (
        inverted_index.groupBy("signature", "component")
        .agg(F.expr(f"sum(size + {_SET_WEIGHT}) AS weight"))
        .groupBy("signature")
        .agg(
            F.expr("sum(weight) AS total"),
            F.expr("max(struct(weight, component)) AS largest"),
        )
        .where("total > largest.weight")
    )
    is_largest = "component = largest.component"
    num_blocks = f"ceil(IF({is_largest}, largest.weight, total - largest.weight) / {block_shingles})"
    block_candidates = store(
        skew_join(inverted_index, spanning_signatures, "signature", "inner").selectExpr(
            *inverted_index.columns,
            f"struct(total, signature, xxhash64(signature, {is_largest}, pmod(node, {num_blocks}))"
            " AS block) AS offer",
        ),
        "unsettled",
    )
    node_blocks = block_candidates.groupBy("node").agg(
        F.expr("max(offer).block AS block")
    )
    return attach(
        block_candidates.drop("offer"), store(node_blocks, "blocks"), ["node"], "inner"
    )
