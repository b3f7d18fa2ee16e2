"""Mine hard negatives for contrastive training with an exact k-NN search by vertical scan.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (BOND). Each task
holds one block of vectors in columnar form and scans the columns in order of an anchor's largest
components. Lower and upper bounds on the contribution of the unread columns progressively prune
candidates until the remaining scores are exact. Each batch compares one block of anchors with every
candidate block and shuffles only the top results of each pair. More anchors therefore increase run
time but not disk usage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from perkmill.llm.frames import attach, block_count_sql
from perkmill.llm.runtime import ship_package, store, store_in_batches
from perkmill.llm.tasks.vertical_scan import search_tile
from perkmill.operators.keyed import top_n_per_key
from perkmill.plans.sizing import fixed_partition_count

_SCORE_LIMIT = 2**61


@dataclass(frozen=True)
class MiningSettings:
    """Settings for mining ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score:
    lower ones give little training signal, and higher ones are probably mislabelled. Components are
    multiplied by ``scale`` and floored, so scores are integers. A task compares about
    ``block_rows`` anchors with as many candidates (fewer for high-dimensional vectors). The block
    size does not affect the result.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    block_rows: int = 8192


def mine_hard_negatives(
    vectors_df: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Build training triplets from rows of ``vec_id``, ``embedding`` and ``label``.

    Rows are ranked by inner product with the anchor, with ties broken by the smaller id. Positives
    are the top other rows with the anchor's label. Each positive's negatives are the top rows with
    a different label within its score range, which is empty if its score is below zero. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    A row is excluded if its id, label or vector is null, or if a component is null, non-finite or
    so large that a score could exceed 61 bits. Only vectors of the same dimension are compared, and
    empty vectors score 0. Rows are not deduplicated, so a row may be its duplicate's positive.
    Extra columns are ignored, and empty input produces empty output.
    """
    ship_package(vectors_df.sparkSession)
    quantized_df = store(
        _quantize_vectors(vectors_df, is_anchor, settings.scale), "vectors"
    )
    anchors_df = quantized_df.filter("is_anchor")

    full_score_range = F.expr(
        f"array(struct(-{_SCORE_LIMIT} AS low, {_SCORE_LIMIT} AS high))"
    )
    queries_df = anchors_df.withColumn("windows", full_score_range)
    positives_df = _search_top_k(
        queries_df,
        quantized_df,
        ["dimension", "label"],
        "row",
        settings.positives,
        settings,
    )

    range_sql = f"""struct(bigint(ceil(score * 0.01 * {settings.least_percent})) AS low,
                        bigint(floor(score * 0.01 * {settings.most_percent})) AS high,
                        place, found_id, score)"""
    ranges_df = positives_df.groupBy("row").agg(
        F.expr(f"collect_list({range_sql}) AS windows")
    )
    queries_df = store(anchors_df.join(ranges_df, "row"), "anchors")
    return _search_top_k(
        queries_df, quantized_df, ["dimension"], "label", settings.negatives, settings
    ).selectExpr(
        "vec_id AS anchor_id",
        "window.found_id AS positive_id",
        "place AS rank",
        "found_id AS negative_id",
        "window.score AS positive_score",
        "score AS negative_score",
    )


def _quantize_vectors(
    vectors_df: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    in_bounds_sql = (
        f"pow(abs({scale} * double(x)) + 1, 2) * size(embedding) < {_SCORE_LIMIT}"
    )
    return (
        vectors_df.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor"))
        .filter(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> {in_bounds_sql})"
        )
        .selectExpr(
            "monotonically_increasing_id() AS row",
            "bigint(vec_id) AS vec_id",
            "label",
            "is_anchor",
            "size(embedding) AS dimension",
            f"transform(embedding, x -> int(floor({scale} * double(x)))) AS vector",
        )
    )


def _search_top_k(
    anchors_df: DataFrame,
    candidates_df: DataFrame,
    join_keys: Sequence[str],
    exclusion_col: str,
    k: int,
    settings: MiningSettings,
) -> DataFrame:
    """Find the top ``k`` candidates for each score range in an anchor's ``windows``.

    Candidates must match the anchor on ``join_keys`` and differ from it on ``exclusion_col``. Each
    result has a ``found_id``, a ``score`` and a rank (``place``).
    """
    spark = candidates_df.sparkSession
    tile_keys = [*join_keys, "block"]
    sizes_df = candidates_df.groupBy(*join_keys).agg(
        F.expr(f"{block_count_sql('count(*)', settings.block_rows)} AS blocks"),
        F.expr(
            f"{block_count_sql('count_if(is_anchor)', settings.block_rows)} AS waves"
        ),
    )
    sizes_df = store(sizes_df.filter("waves > 0"), "sizes")
    result_schema = anchors_df.selectExpr(
        "row",
        "vec_id",
        "windows[0] AS window",
        "vec_id AS found_id",
        "bigint(NULL) AS score",
    ).schema

    def group_by_tile(df: DataFrame, filter_sql: str, block_sql: str) -> GroupedData:
        filtered_df = attach(df, sizes_df, join_keys, "inner").filter(filter_sql)
        tiled_df = filtered_df.selectExpr(*df.columns, f"{block_sql} AS block")
        # Both sides may come from the same table, so re-alias the columns to avoid ambiguity.
        aliased_df = tiled_df.toDF(*tiled_df.columns)
        return aliased_df.repartition(fixed_partition_count(spark), *tile_keys).groupBy(
            *tile_keys
        )

    def search_batch(batch_index: int) -> DataFrame:
        all_blocks_sql = "explode(sequence(0, blocks - 1))"
        tile_top_k_df = (
            group_by_tile(
                anchors_df,
                f"pmod(xxhash64(row), waves) = {batch_index}",
                all_blocks_sql,
            )
            .cogroup(
                group_by_tile(
                    candidates_df,
                    f"waves > {batch_index}",
                    "pmod(xxhash64(row), blocks)",
                )
            )
            .applyInArrow(
                lambda anchors, candidates: search_tile(
                    anchors, candidates, k, exclusion_col
                ),
                result_schema,
            )
        )
        return top_n_per_key(
            tile_top_k_df, ["row", "window"], "score DESC, found_id", k
        )

    return store_in_batches(
        spark, search_batch, sizes_df.agg(F.max("waves")).first()[0] or 1, "found"
    )
