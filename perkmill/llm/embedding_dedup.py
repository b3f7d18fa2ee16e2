"""Find near-duplicate embeddings within spherical k-means cells.

Based on Abbas et al., "SemDeDup". Each vector is a primary member of its nearest centroid's cell,
and is replicated to cells whose boundary is within half the maximum link distance. If a boundary
separates two linked vectors, one must be that close to it, so comparing each cell's primary members
(``residents``) with each other and with its replicas (``visitors``) finds every link.

Exact duplicates are compared once. Large cells are split into blocks. Each task multiplies two
blocks and returns one row per linked vector rather than per pair. Tasks run in batches (waves), so
disk usage does not grow with the number of cells a vector is replicated to.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from perkmill.llm.frames import attach, block_count_sql
from perkmill.llm.runtime import ship_package, store, store_in_batches, store_next_state
from perkmill.llm.tasks import cosines
from perkmill.operators.components import connected_components
from perkmill.plans.barriers import with_column_once
from perkmill.plans.lineage import LoopState
from perkmill.plans.sizing import fixed_partition_count, repartition_if_small
from perkmill.plans.skew import skew_join

_IS_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < double('Infinity'))"""
_DEDUP_KEY = "struct(xxhash64(0, label, embedding) AS low, xxhash64(1, label, embedding) AS high)"
_CELL_KEY = ["label", "dimension", "cell"]


@dataclass(frozen=True)
class CellSettings:
    """Settings for partitioning vectors into cells.

    There is one centroid per ``cell_rows`` distinct vectors of a typical label, with a minimum of
    ``least_cells``. The count is capped at the square root of the vector count, where assignment
    costs as much as comparison. Centroids are fitted on at most ``fit_rows`` vectors, but every
    vector is assigned. A task compares two blocks of about ``block_rows`` rows (fewer for
    high-dimensional vectors). Each batch shuffles a vector about ``copies_per_wave`` times. None of
    these settings affect the result.
    """

    cell_rows: int = 256
    least_cells: int = 8
    fit_rows: int = 2**17
    block_rows: int = 8192
    seed: int = 0
    copies_per_wave: float = 2.0


def group_similar_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    settings: CellSettings = CellSettings(),
) -> DataFrame:
    """Group embeddings by linking rows whose cosine similarity is at least ``threshold``.

    The input has ``vec_id``, ``embedding`` and ``label``. For each row, returns ``vec_id``,
    ``n_links`` (the number of directly linked rows), ``component_id`` (the smallest id in its
    connected component) and ``kept``, which is true only for that id.

    Only vectors with the same label and dimension are compared. A row is never linked if its label
    is null, or if its vector is null, empty, zero or has a null or non-finite element. Duplicate
    rows link to each other. Rows with a null id are linked normally but never kept. Extra columns
    are ignored, and empty input produces empty output.
    """
    ship_package(vectors_df.sparkSession)
    keyed_df = vectors_df.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"IF({_IS_COMPARABLE}, {_DEDUP_KEY}, NULL) AS copy_key",
    )
    vector_state = LoopState("vectors")
    distinct_df = store_next_state(
        keyed_df.filter("copy_key IS NOT NULL")
        .groupBy("copy_key", "label", "embedding")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumns(
            {"dimension": F.size("embedding"), "node": F.monotonically_increasing_id()}
        ),
        vector_state,
    )
    assigned_df = store_next_state(
        _with_cells(distinct_df, threshold, settings), vector_state
    )
    links_df = _link_within_cells(
        assigned_df.drop("copy_key", "least_id"), threshold, settings
    )
    components_df = connected_components(
        links_df.selectExpr("node AS source", "reached AS target")
    )
    nodes_df = (
        assigned_df.join(
            links_df.groupBy("node").agg(F.sum("n_links").alias("near")), "node", "left"
        )
        .join(components_df, "node", "left")
        .selectExpr(
            "copy_key",
            "least_id",
            "copies - 1 + coalesce(near, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
        .filter("n_links > 0")
    )
    component_ids_df = nodes_df.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    groups_df = skew_join(nodes_df, component_ids_df, "component").select(
        "copy_key", "n_links", "component_id"
    )
    return (
        attach(
            keyed_df.select("vec_id", "copy_key"),
            store(groups_df, "groups"),
            ["copy_key"],
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "bigint(coalesce(component_id, vec_id)) AS component_id",
        )
        .withColumn("kept", F.expr("(vec_id = component_id) IS TRUE"))
    )


def _with_cells(
    distinct_df: DataFrame, threshold: float, settings: CellSettings
) -> DataFrame:
    centroids = _fit_centroids(distinct_df, settings)
    margin = math.sqrt(2 - 2 * threshold) / 2
    broadcast_centroids = distinct_df.sparkSession.sparkContext.broadcast(centroids)
    df = repartition_if_small(distinct_df)
    return df.mapInArrow(
        lambda batches: cosines.assign_cells(
            batches, broadcast_centroids.value, margin
        ),
        StructType(list(df.schema))
        .add("home", "integer")
        .add("cells", ArrayType(IntegerType())),
    )


def _fit_centroids(distinct_df: DataFrame, settings: CellSettings) -> np.ndarray:
    """Fit unit-norm centroids on vectors of the most common dimension."""
    dimension_stats = (
        distinct_df.groupBy("dimension", "label")
        .count()
        .groupBy("dimension")
        .agg(
            F.expr("bigint(sum(pow(count, 2)) / sum(count))"),
            F.expr("sum(count) AS vectors"),
        )
        .orderBy(F.desc("vectors"), "dimension")
        .first()
    )
    if dimension_stats is None:
        return np.eye(1)
    dimension, label_size, _ = dimension_stats
    target_cells = min(
        label_size // settings.cell_rows, math.isqrt(label_size), settings.fit_rows // 8
    )
    num_cells = max(target_cells, settings.least_cells)
    sample_df = (
        distinct_df.filter(F.col("dimension") == dimension)
        .orderBy("copy_key")
        .limit(min(settings.fit_rows, 64 * num_cells))
    )
    max_abs = F.expr("double(greatest(array_max(embedding), -array_min(embedding)))")
    scaled = array_to_vector(F.expr("transform(embedding, x -> x / peak)"))
    features_df = with_column_once(sample_df, "peak", max_abs).select(
        scaled.alias("features")
    )
    kmeans = KMeans(
        k=num_cells,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=8,
        seed=settings.seed,
    )
    return np.array(
        kmeans.fit(repartition_if_small(store(features_df, "sample"))).clusterCenters()
    )


def _link_within_cells(
    assigned_df: DataFrame, threshold: float, settings: CellSettings
) -> DataFrame:
    """Find links by comparing pairs of blocks within each cell.

    A cell's first blocks hold its primary members and are compared with all other blocks. Replica
    blocks are compared only with primary blocks. A primary block is compared with itself in the
    task that pairs it with the first replica block, which may be empty.
    """
    spark = assigned_df.sparkSession
    members_df = assigned_df.withColumn("cell", F.explode("cells"))
    counts_df = members_df.groupBy(*_CELL_KEY).agg(
        F.expr("count_if(cell = home) AS residents"),
        F.expr("count_if(cell != home) AS visitors"),
    )
    sizes_df = counts_df.filter("residents > 0").selectExpr(
        "*",
        f"{block_count_sql('residents', settings.block_rows)} AS home_blocks",
        f"home_blocks + {block_count_sql('greatest(visitors, 1)', settings.block_rows)} AS blocks",
    )
    sizes_df = store(sizes_df, "sizes")
    replication_sql = (
        "sum(residents * (blocks - 1) + visitors * home_blocks) / sum(residents)"
    )
    num_batches = math.ceil(
        (sizes_df.selectExpr(replication_sql).first()[0] or 1)
        / settings.copies_per_wave
    )

    block_sql = """IF(cell = home, pmod(hash(node), home_blocks),
                  home_blocks + pmod(hash(node), blocks - home_blocks))"""
    other_blocks_sql = (
        "array_remove(sequence(0, IF(cell = home, blocks, home_blocks) - 1), block)"
    )
    tile_keys = [*_CELL_KEY, "low", "high"]
    tiled_df = (
        attach(members_df, sizes_df, _CELL_KEY, "inner")
        .withColumn("block", F.expr(block_sql))
        .withColumn("other", F.explode(F.expr(other_blocks_sql)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .selectExpr(
            "* EXCEPT (residents, visitors, home_blocks, blocks, block, other)",
            "block = high AS is_high",
            "high = home_blocks AS meets_itself",
        )
    )

    def link_batch(batch_index: int) -> DataFrame:
        return (
            tiled_df.filter(
                F.pmod(F.xxhash64(*tile_keys), F.lit(num_batches)) == batch_index
            )
            .repartition(fixed_partition_count(spark), *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                lambda tile: cosines.link_blocks(tile, threshold),
                "node long, reached long, n_links long",
            )
        )

    return store_in_batches(spark, link_batch, num_batches, "links")
