"""Tests that cell-partitioned embedding deduplication exactly matches an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from perkmill.llm import embedding_dedup, queries
from perkmill.llm.embedding_dedup import CellSettings, group_similar_embeddings
from perkmill.llm.tasks import cosines
from tests.llm import plain
from tests.llm.rows import create_df_with_extra_columns
from tests.support import create_arrow_table, assert_rows_equal, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows):
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    adjacency = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = plain.find_component_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (*row, row[0] == row[2])
        for row in zip(ids, adjacency.sum(axis=1).tolist(), component_ids)
    ]


def generate_clustered_vectors(dimension):
    """Generate near-threshold clusters and exact duplicates. One cluster has a third of the rows."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, dimension))
    cluster_ids = np.where(rng.random(900) < 1 / 3, 0, rng.integers(150, size=900))
    vectors = centroids[cluster_ids] + 0.14 * rng.normal(size=(900, dimension))
    vectors[-60:] = vectors[:60]
    labels = rng.integers(2, size=900)
    return list(zip(rng.permutation(900).tolist(), vectors.tolist(), labels.tolist()))


@pytest.fixture
def homes(monkeypatch):
    """Record the distinct primary (``home``) cells that vectors are assigned to."""
    primary_cells = set()
    original_link = embedding_dedup._link_within_cells

    def link_spy(assigned_df, *args):
        primary_cells.update(collect_tuples(assigned_df, "home"))
        return original_link(assigned_df, *args)

    monkeypatch.setattr(embedding_dedup, "_link_within_cells", link_spy)
    return primary_cells


@pytest.mark.parametrize(("dimension", "cell_rows"), [(8, 30), (64, 10)])
def test_partitioning_does_not_drop_or_duplicate_edges(spark, dimension, cell_rows):
    rows = generate_clustered_vectors(dimension)
    settings = CellSettings(cell_rows=cell_rows, block_rows=40)
    result_df = group_similar_embeddings(
        create_df_with_extra_columns(spark, VECTORS_SCHEMA, rows), 0.98, settings
    )
    assert_rows_equal(result_df, brute_force_dedup(rows))


@pytest.mark.parametrize(
    ("dimension", "rank", "lean"), [(384, 5, 0), (768, 8, 0), (768, 12, 7)]
)
def test_low_rank_and_anisotropic_vectors_preserve_edges_and_cell_count(
    spark, homes, dimension, rank, lean
):
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(dimension, rank)))[0].T
    vectors = rng.normal(size=(2500, rank)) @ basis + lean * basis[0]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    expected = brute_force_dedup(rows)
    assert sum(row[1] for row in expected) > 5
    assert_rows_equal(
        group_similar_embeddings(
            create_df_with_extra_columns(spark, VECTORS_SCHEMA, rows)
        ),
        expected,
    )
    assert len(homes) == 9


@pytest.mark.parametrize("copies_per_wave", [0.5, 100])
def test_result_is_independent_of_batch_count(spark, copies_per_wave):
    rows = generate_clustered_vectors(8)
    settings = CellSettings(copies_per_wave=copies_per_wave)
    result_df = group_similar_embeddings(
        create_df_with_extra_columns(spark, VECTORS_SCHEMA, rows), 0.98, settings
    )
    assert_rows_equal(result_df, brute_force_dedup(rows))


@pytest.mark.parametrize("meets_itself", [False, True])
def test_chunked_tile_scoring_matches_unchunked(monkeypatch, meets_itself):
    rng = np.random.default_rng(0)
    is_high = rng.random(900) < 0.5
    tile = pa.table(
        {
            "node": np.arange(900),
            "copies": rng.integers(1, 4, 900),
            "embedding": [row[1] for row in generate_clustered_vectors(8)],
            "home": np.where(is_high, rng.choice([0, 2], 900), 1),
            "cells": [[1, other_cell] for other_cell in rng.choice([0, 2], 900)],
            "cell": [1] * 900,
            "is_high": is_high,
            "meets_itself": [meets_itself] * 900,
        }
    )
    expected = cosines.link_blocks(tile, 0.98)
    monkeypatch.setattr(cosines, "_SCORES_AT_ONCE", 7 * 900)
    assert len(expected) > 300
    assert cosines.link_blocks(tile, 0.98) == expected


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(31, [1.0, 1.0], 1)] * 2 + [
        (30, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert_rows_equal(
        group_similar_embeddings(
            create_df_with_extra_columns(spark, VECTORS_SCHEMA, rows)
        ),
        singletons + duplicates,
    )


def test_similarity_threshold_is_inclusive(spark):
    vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [49.0, 7.0, 7.0, 1.0],
        [49.0, -7.0, -7.0, -1.0000001],
    ]
    vectors_df = create_df_with_extra_columns(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)],
    )
    assert collect_tuples(group_similar_embeddings(vectors_df)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_embeddings(
            create_df_with_extra_columns(spark, VECTORS_SCHEMA)
        ).count()
        == 0
    )


def test_query_finds_injected_near_duplicates_across_cells(spark, tmp_path, homes):
    rows = [tuple(row.values()) for row in plain.table("embeddings", "sf0.1")]
    noise = np.random.default_rng(0).normal(scale=0.025, size=(300, len(rows[0][1])))
    rows += [
        (-1 - vec_id, (vector + noise[vec_id]).tolist(), label)
        for vec_id, vector, label in rows[:300]
    ]
    pq.write_table(
        create_arrow_table(VECTORS_SCHEMA, rows), tmp_path / "embeddings.parquet"
    )
    expected = brute_force_dedup(rows)
    assert 100 < sum(not row[3] for row in expected) < 290
    assert_rows_equal(queries.embedding_near_duplicates(spark, str(tmp_path)), expected)
    assert len(homes) == 8
