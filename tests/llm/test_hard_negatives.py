"""Tests that hard negative mining with a vertical scan returns the same triplets as brute force."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perkmill.llm.hard_negatives import MiningSettings, mine_hard_negatives
from perkmill.llm.tasks.vertical_scan import ColumnBlock
from tests.llm.rows import create_df_with_extra_columns
from tests.support import assert_rows_equal, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triplets(rows, anchor_modulus):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_index, (anchor_id, anchor, anchor_label) in enumerate(quantized):
        if anchor_id % anchor_modulus:
            continue
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for index, (vec_id, vector, label) in enumerate(quantized)
            if index != anchor_index and len(vector) == len(anchor)
        )
        positives = [
            (vec_id, -score) for score, vec_id, label in ranked if label == anchor_label
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, pos_score in positives[:5]:
            hard_negatives = [
                row
                for row in negatives
                if 50 * pos_score <= 100 * row[1] <= 95 * pos_score
            ]
            for rank, (negative_id, neg_score) in enumerate(hard_negatives[:3], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, neg_score)
                )
    return triplets


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 3, 200, 10**5, 2**28]),
    st.integers(1, 20),
)
def test_pruning_preserves_top_k_in_each_score_range(seed, max_abs, dimension):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_abs, max_abs + 1, (120, dimension))
    anchor = vectors[0]
    is_candidate = rng.random(120) < 0.8
    scores = vectors @ anchor
    score_ranges = [tuple(pair) for pair in rng.choice(scores, (3, 2)).tolist()] + [
        (-(2**61), 2**61)
    ]
    results = ColumnBlock(vectors, max_abs).best_within(
        anchor, is_candidate, score_ranges, 3
    )
    for (low, high), (top_rows, top_scores) in zip(score_ranges, results, strict=True):
        rows_in_range = [
            row
            for row in range(120)
            if is_candidate[row] and low <= scores[row] <= high
        ]
        assert (
            top_rows.tolist() == sorted(rows_in_range, key=lambda row: -scores[row])[:3]
        )
        assert top_scores.tolist() == scores[top_rows].tolist()


def test_pruning_skips_most_values_when_anchor_has_few_large_components():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 100, (4000, 64))
    anchor = rng.permutation(1 + 1000 // np.arange(1, 65) ** 2)
    block = ColumnBlock(vectors, 1001)
    [(top_rows, _)] = block.best_within(anchor, np.ones(4000, bool), [(0, 2**40)], 3)
    assert top_rows.tolist() == np.argsort(-vectors @ anchor)[:3].tolist()
    assert block.values_read < vectors.size / 5


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_result_is_independent_of_block_size_with_skewed_labels_and_vectors(
    spark, block_rows
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-4, 5, (500, 6)) / 100
    vectors[rng.random(500) < 1 / 3] = vectors[0]
    labels = np.where(rng.random(500) < 0.5, 0, rng.integers(40, size=500))
    rows = list(zip(rng.permutation(500).tolist(), vectors.tolist(), labels.tolist()))
    vectors_df = create_df_with_extra_columns(spark, VECTORS_SCHEMA, rows)
    is_anchor = F.expr("vec_id % 5 = 0")
    expected = brute_force_triplets(rows, 5)
    assert len(expected) > 1000
    result_df = mine_hard_negatives(
        vectors_df, is_anchor, MiningSettings(block_rows=block_rows)
    )
    assert_rows_equal(result_df, expected)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (0, [1.0, 0.0], 1),
        (1, [0.95, 9.0], 2),
        (3, [0.5, 0.0], 2),
    ]
    valid_rows += [
        (5, [0.499, 0.0], 2),
        (7, [-1.0, 0.0], 1),
        (9, [-0.7, 0.0], 2),
        (11, [0.7], 2),
    ]
    valid_rows += [
        (2, [], 1),
        (13, [], 1),
        (15, [], 2),
        (4, [0.0, 0.0], 2),
        (6, [1.0, 1.0], 3),
    ]
    invalid_vectors = [
        None,
        [0.7, None],
        [0.7, math.nan],
        [0.7, -math.inf],
        [0.7, 1e300],
    ]
    invalid_rows = [(20, vector, 2) for vector in invalid_vectors] + [
        (22, [0.7, 0], None),
        (None, [0.7, 0], 2),
    ]
    vectors_df = create_df_with_extra_columns(
        spark, VECTORS_SCHEMA, valid_rows + invalid_rows
    )
    result_df = mine_hard_negatives(vectors_df, F.expr("vec_id % 2 = 0"))
    assert_rows_equal(result_df, brute_force_triplets(valid_rows, 2))
    assert set(
        collect_tuples(result_df.filter("anchor_id = 0"), "rank", "negative_id")
    ) == {(1, 1), (2, 3)}


def test_empty_input_returns_no_rows(spark):
    assert (
        mine_hard_negatives(
            create_df_with_extra_columns(spark, VECTORS_SCHEMA), F.lit(True)
        ).count()
        == 0
    )
