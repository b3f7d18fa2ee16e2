"""Test that histogram-based packing matches best-fit decreasing and preserves every token."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perkmill.llm import corpus, queries
from perkmill.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
    plan_slots,
)
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_DOCS, create_df_with_extra_columns, documents
from tests.support import assert_rows_equal, data_dir, collect_tuples


def best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def assert_best_fit(placements, capacity):
    """Assert that (sequence, offset, length) rows are contiguous and match best-fit decreasing."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(
        [row[2] for row in placements], capacity
    )


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25), max_size=12))
def test_plan_matches_best_fit_decreasing(histogram):
    placements = []
    for slots in plan_slots(histogram, 40):
        for i in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(i, slots.per_sequence)
            offset = slots.first_offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
    assert Counter(length for *_, length in placements) == histogram
    assert_best_fit(placements, 40)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**9) for length in range(1, 4097)}
    assert len(plan_slots(histogram, 4096)) < 50_000


def test_equal_length_pieces_are_ranked_contiguously_across_partitions(spark):
    rows = [(1, 0, 7)] * 400 + [(doc_id, 0, 1 + doc_id % 30) for doc_id in range(200)]
    pieces_df = create_df_with_extra_columns(
        spark, "doc_id long, piece int, length long", rows
    )
    packed_df = assign_pieces_to_sequences(pieces_df, 30)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert_rows_equal(packed_df.select("doc_id", "piece", "length"), rows)
    assert_best_fit(collect_tuples(packed_df, "sequence_id", "offset", "length"), 30)


def test_duplicate_pieces_use_separate_sequences_with_minimal_overhead(spark):
    rng = random.Random(0)
    lengths = [
        rng.choice([3, 8, rng.randint(1, 40), rng.randint(1, 400)]) for _ in range(1500)
    ]
    rows = [
        (doc_id, 0, length)
        for doc_id, length in enumerate(lengths)
        for _ in range(1 + doc_id % 4)
    ]
    pieces_df = create_df_with_extra_columns(
        spark, "doc_id long, piece int, length long", rows
    )
    placements = collect_tuples(
        assign_pieces_to_sequences(pieces_df, 512, 4),
        "sequence_id",
        "offset",
        "length",
        "doc_id",
    )
    assert len({(row[0], row[3]) for row in placements}) == len(placements) == len(rows)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length, _ in placements:
        assert offset == sequence_lengths[sequence_id] <= 512 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.01 * len(
        best_fit_decreasing([row[2] for row in rows], 512)
    )


@pytest.mark.parametrize("length", [None, 31])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        assign_pieces_to_sequences(
            create_df_with_extra_columns(
                spark, "doc_id long, piece int, length long", [(1, 0, length)]
            ),
            30,
        )


def test_sequences_preserve_all_token_ids_for_edge_case_rows(spark):
    vocabulary = corpus.word_vocabulary()
    actual = []
    expected = []
    packed_df = pack_documents(documents(spark, EDGE_CASE_DOCS), vocabulary, 64)
    for sequence in assemble_sequences(packed_df).collect():
        assert len(sequence.ids) == 4 * sequence.n_tokens <= 4 * 64
        for offset, length, doc_id, piece in sequence.pieces:
            actual.append(
                (doc_id, piece, bytes(sequence.ids[4 * offset : 4 * (offset + length)]))
            )
    for doc_id, text in EDGE_CASE_DOCS:
        ids = plain.encode_text(vocabulary, text)
        starts = range(0, len(ids), 64)
        expected += [
            (doc_id, start // 64, plain.pack_token_ids(ids[start : start + 64]))
            for start in starts
        ]
    assert_rows_equal(actual, expected)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark), corpus.word_vocabulary()).count() == 0


def test_best_fit_packing_query_assigns_every_piece(spark):
    docs = collect_tuples(plain.table("documents"), "doc_id", "text")
    placements = collect_tuples(queries.best_fit_packing(spark, data_dir()))
    assert_rows_equal(
        [row[:5] for row in placements],
        plain.pieces(corpus.word_vocabulary(), docs, 4096),
    )
    assert_best_fit([(row[5], row[6], row[3]) for row in placements], 4096)
