"""Best-fit packing of token pieces into sequences, planned from a length histogram.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. Best-fit
decreasing can therefore run on counts, so its cost scales with capacity rather than corpus size
(Krell et al., "Efficient Sequence Packing without Cross-contamination").
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.llm.frames import temp_column_name, with_exclusive_prefix_sums
from perkmill.llm.runtime import store
from perkmill.llm.tokenizing import Vocabulary, token_pieces


class SlotRange(NamedTuple):
    """Slots for pieces of a given length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences each hold ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Sequences with consecutive IDs and the same remaining capacity."""

    room: int
    first: int
    number: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    with_ids: bool = True,
    copies_apart: int = 1,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, splitting only longer ones.

    Returns the rows of ``token_pieces`` with ``ids_crc32``, ``sequence_id`` and ``offset``. If
    ``with_ids`` is false, only the much smaller layout is returned. Every row of ``docs`` is
    packed, including duplicates and rows with a null ID or text. Extra columns are ignored, and
    empty input returns an empty result. For up to ``copies_apart`` copies of a row, duplicates of
    a piece are assigned to different sequences.
    """
    pieces = token_pieces(docs, vocabulary, capacity).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return assign_pieces_to_sequences(
        pieces if with_ids else pieces.drop("ids"), capacity, copies_apart
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, ``ids`` and ``pieces`` layout."""
    parts_expr = (
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids))) AS parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.expr("sum(length) AS n_tokens"), F.expr(parts_expr))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts.ids, binary(''), (ids, more) -> concat(ids, more)) AS ids",
            "transform(parts, p -> struct(p.offset, p.length, p.doc_id, p.piece)) AS pieces",
        )
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, copies_apart: int = 1
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are ranked by a hash of ``doc_id`` and ``piece``, which makes the result
    deterministic and scatters adjacent input rows. Existing ``sequence_id`` and ``offset`` columns
    are overwritten; all others pass through. Raises ``ValueError`` if any length is null or outside
    ``[1, capacity]``.

    Duplicate pieces get consecutive ranks. Ranks are distributed round-robin over ``copies_apart``
    segments of that length's slots, and the plan keeps consecutive ranks in separate sequences.
    """
    spark = pieces.sparkSession
    row_id = temp_column_name()
    stored_pieces = store(
        pieces.withColumn(row_id, F.monotonically_increasing_id()), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(stored_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    keys = stored_pieces.selectExpr(row_id, "length", "xxhash64(doc_id, piece) AS draw")
    ranked = with_exclusive_prefix_sums(keys, ["length"], ["draw", row_id], rank="1")
    schema = pa.schema([(name, pa.int64()) for name in (*SlotRange._fields, "pieces")])
    slot_records = [
        {**slot_range._asdict(), "pieces": histogram[slot_range.length]}
        for slot_range in plan_slots(histogram, capacity, copies_apart)
    ]
    slot_ranges = spark.createDataFrame(pa.Table.from_pylist(slot_records, schema))
    segment = f"rank % {copies_apart}"
    segment_start = f"{segment} * (pieces DIV {copies_apart}) + least({segment}, pieces % {copies_apart})"
    assignments = (
        ranked.join(F.broadcast(slot_ranges), "length")
        .withColumn("rank", F.expr(f"{segment_start} + rank DIV {copies_apart}"))
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            row_id,
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return (
        stored_pieces.drop("sequence_id", "offset")
        .join(assignments, row_id)
        .drop(row_id)
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int, copies_apart: int = 1
) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    A sequence remains the best fit for a length until no more pieces of that length fit, so whole
    groups of sequences are filled at once. Each length opens or splits at most two groups, and a
    group holds fewer than ``sqrt(2 * capacity)`` distinct lengths, which bounds the plan size.
    To separate duplicates, a sequence holds either one piece of a given length or less than
    ``1 / copies_apart`` of them.
    """
    plan: list[SlotRange] = []
    open_groups: list[_SequenceGroup] = []
    next_sequence_id = 0
    for length in sorted(histogram, reverse=True):
        rank, updated_groups = 0, []
        max_per_sequence = (
            capacity
            if copies_apart == 1
            else max(1, histogram[length] // copies_apart - 1)
        )
        while remaining := histogram[length] - rank:
            best_fit_index = bisect_left(open_groups, (length,))
            is_new = best_fit_index == len(open_groups)
            free_space, first_id, group_size = (
                (capacity, next_sequence_id, remaining)
                if is_new
                else open_groups.pop(best_fit_index)
            )
            per_sequence = min(free_space // length, remaining, max_per_sequence)
            num_used = min(group_size, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            updated_groups.append(
                _SequenceGroup(free_space - per_sequence * length, first_id, num_used)
            )
            if is_new:
                next_sequence_id += num_used
            elif num_used < group_size:
                insort(
                    open_groups,
                    _SequenceGroup(
                        free_space, first_id + num_used, group_size - num_used
                    ),
                )
        for group in updated_groups:
            insort(open_groups, group)
    return plan
