"""Repair conversations so that user and assistant turns alternate, after an optional system turn.

Spark assigns each row a fault code. The minimum-cost edit sequence is then found with
iterative-deepening A* (Korf, "Depth-first iterative-deepening"). The search reads only two
characters per row, the role initial and the fault code, and never the text.

No task aggregates more than one part of a conversation into a group. The parts of a long
conversation are searched in parallel for every possible pair of start and goal states. The few
resulting transition costs per part are merged by tree aggregation over sections of bounded size.
This yields the boundary states on the optimal path, and therefore the same repair as searching the
whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from perkmill.llm.frames import attach, with_exclusive_prefix_sums
from perkmill.llm.runtime import ship_package, store
from perkmill.llm.tasks import edit_search
from perkmill.llm.tasks.edit_search import (
    FINAL_STATE,
    SILENT,
    SegmentCost,
    EditCosts,
    Route,
)
from perkmill.llm.tasks.repair_report import COUNT_COLUMNS, report_conversations
from perkmill.plans.sizing import fixed_partition_count

# The search recurses once per edit, so cap the part size to stay within Python's recursion limit.
MAX_PART_ROWS = 256

# Maximum number of parts of a conversation that one task merges into a section.
_SECTION_PARTS = 1024

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")

_REPAIR_TYPE = (
    "struct<cost: long, audit: string, turns: array<struct<row: int, role: string>>>"
)
_TRANSITIONS_TYPE = "array<struct<start: int, goal: int, cost: long>>"


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = 64
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A row's fault is the first that applies: blank (whitespace only), duplicate (same role and text
    as an earlier row) or truncated (no sentence-ending punctuation at the end). Blank and duplicate
    rows must be deleted. Other rows may be kept, deleted or relabelled with the other role, and
    empty turns may be inserted. Roles are identified by their first character. Ties in cost are
    broken by choosing the alphabetically first audit string.

    Returns one row per ``conv_id`` and ``part``, each covering at most ``part_rows`` input rows.
    ``is_whole`` is true if the conversation fits in one part. Each row holds the repaired ``turns``
    (``turn``, ``role``, ``text``), the ``cost`` and the ``audit`` string (the first letter of each
    edit). ``initials``, ``faults`` and ``numbers`` hold the input's role initials, fault codes
    (``-`` for none) and non-null turn numbers.

    Rows are ordered by turn (nulls first), then role and text, so a repeated row is a duplicate.
    Null text is treated as blank, and a null or empty role as unknown. Rows with a null ID form one
    conversation. Text is left unchanged regardless of length. Extra columns are ignored, and empty
    input produces empty output.
    """
    if min(costs) < 1 or not 1 <= part_rows <= MAX_PART_ROWS:
        raise ValueError(
            f"costs must be positive, and parts have 1 to {MAX_PART_ROWS} rows"
        )
    ship_package(turns_df.sparkSession)
    rows = turns_df.selectExpr(
        "conv_id", "turn", "nvl(role, '') AS role", "nvl(text, '') AS text"
    )
    long_counts_df = store(
        rows.groupBy("conv_id").count().where(f"count > {part_rows}"), "long"
    )
    parts_df = _build_unsplit_conversations(
        attach(rows, long_counts_df.drop("count"), ["conv_id"], "left_anti")
    )
    if not long_counts_df.isEmpty():
        split_df = store(
            _split_conversations(
                attach(rows, long_counts_df, ["conv_id"], "inner"), part_rows
            ),
            "cut",
        )
        with_states_df = attach(
            split_df,
            _compute_best_paths(_compute_transitions(split_df, costs)),
            ["conv_id", "part"],
            "inner",
        )
        parts_df = parts_df.unionByName(
            with_states_df.drop("is_last").withColumn("is_whole", F.lit(False))
        )

    repair_udf = _make_arrow_udf(partial(edit_search.repair, costs=costs), _REPAIR_TYPE)
    repaired_turns_expr = """transform(repair.turns, kept -> struct(
        get(rows, kept.row).turn AS turn,
        coalesce(kept.role, get(rows, kept.row).role) AS role,
        coalesce(get(rows, kept.row).text, '') AS text))"""
    return parts_df.withColumn(
        "repair", repair_udf("initials", "faults", "start", "goal")
    ).selectExpr(
        "conv_id",
        "part",
        "is_whole",
        f"{repaired_turns_expr} AS turns",
        "repair.cost",
        "repair.audit",
        "initials",
        "faults",
        "array_compact(rows.turn) AS numbers",
    )


def extract_repaired_turns(parts_df: DataFrame) -> DataFrame:
    """Flatten :func:`repair_conversations` output to ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are renumbered consecutively from 0 across all parts of a conversation, regardless of its
    length, so the result can replace the original rows. A conversation with no remaining turns
    produces no rows.
    """
    stored_df = store(
        parts_df.select("conv_id", "part", "is_whole", "turns"), "repaired"
    )
    unsplit_df = stored_df.where("is_whole")
    split_df = stored_df.where("NOT is_whole")
    with_offsets_df = with_exclusive_prefix_sums(
        split_df, ["conv_id"], ["part"], first_turn="size(turns)"
    )
    return (
        with_offsets_df.unionByName(unsplit_df.withColumn("first_turn", F.lit(0)))
        .selectExpr("conv_id", "first_turn", "posexplode(turns) AS (place, said)")
        .selectExpr("conv_id", "first_turn + place AS turn", "said.role", "said.text")
    )


def build_repair_report(parts_df: DataFrame) -> DataFrame:
    """Summarise :func:`repair_conversations` output as one row per ``conv_id``.

    The report counts ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` rows, and ``illegal`` pairs of adjacent roles. It also includes
    the total ``cost``, the full ``audit`` and ``repaired_sha256``, the digest of the repaired
    ``role:text`` lines. Partial digests cannot be merged, so the parts of a long conversation are
    streamed sequentially through one task. Unsplit conversations are not shuffled. Empty input
    produces an empty report.
    """
    transcript_expr = (
        r"binary(array_join(transform(turns, t -> t.role || ':' || t.text), '\n'))"
    )
    transcripts_df = parts_df.withColumn("transcript", F.expr(transcript_expr)).drop(
        "turns"
    )
    split_df = transcripts_df.where("NOT is_whole").repartition("conv_id")
    ordered_df = transcripts_df.where("is_whole").union(
        split_df.sortWithinPartitions("conv_id", "part")
    )
    count_exprs = [f"0L AS {name}" for name in COUNT_COLUMNS]
    schema = parts_df.selectExpr(
        "conv_id", *count_exprs, "'' AS audit", "'' AS repaired_sha256"
    ).schema
    return ordered_df.mapInArrow(
        partial(report_conversations, schema=to_arrow_schema(schema)), schema
    )


def _build_unsplit_conversations(rows: DataFrame) -> DataFrame:
    position_expr = (
        "row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) - 1L"
    )
    first_seen_expr = "min(position) OVER (PARTITION BY conv_id, role, text)"
    indexed_df = rows.selectExpr("*", f"{position_expr} AS position", "0L AS part")
    return _aggregate_part_rows(
        indexed_df.withColumn("first_seen", F.expr(first_seen_expr))
    ).selectExpr(
        "*", f"{SILENT} AS start", f"{FINAL_STATE} AS goal", "true AS is_whole"
    )


def _split_conversations(rows: DataFrame, part_rows: int) -> DataFrame:
    """Split conversations of ``count`` rows into parts, flagging the final one as ``is_last``."""
    indexed_df = with_exclusive_prefix_sums(
        rows, ["conv_id"], ["turn", "role", "text"], position="1"
    ).selectExpr(
        "*",
        "unhex(sha2(concat_ws(' ', length(role), role, text), 256)) AS content",
        f"position DIV {part_rows} AS part",
        f"part = (count - 1) DIV {part_rows} AS is_last",
    )
    duplicates_df = (
        indexed_df.groupBy("conv_id", "content")
        .agg(F.min("position").alias("first_seen"), F.count("*").alias("times"))
        .where("times > 1")
    )
    return _aggregate_part_rows(
        attach(indexed_df, store(duplicates_df, "repeated"), ["conv_id", "content"]),
        "is_last",
    )


def _aggregate_part_rows(indexed_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Collect each part's sorted ``rows``, plus the ``initials`` and ``faults`` for the search."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault_code = (
        F.when(last_char == "", "b")
        .when(F.expr("first_seen < position"), "d")
        .when(~last_char.isin(*_SENTENCE_ENDS), "t")
        .otherwise("-")
    )
    return (
        indexed_df.withColumns({"fault": fault_code, "initial": F.rpad("role", 1, " ")})
        .groupBy("conv_id", "part", *extra_group_cols)
        .agg(
            F.expr(
                "sort_array(collect_list((position, turn, role, text, initial, fault))) rows"
            )
        )
        .selectExpr(
            "*",
            "array_join(rows.initial, '') AS initials",
            "array_join(rows.fault, '') AS faults",
        )
    )


def _compute_transitions(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the state transition costs (``ways``) for each ``conv_id`` and ``part``."""
    transitions_udf = _make_arrow_udf(
        partial(edit_search.crossings, costs=costs), _TRANSITIONS_TYPE
    )
    # The search inputs are small but CPU-intensive, so AQE must not coalesce them into one task.
    num_partitions = fixed_partition_count(parts_df.sparkSession)
    search_inputs_df = parts_df.drop("rows").repartition(
        num_partitions, "conv_id", "part"
    )
    return search_inputs_df.select(
        "conv_id",
        "part",
        transitions_udf("initials", "faults", "is_last").alias("ways"),
    )


def _compute_best_paths(transitions_df: DataFrame) -> DataFrame:
    """Materialise each part's ``start`` and ``goal`` states on its conversation's optimal path.

    The parts in each section are merged into one larger part. Solving those recursively gives each
    section's start and goal states.
    """
    section_keys = ["conv_id", "section"]
    stored_df = store(transitions_df, "crossings")
    parts_df = stored_df.selectExpr("*", f"part DIV {_SECTION_PARTS} AS section")
    if parts_df.where("section > 0").isEmpty():
        with_endpoints_df = parts_df.selectExpr(
            "*", f"{SILENT} AS start", f"{FINAL_STATE} AS goal"
        )
    else:
        endpoints_df = _compute_best_paths(
            parts_df.groupBy(*section_keys).applyInArrow(
                _merge_section_transitions, stored_df.schema
            )
        )
        with_endpoints_df = attach(
            parts_df,
            endpoints_df.withColumnRenamed("part", "section"),
            section_keys,
            "inner",
        )
    schema = StructType(
        [*stored_df.drop("ways").schema, *StructType.fromDDL("start int, goal int")]
    )
    return store(
        with_endpoints_df.groupBy(*section_keys).applyInArrow(
            _assign_section_states, schema
        ),
        "routes",
    )


def _merge_section_transitions(section: pa.Table) -> pa.Table:
    transitions = [
        SegmentCost(*path.ends, path.cost) for path in _find_section_paths(section)
    ]
    transitions_array = pa.array([transitions], section["ways"].type)
    return pa.table(
        {
            "conv_id": section["conv_id"][:1],
            "part": section["section"][:1],
            "ways": transitions_array,
        }
    )


def _assign_section_states(section: pa.Table) -> pa.Table:
    endpoints = section["start"][0].as_py(), section["goal"][0].as_py()
    [states] = [
        list(path.states)
        for path in _find_section_paths(section)
        if path.ends == endpoints
    ]
    return (
        section.select(["conv_id", "part"])
        .sort_by("part")
        .append_column("start", pa.array(states[:-1], pa.int32()))
        .append_column("goal", pa.array(states[1:], pa.int32()))
    )


def _find_section_paths(section: pa.Table) -> list[Route]:
    part_transitions = section.sort_by("part")["ways"].to_pylist()
    return edit_search.find_best_routes(
        [SegmentCost(**transition) for transition in transitions]
        for transitions in part_transitions
    )


def _make_arrow_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap the row-wise ``func`` in a UDF that receives its arguments as Arrow batches."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.tolist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply_to_batch, spark_type)
