"""Build training text from chat logs that snapshot each conversation after every exchange.

A snapshot that is a prefix of a longer one is redundant and would duplicate its turns. Each turn
gets a rolling prefix hash: the sum of the preceding turns' hashes, each salted by its position.
An anti-join drops conversations whose full hash matches a prefix hash. Sums can be computed without
collecting a conversation in one task, and only the remaining texts are grouped for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.llm.frames import attach, with_exclusive_prefix_sums
from perkmill.llm.runtime import store
from perkmill.operators.keyed import anti_join

_TURN_KEY = ["conv_id", "turn", "digest"]

# Two independent 64-bit hashes of a turn and its position, cast to decimal to sum without overflow.
_HASH_TERMS = {
    f"hash_{seed}": f"CAST(xxhash64({seed}, position, digest) AS decimal(20, 0))"
    for seed in (0, 1)
}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role + role + after_role + text + after_text``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 2**20,
) -> DataFrame:
    """Render conversations with ``template``, dropping any that are a prefix of another.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Identical conversations are
    deduplicated to the smallest id and counted in ``n_copies``. Each produces one row, unless it is
    longer than ``part_chars``: then it is split at turn boundaries, and ``start`` is each part's
    offset in the full text. Rows also have ``n_turns``, ``text`` and ``trained_spans``: the code
    point ranges of ``text`` that cover the trained role's messages and their closing markers.

    Conversations are compared by their ordered roles and texts, not by their turn numbers.
    Duplicate rows count once. Distinct rows that share a turn number are all kept, ordered by
    content hash, and null turn numbers sort first. A null role becomes ``unknown`` and a null text
    becomes empty. Rows with a null id form one conversation. Extra columns are ignored, and empty
    input produces empty output.

    Texts are never modified, so a turn containing the template's opening or closing marker would
    parse as several turns. Its row has ``spells_markers`` set and should be excluded from training.
    """
    markers = filter(None, (template.before_role.strip(), template.after_text.strip()))
    marker_checks = [
        F.concat_ws(" ", "role", "text").contains(marker) for marker in markers
    ]
    role = F.coalesce("role", F.lit("unknown"))
    rendered_df = turns_df.select(
        "conv_id",
        "turn",
        F.concat(F.lit(template.before_role), role, F.lit(template.after_role)).alias(
            "head"
        ),
        F.concat(F.coalesce("text", F.lit("")), F.lit(template.after_text)).alias(
            "body"
        ),
        (role == template.trained_role).alias("is_trained"),
        reduce(or_, marker_checks, F.lit(False)).alias("is_forged"),
    ).withColumn(
        "digest", F.expr("unhex(md5(concat_ws(' ', length(head), head, body)))")
    )

    lengths_df = rendered_df.selectExpr(
        *_TURN_KEY, "length(head) + length(body) AS chars"
    ).distinct()
    offsets_df = with_exclusive_prefix_sums(
        lengths_df, ["conv_id"], ["turn", "digest"], position="1", at="chars"
    )
    offsets_df = store(offsets_df, "turns")
    deduped_df = attach(
        offsets_df,
        store(_find_maximal_conversations(offsets_df), "maximal"),
        ["conv_id"],
        "inner",
    )

    turn_sql = "struct(position, at, chars, head, body, is_trained, is_forged)"
    span_sql = (
        "struct(t.at - start + length(t.head) AS start, t.at - start + t.chars AS end)"
    )
    return (
        attach(rendered_df, store(deduped_df, "kept"), _TURN_KEY, "inner")
        .groupBy("conv_id", "n_copies", F.expr(f"at DIV {part_chars}"))
        .agg(
            F.min("at").alias("start"),
            F.expr(f"sort_array(collect_set({turn_sql})) AS turns"),
        )
        .selectExpr(
            "conv_id",
            "start",
            "n_copies",
            "size(turns) AS n_turns",
            "array_join(transform(turns, t -> t.head || t.body), '') AS text",
            f"transform(filter(turns, t -> t.is_trained), t -> {span_sql}) AS trained_spans",
            "array_max(turns.is_forged) AS spells_markers",
        )
    )


def _find_maximal_conversations(offsets_df: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for distinct conversations that prefix no other."""
    hash_cols = list(_HASH_TERMS)
    turns_df = offsets_df.select("conv_id", "position", "digest")
    prefixes_df = with_exclusive_prefix_sums(
        turns_df, ["conv_id"], ["position"], **_HASH_TERMS
    )
    distinct_df = (
        turns_df.groupBy("conv_id")
        .agg(*[F.expr(f"sum({term}) AS {name}") for name, term in _HASH_TERMS.items()])
        .groupBy(*hash_cols)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    return anti_join(distinct_df, prefixes_df.filter("position > 0"), hash_cols).drop(
        *hash_cols
    )
