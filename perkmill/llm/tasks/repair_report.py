"""Streaming aggregation of repaired segments into per-conversation reports."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa

from perkmill.llm.tasks.edit_search import VALID_ROLE_PAIRS

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_REPORT_BATCH_SIZE = 1024


def report_conversations(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Build one report row per ``conv_id``. Its segments must be contiguous and in order."""
    segments = (segment for batch in batches for segment in batch.to_pylist())
    conversations = groupby(segments, itemgetter("conv_id"))
    reports = (
        {"conv_id": conv_id, **_build_report(group)} for conv_id, group in conversations
    )
    while rows := list(islice(reports, _REPORT_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _build_report(segments: Iterable[dict]) -> dict:
    counts = dict.fromkeys(COUNT_COLUMNS, 0)
    edit_scripts = []
    digest = hashlib.sha256()
    turn_numbers, initials, separator = [], "", b""
    for segment in segments:
        turn_numbers, initials = (
            turn_numbers[-1:] + segment["numbers"],
            initials[-1:] + segment["initials"],
        )
        counts["gaps"] += sum(
            max(0, curr - prev - 1) for prev, curr in pairwise(turn_numbers)
        )
        counts["illegal"] += sum(
            "".join(pair) not in VALID_ROLE_PAIRS for pair in pairwise(initials)
        )
        counts["cost"] += segment["cost"]
        for fault in FAULT_TYPES:
            counts[fault] += segment["faults"].count(fault[0])
        edit_scripts.append(segment["audit"])
        if segment["transcript"]:
            digest.update(separator + segment["transcript"])
            separator = b"\n"
    counts["gaps"] = min(counts["gaps"], 2**63 - 1)
    return {
        **counts,
        "audit": "".join(edit_scripts),
        "repaired_sha256": digest.hexdigest(),
    }
