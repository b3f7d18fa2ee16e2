"""Generates a dirty dataset for stress tests by corrupting a copy of a clean one.

Injects nulls, swapped values, key and timestamp collisions, and duplicate rows at rates far above
those of real data. Only the key columns that identify a row are left intact.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from perkmill.sources.inputs import input_path

# Per table: the key columns, any other non-nullable columns, and whether duplicate rows are
# allowed.
PRESERVED_CONSTRAINTS = {
    "cashback_ledger": ((), ("apt_trn_id", "is_return"), True),
    "cashback_requests": (("request_id",), ("request_ts",), False),
    "loyalty_indicators": (("iin", "report_date"), (), True),
    "lookup_entries": (("kind", "code", "product_name", "match_rank"), (), False),
    "mark_pages": (("page_id",), ("fetched_at",), False),
    "app_customers": (("id",), (), False),
    "client_records": (("kind",), ("id", "dep_id"), True),
    "partner_referrals": (("id",), (), True),
    "partner_rewards": (
        ("trn_id", "orig_id", "customer_id"),
        ("cashback_amount", "change_date", "event_type_name"),
        False,
    ),
    "referral_records": (("kind",), (), True),
    "restaurants": ((), ("id",), True),
    "weather": ((), (), True),
}


def write_dirty_copy(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for name, (
        key_cols,
        non_null_cols,
        allow_duplicates,
    ) in PRESERVED_CONSTRAINTS.items():
        table = pq.read_table(input_path(source_dir, name))
        rows = table.to_pylist()
        if set(key_cols) - {"kind"}:
            rows = list({tuple(map(row.get, key_cols)): row for row in rows}.values())
        if name == "mark_pages":
            rows = [{**row, "body": _corrupt_page(rng, row["body"])} for row in rows]
        kinds = sorted({row.get("kind", "") for row in rows})
        groups = (
            [row for row in rows if row.get("kind", "") == kind] for kind in kinds
        )
        corrupted = [
            row
            for group in groups
            for row in _corrupt_rows(rng, group, key_cols, non_null_cols)
        ]
        if allow_duplicates:
            corrupted += rng.choices(corrupted, k=len(corrupted) // 5)
        rng.shuffle(corrupted)
        pq.write_table(
            pa.Table.from_pylist(corrupted, table.schema),
            input_path(str(target_dir), name),
        )
    return str(target_dir)


def _corrupt_rows(
    rng: random.Random, rows: list[dict], key_cols=(), non_null_cols=()
) -> list[dict]:
    sampled_rows = rng.choices(rows, k=3) if rows else []

    def corrupt_value(row, column):
        draw = 1 if column in key_cols else rng.random()
        if draw < 0.07 and column not in non_null_cols:
            return None
        return rng.choice(sampled_rows).get(column) if draw < 0.25 else row[column]

    return [{column: corrupt_value(row, column) for column in row} for row in rows]


def _corrupt_page(rng: random.Random, body: str | None) -> str | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return body
    events = page if isinstance(page, list) else page.get("data")
    return json.dumps(_corrupt_rows(rng, events)) if events else body
