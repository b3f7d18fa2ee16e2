"""Index of the ledger month partitions that contain each purchase reference."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.config import CASHBACK, CashbackCodes
from perkmill.ledger.rows import IS_ACCRUAL, IS_REVERSAL, since_month_sql
from perkmill.ledger.store import LedgerTable
from perkmill.ledger.summary import LedgerSummary
from perkmill.operators.keyed import having_key
from perkmill.plans.lineage import materialize_observed
from perkmill.sources.tables import KeyedTable

_KEY_COLUMNS = ("apt_trn_id", "month_key")
_COUNT_COLUMNS = ("stored_rows", "originals", "reversals")
_SCHEMA = """
    apt_trn_id string, month_key string, stored_rows bigint, originals bigint, reversals bigint"""


class ReferenceIndex(LedgerSummary):
    """Counts of ledger rows, originals and reversals per reference and month.

    A refund can refer to a purchase of any age. The index prunes the scan to the month partitions
    containing its originals (app-channel accruals) and, within those, to the reference's bucket.
    Unknown references need no ledger scan. The index itself is range-partitioned by reference.
    """

    def __init__(self, ledger: LedgerTable, path: str, codes: CashbackCodes = CASHBACK):
        entries = KeyedTable(
            ledger.spark, path, _SCHEMA, _KEY_COLUMNS, bucket_by="apt_trn_id"
        )
        super().__init__(ledger, entries)
        self._is_original = F.expr(IS_ACCRUAL) & (
            F.col("user_channel") == codes.app_channel
        )

    def load(self, batch: DataFrame, load_name: str) -> None:
        """Append ``batch`` to the ledger and update the index.

        Idempotent per ``load_name``: a retry only completes any unfinished work.
        """
        self.ledger.append(batch, load_name)
        self.catch_up()

    def originals(self, references: DataFrame) -> DataFrame:
        """Return the accruals a refund would reverse for each ``apt_trn_id`` in ``references``."""
        candidates = self.rows_around(references).filter(self._is_original)
        return having_key(candidates, references, ["apt_trn_id"])

    def rows_around(
        self, references: DataFrame, all_rows_since: date | None = None
    ) -> DataFrame:
        """Return a pruned ledger scan with the originals of each ``apt_trn_id`` in ``references``.

        From the month of ``all_rows_since`` onwards, it includes all row types for those
        references. The result may also contain unrelated rows.
        """
        self.catch_up()
        is_recent = since_month_sql(all_rows_since) if all_rows_since else "false"
        entry_filter = F.expr(f"originals > 0 OR {is_recent}")
        matched_keys, metrics = materialize_observed(
            self.entries.read(references.select("apt_trn_id"), entry_filter).select(
                *_KEY_COLUMNS
            ),
            "references",
            months="collect_set(month_key)",
        )
        return self.ledger.read_around(matched_keys).filter(
            F.col("month_key").isin(metrics["months"])
        )

    def _added_up(self, entries: DataFrame, batch: DataFrame) -> DataFrame:
        conditions = (F.lit(True), self._is_original, F.expr(IS_REVERSAL))
        flag_cols = [
            F.when(cond, 1).otherwise(0).alias(name)
            for cond, name in zip(conditions, _COUNT_COLUMNS)
        ]
        counts = batch.select(*_KEY_COLUMNS, *flag_cols).unionByName(entries)
        return counts.groupBy(*_KEY_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
