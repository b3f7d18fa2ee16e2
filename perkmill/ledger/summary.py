"""Keyed summary tables that are updated incrementally from ledger loads."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from perkmill.ledger.store import LedgerTable
from perkmill.sources.tables import KeyedTable


class LedgerSummary(ABC):
    """Base class for summaries that upsert each ledger load into ``entries`` under the same name.

    Updates are idempotent: after a crash, :meth:`catch_up` applies only the missing loads.
    """

    def __init__(self, ledger: LedgerTable, entries: KeyedTable):
        self.ledger = ledger
        self.entries = entries

    def catch_up(self) -> None:
        """Apply any ledger loads that are not yet in the summary."""
        applied_loads = set(self.entries.load_names())
        for load_name in self.ledger.load_names():
            if load_name not in applied_loads:
                load_df = self.ledger.read(load_name)
                self.entries.upsert(
                    self._added_up(self.entries.read(matching=load_df), load_df),
                    load_name,
                )

    @abstractmethod
    def _added_up(self, entries_df: DataFrame, load_df: DataFrame) -> DataFrame:
        """Merge the new ledger rows in ``load_df`` into the matching entries in ``entries_df``."""
