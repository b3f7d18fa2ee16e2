"""Storage layer for the cashback programme: the journal, ledger, rejects and responses tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from perkmill.cashback.booking import (
    LedgerSummaries,
    post_purchases,
    process_log,
    reverse_purchases,
)
from perkmill.cashback.journal import (
    JOURNAL_SCHEMA,
    REJECT_SCHEMA,
    get_booked_rows,
    rejected_calls,
)
from perkmill.cashback.programme import Programme
from perkmill.cashback.responses import RESPONSE_SCHEMA, journal_responses
from perkmill.cashback.usage_totals import UsageTotals
from perkmill.ledger.directory import ReferenceIndex
from perkmill.ledger.store import LedgerTable
from perkmill.operators.keyed import anti_join
from perkmill.plans.concurrent import run_concurrently
from perkmill.sources.folders import scratch_scope
from perkmill.sources.loads import generate_load_name
from perkmill.sources.tables import AppendTable

_REQUEST_LOG = "log"


class CashbackBooks:
    """Manage four tables in one folder, keeping them consistent across crashes and replayed input.

    A run commits atomically when its journal is appended. The other three tables are derived from
    the journal one load at a time, and any loads missed by a crashed run are backfilled before the
    next run reads the ledger. Requests already in the journal are skipped. ``comments`` maps
    statuses to the messages shown to callers. New books can be seeded with an existing ledger
    through ``opening``, which the first run copies concurrently with its processing.

    Runs also maintain per-client ``usage`` totals and a reference index (``directory``), so reads
    scale with the number of requests rather than the ledger's size. The first run may be a one-off,
    so it scans the ledger instead, unless :meth:`summarise` has been called.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        programme: Programme,
        comments: Mapping[str, str] | None = None,
        opening: DataFrame | None = None,
    ):
        programme.validate()
        self.spark = spark
        self.programme = programme
        self.comments = comments
        self.opening = opening
        self.journal = AppendTable(
            spark, f"{folder}/journal", JOURNAL_SCHEMA, bucket_by="request_id"
        )
        self.ledger = LedgerTable(spark, f"{folder}/ledger")
        self.rejects = AppendTable(spark, f"{folder}/rejects", REJECT_SCHEMA)
        self.responses = AppendTable(spark, f"{folder}/responses", RESPONSE_SCHEMA)
        self.directory = ReferenceIndex(
            self.ledger, f"{folder}/references", programme.codes
        )
        self.usage = UsageTotals(self.ledger, f"{folder}/usage", programme.codes)

    def start_with(self, ledger: DataFrame) -> None:
        """Seed the books with an existing ledger. Does nothing if they are already seeded."""
        self.ledger.start_with(ledger)

    def summarise(self) -> LedgerSummaries:
        """Bring the usage totals and the reference index up to date with the ledger."""
        run_concurrently(self.spark, self.usage.catch_up, self.directory.catch_up)
        return LedgerSummaries(self.usage, self.directory)

    def process(self, requests: DataFrame) -> None:
        """Process all new requests (quotes, postings, retries and refunds) and write responses."""
        self._book(requests, process_log, _REQUEST_LOG)

    def post(self, requests: DataFrame) -> None:
        """Book only the new postings, as a back-office run that writes no responses."""
        self._book(requests, post_purchases, "postings")

    def reverse(self, requests: DataFrame) -> None:
        """Book only the new refunds, as a back-office run that writes no responses."""
        self._book(requests, reverse_purchases, "refunds")

    def _book(
        self, requests: DataFrame, build_journal: Callable[..., DataFrame], label: str
    ) -> None:
        if self.journal.load_names():
            self._publish()
            requests = anti_join(
                requests, self.journal.read_around(requests), ["request_id"]
            )
        with scratch_scope(self.spark):
            journal = self._with_ledger(partial(build_journal, requests))
            self.journal.append(journal, generate_load_name(label))
        self._publish()

    def _with_ledger(self, build_journal: Callable[..., DataFrame]) -> DataFrame:
        if self.opening is not None and not self.ledger.load_names():
            journal_task = partial(build_journal, self.opening, self.programme)
            return run_concurrently(
                self.spark, journal_task, partial(self.start_with, self.opening)
            )[0]
        if self.journal.load_names() or self.directory.entries.load_names():
            return build_journal(self.ledger.read(), self.programme, self.summarise())
        return build_journal(self.ledger.read(), self.programme)

    def _publish(self) -> None:
        build_responses = partial(journal_responses, comments=self.comments)
        load_names = self.journal.load_names()
        request_log_loads = [
            name for name in load_names if name.startswith(_REQUEST_LOG)
        ]
        run_concurrently(
            self.spark,
            lambda: self._fill(self.ledger, _get_ledger_rows, load_names),
            lambda: self._fill(self.rejects, rejected_calls, load_names),
            lambda: self._fill(self.responses, build_responses, request_log_loads),
        )

    def _fill(
        self,
        table: AppendTable,
        transform: Callable[[DataFrame], DataFrame],
        load_names: list[str],
    ) -> None:
        existing_loads = set(table.load_names())
        for name in load_names:
            if name not in existing_loads:
                table.append(transform(self.journal.read(name)), name)


def _get_ledger_rows(journal: DataFrame) -> DataFrame:
    return get_booked_rows(journal, "booked_through")
