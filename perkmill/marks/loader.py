"""Load grade rewards into the payout table, deduplicated by uuid."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from perkmill.config import MARKS, MarkRules
from perkmill.functions.times import as_utc
from perkmill.marks import rewards
from perkmill.marks.feed import LOOKBACK_DAYS, extract_events, parse_pages
from perkmill.operators.keyed import having_key, union_all
from perkmill.plans.lineage import materialize
from perkmill.sources.folders import scratch_scope
from perkmill.sources.tables import AppendTable

logger = logging.getLogger(__name__)

_STORED_PAYOUT_SCHEMA = (
    f"{rewards.PAYOUT_SCHEMA}, page_id bigint, event_pos int, run_no int"
)


class LoadReport(NamedTuple):
    """The run number of a completed load and the count of unreadable pages it skipped."""

    run_no: int
    unreadable_pages: int


class PayoutLoader:
    """Loads grade events into a payout table and routes rejected events to an error table.

    Both tables record each row's source page and position, so replaying or overlapping loads never
    duplicates a payout or an error. Errors are committed first and the cursor is committed with the
    payouts, so a crash cannot advance the cursor past events whose errors were not written. Each
    load reads only the buckets for its own uuids and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        payout_path: str,
        error_path: str,
        rules: MarkRules = MARKS,
    ):
        self.spark = spark
        self.payouts = AppendTable(
            spark, payout_path, _STORED_PAYOUT_SCHEMA, bucket_by="mark_uuid"
        )
        self.errors = AppendTable(
            spark,
            error_path,
            f"error_message string, {_STORED_PAYOUT_SCHEMA}",
            bucket_by="page_id",
        )
        self.rules = rules

    def load_all(
        self,
        pages: DataFrame,
        run_time: datetime | None = None,
        name: str | None = None,
    ) -> LoadReport:
        """Load all unpaid events in ``pages``, using ``name`` as the load name."""
        return self._load(pages, F.lit(True), run_time, name=name)

    def load_after_cursor(
        self, pages: DataFrame, run_time: datetime | None = None
    ) -> LoadReport:
        """Load events above the uuid high-water mark, or all events if the table is empty.

        Late-arriving events fall below the cursor and are skipped; use ``load_range`` to
        backfill them.
        """
        cursor = self.payouts.high_water_mark()
        if cursor is None:
            return self.load_all(pages, run_time)
        return self._load(pages, F.col("mark_uuid") > cursor, run_time)

    def load_range(
        self, pages: DataFrame, run_time: datetime, lookback_days: int = LOOKBACK_DAYS
    ) -> LoadReport:
        """Load events from UTC midnight ``lookback_days`` ago through ``run_time``."""
        end = as_utc(run_time)
        start = _utc_midnight(end.date() - timedelta(days=lookback_days))
        return self._load(pages, F.col("dateaction").between(start, end), end)

    def load_students(
        self,
        pages: DataFrame,
        students: DataFrame,
        since: date,
        run_time: datetime | None = None,
    ) -> LoadReport:
        """Load events on or after ``since`` for the given ``students``, matched on ``iin``."""
        return self._load(
            pages, F.col("dateaction") >= _utc_midnight(since), run_time, students
        )

    def _load(
        self,
        pages: DataFrame,
        event_filter: Column,
        run_time: datetime | None,
        students: DataFrame | None = None,
        name: str | None = None,
    ) -> LoadReport:
        run_no = len(self.payouts.load_names()) + 1
        observation = Observation()
        parsed_pages = parse_pages(pages).observe(
            observation, F.expr("count_if(NOT readable) AS unreadable")
        )
        selected_events = rewards.price_events(
            extract_events(parsed_pages).filter(event_filter), self.rules
        )
        with scratch_scope(self.spark):
            priced_events = materialize(selected_events, "priced")
            if students is not None:
                priced_events = having_key(
                    priced_events,
                    students.selectExpr("iin AS studentiin"),
                    ["studentiin"],
                )
            records = rewards.to_payout_records(
                priced_events, run_time or datetime.now(timezone.utc)
            )
            self._store(records.withColumn("run_no", F.lit(run_no)), name)
        report = LoadReport(run_no, observation.get["unreadable"])
        logger.info("grade load %d skipped %d unreadable pages", *report)
        return report

    def _store(self, records: DataFrame, name: str | None) -> None:
        existing_payouts = self.payouts.read_around(records)
        existing_errors = self.errors.read_around(records)
        unpaid = rewards.payouts(records).join(
            existing_payouts, "mark_uuid", "left_anti"
        )
        with self.payouts.appending(unpaid, name) as new_payouts:
            processed_keys = union_all(
                df.select(*rewards.DELIVERY_KEY)
                for df in (existing_payouts, existing_errors, new_payouts)
            )
            self.errors.append(
                rewards.build_dead_letters(records, processed_keys), name
            )


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, timezone.utc)
