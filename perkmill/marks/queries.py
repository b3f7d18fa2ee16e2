"""Query entry points for the grade jobs. Jobs that write output use a scratch directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from perkmill.marks import reports
from perkmill.marks.archive import EventArchive
from perkmill.marks.feed import read_events
from perkmill.marks.grades import GradeBook, find_chain_breaks
from perkmill.marks.loader import PayoutLoader
from perkmill.marks.rewards import PAYOUT_SCHEMA, price_events
from perkmill.sources.folders import new_scratch_path
from perkmill.sources.inputs import read_input
from perkmill.sources.schemas import conform_to_schema

TERM_START = date(2025, 9, 1)
SECOND_LOAD_START = date(2025, 10, 1)
RANGE_RUN_TIME = datetime(2025, 10, 17, 5)


def marks_unwrap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw pages into a typed event table, quarantining unreadable pages."""
    archive = EventArchive(spark, new_scratch_path(spark, "archive"))
    archive.add(_read_pages(spark, data_dir), "landed")
    return archive.events.read()


def marks_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rewards and clawbacks for the full feed, deduplicated by event."""
    loader = create_scratch_loader(spark)
    loader.load_all(_read_pages(spark, data_dir))
    return conform_to_schema(loader.payouts.read(), PAYOUT_SCHEMA)


def marks_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dead-letter table: eligible events that produced no payout, with the reason."""
    loader = create_scratch_loader(spark)
    loader.load_all(_read_pages(spark, data_dir))
    return loader.errors.read().selectExpr(
        "page_id",
        "event_pos",
        "error_message",
        "mark_uuid",
        "studentiin",
        "datatypechanged",
        "actiontype",
    )


def marks_load_cursor(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_START
) -> DataFrame:
    """Load rewards in two incremental runs, the second resuming from the highest stored UUID."""
    pages = _read_pages(spark, data_dir)
    loader = create_scratch_loader(spark)
    loader.load_after_cursor(pages.filter(_fetched_before(second_load_from)))
    loader.load_after_cursor(pages)
    return conform_to_schema(loader.payouts.read(), f"{PAYOUT_SCHEMA}, run_no int")


def marks_load_range(
    spark: SparkSession, data_dir: str, run_time: datetime = RANGE_RUN_TIME
) -> DataFrame:
    """Load rewards for events since midnight two days before ``run_time``."""
    loader = create_scratch_loader(spark)
    loader.load_range(_read_pages(spark, data_dir), run_time)
    return conform_to_schema(loader.payouts.read(), PAYOUT_SCHEMA)


def marks_load_students(
    spark: SparkSession, data_dir: str, since: date = TERM_START
) -> DataFrame:
    """Backfill rewards for students with an app account into a separate table."""
    loader = create_scratch_loader(spark)
    loader.load_students(
        _read_pages(spark, data_dir),
        read_input(spark, data_dir, "app_customers"),
        since,
    )
    return conform_to_schema(loader.payouts.read(), PAYOUT_SCHEMA)


def marks_current_grades(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_START
) -> DataFrame:
    """Merge the change feed in two batches and return the current grades."""
    pages = _read_pages(spark, data_dir)
    first_batch_filter = _fetched_before(second_load_from)
    grade_book = GradeBook(spark, new_scratch_path(spark, "grades"))
    for batch_filter in (first_batch_filter, f"NOT {first_batch_filter}"):
        grade_book.merge(read_events(pages.filter(batch_filter)))
    return grade_book.current()


def marks_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events by comparing each change's before-image with the previous change."""
    return find_chain_breaks(read_events(_read_pages(spark, data_dir)))


def marks_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of failed pages and of duplicate, late and incomplete events."""
    return reports.feed_health(_read_pages(spark, data_dir))


def marks_top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten students in each subject by their everyday grades."""
    return reports.top_students(read_events(_read_pages(spark, data_dir)))


def marks_student_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each student's rewards and clawbacks by month, with a running balance."""
    return reports.student_balances(_read_priced_events(spark, data_dir))


def marks_payout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grades that were paid more than once or clawed back without having been paid."""
    return reports.payout_audit(_read_priced_events(spark, data_dir))


def marks_payout_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a correcting entry for each duplicate payment or excess clawback."""
    return reports.payout_corrections(_read_priced_events(spark, data_dir))


def marks_cursor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late-arriving events that a daily load using a UUID cursor would skip."""
    return reports.cursor_gaps(_read_priced_events(spark, data_dir))


def create_scratch_loader(spark: SparkSession) -> PayoutLoader:
    """Create a loader backed by empty tables in a scratch directory."""
    scratch_dir = new_scratch_path(spark, "marks")
    return PayoutLoader(spark, f"{scratch_dir}/payouts", f"{scratch_dir}/errors")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "mark_pages")


def _read_priced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_events(read_events(_read_pages(spark, data_dir)))


def _fetched_before(cutoff_date: date) -> str:
    return f"fetched_at < timestamp_ntz'{cutoff_date}'"
