"""Cashback jobs as queries over a data directory. Jobs that write use a scratch directory."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from perkmill.cashback.booking import process_log
from perkmill.cashback.books import CashbackBooks
from perkmill.cashback.journal import (
    get_booked_rows,
    get_request_outcomes,
    get_priced_rows,
)
from perkmill.cashback.month_totals import compute_monthly_totals
from perkmill.cashback.programme import Programme
from perkmill.cashback.quoting import quote_purchases
from perkmill.cashback.responses import journal_responses, build_quote_responses
from perkmill.cashback.retries import detect_retries, find_matching_ledger_rows
from perkmill.cashback.screening import screen_requests
from perkmill.cashback.terms import TERM_COLUMNS, with_terms
from perkmill.cashback.usage import (
    find_cap_breaches,
    compute_running_usage,
    compute_usage_as_of,
)
from perkmill.plans.lineage import materialize
from perkmill.sources.folders import new_scratch_path
from perkmill.sources.inputs import read_input, read_inputs
from perkmill.sources.lookups import Lookups

LEDGER_DATE = date(2025, 9, 24)


def cashback_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and route requests, checking for malformed parameters, bans and unknown partners."""
    requests = read_input(spark, data_dir, "cashback_requests")
    return screen_requests(requests, _load_programme_rules(spark, data_dir)).select(
        "request_id", "mode", "unknown_partner", "mcc", "override_percent"
    )


def cashback_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the rates, caps and channel of every quote and posting."""
    programme = Programme.read(spark, data_dir)
    screened = screen_requests(
        read_input(spark, data_dir, "cashback_requests"), programme
    )
    purchases = screened.filter("mode IN ('quote', 'post')")
    return with_terms(purchases, programme).select("request_id", *TERM_COLUMNS)


def cashback_usage(
    spark: SparkSession, data_dir: str, today: date = LEDGER_DATE
) -> DataFrame:
    """Return each client's daily, monthly and lifetime budget usage."""
    return compute_usage_as_of(
        read_input(spark, data_dir, "cashback_ledger"),
        _load_programme_rules(spark, data_dir),
        today,
    )


def cashback_quote(
    spark: SparkSession, data_dir: str, today: date = LEDGER_DATE
) -> DataFrame:
    """Price each quote independently against the stored ledger."""
    return (
        _price_quotes(spark, data_dir, today)
        .filter("outcome = 'quoted'")
        .select("request_id", "cli_code", "cashback_amount", "cashback_percent")
    )


def cashback_quote_responses(
    spark: SparkSession, data_dir: str, today: date = LEDGER_DATE
) -> DataFrame:
    """Build quote responses with status and balances, as columns and as JSON."""
    return build_quote_responses(_price_quotes(spark, data_dir, today)).drop("refer")


def cashback_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each client's monthly cashback on ordinary purchases, after applying tier budgets."""
    requests = read_input(spark, data_dir, "cashback_requests")
    return compute_monthly_totals(requests, Programme.read(spark, data_dir))


def cashback_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book purchases in order, skipping retries, and return the new accruals."""
    books = _open_books(spark, data_dir, Programme.read(spark, data_dir))
    books.post(read_input(spark, data_dir, "cashback_requests"))
    return get_booked_rows(books.journal.read())


def cashback_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book the refunds of stored purchases and return the compensating rows."""
    books = _open_books(spark, data_dir, _load_programme_rules(spark, data_dir))
    books.reverse(read_input(spark, data_dir, "cashback_requests"))
    return get_booked_rows(books.journal.read())


def cashback_process_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full request log against the ledger and return each request's outcome."""
    books = _open_books(spark, data_dir, Programme.read(spark, data_dir))
    books.process(read_input(spark, data_dir, "cashback_requests"))
    return get_request_outcomes(books.journal.read())


def cashback_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full log and return the rejected requests for correction and resubmission."""
    requests = read_input(spark, data_dir, "cashback_requests")
    books = _open_books(spark, data_dir, Programme.read(spark, data_dir))
    books.process(requests)
    return books.rejects.read().select("request_id", "reason", *requests.columns[1:])


def cashback_booking_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build posting, retry and refund responses with each request's rows and resulting balances."""
    requests, ledger = read_inputs(
        spark, data_dir, "cashback_requests", "cashback_ledger"
    )
    bookings = requests.filter("refer IS NOT NULL")
    journal = process_log(bookings, ledger, Programme.read(spark, data_dir))
    return journal_responses(
        materialize(journal.filter("kind IN ('post', 'reverse')"), "journal")
    )


def cashback_partner_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full log with uncapped partner bonuses and return the booked rows and quotes."""
    requests, bonuses = read_inputs(
        spark, data_dir, "cashback_requests", "partner_bonuses"
    )
    books = _open_books(
        spark, data_dir, replace(Programme.read(spark, data_dir), bonus=bonuses)
    )
    books.process(requests)
    return get_priced_rows(books.journal.read())


def cashback_retry_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag postings and refunds that are already booked or were sent before."""
    return detect_retries(
        *read_inputs(spark, data_dir, "cashback_requests", "cashback_ledger")
    )


def ledger_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ledger rows that match each request's reference."""
    return find_matching_ledger_rows(
        *read_inputs(spark, data_dir, "cashback_requests", "cashback_ledger")
    )


def ledger_running_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's cumulative usage of each budget before every ledger row."""
    return compute_running_usage(
        read_input(spark, data_dir, "cashback_ledger"),
        _load_programme_rules(spark, data_dir),
    )


def ledger_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose booked cashback exceeds a cap."""
    ledger = read_input(spark, data_dir, "cashback_ledger")
    return find_cap_breaches(ledger, Programme.read(spark, data_dir))


def _load_programme_rules(spark: SparkSession, data_dir: str) -> Programme:
    return Programme(Lookups.read(spark, data_dir))


def _price_quotes(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    programme = Programme.read(spark, data_dir)
    programme.validate()
    requests, ledger = read_inputs(
        spark, data_dir, "cashback_requests", "cashback_ledger"
    )
    return quote_purchases(requests, ledger, programme, today)


def _open_books(
    spark: SparkSession, data_dir: str, programme: Programme
) -> CashbackBooks:
    ledger = read_input(spark, data_dir, "cashback_ledger")
    return CashbackBooks(
        spark, new_scratch_path(spark, "books"), programme, opening=ledger
    )
