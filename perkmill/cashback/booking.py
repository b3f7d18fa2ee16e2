"""Build a journal from requests: the outcome of each request and the ledger rows it adds.

Requests are applied in arrival order, each seeing the stored ledger plus all rows added before it.
Whether a request is booked depends only on references and dates, and its cashback depends only on
the client's earlier amounts. Processing therefore runs in two distributed stages, partitioned first
by reference and then by client, and references shared by several clients need no special handling.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkmill.cashback.counters import BALANCE_IS_LIFETIME
from perkmill.cashback.journal import IS_BOOKED, JOURNAL_SCHEMA
from perkmill.cashback.programme import Programme, remaining_cents_sql
from perkmill.cashback.quoting import flatten_quote_result, with_quote_result
from perkmill.cashback.refunds import classify_refunds, reversal_rows
from perkmill.cashback.retries import (
    ARRIVAL_KEY,
    MIN_ARRIVAL_KEY,
    is_retry_sql,
    with_replayed_request,
)
from perkmill.cashback.screening import screen_requests
from perkmill.cashback.settlement import compute_opening_balances, settle
from perkmill.cashback.terms import PRICE_TERMS, with_price_terms
from perkmill.cashback.usage import get_open_budget_usage
from perkmill.cashback.usage_totals import UsageTotals
from perkmill.config import CashbackCodes
from perkmill.functions.money import MONEY
from perkmill.ledger.directory import ReferenceIndex
from perkmill.ledger.rows import IS_ACCRUAL, BOOKED_COLUMNS, IS_REVERSAL, split_at_month
from perkmill.operators.keyed import having_rare_key, union_all
from perkmill.plans.concurrent import run_concurrently
from perkmill.plans.lineage import (
    materialize,
    materialize_counted,
    materialize_observed,
)
from perkmill.plans.sizing import broadcast_if_few_ids
from perkmill.plans.skew import skew_join
from perkmill.sources.lookups import Lookups
from perkmill.sources.schemas import INPUT_SCHEMAS, conform_to_schema

_REQUEST_COLUMNS = ("request_id", "request_ts", "kind", "unknown_partner")
_TRANSACTION_COLUMNS = ("refer", "apt_trn_id", "is_return", "amount")


class LedgerSummaries(NamedTuple):
    """Usage totals and a reference index that callers can maintain to avoid a full ledger scan."""

    usage: UsageTotals
    directory: ReferenceIndex


class _StagedBatch(NamedTuple):
    """Screened requests, their earliest date and count, and ledger rows with the same references."""

    calls: DataFrame
    stored: DataFrame
    first_day: date
    size: int


def post_purchases(
    requests: DataFrame,
    ledger: DataFrame,
    programme: Programme,
    summaries: LedgerSummaries | None = None,
) -> DataFrame:
    """Build the journal for the postings in ``requests``, without response fields."""
    postings = screen_requests(requests, programme).filter("kind = 'post'")
    batch = _stage_batch(
        _prepare_purchases(postings, programme), ledger, programme.codes, summaries
    )
    outcomes, opening_balances = run_concurrently(
        requests.sparkSession,
        lambda: _resolve_posting_outcomes(batch, programme.codes),
        lambda: _load_opening_balances(batch, ledger, programme, summaries),
    )
    retries = outcomes.filter("outcome = 'retry'")
    accruals = settle(
        _get_requests_to_price(batch, retries), batch.size, opening_balances, programme
    )
    return _build_journal(
        accruals, _get_unbooked_requests(retries), _get_refused_requests(batch)
    )


def reverse_purchases(
    requests: DataFrame,
    ledger: DataFrame,
    programme: Programme,
    summaries: LedgerSummaries | None = None,
) -> DataFrame:
    """Build the journal for the refunds in ``requests``, without pricing or response fields."""
    refund_requests = screen_requests(requests, programme).filter("kind = 'reverse'")
    batch = _stage_batch(
        _select_request_columns(refund_requests), ledger, programme.codes, summaries
    )
    originals = _get_stored_originals(batch, programme.codes)
    refunds = _resolve_refund_outcomes(batch, originals, programme.codes)
    return _build_journal(
        reversal_rows(refunds, originals),
        _get_unbooked_requests(refunds, "sent"),
        _get_refused_requests(batch),
    )


def process_log(
    requests: DataFrame,
    ledger: DataFrame,
    programme: Programme,
    summaries: LedgerSummaries | None = None,
) -> DataFrame:
    """Build the journal for a mixed request log, with each response's ``status`` and balances."""
    prepared = _prepare_purchases(screen_requests(requests, programme), programme)
    batch = _stage_batch(prepared, ledger, programme.codes, summaries)
    (rows_to_settle, max_rows, failed_refunds), opening_balances = run_concurrently(
        requests.sparkSession,
        lambda: _resolve_outcomes(batch, programme.codes),
        lambda: _load_opening_balances(batch, ledger, programme, summaries),
    )
    with_responses = _with_response_fields(
        settle(rows_to_settle, max_rows, opening_balances, programme), programme
    )
    return _build_journal(with_responses, failed_refunds, _get_refused_requests(batch))


def process_log_with_both_rules(
    requests: DataFrame, ledger: DataFrame, programme: Programme, other_lookups: Lookups
) -> list[DataFrame]:
    """Return a log's booked journal rows under ``programme`` and under ``other_lookups``.

    Both rule sets must route requests identically. Retries and refunds then have the same outcomes,
    so they are resolved once and the ledger is read once. Only settlement runs twice.
    """
    spark = requests.sparkSession
    other_programme = replace(programme, lookups=other_lookups)
    screened = screen_requests(requests, programme)
    other_terms = F.struct(*PRICE_TERMS).alias("other_terms")
    with_other_terms = with_price_terms(screened, other_programme).select(
        *screened.columns, other_terms
    )
    batch = _stage_batch(
        _prepare_purchases(with_other_terms, programme, "other_terms"),
        ledger,
        programme.codes,
        None,
    )
    (rows_to_settle, max_rows, _), opening_balances = run_concurrently(
        spark,
        lambda: _resolve_outcomes(batch, programme.codes),
        lambda: _load_opening_balances(batch, ledger, programme, None),
    )

    def settle_booked_rows(df: DataFrame, rules: Programme) -> DataFrame:
        booked = df.filter(IS_BOOKED).drop("other_terms")
        return _build_journal(settle(booked, max_rows, opening_balances, rules))

    term_overrides = {
        name: F.expr(f"nvl2(other_terms, other_terms.{name}, {name})")
        for name in PRICE_TERMS
    }
    return run_concurrently(
        spark,
        lambda: settle_booked_rows(rows_to_settle, programme),
        lambda: settle_booked_rows(
            rows_to_settle.withColumns(term_overrides), other_programme
        ),
    )


def _resolve_outcomes(
    batch: _StagedBatch, codes: CashbackCodes
) -> tuple[DataFrame, int, DataFrame]:
    """Return the journal rows to settle, an upper bound on their count, and the failed refunds."""
    postings = _resolve_posting_outcomes(batch, codes)
    accruals = postings.filter("outcome = 'accrued'")
    originals = union_all([_get_stored_originals(batch, codes), accruals])
    refunds = _resolve_refund_outcomes(batch, originals, codes)
    reversals = reversal_rows(refunds, originals)
    retries = union_all([postings, refunds]).filter("outcome = 'retry'")
    replays = _get_replayed_rows(
        retries, union_all([batch.stored, accruals, reversals]), codes
    )
    derived_rows = union_all([reversals, replays]).selectExpr(
        *_REQUEST_COLUMNS,
        *BOOKED_COLUMNS,
        "outcome",
        "capped",
        "origin_id",
        "factor",
        "booked_through",
    )
    derived_rows, derived_count = materialize_counted(derived_rows, "follow-ups")
    failed_refunds = _get_unbooked_requests(
        refunds.filter("outcome != 'retry'"), "sent"
    )
    return (
        union_all([_get_requests_to_price(batch, retries), derived_rows]),
        batch.size + derived_count,
        failed_refunds,
    )


def _load_opening_balances(
    batch: _StagedBatch,
    ledger: DataFrame,
    programme: Programme,
    summaries: LedgerSummaries | None,
) -> DataFrame:
    clients = batch.calls.select("cli_code").union(batch.stored.select("cli_code"))
    usage_rows = summaries.usage.as_ledger(clients) if summaries else ledger
    return compute_opening_balances(
        get_open_budget_usage(usage_rows, programme, batch.first_day),
        clients,
        programme,
    )


def _select_request_columns(screened: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the request columns needed downstream, aliased to the ledger's column names."""
    transaction_exprs = (
        "refer",
        "refer AS apt_trn_id",
        "is_reverse AS is_return",
        "amount",
    )
    request_fields = ", ".join(
        StructType.fromDDL(INPUT_SCHEMAS["cashback_requests"]).names
    )
    raw_request_expr = (
        f"IF(mode IN ('rejected', 'reverse'), struct({request_fields}), NULL) AS sent"
    )
    return screened.selectExpr(
        *_REQUEST_COLUMNS,
        "mode",
        "reject_reason",
        raw_request_expr,
        *transaction_exprs,
        *extra_columns,
    )


def _prepare_purchases(
    screened: DataFrame, programme: Programme, *extra_columns: str
) -> DataFrame:
    """Add price terms and accrual columns to each request, leaving cashback null until priced."""
    app_channel = F.lit(programme.codes.app_channel)
    return _select_request_columns(
        with_price_terms(screened, programme).withColumn("user_channel", app_channel),
        *PRICE_TERMS,
        "cli_code",
        "channel_type",
        "user_channel",
        "tran_date AS tran_datetime",
        "company_product AS product_name",
        f"CAST(NULL AS {MONEY}) AS cashback_amount",
        f"CAST(NULL AS {MONEY}) AS cashback_percent",
        *extra_columns,
    )


def _stage_batch(
    requests: DataFrame,
    ledger: DataFrame,
    codes: CashbackCodes,
    summaries: LedgerSummaries | None,
) -> _StagedBatch:
    """Materialize the requests and matching ledger rows so later steps do not rescan the inputs.

    Postings only need the months in the lookback window. Older months are read only for refunds.
    """
    requests, metrics = materialize_observed(
        requests,
        "calls",
        size="count(*)",
        first_day="to_date(min(request_ts))",
        refunds="count_if(mode = 'reverse')",
    )
    first_day = metrics["first_day"] or date.max
    lookback_start = first_day - timedelta(days=codes.retry_days)
    bookings = requests.filter("mode IN ('post', 'reverse')")
    if summaries:
        ledger = summaries.directory.rows_around(bookings, lookback_start)
    older_rows, recent_rows = split_at_month(ledger, lookback_start)
    referenced = having_rare_key(recent_rows, bookings, ["apt_trn_id"])
    if metrics["refunds"]:
        refunded = having_rare_key(
            older_rows, requests.filter("mode = 'reverse'"), ["apt_trn_id"]
        )
        referenced = referenced.unionByName(refunded)
    booked_through_expr = (
        "booked_through" if "booked_through" in ledger.columns else "date(NULL)"
    )
    stored = materialize(
        referenced.selectExpr(
            *BOOKED_COLUMNS, f"{booked_through_expr} AS booked_through"
        ),
        "referenced",
    )
    arrival = F.expr(MIN_ARRIVAL_KEY)
    return _StagedBatch(
        requests, stored.withColumn("arrival", arrival), first_day, metrics["size"]
    )


def _resolve_posting_outcomes(batch: _StagedBatch, codes: CashbackCodes) -> DataFrame:
    """Resolve the ``outcome`` of postings with a non-unique reference. All others are booked."""
    occurrences = union_all(
        [batch.calls.filter("mode IN ('post', 'reverse')"), batch.stored]
    )
    duplicate_refs = materialize(
        occurrences.groupBy("apt_trn_id").count().filter("count > 1"), "shared"
    )
    postings = having_rare_key(
        batch.calls.filter("mode = 'post'"), duplicate_refs, ["apt_trn_id"]
    )
    dated_postings = postings.selectExpr(
        "*", f"{ARRIVAL_KEY} AS arrival", "to_date(tran_datetime) AS row_date"
    )
    outcomes = with_replayed_request(
        dated_postings, batch.stored.filter(IS_ACCRUAL), codes
    ).selectExpr(
        *_REQUEST_COLUMNS,
        *BOOKED_COLUMNS,
        "capped",
        "arrival",
        "replays",
        "IF(replays IS NULL, 'accrued', 'retry') AS outcome",
        "request_id AS origin_id",
        "100L AS factor",
    )
    return materialize(outcomes, "postings")


def _resolve_refund_outcomes(
    batch: _StagedBatch, originals: DataFrame, codes: CashbackCodes
) -> DataFrame:
    refunds = batch.calls.filter("mode = 'reverse'")
    refund_requests = refunds.selectExpr(
        *_REQUEST_COLUMNS, *_TRANSACTION_COLUMNS, "sent", f"{ARRIVAL_KEY} AS arrival"
    )
    outcomes = classify_refunds(
        refund_requests, originals, batch.stored.filter(IS_REVERSAL), codes
    )
    return materialize(outcomes, "refunds")


def _get_stored_originals(batch: _StagedBatch, codes: CashbackCodes) -> DataFrame:
    return batch.stored.filter(IS_ACCRUAL).filter(
        F.col("user_channel") == codes.app_channel
    )


def _get_requests_to_price(batch: _StagedBatch, retries: DataFrame) -> DataFrame:
    """Return the quotes and postings, excluding retries."""
    return (
        batch.calls.filter("mode IN ('quote', 'post')")
        .join(
            broadcast_if_few_ids(retries.select("request_id")),
            "request_id",
            "left_anti",
        )
        .selectExpr(
            "* EXCEPT (mode, reject_reason, sent)",
            "IF(mode = 'post', 'accrued', 'quoted') AS outcome",
            "IF(mode = 'post', request_id, NULL) AS origin_id",
            "100L AS factor",
        )
    )


def _get_replayed_rows(
    retries: DataFrame, bookings: DataFrame, codes: CashbackCodes
) -> DataFrame:
    """Join each retry to every ledger row of the booking that it replays.

    Externally booked rows have no request id and are replayed only within the lookback window.
    """
    join_keys = ["apt_trn_id", "is_return", "replays"]
    booked_rows = bookings.selectExpr(
        *BOOKED_COLUMNS, "origin_id", "factor", "booked_through", "arrival AS replays"
    )
    joined = skew_join(
        retries.selectExpr(*_REQUEST_COLUMNS, "outcome", "capped", *join_keys),
        booked_rows,
        join_keys,
        "inner",
    )
    booking_date = "coalesce(booked_through, to_date(tran_datetime))"
    return joined.filter(is_retry_sql(booking_date, ARRIVAL_KEY, codes))


def _with_response_fields(settled: DataFrame, programme: Programme) -> DataFrame:
    """Add the response status and balances.

    Callers expect ``avl`` to be the remaining budget after a capped purchase, and the amount used
    otherwise.
    """
    limits = programme.capped_limits
    booking_response = f"""struct(
        cents,
        IF({IS_ACCRUAL}, 'accrued', 'reversed') AS status,
        IF({IS_ACCRUAL} AND capped, {remaining_cents_sql(limits.daily, "today_cents")}, NULL) AS daily_avl,
        IF({IS_ACCRUAL} AND {BALANCE_IS_LIFETIME} AND cli_code IS NOT NULL,
           {remaining_cents_sql(limits.lifetime, "balance_cents")}, balance_cents) AS avl)"""
    response = F.expr(f"IF(outcome = 'quoted', answer, {booking_response})")
    return flatten_quote_result(
        with_quote_result(settled, programme).withColumn("answer", response)
    )


def _get_unbooked_requests(outcomes: DataFrame, *extra_columns: str) -> DataFrame:
    unbooked = outcomes.filter(f"NOT {IS_BOOKED}")
    return unbooked.selectExpr(
        *_REQUEST_COLUMNS, "refer", "amount", "outcome", *extra_columns
    )


def _get_refused_requests(batch: _StagedBatch) -> DataFrame:
    return batch.calls.filter("mode IN ('rejected', 'banned', 'ignored')").selectExpr(
        *_REQUEST_COLUMNS, "refer", "amount", "reject_reason", "sent", "mode AS outcome"
    )


def _build_journal(*dfs: DataFrame) -> DataFrame:
    return conform_to_schema(union_all(dfs), JOURNAL_SCHEMA)
