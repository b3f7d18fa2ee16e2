"""Detect retries of postings and refunds that are already booked.

A request is a retry when the ledger has a row with the same reference and direction, dated within
the lookback window from the request's arrival date. The client and soft-delete status are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.cashback.screening import request_kind
from perkmill.config import CASHBACK, CashbackCodes
from perkmill.operators.keyed import having_key
from perkmill.operators.sequences import RunningTotal, with_preceding_totals
from perkmill.plans.skew import skew_join

ARRIVAL_KEY = "struct(request_ts, request_id)"
_ARRIVAL_KEY_TYPE = "struct<request_ts: timestamp_ntz, request_id: bigint>"

# Sentinel arrival key for rows stored before the log began; it sorts before every request's key.
MIN_ARRIVAL_KEY = f"CAST(struct(NULL, NULL) AS {_ARRIVAL_KEY_TYPE})"


def is_retry_sql(row_date: str, arrival: str, codes: CashbackCodes) -> str:
    """Return a SQL predicate testing if ``row_date`` is in the lookback window of ``arrival``."""
    return f"{row_date} >= date_sub(to_date({arrival}.request_ts), {codes.retry_days})"


def with_replayed_request(
    requests: DataFrame, ledger_rows: DataFrame, codes: CashbackCodes
) -> DataFrame:
    """Add ``replays``: the arrival key of the booking that the request retries, or null.

    ``requests`` and ``ledger_rows`` must all have the same direction. A request's ``row_date`` is
    the date it would book, so whether it is a retry depends on which earlier requests were booked.
    This dependency chain is short: rows dated before the lookback window never cause a retry, and
    of the remaining requests only the first per reference and day can be booked. The fold therefore
    runs over one entry per day, and retry storms are reduced before any shuffle.
    """
    candidates = (
        requests.filter(is_retry_sql("row_date", "arrival", codes))
        .select("refer", "arrival", "row_date")
        .union(
            ledger_rows.selectExpr(
                "apt_trn_id", MIN_ARRIVAL_KEY, "to_date(tran_datetime)"
            )
        )
        .filter("row_date IS NOT NULL")
    )
    first_of_day_sql = (
        "min_by(struct(arrival, row_date), struct(arrival, -unix_date(row_date)))"
    )
    is_retry = is_retry_sql(
        "try_element_at(booked, -1).row_date", "next.arrival", codes
    )
    bookings = (
        candidates.groupBy("refer", F.expr("to_date(arrival.request_ts)"))
        .agg(F.expr(f"{first_of_day_sql} AS candidate"))
        .groupBy("refer")
        .agg(F.expr("sort_array(collect_list(candidate)) AS candidates"))
        .selectExpr(
            "refer",
            f"""aggregate(
                    candidates,
                    CAST(array() AS array<struct<arrival: {_ARRIVAL_KEY_TYPE}, row_date: date>>),
                    (booked, next) -> IF({is_retry}, booked, array_append(booked, next))
                ) AS bookings""",
        )
    )
    is_replayed_booking = f"booked.arrival < arrival AND {is_retry_sql('booked.row_date', 'arrival', codes)}"
    return (
        skew_join(requests, bookings, "refer")
        .withColumn(
            "replays",
            F.expr(
                f"get(filter(bookings, booked -> {is_replayed_booking}), 0).arrival"
            ),
        )
        .drop("bookings")
    )


def detect_retries(
    requests: DataFrame, ledger: DataFrame, codes: CashbackCodes = CASHBACK
) -> DataFrame:
    """Flag posting and refund retries using only the stored ledger, and count earlier attempts."""
    join_keys = ["refer", "is_reverse"]
    booking_requests = _filter_booking_requests(requests).select(
        *join_keys, "request_ts", "request_id"
    )
    with_attempt_counts = with_preceding_totals(
        booking_requests,
        join_keys,
        ["request_ts", "request_id"],
        {"earlier_calls": RunningTotal("1")},
    )
    ledger_rows = ledger.selectExpr(
        "apt_trn_id AS refer", "is_return AS is_reverse", "tran_datetime"
    )
    ledger_stats = (
        having_key(ledger_rows, booking_requests, join_keys)
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS stored_rows"),
            F.expr("max(tran_datetime) AS last_stored"),
        )
    )
    return skew_join(with_attempt_counts, ledger_stats, join_keys).selectExpr(
        "request_id",
        "coalesce(stored_rows, 0) AS stored_rows",
        "last_stored",
        f"({is_retry_sql('to_date(last_stored)', ARRIVAL_KEY, codes)}) IS TRUE AS is_retry",
        "earlier_calls",
    )


def find_matching_ledger_rows(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ledger rows matching each posting's or refund's ``refer``, from its purchase date on.

    Dates are compared once per reference and day rather than once per request, so the cost of a
    heavily repeated reference is bounded by its output size.
    """
    booking_requests = _filter_booking_requests(requests).selectExpr(
        "request_id", "refer", "to_date(tran_date) AS since"
    )
    lookup_keys = booking_requests.select("refer", "since").distinct()
    matched_rows = skew_join(ledger, lookup_keys, "refer", "inner").filter(
        "to_date(tran_datetime) >= since"
    )
    return skew_join(
        booking_requests, matched_rows, ["refer", "since"], "inner"
    ).selectExpr(
        "request_id",
        "refer",
        "tran_datetime",
        "cli_code",
        "channel_type",
        "is_return",
        "cashback_amount",
        "cashback_percent",
    )


def _filter_booking_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(request_kind().isin("post", "reverse"))
