"""The journal of a booking run, and the tables derived from it.

A journal has one row per new ledger row (``outcome`` is ``accrued`` or ``reversed``) and one row
for every other request (``quoted``, ``retry``, ``no_original``, ``zero_original``, ``rejected``,
``banned`` or ``ignored``). In runs that write responses, a retry has one row per ledger row that it
replays. If that row was priced in the same run, its percent is stored only on the posting
identified by ``origin_id``. On a refund's rows, ``booked_through`` is the latest of their dates.
Requests that need correction keep their original payload in ``sent``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from perkmill.ledger.rows import BOOKED_COLUMNS
from perkmill.sources.schemas import INPUT_SCHEMAS

JOURNAL_SCHEMA = f"""
    request_id bigint, request_ts timestamp_ntz, kind string, outcome string, reject_reason string,
    unknown_partner boolean, origin_id bigint, apt_trn_id string, tran_datetime timestamp_ntz,
    refer string, cli_code string, amount decimal(19,2), cashback_amount decimal(19,2),
    cashback_percent decimal(19,2), channel_type string, is_return smallint, product_name string,
    user_channel string, bonus decimal(19,2), status string, daily_avl decimal(29,2),
    avl decimal(29,2), booked_through date, sent struct<{INPUT_SCHEMAS["cashback_requests"]}>"""

REJECT_SCHEMA = f"reason string, {INPUT_SCHEMAS['cashback_requests']}"

IS_BOOKED = "outcome IN ('accrued', 'reversed')"


def get_booked_rows(journal: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ledger rows that a journal adds, with ``request_id`` and any ``extra_columns``."""
    return journal.filter(IS_BOOKED).selectExpr(
        "request_id", *BOOKED_COLUMNS, *extra_columns
    )


def get_priced_rows(journal: DataFrame) -> DataFrame:
    """Return the booked rows and quotes, each with the ``bonus`` included in its amount."""
    quotes = journal.filter("outcome = 'quoted'").select(
        "request_id", "cli_code", "cashback_amount", "cashback_percent", "bonus"
    )
    booked = get_booked_rows(journal, "IF(outcome = 'reversed', 0, bonus) AS bonus")
    return booked.unionByName(quotes, allowMissingColumns=True)


def rejected_calls(journal: DataFrame) -> DataFrame:
    """Return the original payload and rejection ``reason`` of each rejected request."""
    return journal.filter("outcome IN ('rejected', 'zero_original')").selectExpr(
        "coalesce(reject_reason, outcome) AS reason", "sent.*"
    )


def get_request_outcomes(journal: DataFrame) -> DataFrame:
    """Return the outcome of every request, with its booked rows or quoted price."""
    has_price = f"{IS_BOOKED} OR outcome = 'quoted'"
    column_conditions = {
        "cli_code": has_price,
        "channel_type": IS_BOOKED,
        "tran_datetime": IS_BOOKED,
        "cashback_amount": has_price,
        "cashback_percent": has_price,
    }
    column_exprs = [
        f"IF({condition}, {name}, NULL) AS {name}"
        for name, condition in column_conditions.items()
    ]
    outcomes = journal.selectExpr("request_id", "outcome", *column_exprs)
    return outcomes.filter("outcome != 'retry'").union(
        outcomes.filter("outcome = 'retry'").distinct()
    )
