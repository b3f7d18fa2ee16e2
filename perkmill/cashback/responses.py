"""Build the responses returned to callers, as typed columns and as JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.jsontext import json_of_strings
from perkmill.operators.keyed import union_all
from perkmill.plans.skew import skew_join

RESPONSE_SCHEMA = """
    request_id bigint, reason string, status string, refer string, cashback_amount decimal(19,2),
    cashback_percent decimal(19,2), daily_avl decimal(29,2), avl decimal(29,2), j string"""

# JSON keys mapped to source columns, for each response type in the callers' protocol.
_REFUSAL_FIELDS = {
    "cashbackAmount": "cashback_amount",
    "cashbackPercent": "cashback_percent",
    "comment": "comment",
}
_QUOTE_FIELDS = {
    **_REFUSAL_FIELDS,
    "dailyAvlCashback": "daily_avl",
    "avlCashback": "avl",
}
_ACCRUAL_FIELDS = {"refer": "refer", **_QUOTE_FIELDS}
_REVERSAL_FIELDS = {"refer": "refer", **_REFUSAL_FIELDS, "avlCashback": "avl"}

_HAS_PARTNER_WARNING = "unknown_partner AND outcome != 'rejected'"
_REASON_SQL = """
    CASE WHEN outcome = 'banned' THEN 'banned'
         WHEN outcome = 'quoted' THEN 'priced'
         WHEN outcome IN ('accrued', 'reversed') THEN 'booked'
         WHEN outcome = 'retry' THEN 'replayed'
    END"""
_FAILURE_OUTCOMES = "('rejected', 'no_original', 'zero_original')"


def journal_responses(
    journal: DataFrame, comments: Mapping[str, str] | None = None
) -> DataFrame:
    """Build at least one response for every quote, posting and refund in a stored journal.

    ``reason`` gives the response type: the request was ``priced``, a row was ``booked`` or
    ``replayed``, or the request was refused as ``banned``. A ``failed`` request has the status
    ``rejected``, ``no_original`` or ``zero_original``. A request for an ``unknown_partner`` gets
    one additional refusal response. ``comments`` maps statuses to the JSON ``comment`` field.
    """
    warnings = journal.filter(_HAS_PARTNER_WARNING).selectExpr(
        "request_id", "'unknown_partner' AS reason"
    )
    postings = journal.filter("outcome = 'accrued'").selectExpr(
        "origin_id", "is_return", "cashback_percent AS posted_percent"
    )
    retries = skew_join(
        journal.filter("outcome = 'retry'"), postings, ["origin_id", "is_return"]
    )
    responses = union_all([journal.filter("outcome != 'retry'"), retries]).withColumns(
        {
            "reason": F.expr(
                f"IF(outcome IN {_FAILURE_OUTCOMES}, 'failed', {_REASON_SQL})"
            ),
            "cashback_percent": F.coalesce("cashback_percent", "posted_percent"),
        }
    )
    return _render_responses(union_all([responses, warnings.distinct()]), comments)


def build_quote_responses(
    quotes: DataFrame, comments: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert ``quote_purchases`` output to the ``journal_responses`` format in a single pass."""
    reasons_sql = f"explode(array(IF({_HAS_PARTNER_WARNING}, 'unknown_partner', NULL), {_REASON_SQL}))"
    return _render_responses(quotes.withColumn("reason", F.expr(reasons_sql)), comments)


def _render_responses(df: DataFrame, comments: Mapping[str, str] | None) -> DataFrame:
    is_refused = "reason IN ('unknown_partner', 'banned', 'failed')"
    responses = df.filter("reason IS NOT NULL").selectExpr(
        "request_id",
        "reason",
        f"IF(reason = 'failed', outcome, IF({is_refused}, 'forbidden', status)) AS status",
        f"IF({is_refused}, NULL, refer) AS refer",
        f"IF({is_refused}, 0, cashback_amount) AS cashback_amount",
        f"IF({is_refused}, 0, cashback_percent) AS cashback_percent",
        f"IF({is_refused}, NULL, daily_avl) AS daily_avl",
        f"IF({is_refused}, NULL, avl) AS avl",
    )
    json_body = (
        F.when(F.expr(is_refused), json_of_strings(_REFUSAL_FIELDS))
        .when(F.expr("reason = 'priced'"), json_of_strings(_QUOTE_FIELDS))
        .when(F.expr("status = 'accrued'"), json_of_strings(_ACCRUAL_FIELDS))
        .otherwise(json_of_strings(_REVERSAL_FIELDS))
    )
    with_comments = responses.selectExpr("*", "status AS comment")
    if comments:
        with_comments = with_comments.replace(dict(comments), subset=["comment"])
    return with_comments.withColumn("j", json_body).drop("comment")
