"""Quote the cashback that a purchase would earn. Quotes never modify the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.cashback.programme import Programme, remaining_cents_sql
from perkmill.cashback.screening import screen_requests
from perkmill.cashback.terms import with_price_terms
from perkmill.cashback.usage import get_open_budget_usage, compute_usage_as_of
from perkmill.functions.money import MONEY, TOTAL, from_cents, to_cents
from perkmill.plans.skew import skew_join

# Cashback before caps. The rate depends on usage prior to the purchase, so the purchase that
# crosses the full-rate budget still earns the full rate on its whole amount.
_EARNED_CENTS_SQL = """
    CASE WHEN used_cents < budget_cents THEN full_cents
         WHEN card IS NOT NULL OR budget_left <= 0 THEN 0
         WHEN budget_left > 0 THEN reduced_cents
    END * IF(stopped, 0, 1)"""

# Cashback allowed by the applicable cap; null when no cap can be applied.
_ALLOWED_CENTS_SQL = """
    CASE WHEN capped AND left_today <= earned AND budget_left >= 0 THEN left_today
         WHEN earned <= cap_cents AND earned <= budget_left AND budget_left > 0 THEN earned
         WHEN earned > cap_cents AND cap_cents <= budget_left THEN cap_cents
         WHEN cap_cents > budget_left AND (earned >= cap_cents OR earned > 0) THEN budget_left
    END"""

# If the cashback exceeds an eco card's remaining budget, award the remainder, even if negative.
_QUOTE_AWARD_SQL = """
    CASE WHEN card IS NULL THEN IF(stopped, 0, coalesce(allowed, 0))
         WHEN earned <= budget_cents - used_cents THEN least(earned, cap_cents)
         ELSE budget_cents - used_cents
    END"""

# Unlike a quote, a posting awards nothing once the eco card's budget is exhausted.
_POSTING_AWARD_SQL = """
    CASE WHEN card IS NULL OR (earned > 0) IS NOT TRUE THEN IF(stopped, 0, coalesce(allowed, 0))
         WHEN earned <= budget_cents - used_cents THEN least(earned, cap_cents)
         ELSE budget_cents - used_cents
    END"""

_EXCEPT_INTERMEDIATE_COLUMNS = (
    "* EXCEPT (budget_left, stopped, left_today, earned, allowed)"
)

_STATUS_SQL = """
    CASE WHEN stopped THEN 'daily_limit'
         WHEN allowed IS NOT NULL THEN 'quoted'
         WHEN budget_left <= 0 THEN 'limit_reached'
         ELSE 'error'
    END"""

# The rate reported to the customer, regardless of caps on the amount. An eco card with an exhausted
# budget is booked at 0 per cent, whereas its quote still reports the reduced rate.
NOMINAL_PERCENT = f"""
    CAST(CASE WHEN used_cents < budget_cents THEN full_percent
              WHEN outcome = 'accrued' AND card IS NOT NULL THEN 0
              WHEN used_cents < budget_cents + extra_cents THEN reduced_rate
              WHEN used_cents >= budget_cents + extra_cents THEN 0
         END AS {MONEY})"""


def quote_purchases(
    requests: DataFrame, ledger: DataFrame, programme: Programme, today: date
) -> DataFrame:
    """Price each quote in ``requests`` independently against the ledger as of ``today``.

    Returns one row per quote, with an ``outcome`` of ``quoted``, ``banned`` or ``rejected``. The
    price columns are valid only for ``quoted`` rows.
    """
    quotes = with_price_terms(
        screen_requests(requests, programme).filter("kind = 'quote'"), programme
    )
    usage = compute_usage_as_of(
        get_open_budget_usage(ledger, programme, today), programme, today
    )
    usage_columns = [name for name in usage.columns if name.startswith("used_")]
    usage_cents = usage.select(
        "cli_code", *[to_cents(name).alias(name) for name in usage_columns]
    )
    quotes_with_usage = skew_join(quotes, usage_cents, "cli_code").selectExpr(
        "*",
        "IF(mode = 'quote', 'quoted', mode) AS outcome",
        """coalesce(CASE WHEN card = 'eco_a' THEN used_eco_a
                         WHEN card = 'eco_b' THEN used_eco_b
                         WHEN capped THEN used_lifetime
                         ELSE used_general END, 0) AS used_cents""",
        "coalesce(used_today, 0) AS today_cents",
        "coalesce(IF(capped, used_lifetime, used_general), 0) AS balance_cents",
    )
    priced_quotes = with_quote_result(quotes_with_usage, programme)
    return flatten_quote_result(priced_quotes).withColumn(
        "cashback_percent", F.expr(NOMINAL_PERCENT)
    )


def with_quote_result(quotes: DataFrame, programme: Programme) -> DataFrame:
    """Add an ``answer`` struct with the fields ``cents``, ``status``, ``daily_avl`` and ``avl``.

    Besides the price terms, ``quotes`` must have ``used_cents`` (usage of the applicable budget),
    ``today_cents`` (daily usage at the capped partner) and ``balance_cents`` (lifetime usage for
    the capped partner, otherwise general usage). For ordinary partners, callers expect
    ``daily_avl`` to be the amount used, despite its name.
    """
    limits = programme.capped_limits
    lifetime_remaining_sql = remaining_cents_sql(limits.lifetime, "balance_cents")
    return _with_intermediate_columns(
        quotes, programme, remaining_cents_sql(limits.daily, "today_cents")
    ).selectExpr(
        _EXCEPT_INTERMEDIATE_COLUMNS,
        f"""struct({_QUOTE_AWARD_SQL} + bonus_cents AS cents,
                   {_STATUS_SQL} AS status,
                   IF(budget_left <= 0, 0, IF(capped, left_today, balance_cents)) AS daily_avl,
                   IF(budget_left <= 0, 0, IF(capped, {lifetime_remaining_sql}, NULL)) AS avl
            ) AS answer""",
    )


def with_posting_award(
    postings: DataFrame, programme: Programme, output_column: str
) -> DataFrame:
    """Add the award in cents as ``output_column``, given ``used_cents`` and ``today_cents``."""
    daily_remaining_sql = remaining_cents_sql(
        programme.capped_limits.daily, "today_cents"
    )
    prepared = _with_intermediate_columns(
        postings, programme, f"IF(budget_left <= 0, 0, {daily_remaining_sql})"
    )
    return prepared.selectExpr(
        _EXCEPT_INTERMEDIATE_COLUMNS, f"{_POSTING_AWARD_SQL} AS {output_column}"
    )


def flatten_quote_result(df: DataFrame) -> DataFrame:
    """Flatten ``answer`` into ``cashback_amount``, ``status``, ``daily_avl`` and ``avl``."""
    columns = {
        "cashback_amount": from_cents("answer.cents"),
        "status": F.expr("answer.status"),
        "daily_avl": from_cents("answer.daily_avl", TOTAL),
        "avl": from_cents("answer.avl", TOTAL),
    }
    return df.withColumns(columns).drop("answer")


def _with_intermediate_columns(
    df: DataFrame, programme: Programme, daily_remaining_sql: str
) -> DataFrame:
    return df.selectExpr(
        "*",
        "budget_cents + extra_cents - used_cents AS budget_left",
        f"capped AND today_cents = {int(programme.codes.daily_stop * 100)} AS stopped",
        f"{daily_remaining_sql} AS left_today",
        f"{_EARNED_CENTS_SQL} AS earned",
        f"{_ALLOWED_CENTS_SQL} AS allowed",
    )
