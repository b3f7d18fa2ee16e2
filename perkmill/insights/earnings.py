"""Total earnings per person across all programmes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from perkmill.clients.indicators import resolve_code_owners
from perkmill.functions.money import total
from perkmill.ledger.rows import IS_ACTIVE
from perkmill.marks.feed import read_events
from perkmill.marks.reports import NET_PAYOUT
from perkmill.marks.rewards import payouts, price_events
from perkmill.operators.keyed import union_all
from perkmill.referrals.records import IS_PAID, get_reward_transactions
from perkmill.referrals.reports import REWARD_TOTAL_TYPE

_PROGRAMMES = ("cashback", "referral", "partner_referral", "marks")


def compute_earnings_per_person(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per ``iin`` with an earnings column per programme.

    ``read_table`` returns an input table by name. Only paid referral rewards are included. Each
    source is aggregated by its own key before being mapped to ``iin``, which avoids join skew from
    high-volume clients.
    """

    def sum_by_key(
        df: DataFrame, key_col: str, value_col: str, programme: str
    ) -> DataFrame:
        return df.groupBy(key_col).agg(
            total(value_col, dtype=REWARD_TOTAL_TYPE).alias(programme)
        )

    ledger = read_table("cashback_ledger").filter(IS_ACTIVE)
    txns = (
        get_reward_transactions(read_table("referral_records"))
        .filter(IS_PAID)
        .distinct()
    )
    referral_rewards = txns.withColumnRenamed("cust_id", "customer_id")
    partner_rewards = read_table("partner_rewards").filter(IS_PAID)
    account_totals = union_all(
        [
            sum_by_key(
                referral_rewards, "customer_id", "referral_cashback", "referral"
            ),
            sum_by_key(
                partner_rewards, "customer_id", "cashback_amount", "partner_referral"
            ),
        ]
    )
    accounts = read_table("app_customers").selectExpr("id AS customer_id", "iin")
    owners = resolve_code_owners(read_table("loyalty_indicators"))
    priced_events = price_events(read_events(read_table("mark_pages")))
    programme_earnings = [
        sum_by_key(ledger, "cli_code", "cashback_amount", "cashback").join(
            owners, "cli_code"
        ),
        account_totals.join(accounts, "customer_id"),
        payouts(priced_events, "studentiin AS iin", f"{NET_PAYOUT} AS marks"),
    ]
    return (
        union_all(programme_earnings)
        .filter("iin IS NOT NULL")
        .groupBy("iin")
        .agg(
            *[total(name, dtype=REWARD_TOTAL_TYPE).alias(name) for name in _PROGRAMMES]
        )
        .selectExpr(
            "*", f"CAST({' + '.join(_PROGRAMMES)} AS {REWARD_TOTAL_TYPE}) AS total"
        )
    )
