"""Referral reports: amounts due, payout reconciliation and programme performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.clients.indicators import get_latest_indicators
from perkmill.config import REFERRALS, ReferralCodes, RewardStatus
from perkmill.functions.money import total
from perkmill.functions.times import epoch_micros
from perkmill.ledger.rows import purchases
from perkmill.operators.keyed import having_key, top_n_per_key, union_all
from perkmill.operators.sequences import RunningTotal, with_preceding_totals
from perkmill.plans.lineage import materialize
from perkmill.plans.skew import skew_join
from perkmill.referrals.history import pending_rewards
from perkmill.referrals.records import (
    IS_PAID,
    get_valid_links,
    get_reward_transactions,
    get_settled_payouts,
)
from perkmill.sources.lookups import Lookups

REWARD_TOTAL_TYPE = "decimal(32,3)"

_MICROS_PER_DAY = 86_400_000_000


def compute_amounts_due(
    records: DataFrame,
    rewards: DataFrame,
    lookups: Lookups,
    codes: ReferralCodes = REFERRALS,
) -> DataFrame:
    """Aggregate outstanding in-house and partner rewards per customer."""
    in_house_due = pending_rewards(
        get_valid_links(records).distinct(), lookups, codes
    ).selectExpr(
        "customer_id_hi AS customer_id",
        "is_activation",
        "referral_cashback AS amount",
        "created_at",
    )
    partner_due = rewards.filter(
        f"loyalty_status = {RewardStatus.PAYABLE:d}"
    ).selectExpr(
        "customer_id", "cashback_amount AS amount", "change_date AS created_at"
    )
    return (
        union_all([in_house_due, partner_due])
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(NOT is_activation) AS invitations_due"),
            F.expr("count_if(is_activation) AS activations_due"),
            F.expr("count_if(is_activation IS NULL) AS partner_due"),
            total("amount", dtype=REWARD_TOTAL_TYPE).alias("amount_due"),
            F.expr("min(created_at) AS oldest"),
        )
    )


def reconcile_payouts(
    records: DataFrame, rewards: DataFrame, codes: ReferralCodes = REFERRALS
) -> DataFrame:
    """Reconcile settled payouts against rewards booked as paid, returning one row per reward ID."""
    booked_rewards = union_all(
        [
            get_reward_transactions(records)
            .distinct()
            .withColumnRenamed("referral_cashback", "amount"),
            rewards.withColumnRenamed("cashback_amount", "amount"),
        ]
    ).selectExpr("trn_id", "loyalty_status", "amount", "true AS is_reward")
    payouts = (
        get_settled_payouts(records, codes)
        .distinct()
        .selectExpr("*", "false AS is_reward")
    )
    return (
        union_all([booked_rewards, payouts])
        .filter("trn_id IS NOT NULL")
        .groupBy("trn_id")
        .agg(
            F.expr("count_if(is_reward) AS rewards"),
            F.expr(f"count_if({IS_PAID}) AS paid_rewards"),
            F.expr("count_if(NOT is_reward) AS payouts"),
            total("amount", dtype=REWARD_TOTAL_TYPE).alias("reward_amount"),
            total("etn_count", dtype="decimal(32,6)").alias("etn_total"),
        )
        .selectExpr(
            "*",
            """CASE WHEN rewards = 0 THEN 'stray_payout'
                    WHEN payouts > 1 THEN 'double_payout'
                    WHEN payouts = 1 THEN IF(paid_rewards > 0, 'matched', 'unbooked_payout')
                    ELSE IF(paid_rewards > 0, 'missing_payout', 'not_due')
               END AS verdict""",
        )
    )


def compute_weekly_funnel(
    records: DataFrame, codes: ReferralCodes = REFERRALS
) -> DataFrame:
    """Count activated, rewarded and settled invitations by invitation week."""
    pair_keys = ["inviter", "invitee"]
    invitations = (
        get_valid_links(records)
        .dropna(subset=[*pair_keys, "created_at"])
        .groupBy(*pair_keys)
        .agg(
            F.expr("min(created_at) AS invited_at"),
            F.expr("bool_or(invitee_rewarded) AS active"),
        )
    )
    payouts = (
        get_settled_payouts(records, codes)
        .groupBy("trn_id")
        .agg(F.expr("min(trn_date) AS paid_at"), F.expr("count(*) AS payouts"))
    )
    txns = (
        get_reward_transactions(records)
        .filter(IS_PAID)
        .filter(F.col("refer_type") == codes.invitation_type)
    )
    rewarded_pairs = (
        skew_join(txns, payouts, "trn_id")
        .groupBy(F.expr("cust_id AS inviter"), F.expr("cust_id_2 AS invitee"))
        .agg(
            F.expr("min(paid_at) AS paid_at"),
            F.expr("count(payouts) AS settled_rewards"),
        )
    )
    days_to_payout = (
        epoch_micros("paid_at") - epoch_micros("invited_at")
    ) / _MICROS_PER_DAY
    return (
        invitations.join(rewarded_pairs, pair_keys, "left")
        .groupBy(F.expr("trunc(to_date(invited_at), 'week') AS week_start"))
        .agg(
            F.expr("count(*) AS invitations"),
            F.expr("count_if(active) AS activated"),
            F.expr("count(settled_rewards) AS rewarded"),
            F.expr("count_if(settled_rewards > 0) AS settled"),
            F.avg(days_to_payout).alias("mean_days_to_payout"),
        )
    )


def get_top_agents(referrals: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each programme's top agents by distinct people successfully referred.

    Ties are broken by fewest total referrals, then by IIN.
    """
    agent_stats = (
        referrals.filter("partner_type IS NOT NULL AND agent_iin != referral_iin")
        .drop("expired")
        .distinct()
        .groupBy("partner_type", "agent_iin")
        .agg(
            F.expr("count(*) AS referrals"),
            F.expr("count_if(delivery) AS delivered"),
            F.expr("count_if(NOT delivery) AS failed"),
            F.expr("count_if(delivery IS NULL) AS waiting"),
            F.expr("count(DISTINCT IF(delivery, referral_iin, NULL)) AS people_won"),
        )
    )
    ranked = top_n_per_key(
        agent_stats, ["partner_type"], "people_won DESC, referrals, agent_iin", top_n
    )
    return ranked.selectExpr("partner_type", "place", *agent_stats.columns[1:])


def compute_invitee_value(
    records: DataFrame,
    customers: DataFrame,
    indicators: DataFrame,
    ledger: DataFrame,
    window_days: int = 30,
) -> DataFrame:
    """Aggregate invitees' purchases in their first ``window_days`` days, by invitation month.

    Each invitee's totals are the difference between their client's running totals at the end and
    start of the window. This avoids joining invitees to individual purchases, which would fan out
    when many invitees share a client.
    """
    first_invitations = (
        get_valid_links(records)
        .dropna(subset=["invitee", "created_at"])
        .groupBy("invitee")
        .agg(F.expr("min(created_at) AS start"))
        .join(customers.selectExpr("id AS invitee", "iin"), "invitee", "left")
    )
    invitees = materialize(
        skew_join(
            first_invitations, get_latest_indicators(indicators), "iin"
        ).selectExpr(
            "invitee",
            "cli_code",
            "start",
            "trunc(to_date(start), 'month') AS month_start",
        ),
        "invitees",
    )
    window_bounds = invitees.filter("cli_code IS NOT NULL").selectExpr(
        "invitee",
        "cli_code",
        f"stack(2, start, -1, start + INTERVAL {window_days} DAYS, 1) AS (tran_datetime, sign)",
    )
    client_purchases = having_key(purchases(ledger), invitees, ["cli_code"]).selectExpr(
        "cli_code", "tran_datetime", "1 AS purchase", "amount", "cashback_amount"
    )
    running_totals = {
        "purchases": RunningTotal("purchase"),
        "spend": RunningTotal("amount"),
        "cashback": RunningTotal("cashback_amount"),
    }
    timeline = materialize(union_all([client_purchases, window_bounds]), "timeline")
    invitee_totals = (
        with_preceding_totals(timeline, ["cli_code"], ["tran_datetime"], running_totals)
        .filter("invitee IS NOT NULL")
        .groupBy("invitee")
        .agg(
            *[
                F.expr(f"sum(IF(sign > 0, {name}, -{name})) AS {name}")
                for name in running_totals
            ]
        )
    )
    return (
        invitees.join(invitee_totals, "invitee", "left")
        .groupBy("month_start")
        .agg(
            F.expr("count(*) AS invitees"),
            F.expr("count_if(purchases > 0) AS buyers"),
            total("purchases", dtype="bigint").alias("purchases"),
            total("spend").alias("spend"),
            total("cashback").alias("cashback"),
        )
    )
