"""Combined history of paid, pending and partner referral rewards, as displayed in the app."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.config import REFERRALS, ReferralCodes, RewardStatus
from perkmill.operators.keyed import union_all, skew_left_join
from perkmill.referrals.records import (
    IS_PAID,
    get_valid_links,
    get_reward_transactions,
    get_settled_payouts,
)
from perkmill.sources.lookups import Lookups
from perkmill.sources.schemas import conform_to_schema

HISTORY_SCHEMA = """
    customer_id_hi bigint, customer_id bigint, refer_type string, created_at timestamp_ntz,
    referral_cashback decimal(22,3), loyalty_status smallint, trn_id string,
    etn_count decimal(22,6), pan_number string, fio string, ref_type string"""

MAX_NAME_LENGTH = 200


def build_reward_history(
    records: DataFrame,
    rewards: DataFrame,
    lookups: Lookups,
    codes: ReferralCodes = REFERRALS,
) -> DataFrame:
    """Build the deduplicated reward history of both programmes, with one row per reward and payout.

    ``customer_id_hi`` is the beneficiary; ``customer_id`` and ``fio`` identify the counterparty.
    """
    own_origin = F.lit(codes.own_origin)
    partner_origin = F.lit(codes.partner_origin)
    payable = union_all(
        [
            _paid_reward_history(records, codes).withColumn("ref_type", own_origin),
            _partner_reward_history(rewards).withColumn("ref_type", partner_origin),
        ]
    )
    payouts = (
        get_settled_payouts(records, codes)
        .withColumnRenamed("trn_id", "reward_id")
        .distinct()
    )
    with_payouts = skew_left_join(payable, payouts, ["reward_id"]).withColumn(
        "created_at", F.coalesce("change_date", "trn_date", "invitation_date")
    )
    pending = pending_rewards(get_valid_links(records), lookups, codes).withColumn(
        "ref_type", own_origin
    )
    return conform_to_schema(
        union_all([with_payouts, pending]), HISTORY_SCHEMA
    ).distinct()


def publish_history(
    history: DataFrame, view_name: str = "referral_history"
) -> DataFrame:
    """Create or replace the temporary view ``view_name`` from the history and return the view."""
    history.createOrReplaceTempView(view_name)
    return history.sparkSession.table(view_name)


def pending_rewards(
    links: DataFrame, lookups: Lookups, codes: ReferralCodes = REFERRALS
) -> DataFrame:
    """Return one history row for each side of a link whose rewarded flag is explicitly false.

    ``is_activation`` is true for the invitee's reward and false for the inviter's. Type and amount
    are null when the type is missing from the lookup table.
    """
    unrewarded = links.selectExpr(
        "trn_id",
        "created_at",
        f"{RewardStatus.PAYABLE:d}S AS loyalty_status",
        """stack(2, false, inviter_rewarded, inviter, invitee, fio_referral,
                    true, invitee_rewarded, invitee, inviter, fio_agent)
           AS (is_activation, rewarded, customer_id_hi, customer_id, fio)""",
    ).filter("NOT rewarded")
    reward_type = F.when(F.expr("is_activation"), codes.activation_type).otherwise(
        codes.invitation_type
    )
    amounts = lookups.of(
        "referral_type", "code", "code AS refer_type", "referral_cashback"
    )
    return lookups.attach(
        unrewarded.withColumn("code", reward_type), amounts, "code"
    ).drop("code")


def _paid_reward_history(records: DataFrame, codes: ReferralCodes) -> DataFrame:
    """Build history rows for paid rewards, using each matching link's ID as ``trn_id``.

    An invitation reward matches the links between its two parties; an activation reward matches all
    links whose invitee is its beneficiary. ``link_key`` encodes both cases, so one join is enough.
    """
    links = (
        get_valid_links(records)
        .filter("invitee IS NOT NULL")
        .selectExpr(
            "trn_id AS link_id",
            """stack(2, nvl2(inviter, array(inviter, invitee), NULL), NULL,
                        array(invitee), fio_agent) AS (link_key, fio_agent)""",
        )
        .distinct()
    )
    reward_type = F.col("refer_type")
    is_activation = reward_type == codes.activation_type
    link_key = F.when(is_activation, F.array("cust_id")).when(
        reward_type == codes.invitation_type, F.array("cust_id", "cust_id_2")
    )
    txns = get_reward_transactions(records).filter(IS_PAID).distinct()
    keyed_txns = txns.withColumns(
        {"link_key": link_key, "is_activation": is_activation}
    )
    return skew_left_join(keyed_txns, links, ["link_key"]).selectExpr(
        "cust_id AS customer_id_hi",
        "cust_id_2 AS customer_id",
        "refer_type",
        "invitation_date",
        "referral_cashback",
        "loyalty_status",
        "trn_id AS reward_id",
        "coalesce(link_id, trn_id) AS trn_id",
        "IF(is_activation, fio_agent, fio) AS fio",
    )


def _partner_reward_history(rewards: DataFrame) -> DataFrame:
    """Build partner history rows, with the beneficiary in both ID columns and status as the type."""
    return rewards.selectExpr(
        "customer_id AS customer_id_hi",
        "customer_id",
        "string(loyalty_status) AS refer_type",
        "change_date",
        "cashback_amount AS referral_cashback",
        "loyalty_status",
        "trn_id AS reward_id",
        "trn_id",
        f"left(referal_name, {MAX_NAME_LENGTH}) AS fio",
    )
