"""Extract links, transactions and settlements from the in-house referral programme's replica."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.config import REFERRALS, ReferralCodes, RewardStatus

IS_PAID = f"loyalty_status = {RewardStatus.PAID:d}"


def get_valid_links(records: DataFrame) -> DataFrame:
    """Return invitations where ``is_error`` is false, with a rewarded flag for each side."""
    return records.filter("kind = 'link' AND NOT is_error").selectExpr(
        "trn_id",
        "customer_id_hi AS inviter",
        "customer_id AS invitee",
        "created_at",
        "fio_agent",
        "fio_referral",
        "is_cashback_f_invite AS inviter_rewarded",
        "is_cashback_f_activate_etn AS invitee_rewarded",
    )


def get_reward_transactions(records: DataFrame) -> DataFrame:
    """Return reward transactions of any status.

    ``cust_id`` is the beneficiary and ``cust_id_2`` is the counterparty.
    """
    return records.filter("kind = 'txn'").selectExpr(
        "trn_id",
        "cust_id",
        "cust_id_2",
        "refer_type",
        "invitation_date",
        "referral_cashback",
        "loyalty_status",
        "fio",
    )


def get_settled_payouts(
    records: DataFrame, codes: ReferralCodes = REFERRALS
) -> DataFrame:
    """Return settled payouts, keyed by the ``trn_id`` of the corresponding reward."""
    is_settled = (F.col("rrn") == codes.settled_rrn) & (
        F.col("status") == codes.settled_status
    )
    return (
        records.filter("kind = 'settlement'")
        .filter(is_settled)
        .selectExpr("merchant_id AS trn_id", "trn_date", "etn_count", "pan_number")
    )
