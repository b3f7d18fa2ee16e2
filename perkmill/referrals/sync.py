"""Compute rewards for both sides of each partner referral and upsert them into the reward table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.clients.records import get_clients_as_of
from perkmill.config import REFERRALS, ReferralCodes, RewardStatus
from perkmill.functions.money import MONEY
from perkmill.functions.text import full_name, deterministic_uuid
from perkmill.functions.times import ntz_literal
from perkmill.operators.keyed import with_match_flag
from perkmill.plans.skew import skew_join
from perkmill.sources.schemas import INPUT_SCHEMAS
from perkmill.sources.tables import KeyedTable

REWARD_KEY = ("orig_id", "customer_id")

_PAID_OR_IN_PAYMENT = f"IN ({RewardStatus.PAID:d}, {RewardStatus.IN_PAYMENT:d})"
_STATUS_EXPR = f"""
    CASE WHEN delivery THEN {RewardStatus.PAYABLE:d}S
         WHEN NOT delivery THEN {RewardStatus.CANCELLED:d}S
         ELSE {RewardStatus.WAITING:d}S
    END"""


class RewardTable(KeyedTable):
    """Table of partner rewards. Each row is identified by its immutable ``trn_id``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = INPUT_SCHEMAS["partner_rewards"]
        super().__init__(
            spark, path, schema, ["orig_id", "trn_id"], bucket_by="orig_id"
        )

    def merge(
        self, earned: DataFrame, run_time: datetime, within: DataFrame | None = None
    ) -> None:
        """Idempotently upsert the result of :func:`compute_earned_rewards` in a single load.

        For a small merge, pass the referrals' ``orig_id`` values in ``within`` to read only the
        matching buckets.
        """
        self.upsert(
            compute_reward_changes(earned, self.read(matching=within), run_time)
        )


def get_people_as_of(
    customers: DataFrame, client_records: DataFrame, as_of: date
) -> DataFrame:
    """Return each app account holder's ``name`` and bank client status on the ``as_of`` date.

    If a person has multiple names or client codes, the minimum is used for determinism.
    """
    names = (
        customers.filter("iin IS NOT NULL")
        .groupBy("iin")
        .agg(F.min(full_name()).alias("name"))
    )
    return names.join(get_clients_as_of(client_records, as_of), "iin", "left")


def compute_earned_rewards(
    referrals: DataFrame,
    customers: DataFrame,
    people: DataFrame,
    codes: ReferralCodes = REFERRALS,
) -> DataFrame:
    """Return one reward per referral and account on either side, with the counterparty's name.

    Both parties must have an account, and the beneficiary must be a bank client. Self-referrals
    earn only the agent reward. ``people`` is the result of :func:`get_people_as_of`.
    """
    sides = _explode_referral_sides(referrals, codes).filter(
        "side = 'agent' OR iin != other_iin"
    )
    counterparties = people.selectExpr("iin AS other_iin", "name AS referal_name")
    clients = people.filter("has_client_row").select("iin", "cli_code")
    accounts = customers.selectExpr("iin", "id AS customer_id")
    named_sides = skew_join(sides, counterparties, "other_iin", "inner")
    eligible = skew_join(
        named_sides, skew_join(accounts, clients, "iin", "inner"), "iin", "inner"
    )
    event_type = F.when(F.expr("side = 'agent'"), codes.agent_event).otherwise(
        codes.referred_event
    )
    return eligible.select(
        *REWARD_KEY,
        "cli_code",
        "referal_name",
        event_type.alias("event_type_name"),
        F.expr(f"CAST({codes.partner_reward} AS {MONEY}) AS cashback_amount"),
        F.expr(f"{_STATUS_EXPR} AS loyalty_status"),
    )


def compute_reward_changes(
    earned: DataFrame, existing: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the rows to upsert, each with the row it replaces, if any, in the ``old`` struct.

    An existing reward is updated only if its status differs, treating paid and in-payment as
    payable. Its ID, event type and amount are preserved.
    """
    old_rows = existing.selectExpr(*REWARD_KEY, "struct(*) AS old")
    normalized_status = f"IF(old.loyalty_status {_PAID_OR_IN_PAYMENT}, {RewardStatus.PAYABLE:d}, old.loyalty_status)"
    return (
        earned.join(old_rows, list(REWARD_KEY), "left")
        .filter(f"{normalized_status} IS DISTINCT FROM loyalty_status")
        .withColumns(
            {
                "trn_id": F.coalesce("old.trn_id", deterministic_uuid(*REWARD_KEY)),
                "change_date": ntz_literal(run_time),
                "event_type_name": F.coalesce("old.event_type_name", "event_type_name"),
                "cashback_amount": F.coalesce("old.cashback_amount", "cashback_amount"),
            }
        )
    )


def describe_changes(changes: DataFrame) -> DataFrame:
    """Format :func:`compute_reward_changes` as a merge preview, flagging payment reversals."""
    return changes.selectExpr(
        *REWARD_KEY,
        "nvl2(old, 'update', 'insert') AS change_kind",
        "old.loyalty_status AS old_status",
        "loyalty_status AS new_status",
        "old.cli_code AS old_cli_code",
        "cli_code AS new_cli_code",
        "cashback_amount",
        f"(old.loyalty_status {_PAID_OR_IN_PAYMENT}) IS TRUE AS undoes_payment",
    )


def find_unrewarded_sides(
    referrals: DataFrame, people: DataFrame, codes: ReferralCodes = REFERRALS
) -> DataFrame:
    """Return the referral sides that earn no reward because of missing data, with the reason."""
    counterparties = people.selectExpr("iin AS other_iin")
    sides = with_match_flag(
        _explode_referral_sides(referrals, codes),
        counterparties,
        ["other_iin"],
        "other_known",
    )
    return (
        skew_join(
            sides, people.selectExpr("iin", "has_client_row", "true AS known"), "iin"
        )
        .selectExpr(
            "orig_id",
            "side",
            "iin",
            """CASE WHEN known IS NULL THEN 'no_own_account'
                    WHEN NOT other_known THEN 'no_other_account'
                    WHEN has_client_row IS NULL THEN 'no_client_version'
                    WHEN NOT has_client_row THEN 'no_client_row'
               END AS reason""",
        )
        .filter("reason IS NOT NULL")
    )


def _explode_referral_sides(referrals: DataFrame, codes: ReferralCodes) -> DataFrame:
    """Explode each referral in the partner programme into an agent row and a referred row."""
    return (
        referrals.filter(F.col("partner_type") == codes.partner_programme)
        .select("id", "agent_iin", "referral_iin", "delivery")
        .distinct()
        .selectExpr(
            "id AS orig_id",
            "delivery",
            """stack(2, 'agent', agent_iin, referral_iin,
                        'referred', referral_iin, agent_iin) AS (side, iin, other_iin)""",
        )
    )
