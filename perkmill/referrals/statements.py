"""Publish the reward history as a persistent catalog view and build customer statements from it.

The catalog stores views as SQL text, so ``history.build_reward_history`` is reimplemented here in
SQL. The view references directories rather than files, so each merge is visible once committed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkmill.config import REFERRALS, ReferralCodes, RewardStatus
from perkmill.functions.money import total
from perkmill.referrals.history import HISTORY_SCHEMA, MAX_NAME_LENGTH
from perkmill.referrals.records import IS_PAID
from perkmill.referrals.sync import (
    RewardTable,
    compute_earned_rewards,
    get_people_as_of,
)
from perkmill.sources.folders import new_scratch_path
from perkmill.sources.inputs import input_path, parquet_relation_sql, read_inputs

_TOTAL_STATUSES = {
    "paid": RewardStatus.PAID,
    "waiting": RewardStatus.WAITING,
    "payable": RewardStatus.PAYABLE,
}


class RewardHistoryView:
    """Catalog view over the referral records in ``data_dir`` and the reward table at ``target``.

    The view is registered as ``name`` in the session's catalog. With a metastore, it persists
    after the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target: str,
        name: str,
        codes: ReferralCodes = REFERRALS,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.rewards = RewardTable(spark, target)
        self.name = name
        self.codes = codes

    def publish(self) -> None:
        """Create or replace the view. A new reward table is seeded from ``partner_rewards``."""
        self.rewards.start_with(
            *read_inputs(self.spark, self.data_dir, "partner_rewards")
        )
        records_sql, lookups_sql = (
            parquet_relation_sql(self.spark, input_path(self.data_dir, table))
            for table in ("referral_records", "lookup_entries")
        )
        query = _build_history_sql(
            records_sql, f"({self.rewards.as_sql()})", lookups_sql, self.codes
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER({_text(self.name)}) AS {query}"
        )

    def merge(self, run_time: datetime) -> None:
        """Atomically merge the rewards earned by the referrals in ``data_dir``."""
        referrals, customers, clients = read_inputs(
            self.spark,
            self.data_dir,
            "partner_referrals",
            "app_customers",
            "client_records",
        )
        people = get_people_as_of(customers, clients, run_time.date())
        self.rewards.merge(
            compute_earned_rewards(referrals, customers, people, self.codes), run_time
        )

    def statements(self, reader_session: SparkSession | None = None) -> DataFrame:
        """Write and return a snapshot of the view's totals per beneficiary and programme.

        The view is queried through ``reader_session`` if one is given.
        """
        status_totals = [
            total(
                "referral_cashback", f"loyalty_status = {status:d}", "decimal(32,3)"
            ).alias(name)
            for name, status in _TOTAL_STATUSES.items()
        ]
        totals = (
            (reader_session or self.spark)
            .table(self.name)
            .filter("customer_id_hi IS NOT NULL")
            .groupBy("customer_id_hi", "ref_type")
            .agg(
                F.expr("count(*) AS entries"),
                *status_totals,
                F.expr("max(created_at) AS latest"),
            )
        )
        path = new_scratch_path(self.spark, "statements")
        totals.write.parquet(path)
        return self.spark.read.schema(totals.schema).parquet(path)


def _build_history_sql(
    records_sql: str, rewards_sql: str, lookups_sql: str, codes: ReferralCodes
) -> str:
    invitation = _text(codes.invitation_type)
    activation = _text(codes.activation_type)
    schema = StructType.fromDDL(HISTORY_SCHEMA)
    casts = ", ".join(
        f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
    )
    return f"""
        WITH links AS (SELECT * FROM {records_sql} WHERE kind = 'link' AND NOT is_error),
        keyed_links AS (
            SELECT DISTINCT trn_id AS link_id, side.* FROM links
            LATERAL VIEW stack(2, customer_id_hi || ' ' || customer_id, NULL,
                                  string(customer_id), fio_agent) side AS link_key, agent
            WHERE link_key IS NOT NULL),
        paid AS (
            SELECT DISTINCT trn_id, cust_id, cust_id_2, refer_type, invitation_date,
                   referral_cashback, loyalty_status, fio,
                   CASE refer_type WHEN {activation} THEN string(cust_id)
                                   WHEN {invitation} THEN cust_id || ' ' || cust_id_2
                   END AS link_key
            FROM {records_sql} WHERE kind = 'txn' AND {IS_PAID}),
        payable AS (
            SELECT cust_id AS customer_id_hi, cust_id_2 AS customer_id, refer_type,
                   NULL AS change_date, invitation_date, referral_cashback, loyalty_status,
                   trn_id AS reward_id, coalesce(link_id, trn_id) AS trn_id,
                   IF(refer_type = {activation}, agent, fio) AS fio,
                   {_text(codes.own_origin)} AS ref_type
            FROM {_build_skew_left_join_sql("paid", "keyed_links", "link_key", ["link_id", "agent"])}
            UNION ALL
            SELECT customer_id, customer_id, string(loyalty_status), change_date, NULL,
                   cashback_amount, loyalty_status, trn_id, trn_id,
                   left(referal_name, {MAX_NAME_LENGTH}), {_text(codes.partner_origin)}
            FROM {rewards_sql}),
        payouts AS (
            SELECT DISTINCT merchant_id AS reward_id, struct(trn_date, etn_count, pan_number) payout
            FROM {records_sql}
            WHERE kind = 'settlement' AND rrn = {_text(codes.settled_rrn)}
              AND status = {_text(codes.settled_status)}),
        pending AS (
            SELECT trn_id, created_at, side.* FROM links
            LATERAL VIEW stack(2,
                {invitation}, is_cashback_f_invite, customer_id_hi, customer_id, fio_referral,
                {activation}, is_cashback_f_activate_etn, customer_id, customer_id_hi, fio_agent
            ) side AS owed_type, rewarded, beneficiary, other, other_name
            WHERE NOT rewarded)
        SELECT DISTINCT {casts} FROM (
            SELECT customer_id_hi, customer_id, refer_type,
                   coalesce(change_date, payout.trn_date, invitation_date) AS created_at,
                   referral_cashback, loyalty_status, trn_id, payout.etn_count, payout.pan_number,
                   fio, ref_type
            FROM {_build_skew_left_join_sql("payable", "payouts", "reward_id", ["payout"])}
            UNION ALL
            SELECT beneficiary, other, code, created_at, referral_cashback,
                   {RewardStatus.PAYABLE:d}, trn_id, NULL, NULL, other_name,
                   {_text(codes.own_origin)}
            FROM pending LEFT JOIN {lookups_sql} ON kind = 'referral_type' AND code = owed_type)"""


def _build_skew_left_join_sql(
    left: str, right: str, key: str, columns: Sequence[str]
) -> str:
    """Build a left join as the union of an inner join and an anti join.

    This lets Spark split a skewed join key on either side.
    """
    nulls = ", ".join("NULL" for _ in columns)
    right_keys = f"(SELECT DISTINCT {key} FROM {right})"
    on_clause = f"ON {left}.{key} = {right}.{key}"
    return f"""(
        SELECT {left}.*, {", ".join(columns)} FROM {left} JOIN {right} {on_clause}
        UNION ALL
        SELECT *, {nulls} FROM {left} ANTI JOIN {right_keys} {right} {on_clause})"""


def _text(value: str) -> str:
    """Escape ``value`` as a SQL string literal, since view definitions cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
