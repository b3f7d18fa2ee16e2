"""Streaming jobs that sync referral rewards and reconcile them with payouts."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.config import REFERRALS, ReferralCodes
from perkmill.operators.keyed import having_key, anti_join, union_all
from perkmill.plans.concurrent import run_concurrently
from perkmill.plans.lineage import materialize, materialize_observed
from perkmill.plans.skew import skew_join
from perkmill.referrals.records import (
    IS_PAID,
    get_reward_transactions,
    get_settled_payouts,
)
from perkmill.referrals.sync import (
    RewardTable,
    compute_earned_rewards,
    get_people_as_of,
)
from perkmill.sources.inputs import read_inputs
from perkmill.sources.loads import generate_load_name
from perkmill.sources.tables import AppendTable, SnapshotTable
from perkmill.streaming.job import StreamJob

_PEOPLE_SCHEMA = "iin string, name string, cli_code string, has_client_row boolean"
_RECORD_SCHEMA = "trn_id string, time timestamp_ntz, is_reward boolean, day int"
_REWARD_SCHEMA = "trn_id string, invitation_date timestamp_ntz"
_MATCH_SCHEMA = f"{_REWARD_SCHEMA}, trn_date timestamp_ntz, settled boolean"
_REWARD_KEY = ["trn_id", "invitation_date"]


class RewardSyncStream(StreamJob):
    """Merges staged referrals into the reward table as they arrive, in any order.

    Each batch runs as of ``run_time``, which defaults to the current time. The client snapshot is
    computed once per day rather than per batch.
    """

    source_table = "partner_referrals"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        customers: DataFrame,
        client_records: DataFrame,
        rewards: DataFrame,
        run_time: datetime | None = None,
        codes: ReferralCodes = REFERRALS,
    ):
        super().__init__(spark, inbox, folder)
        self.customers = customers
        self.client_records = client_records
        self.run_time = run_time
        self.codes = codes
        self.rewards = RewardTable(spark, f"{folder}/rewards")
        self.rewards.start_with(rewards)
        self.people = SnapshotTable(spark, f"{folder}/people", _PEOPLE_SCHEMA)

    @classmethod
    def static_inputs(cls, spark: SparkSession, data_dir: str) -> list:
        return read_inputs(
            spark, data_dir, "app_customers", "client_records", "partner_rewards"
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        now = self.run_time or datetime.now(timezone.utc)
        earned = compute_earned_rewards(
            batch_df, self.customers, self._people_on(now.date()), self.codes
        )
        self.rewards.merge(earned, now, within=batch_df.selectExpr("id AS orig_id"))

    def result(self) -> DataFrame:
        return self.rewards.read()

    def _people_on(self, as_of_date: date) -> DataFrame:
        if not any(
            name.startswith(str(as_of_date)) for name in self.people.load_names()[-1:]
        ):
            people = get_people_as_of(self.customers, self.client_records, as_of_date)
            self.people.append(people, generate_load_name(str(as_of_date)))
        return self.people.read()


class SettlementStream(StreamJob):
    """Matches paid rewards with the payouts that settle them within ``days`` days.

    Matches are appended to ``decided`` immediately. Unmatched rewards stay in ``waiting`` until a
    reward or payout timestamp passes their deadline, and are then appended as unsettled. There is
    no watermark: an arbitrarily late payout still adds a match, overriding the unsettled row.

    The ``seen`` table is bucketed by day range. A batch reads only the buckets within ``days`` of
    each of its records, so a late record scans its surrounding weeks rather than all later history.
    """

    source_table = "referral_records"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        days: int = 7,
        codes: ReferralCodes = REFERRALS,
    ):
        super().__init__(spark, inbox, folder)
        self.days = days
        self.codes = codes
        self.decided = AppendTable(spark, f"{folder}/settlements", _MATCH_SCHEMA)
        self.waiting = SnapshotTable(spark, f"{folder}/waiting", _REWARD_SCHEMA)
        self.seen = AppendTable(
            spark, f"{folder}/seen", _RECORD_SCHEMA, bucket_by="day"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        rewards = (
            get_reward_transactions(df)
            .filter(IS_PAID)
            .selectExpr("trn_id", "invitation_date AS time")
        )
        payouts = get_settled_payouts(df, self.codes).selectExpr(
            "trn_id", "trn_date AS time"
        )
        records = rewards.selectExpr("*", "true AS is_reward").union(
            payouts.selectExpr("*", "false")
        )
        return records.dropna().selectExpr("*", "unix_date(to_date(time)) AS day")

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        committed = self.seen.load_names()
        records, metrics = materialize_observed(
            batch_df, "records", last="string(max(time))"
        )
        if batch_name in committed or metrics["last"] is None:
            return
        lookup_days = records.selectExpr(
            f"explode(sequence(day - {self.days}, day + {self.days})) AS day"
        )
        existing_df = having_key(
            self.seen.read_around(lookup_days), records, ["trn_id"]
        )
        new_df = materialize(
            records.distinct().join(existing_df, records.columns, "left_anti"), "new"
        )
        matches = materialize(self._new_matches(new_df, existing_df), "matches")
        open_rewards = union_all(
            [_select_rewards(new_df), *map(self.waiting.read, committed[-1:])]
        )
        unmatched = materialize(
            anti_join(open_rewards, matches, _REWARD_KEY), "unmatched"
        )
        is_overdue = f"invitation_date < timestamp_ntz'{metrics['last']}' - INTERVAL {self.days} DAYS"
        unsettled = unmatched.filter(is_overdue).withColumn("settled", F.lit(False))
        run_concurrently(
            self.spark,
            lambda: self.decided.append(union_all([matches, unsettled]), batch_name),
            lambda: self.waiting.append(
                unmatched.filter(f"NOT {is_overdue}"), batch_name
            ),
        )
        # This write commits the batch, so a retry after an earlier failure produces the same rows.
        self.seen.append(new_df, batch_name)

    def result(self) -> DataFrame:
        """Return stored matches, plus all other rewards (including pending ones) as unsettled."""
        decided = self.decided.read()
        matches = decided.filter("settled")
        pending = map(self.waiting.read, self.seen.load_names()[-1:])
        unsettled = union_all([decided.filter("NOT settled"), *pending])
        unmatched = anti_join(unsettled, matches, _REWARD_KEY)
        return matches.unionByName(
            unmatched.withColumn("settled", F.lit(False)).distinct()
        )

    def _new_matches(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        records = union_all([new_df.withColumn("is_new", F.lit(True)), existing_df])
        payouts = records.filter("NOT is_reward").selectExpr(
            "trn_id", "time AS trn_date", "is_new AS is_new_payout"
        )
        deadline = f"invitation_date + INTERVAL {self.days} DAYS"
        return (
            skew_join(_select_rewards(records, "is_new"), payouts, "trn_id", "inner")
            .filter(
                f"(is_new OR is_new_payout) AND trn_date BETWEEN invitation_date AND {deadline}"
            )
            .selectExpr(*_REWARD_KEY, "trn_date", "true AS settled")
        )


def _select_rewards(records: DataFrame, *extra_cols: str) -> DataFrame:
    return records.filter("is_reward").selectExpr(
        "trn_id", "time AS invitation_date", *extra_cols
    )
