"""Referral jobs exposed as queries over a data directory. Jobs that write use scratch storage."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from perkmill.referrals import network, reports, sync
from perkmill.referrals.history import publish_history, build_reward_history
from perkmill.referrals.statements import RewardHistoryView
from perkmill.sources.folders import new_scratch_path
from perkmill.sources.inputs import read_input, read_inputs
from perkmill.sources.lookups import Lookups

SYNC_RUN_TIME = datetime(2025, 10, 18)


def referral_sync(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SYNC_RUN_TIME,
    target: str | None = None,
) -> DataFrame:
    """Upsert both parties' rewards into the table at ``target`` and return the full table.

    If the table does not exist, it is initialized from ``partner_rewards`` in ``data_dir``.
    """
    table = sync.RewardTable(spark, target or new_scratch_path(spark, "rewards"))
    table.start_with(read_input(spark, data_dir, "partner_rewards"))
    table.merge(_load_earned_rewards(spark, data_dir, run_time), run_time)
    return table.read()


def referral_sync_changes(
    spark: SparkSession, data_dir: str, run_time: datetime = SYNC_RUN_TIME
) -> DataFrame:
    """Preview the inserts and updates of the next merge without writing anything."""
    existing = read_input(spark, data_dir, "partner_rewards")
    earned = _load_earned_rewards(spark, data_dir, run_time)
    return sync.describe_changes(
        sync.compute_reward_changes(earned, existing, run_time)
    )


def referral_unrewarded(
    spark: SparkSession, data_dir: str, run_time: datetime = SYNC_RUN_TIME
) -> DataFrame:
    """List the parties to partner referrals who receive no reward, with the reason."""
    referrals = read_input(spark, data_dir, "partner_referrals")
    return sync.find_unrewarded_sides(
        referrals, _load_people(spark, data_dir, run_time)
    )


def referral_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish paid, pending and partner rewards as the view ``referral_history``."""
    return publish_history(
        build_reward_history(
            *_read_reward_inputs(spark, data_dir), Lookups.read(spark, data_dir)
        )
    )


def referral_statements(
    spark: SparkSession, data_dir: str, run_time: datetime = SYNC_RUN_TIME
) -> DataFrame:
    """Build customer statements from the history view before a merge and, in a new session, after.

    The view is backed by a scratch reward table, so it is dropped at the end.
    """
    view_name = f"referral_history_{uuid.uuid4().hex}"
    view = RewardHistoryView(
        spark, data_dir, new_scratch_path(spark, "rewards"), view_name
    )
    view.publish()
    try:
        before = view.statements().selectExpr("'before' AS phase", "*")
        view.merge(run_time)
        return before.union(
            view.statements(spark.newSession()).selectExpr("'after'", "*")
        )
    finally:
        spark.sql(f"DROP VIEW {view_name}")


def referral_amounts_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the outstanding referral rewards for each customer."""
    return reports.compute_amounts_due(
        *_read_reward_inputs(spark, data_dir), Lookups.read(spark, data_dir)
    )


def referral_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rewards of both programmes with the settled payouts."""
    return reports.reconcile_payouts(*_read_reward_inputs(spark, data_dir))


def referral_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from invitation to reward and payout for each weekly cohort."""
    return reports.compute_weekly_funnel(_read_referral_records(spark, data_dir))


def referral_top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 agents in each partner programme."""
    return reports.get_top_agents(read_input(spark, data_dir, "partner_referrals"))


def referral_invitee_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invited customers' spend in their first 30 days."""
    other_inputs = read_inputs(
        spark, data_dir, "app_customers", "loyalty_indicators", "cashback_ledger"
    )
    return reports.compute_invitee_value(
        _read_referral_records(spark, data_dir), *other_inputs
    )


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every invited customer to the root of their referral chain."""
    return network.build_sponsor_chains(_read_referral_records(spark, data_dir))


def referral_downline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each inviter's direct and indirect referrals."""
    return network.compute_downlines(_read_referral_records(spark, data_dir))


def referral_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people into networks connected by referrals from either programme."""
    other_inputs = read_inputs(spark, data_dir, "partner_referrals", "app_customers")
    return network.find_referral_networks(
        _read_referral_records(spark, data_dir), *other_inputs
    )


def referral_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers whose invitations form cycles."""
    return network.find_referral_rings(_read_referral_records(spark, data_dir))


def referral_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score inviter influence with PageRank over invitee-to-inviter edges."""
    return network.compute_influence_scores(_read_referral_records(spark, data_dir))


def _read_referral_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "referral_records")


def _read_reward_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "referral_records", "partner_rewards")


def _load_people(spark: SparkSession, data_dir: str, run_time: datetime) -> DataFrame:
    customers, records = read_inputs(spark, data_dir, "app_customers", "client_records")
    return sync.get_people_as_of(customers, records, run_time.date())


def _load_earned_rewards(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    referrals, customers = read_inputs(
        spark, data_dir, "partner_referrals", "app_customers"
    )
    return sync.compute_earned_rewards(
        referrals, customers, _load_people(spark, data_dir, run_time)
    )
