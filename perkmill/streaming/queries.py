"""Queries that replay an input table through a streaming job and return the final result."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from perkmill.referrals.queries import SYNC_RUN_TIME
from perkmill.sources.folders import new_scratch_path
from perkmill.sources.inputs import read_input
from perkmill.streaming.call_order import CallOrderStream
from perkmill.streaming.cashback import LedgerStream, UsageStream
from perkmill.streaming.job import StreamJob
from perkmill.streaming.marks import PageReceiptStream, PayoutStream, UniqueEventStream
from perkmill.streaming.referrals import RewardSyncStream, SettlementStream
from perkmill.streaming.replay import replay
from perkmill.streaming.traffic import PartnerHoursStream, SessionStream
from perkmill.streaming.weather import VenueWeatherStream


def stream_cashback_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ledger from the request stream and return the appended rows."""
    return _run_replay(spark, data_dir, LedgerStream, "request_ts")


def stream_call_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each person's calls by event time and flag those over two minutes out of order."""
    return _run_replay(spark, data_dir, CallOrderStream, "request_id")


def stream_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client's monthly budget usage from the stream of ledger rows."""
    return _run_replay(spark, data_dir, UsageStream)


def stream_partner_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor call traffic and purchase volume per partner and hour."""
    return _run_replay(spark, data_dir, PartnerHoursStream, "request_ts")


def stream_request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each person's calls into shopping sessions."""
    return _run_replay(spark, data_dir, SessionStream, "request_ts")


def stream_marks_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay grade rewards as feed pages arrive."""
    return _run_replay(spark, data_dir, PayoutStream, "fetched_at")


def stream_marks_page_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw feed pages and report the event outcomes for each page."""
    return _run_replay(spark, data_dir, PageReceiptStream, "fetched_at")


def stream_marks_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed events, accepting deliveries up to two days late."""
    return _run_replay(spark, data_dir, UniqueEventStream, "fetched_at")


def stream_referral_sync(
    spark: SparkSession, data_dir: str, run_time: datetime = SYNC_RUN_TIME
) -> DataFrame:
    """Update the reward table as staged referrals arrive."""
    return _run_replay(spark, data_dir, RewardSyncStream, run_time=run_time)


def stream_settlement_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match paid referral rewards with their payouts, and report those unsettled after a week."""
    return _run_replay(
        spark, data_dir, SettlementStream, "IF(kind = 'txn', invitation_date, trn_date)"
    )


def stream_venue_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each venue's weather as readings arrive."""
    return _run_replay(spark, data_dir, VenueWeatherStream)


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job_class: type[StreamJob],
    order_expr: str | None = None,
    **options: Any,
) -> DataFrame:
    inbox = new_scratch_path(spark, "inbox")
    folder = new_scratch_path(spark, "stream")
    job = job_class.from_data(spark, inbox, folder, data_dir, **options)
    replay(job, read_input(spark, data_dir, job.source_table), order_expr)
    return job.result()
