"""Client jobs exposed as queries over a data folder. Jobs that write use a scratch folder."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from perkmill.clients.accounts import find_duplicate_accounts
from perkmill.clients.indicators import (
    CurrentIndicators,
    compute_tier_transitions,
    build_validity_intervals,
)
from perkmill.clients.key_audit import audit_keys
from perkmill.clients.records import resolve_clients_at_purchase, audit_versions
from perkmill.sources.folders import new_scratch_path
from perkmill.sources.inputs import read_input, read_inputs


def indicators_current(
    spark: SparkSession, data_dir: str, first_load_through: date = date(2025, 8, 31)
) -> DataFrame:
    """Upsert each person's latest snapshot over three loads: initial, incremental and a replay."""
    snapshots_df = read_input(spark, data_dir, "loyalty_indicators")
    initial_filter = f"report_date <= date'{first_load_through}'"
    table = CurrentIndicators(spark, new_scratch_path(spark, "indicators"))
    for load_filter in (initial_filter, f"NOT {initial_filter}", initial_filter):
        table.merge(snapshots_df.filter(load_filter))
    return table.read()


def tier_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the snapshots into validity intervals of each person's tier and client code."""
    return build_validity_intervals(read_input(spark, data_dir, "loyalty_indicators"))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions between consecutive snapshots."""
    return compute_tier_transitions(read_input(spark, data_dir, "loyalty_indicators"))


def client_code_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to the bank client that was valid on the purchase date."""
    return resolve_clients_at_purchase(
        *read_inputs(spark, data_dir, "cashback_requests", "client_records")
    )


def client_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose version history would cause duplicate or missing rewards."""
    return audit_versions(read_input(spark, data_dir, "client_records"))


def customer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List people with multiple app accounts."""
    return find_duplicate_accounts(
        *read_inputs(spark, data_dir, "app_customers", "partner_referrals")
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the uniqueness and referential integrity of the reward jobs' join keys."""
    return audit_keys(partial(read_input, spark, data_dir))
