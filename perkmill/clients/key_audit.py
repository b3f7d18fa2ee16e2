"""Uniqueness and referential integrity checks on join keys, to be run before the reward jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from perkmill.operators.keyed import union_all


def audit_keys(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per check, with counts of checked rows, null-key rows and violations.

    ``read_table`` returns an input table by name. A row with a null key is never a violation.
    """
    indicators_df = read_table("loyalty_indicators")
    referrals_df = read_table("partner_referrals")
    clients_df = read_table("client_records").filter("kind = 'client'")
    tiers_df = read_table("lookup_entries").filter("kind = 'tier'").select("code")
    checks = {
        "indicator_key": count_duplicate_keys(indicators_df, "iin", "report_date"),
        "customer_iin": count_duplicate_keys(read_table("app_customers"), "iin"),
        "referral_id": count_duplicate_keys(referrals_df, "id"),
        "client_key": count_duplicate_keys(clients_df, "id", "dep_id"),
        "request_person": count_orphan_keys(
            read_table("cashback_requests"), "iin", indicators_df.select("iin")
        ),
        "ledger_client": count_orphan_keys(
            read_table("cashback_ledger"), "cli_code", indicators_df.select("cli_code")
        ),
        "indicator_tier": count_orphan_keys(
            indicators_df, "loyalty_category", tiers_df
        ),
        "reward_referral": count_orphan_keys(
            read_table("partner_rewards"), "orig_id", referrals_df.select("id")
        ),
    }
    return union_all(
        counts_df.selectExpr(f"'{name}' AS check_name", "*")
        for name, counts_df in checks.items()
    )


def count_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Count every row after the first for each key as a violation."""
    null_condition = " OR ".join(f"{key} IS NULL" for key in keys)
    return _summarise_check(
        df.groupBy(*keys).count(), null_condition, violations="count - 1"
    )


def count_orphan_keys(df: DataFrame, key: str, reference_df: DataFrame) -> DataFrame:
    """Count rows whose ``key`` is missing from the single-column ``reference_df`` as violations."""
    reference_keys_df = (
        reference_df.toDF(key).distinct().selectExpr(key, "true AS present")
    )
    key_counts_df = df.groupBy(key).count().join(reference_keys_df, key, "left")
    return _summarise_check(
        key_counts_df, f"{key} IS NULL", violations="IF(present, 0, count)"
    )


def _summarise_check(
    key_counts_df: DataFrame, null_condition: str, violations: str
) -> DataFrame:
    return key_counts_df.selectExpr(
        "coalesce(sum(count), 0) AS checked_rows",
        f"coalesce(sum(IF({null_condition}, count, 0)), 0) AS null_rows",
        f"coalesce(sum(IF({null_condition}, 0, {violations})), 0) AS violations",
    )
