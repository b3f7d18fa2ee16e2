"""App accounts. One person may hold several accounts, each of which earns referral rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.text import full_name

_NAME_PARTS = ("last_name", "first_name", "middle_name")


def find_duplicate_accounts(
    customers_df: DataFrame, referrals_df: DataFrame
) -> DataFrame:
    """Return people with multiple accounts, with counts of their name variants and referrals."""
    normalised_name_sql = ", ".join(
        f"lower(trim(coalesce({part}, '')))" for part in _NAME_PARTS
    )
    duplicates_df = (
        customers_df.filter("iin IS NOT NULL")
        .withColumn("full_name", full_name())
        .groupBy("iin")
        .agg(
            F.expr("count(*) AS accounts"),
            F.expr("min(id) AS first_id"),
            F.expr("min_by(full_name, id) AS full_name"),
            F.expr(f"count(DISTINCT {normalised_name_sql}) AS name_variants"),
        )
        .filter("accounts > 1")
    )
    referral_counts_df = (
        referrals_df.selectExpr("id", "explode(array(agent_iin, referral_iin)) AS iin")
        .groupBy("iin")
        .agg(F.expr("count(DISTINCT id) AS referrals"))
    )
    return duplicates_df.join(referral_counts_df, "iin", "left").fillna(
        0, subset=["referrals"]
    )
