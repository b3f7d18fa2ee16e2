"""Periodic loyalty snapshots: each person's client code, tier and personal rates.

Rows with the same ``iin`` and ``report_date`` are exact duplicates. After deduplication a person
has at most one row per calendar day, so per-person window partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.text import with_null_label
from perkmill.operators.keyed import first_per_key, last_per_key, get_rows_to_upsert
from perkmill.sources.schemas import INPUT_SCHEMAS
from perkmill.sources.tables import KeyedTable

_SNAPSHOT_WINDOW = "OVER (PARTITION BY iin ORDER BY report_date)"


class CurrentIndicators(KeyedTable):
    """A stored table of each person's latest snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, INPUT_SCHEMAS["loyalty_indicators"], ["iin"], bucket_by="iin"
        )

    def merge(self, snapshots_df: DataFrame) -> None:
        """Upsert snapshots of any date. An older snapshot never overwrites a newer one."""
        self.upsert(
            get_rows_to_upsert(
                snapshots_df, self.read(matching=snapshots_df), ["iin"], ["report_date"]
            )
        )


def get_latest_indicators(indicators_df: DataFrame) -> DataFrame:
    """Return each person's latest snapshot, without filling nulls from older snapshots."""
    return last_per_key(indicators_df, ["iin"], ["report_date"])


def resolve_code_owners(indicators_df: DataFrame) -> DataFrame:
    """Return the latest ``iin`` and tier per client code, breaking ties by lowest ``iin``."""
    with_code_df = indicators_df.filter("cli_code IS NOT NULL").select(
        "cli_code", "iin", "report_date", "loyalty_category"
    )
    return first_per_key(with_code_df, ["cli_code"], ["-unix_date(report_date)", "iin"])


def build_validity_intervals(indicators_df: DataFrame) -> DataFrame:
    """Collapse a person's consecutive snapshots with the same client code and tier into intervals.

    Each interval ends the day before the next begins; the last one is open-ended (SCD Type 2).
    """
    state_sql = "struct(cli_code, loyalty_category)"
    return (
        indicators_df.select("iin", "report_date", "cli_code", "loyalty_category")
        .distinct()
        .selectExpr(
            "*",
            f"{state_sql} IS DISTINCT FROM lag({state_sql}) {_SNAPSHOT_WINDOW} AS starts_run",
            f"row_number() {_SNAPSHOT_WINDOW} AS position",
            "count(*) OVER (PARTITION BY iin) AS all_snapshots",
        )
        .filter("starts_run")
        .selectExpr(
            "iin",
            "report_date AS valid_from",
            f"date_sub(lead(report_date) {_SNAPSHOT_WINDOW}, 1) AS valid_to",
            "cli_code",
            "loyalty_category",
            f"coalesce(lead(position) {_SNAPSHOT_WINDOW}, all_snapshots + 1) - position AS snapshots",
        )
    )


def compute_tier_transitions(indicators_df: DataFrame) -> DataFrame:
    """Count people per snapshot date and tier transition, with their share of the source tier."""
    return (
        indicators_df.select(
            "iin", "report_date", with_null_label("loyalty_category").alias("to_tier")
        )
        .distinct()
        .withColumn("from_tier", F.expr(f"lag(to_tier, 1, '(new)') {_SNAPSHOT_WINDOW}"))
        .groupBy("report_date", "from_tier", "to_tier")
        .agg(F.expr("count(*) AS people"))
        .selectExpr(
            "*",
            "people / sum(people) OVER (PARTITION BY report_date, from_tier) AS share",
        )
    )
