"""Shared predicates and filters for ledger rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

IS_ACTIVE = "row_status IS DISTINCT FROM 'D'"
IS_ACCRUAL = "is_return = 0"
IS_REVERSAL = "is_return = 1"

# Columns populated when a row is booked. ``row_status`` stays null until the row is soft-deleted.
BOOKED_COLUMNS = (
    "apt_trn_id",
    "tran_datetime",
    "refer",
    "cli_code",
    "amount",
    "cashback_amount",
    "cashback_percent",
    "channel_type",
    "is_return",
    "product_name",
    "user_channel",
)


def since_month_sql(day: date) -> str:
    """Return a SQL predicate matching ``month_key`` from the month of ``day`` onwards."""
    return f"month_key BETWEEN '{day.isoformat()[:7]}' AND '9999-12'"


def split_at_month(ledger: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into rows before the month of ``day`` and rows from that month onwards.

    Rows with a null timestamp go in the first DataFrame. If the ledger is partitioned by
    ``month_key``, each DataFrame scans only its own partitions.
    """
    is_recent = f"tran_datetime >= timestamp_ntz'{day.replace(day=1)}'"
    if "month_key" in ledger.columns:
        is_recent = since_month_sql(day)
    return ledger.filter(f"({is_recent}) IS NOT TRUE"), ledger.filter(is_recent)


def filter_attributable_rows(ledger: DataFrame) -> DataFrame:
    """Return active rows with a client and timestamp, adding ``tran_day`` and ``month_start``."""
    df = ledger.filter(
        f"{IS_ACTIVE} AND cli_code IS NOT NULL AND tran_datetime IS NOT NULL"
    )
    return df.selectExpr(
        "*",
        "to_date(tran_datetime) AS tran_day",
        "trunc(tran_day, 'month') AS month_start",
    )


def purchases(ledger: DataFrame) -> DataFrame:
    """Return active accruals that have a client and a timestamp."""
    return filter_attributable_rows(ledger).filter(IS_ACCRUAL)
