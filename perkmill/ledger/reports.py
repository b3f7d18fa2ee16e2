"""Ledger statements, cost reports and audits. Duplicate rows are counted, as they are for caps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.money import TOTAL, percent_of, total
from perkmill.functions.text import ALL_LABEL, with_null_label
from perkmill.functions.times import month_key
from perkmill.ledger.rows import (
    IS_ACCRUAL,
    IS_ACTIVE,
    IS_REVERSAL,
    filter_attributable_rows,
)
from perkmill.operators.keyed import first_per_key


def summarise_by_month(stored_ledger: DataFrame) -> DataFrame:
    """Return row counts and net cashback per ``month_key``, for validating ledger loads."""
    return stored_ledger.groupBy("month_key").agg(
        F.expr("count(*) AS stored_rows"),
        F.expr(f"count_if({IS_ACTIVE}) AS live_rows"),
        F.expr(f"count_if({IS_REVERSAL}) AS reversal_rows"),
        total("cashback_amount", IS_ACTIVE).alias("net_cashback"),
    )


def build_monthly_statements(ledger: DataFrame) -> DataFrame:
    """Build one statement per client and month, from their first month to the ledger's latest.

    The closing balance is forward-filled for months with no activity.
    """
    txns = filter_attributable_rows(ledger)
    client_window = "OVER (PARTITION BY cli_code ORDER BY month_start)"
    monthly_totals = (
        txns.groupBy("cli_code", "month_start")
        .agg(
            F.expr(f"count_if({IS_ACCRUAL}) AS purchases"),
            total("amount", IS_ACCRUAL).alias("spend"),
            total("cashback_amount", IS_ACCRUAL).alias("accrued"),
            total("cashback_amount", IS_REVERSAL).alias("taken_back"),
        )
        .withColumn("latest", txns.agg(F.max("month_start")).scalar())
        .selectExpr(
            "*",
            f"CAST(sum(accrued + taken_back) {client_window} AS {TOTAL}) AS closing_balance",
            f"coalesce(add_months(lead(month_start) {client_window}, -1), latest) AS silent_until",
        )
    )
    months_sql = "explode(sequence(month_start, silent_until, INTERVAL 1 MONTH)) AS statement_month"
    activity_cols = ("purchases", "spend", "accrued", "taken_back")
    return monthly_totals.selectExpr("*", months_sql).selectExpr(
        "cli_code",
        "statement_month AS month_start",
        *[
            f"IF(statement_month = month_start, {name}, 0) AS {name}"
            for name in activity_cols
        ],
        "closing_balance",
    )


def build_partner_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up cost and reach from month, partner and product (``detail`` 3) to a grand total (0).

    An exact distinct count normally makes a rollup replicate its input for every level. Instead, a
    window over each client's sorted groups finds the coarsest level at which each row is the
    client's first occurrence. The row counts at that level and all finer ones, which makes the
    distinct counts additive.
    """
    dimensions = {
        "month_key": month_key("tran_datetime"),
        "channel_type": with_null_label("channel_type"),
        "product_name": with_null_label("product_name"),
    }
    client_totals = (
        ledger.filter(f"{IS_ACTIVE} AND tran_datetime IS NOT NULL")
        .withColumns(dimensions)
        .groupBy(*dimensions, "cli_code")
        .agg(
            F.expr(f"count_if({IS_ACCRUAL}) AS purchases"),
            F.expr(f"count_if({IS_REVERSAL}) AS refunds"),
            total("amount", IS_ACCRUAL).alias("spend"),
            total("amount", IS_REVERSAL).alias("refunded"),
            total("cashback_amount").alias("net_cashback"),
        )
    )
    client_window = f"OVER (PARTITION BY cli_code ORDER BY {', '.join(dimensions)})"
    coarsest_level_sql = f"""CASE WHEN cli_code IS NULL THEN NULL
                        WHEN lag(month_key) {client_window} IS NULL THEN 0
                        WHEN lag(month_key) {client_window} != month_key THEN 1
                        WHEN lag(channel_type) {client_window} != channel_type THEN 2
                        ELSE 3 END"""
    count_aggs = [F.expr(f"sum({name}) AS {name}") for name in ("purchases", "refunds")]
    amount_aggs = [
        total(name).alias(name) for name in ("spend", "refunded", "net_cashback")
    ]
    group_exprs = [
        f"IF(detail > {i}, {name}, '{ALL_LABEL}') AS {name}"
        for i, name in enumerate(dimensions)
    ]
    return (
        client_totals.withColumn("new_from", F.expr(coarsest_level_sql))
        .groupBy(*dimensions, "new_from")
        .agg(F.expr("count(*) AS clients"), *count_aggs, *amount_aggs)
        .selectExpr("*", f"explode(sequence(0, {len(dimensions)})) AS detail")
        .groupBy("detail", *map(F.expr, group_exprs))
        .agg(
            *count_aggs,
            F.expr("sum(IF(new_from <= detail, clients, 0)) AS clients"),
            *amount_aggs,
        )
    )


def compute_cap_savings(ledger: DataFrame) -> DataFrame:
    """Compute the advertised cashback withheld due to caps, per month and channel.

    ``above_rate`` is the cashback paid in excess of the advertised rate, from bonuses or errors.
    """
    return (
        ledger.filter(f"{IS_ACTIVE} AND {IS_ACCRUAL} AND tran_datetime IS NOT NULL")
        .withColumn("advertised", percent_of("amount", "cashback_percent"))
        .selectExpr("*", "advertised - cashback_amount AS cut")
        .filter("cut IS NOT NULL")
        .groupBy(
            month_key("tran_datetime").alias("month_key"),
            with_null_label("channel_type").alias("channel_type"),
        )
        .agg(
            F.expr("count(*) AS purchases"),
            F.expr("count_if(cut > 0) AS capped_purchases"),
            total("advertised").alias("advertised"),
            total("cut", "cut > 0").alias("withheld"),
            total("-cut", "cut < 0").alias("above_rate"),
        )
    )


def compute_tier_cost(ledger: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute cashback cost by month and by the client's tier as of the purchase date.

    A snapshot is effective from the day after its report date. If several people share a client
    code, the row with the lowest ``iin`` is used. Both sides are reduced to one row per client and
    day before the join to avoid skew.
    """
    daily_totals = (
        ledger.filter(f"{IS_ACTIVE} AND tran_datetime IS NOT NULL")
        .groupBy("cli_code", F.expr("to_date(tran_datetime) AS tran_day"))
        .agg(
            F.expr("count(*) AS ledger_rows"),
            total("amount", IS_ACCRUAL).alias("spend"),
            total("cashback_amount").alias("net_cashback"),
        )
    )
    snapshots = indicators.select("cli_code", "report_date", "iin", "loyalty_category")
    tier_history = first_per_key(
        snapshots, ["cli_code", "report_date"], ["iin"]
    ).selectExpr(
        "cli_code AS holder",
        "loyalty_category",
        "report_date",
        "lead(report_date) OVER (PARTITION BY cli_code ORDER BY report_date) AS next_report",
    )
    as_of_condition = """cli_code = holder AND tran_day > report_date
                  AND (next_report IS NULL OR tran_day <= next_report)"""
    return (
        daily_totals.join(tier_history, F.expr(as_of_condition), "left")
        .groupBy(
            F.expr("trunc(tran_day, 'month') AS month_start"),
            with_null_label("loyalty_category").alias("tier"),
        )
        .agg(
            F.expr("sum(ledger_rows) AS ledger_rows"),
            F.expr("count(DISTINCT cli_code) AS clients"),
            total("spend").alias("spend"),
            total("net_cashback").alias("net_cashback"),
        )
    )


def audit_references(ledger: DataFrame) -> DataFrame:
    """Flag duplicate accruals, orphan reversals, excess refunds and negative net cashback."""
    checks = {
        "double_accrual": "accruals > 1",
        "orphan_reversal": "reversals > 0 AND accruals = 0",
        "over_refunded": "reversals > 0 AND accruals > 0 AND refunded > purchased",
        "overdrawn": "net_cashback < 0",
    }
    return (
        ledger.filter(IS_ACTIVE)
        .groupBy("apt_trn_id")
        .agg(
            F.expr(f"count_if({IS_ACCRUAL}) AS accruals"),
            F.expr(f"count_if({IS_REVERSAL}) AS reversals"),
            F.expr("count(DISTINCT cli_code) AS clients"),
            total("amount", IS_ACCRUAL).alias("purchased"),
            total("amount", IS_REVERSAL).alias("refunded"),
            total("cashback_amount").alias("net_cashback"),
        )
        .selectExpr(
            "*", *[f"{condition} AS {name}" for name, condition in checks.items()]
        )
        .filter(" OR ".join(checks))
    )
