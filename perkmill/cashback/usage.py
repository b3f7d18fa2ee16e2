"""Map ledger rows to budgets and compute budget usage per client."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.cashback.programme import Programme
from perkmill.clients.indicators import resolve_code_owners
from perkmill.functions.money import TOTAL, total
from perkmill.functions.times import month_key
from perkmill.ledger.rows import IS_ACTIVE, filter_attributable_rows, split_at_month
from perkmill.operators.keyed import union_all
from perkmill.operators.sequences import RunningTotal, with_preceding_totals


def with_budget_flags(df: DataFrame, programme: Programme) -> DataFrame:
    """Flag the budgets each row counts towards by ``channel_type``. A row may match several.

    ``in_general``, ``in_eco_a`` and ``in_eco_b`` mark monthly budgets. ``in_capped`` covers both
    the daily and the lifetime budget of the capped partner.
    """
    codes = programme.codes
    channel = F.col("channel_type")
    return (
        programme.lookups.flag(df, "excluded_channel", "channel_type", "_excluded")
        .withColumns(
            {
                "in_general": F.expr("channel_type IS NOT NULL AND NOT _excluded"),
                "in_eco_a": channel.isin(*codes.eco_a_counted_channels),
                "in_eco_b": channel == codes.eco_b_channel,
                "in_capped": channel == codes.capped_partner,
            }
        )
        .drop("_excluded")
    )


def get_open_budget_usage(
    ledger: DataFrame, programme: Programme, start_date: date
) -> DataFrame:
    """Return the ledger rows that count towards budgets open on or after ``start_date``.

    For earlier months, only the capped partner's rows are included.
    """
    earlier, recent = split_at_month(
        ledger.filter(f"{IS_ACTIVE} AND cli_code IS NOT NULL"), start_date
    )
    lifetime_usage = earlier.filter(
        F.col("channel_type") == programme.codes.capped_partner
    )
    return union_all([recent, lifetime_usage])


def compute_usage_as_of(
    ledger: DataFrame, programme: Programme, as_of: date
) -> DataFrame:
    """Compute each client's budget usage and remaining capped-partner budgets for date ``as_of``.

    ``daily_gate`` is 0 only when that day's capped-partner cashback equals ``daily_stop`` exactly.
    """
    in_month = f"{IS_ACTIVE} AND trunc(to_date(tran_datetime), 'month') = date'{as_of:%Y-%m}-01'"
    filters = {
        "used_general": f"{in_month} AND in_general",
        "used_eco_a": f"{in_month} AND in_eco_a",
        "used_eco_b": f"{in_month} AND in_eco_b",
        "used_today": f"{IS_ACTIVE} AND in_capped AND to_date(tran_datetime) = date'{as_of}'",
        "used_lifetime": f"{IS_ACTIVE} AND in_capped",
    }
    limits = programme.capped_limits
    return (
        with_budget_flags(ledger.filter("cli_code IS NOT NULL"), programme)
        .groupBy("cli_code")
        .agg(
            *[
                total("cashback_amount", cond).alias(name)
                for name, cond in filters.items()
            ]
        )
        .withColumns(
            {
                "remaining_today": _remaining_budget(limits.daily, "used_today"),
                "remaining_lifetime": _remaining_budget(
                    limits.lifetime, "used_lifetime"
                ),
                "daily_gate": F.expr(
                    f"IF(used_today = {programme.codes.daily_stop}, 0, 1)"
                ),
            }
        )
    )


def compute_monthly_usage(ledger: DataFrame, programme: Programme) -> DataFrame:
    """Aggregate budget usage by client and calendar month. Also supports streaming DataFrames."""
    budgets = ("general", "eco_a", "eco_b", "capped")
    return (
        with_budget_flags(filter_attributable_rows(ledger), programme)
        .groupBy("cli_code", "month_start")
        .agg(
            F.expr("count(*) AS ledger_rows"),
            *[
                total("cashback_amount", f"in_{name}").alias(f"used_{name}")
                for name in budgets
            ],
        )
    )


def compute_running_usage(ledger: DataFrame, programme: Programme) -> DataFrame:
    """Compute the client's running total per budget strictly before each row's timestamp."""
    totals = {
        "general_before": RunningTotal(
            "IF(in_general, cashback_amount, NULL)", "month_start"
        ),
        "eco_a_before": RunningTotal(
            "IF(in_eco_a, cashback_amount, NULL)", "month_start"
        ),
        "eco_b_before": RunningTotal(
            "IF(in_eco_b, cashback_amount, NULL)", "month_start"
        ),
        "capped_day_before": RunningTotal(
            "IF(in_capped, cashback_amount, NULL)", "tran_day"
        ),
        "capped_life_before": RunningTotal("IF(in_capped, cashback_amount, NULL)"),
    }
    df = with_budget_flags(filter_attributable_rows(ledger), programme)
    period_cols = ["month_start", "tran_day"]
    return with_preceding_totals(
        df, ["cli_code"], ["tran_datetime"], totals, period_cols
    ).selectExpr(
        "cli_code",
        "tran_datetime",
        "apt_trn_id",
        "is_return",
        "channel_type",
        "cashback_amount",
        *[f"CAST({name} AS {TOTAL}) AS {name}" for name in totals],
    )


def find_cap_breaches(ledger: DataFrame, programme: Programme) -> DataFrame:
    """Find clients and periods whose posted cashback exceeds a cap, e.g. after a race condition.

    The monthly cap comes from the tier in the client code's latest snapshot.
    """
    lookups = programme.lookups
    limits = programme.capped_limits
    usage = (
        with_budget_flags(
            ledger.filter(f"{IS_ACTIVE} AND cli_code IS NOT NULL"), programme
        )
        .withColumn("month_key", month_key("tran_datetime"))
        .selectExpr(
            "cli_code",
            "cashback_amount",
            """stack(3, 'general_month', IF(in_general, month_key, NULL),
                        'capped_day', IF(in_capped, string(to_date(tran_datetime)), NULL),
                        'capped_life', IF(in_capped, 'all', NULL)) AS (cap, period_key)""",
        )
        .filter("period_key IS NOT NULL")
        .groupBy("cap", "cli_code", "period_key")
        .agg(total("cashback_amount").alias("used"))
    )
    tiers = lookups.of(
        "tier", "code AS loyalty_category", "month_limit + reduced_limit AS monthly"
    )
    clients = lookups.attach(
        resolve_code_owners(programme.indicators), tiers, "loyalty_category"
    )
    allowed = (
        F.when(F.expr("cap = 'capped_day'"), F.lit(limits.daily))
        .when(F.expr("cap = 'capped_life'"), F.lit(limits.lifetime))
        .otherwise(F.expr("monthly"))
    )
    return (
        usage.join(clients, "cli_code", "left")
        .withColumn("allowed", allowed.cast(TOTAL))
        .filter("used > allowed")
        .selectExpr(
            *usage.columns, "allowed", f"CAST(used - allowed AS {TOTAL}) AS excess"
        )
    )


def _remaining_budget(limit: Decimal | None, used_col: str) -> Column:
    remaining_expr = "0" if limit is None else f"{limit} - {used_col}"
    return F.expr(f"CAST({remaining_expr} AS {TOTAL})")
