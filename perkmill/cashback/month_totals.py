"""Monthly cashback totals per client for ordinary purchases, subject to tier budgets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.cashback import step
from perkmill.cashback.budget_walk import walk_accounts, scan_in_time_slices
from perkmill.cashback.programme import Programme
from perkmill.cashback.screening import screen_requests
from perkmill.cashback.terms import TERM_COLUMNS, with_price_terms
from perkmill.functions.money import CENTS, total
from perkmill.operators.keyed import first_per_key, union_all
from perkmill.plans.lineage import materialize_counted
from perkmill.plans.skew import split_hot_keys

_PURCHASE_COLUMNS = (
    "refer",
    "request_ts",
    "request_id",
    "iin",
    "tran_date",
    "amount",
    "company_name",
    "company_product",
    "bank_product",
    "override_percent",
)

_MONTH_WINDOW = "OVER (PARTITION BY account)"
_BUDGETS = "struct(budget_cents, extra_cents)"
_CAN_USE_RUNNING_SUMS = f"""
    min({_BUDGETS}) {_MONTH_WINDOW} = max({_BUDGETS}) {_MONTH_WINDOW}
    AND min(least({", ".join(step.TERM_CENTS)})) {_MONTH_WINDOW} >= 0"""


def compute_monthly_totals(requests: DataFrame, programme: Programme) -> DataFrame:
    """Return one row per client and purchase month, with budget usage reset to zero each month.

    Postings are deduplicated by reference, keeping the first as the purchase. A purchase is
    ordinary if it has a positive amount, a date and complete terms, and involves neither an eco
    card nor the capped partner. Bonuses are excluded. Months with constant budgets are priced with
    two running sums. People in different tiers may share a client code, however, and those months
    fall back to a sequential scan.
    """
    postings = screen_requests(requests, programme).filter("mode = 'post'")
    deduplicated = first_per_key(
        postings.selectExpr(*_PURCHASE_COLUMNS), ["refer"], ["request_ts", "request_id"]
    )
    purchases = (
        with_price_terms(deduplicated, replace(programme, bonus=None))
        .filter("card IS NULL AND NOT capped AND amount > 0")
        .dropna(subset=["tran_date", *TERM_COLUMNS])
        .selectExpr(
            "request_ts",
            "request_id",
            "cli_code",
            "amount",
            "trunc(to_date(tran_date), 'month') AS month_start",
            "concat(month_start, ' ', cli_code) AS account",
            "card",
            "capped",
            *step.TERM_CENTS,
        )
    )
    materialized, row_count = materialize_counted(purchases, "purchases")
    cold_df, hot_df, hot_row_count = split_hot_keys(
        materialized, ["account"], row_count
    )
    flagged = cold_df.withColumn("steady", F.expr(_CAN_USE_RUNNING_SUMS))
    priced_dfs = [
        _price_with_running_sums(flagged.filter("steady")),
        walk_accounts(
            _to_budget_entries(flagged.filter("NOT steady")), step.ordinary_award
        ),
    ]
    if hot_df is not None:
        priced_dfs.append(
            scan_in_time_slices(
                _to_budget_entries(hot_df), hot_row_count, step.ordinary_award
            )
        )
    return (
        union_all(priced_dfs)
        .groupBy("cli_code", "month_start")
        .agg(
            F.expr("count(*) AS postings"),
            F.expr("count_if(used_cents < budget_cents) AS full_rate_postings"),
            total("amount").alias("spend"),
            total("cents * 0.01").alias("cashback"),
        )
    )


def _price_with_running_sums(purchases: DataFrame) -> DataFrame:
    """Price purchases with two running sums that find the full-rate and reduced-rate cutoffs."""
    preceding_window = """OVER (PARTITION BY account ORDER BY request_ts, request_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    at_full_rate = f"coalesce(sum(least(full_cents, cap_cents)) {preceding_window}, 0) < budget_cents"
    return (
        purchases.selectExpr(
            "*",
            f"least(IF({at_full_rate}, full_cents, reduced_cents), cap_cents) AS earned",
        )
        .selectExpr("*", f"coalesce(sum(earned) {preceding_window}, 0) AS used_cents")
        .selectExpr(
            "*",
            "greatest(0, least(earned, budget_cents + extra_cents - used_cents)) AS cents",
        )
    )


def _to_budget_entries(purchases: DataFrame) -> DataFrame:
    counters = dict.fromkeys(
        [*step.READ_COUNTERS, *step.WRITE_COUNTERS], "CAST(NULL AS int)"
    )
    counters.update(budget_counter="1", general_counter="1")
    return purchases.selectExpr(
        "*",
        "true AS priced",
        "false AS referred",
        "request_id AS origin_id",
        "100L AS factor",
        f"CAST(0 AS {CENTS}) AS given_cents",
        *[f"{counter} AS {name}" for name, counter in counters.items()],
    )
