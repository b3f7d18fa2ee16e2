"""Backtest proposed rates and limits against a request log without modifying the ledger."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.cashback.booking import process_log_with_both_rules, process_log
from perkmill.cashback.journal import get_booked_rows
from perkmill.cashback.programme import Programme
from perkmill.functions.money import total
from perkmill.functions.text import with_null_label
from perkmill.operators.keyed import union_all
from perkmill.plans.concurrent import run_concurrently
from perkmill.sources.lookups import Lookups

_GROUP_KEYS = ("cli_code", "channel_type")


def compute_rule_impact(
    requests: DataFrame, ledger: DataFrame, current: Programme, proposed: Lookups
) -> DataFrame:
    """Compare the cashback booked per client and channel under the current and proposed rules.

    Both runs start from the same ledger, then track cap usage and reverse awards independently.
    ``changed_calls`` counts the requests whose total within the group differs.

    A proposal that changes only rates and limits shares every step except pricing with the current
    rules. One that changes bans, eco cards or excluded channels requires a separate full run.
    """
    current.validate()
    proposed.validate()
    journals = _build_journals(
        requests.filter("refer IS NOT NULL"), ledger, current, proposed
    )
    group_columns = [with_null_label(name).alias(name) for name in _GROUP_KEYS]
    scenario_amounts = [
        get_booked_rows(journal).select(
            *group_columns, "request_id", F.col("cashback_amount").alias(scenario)
        )
        for scenario, journal in zip(("before", "after"), journals)
    ]
    return (
        union_all(scenario_amounts)
        .groupBy(*_GROUP_KEYS, "request_id")
        .agg(total("before").alias("before"), total("after").alias("after"))
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(before != after) AS changed_calls"),
            total("before").alias("present_cashback"),
            total("after").alias("proposed_cashback"),
            total("after - before").alias("difference"),
        )
    )


def _build_journals(
    bookings: DataFrame, ledger: DataFrame, current: Programme, proposed: Lookups
) -> list[DataFrame]:
    if current.routes_like(proposed):
        return process_log_with_both_rules(bookings, ledger, current, proposed)
    return run_concurrently(
        bookings.sparkSession,
        lambda: process_log(bookings, ledger, current),
        lambda: process_log(bookings, ledger, replace(current, lookups=proposed)),
    )
