"""Client reach and purchase metrics computed from mergeable sketches.

Distinct clients are counted with theta sketches, which are insensitive to input order and
duplicates. A sketch is exact up to 16,384 clients, has a standard error of 0.8% above that, and
takes at most 128 KiB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.text import ALL_LABEL, with_null_label
from perkmill.functions.times import month_key
from perkmill.ledger.rows import IS_ACCRUAL, IS_ACTIVE, purchases
from perkmill.plans.lineage import materialize
from perkmill.plans.sizing import fixed_partition_count
from perkmill.plans.skew import skew_join
from perkmill.sources.lookups import Lookups

_LG_NOMINAL_ENTRIES = 14
_BUYERS_SKETCH = (
    f"theta_sketch_agg(xxhash64(cli_code), {_LG_NOMINAL_ENTRIES}) AS buyers"
)


def estimate_active_clients(ledger: DataFrame) -> DataFrame:
    """Return purchase counts and estimated distinct buyers, cubed by channel and month."""
    dimensions = {
        "channel_type": with_null_label("channel_type"),
        "month_key": month_key("tran_day"),
    }
    return (
        purchases(ledger)
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(F.expr("count(*) AS purchases"), F.expr(_BUYERS_SKETCH))
        .cube(*dimensions)
        .agg(
            F.expr("sum(purchases) AS purchases"),
            F.expr(f"{_union_estimate_sql('buyers')} AS clients"),
        )
        .fillna(ALL_LABEL, subset=list(dimensions))
    )


def estimate_rolling_clients(
    ledger: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over each trailing window, for every day in the purchase range."""
    daily_sketches = materialize(
        purchases(ledger)
        .groupBy("tran_day")
        .agg(F.expr("count(*) AS purchases"), F.expr(_BUYERS_SKETCH))
    )
    date_spine = daily_sketches.selectExpr(
        "sequence(min(tran_day), max(tran_day)) AS days"
    ).selectExpr("explode(days) AS activity_date")
    estimate_exprs = [
        f"{_union_estimate_sql(f'IF(age < {n}, buyers, NULL)')} AS clients_{n}d"
        for n in window_days
    ]
    rolling_counts = (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
        )
        .groupBy(F.expr("date_add(tran_day, age) AS activity_date"))
        .agg(
            F.expr("sum(IF(age = 0, purchases, 0)) AS purchases"),
            *map(F.expr, estimate_exprs),
        )
    )
    return date_spine.join(rolling_counts, "activity_date", "left").fillna(0)


def estimate_partner_overlap(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of partners.

    Only sketches are paired, so the join is bounded by the number of partners in the rate lookup.
    """
    accruals = ledger.filter(f"{IS_ACTIVE} AND {IS_ACCRUAL} AND cli_code IS NOT NULL")
    partner_accruals = lookups.flag(
        accruals, "partner_rate", "channel_type", "listed"
    ).filter("listed")
    sketches = materialize(
        partner_accruals.groupBy("channel_type").agg(F.expr(_BUYERS_SKETCH)), "sketches"
    )
    pairs = (
        sketches.selectExpr("sort_array(collect_list(channel_type)) AS partners")
        .selectExpr("partners", "posexplode(partners) AS (position, partner_a)")
        .repartition(fixed_partition_count(ledger.sparkSession), "partner_a")
        .selectExpr(
            "partner_a",
            "explode(slice(partners, position + 2, size(partners))) AS partner_b",
        )
    )
    return (
        pairs.join(sketches.toDF("partner_a", "a"), "partner_a")
        .join(sketches.toDF("partner_b", "b"), "partner_b")
        .selectExpr(
            "partner_a",
            "partner_b",
            f"theta_sketch_estimate(theta_union(a, b, {_LG_NOMINAL_ENTRIES})) AS either_clients",
            """least(theta_sketch_estimate(theta_intersection(a, b)), either_clients)
               AS shared_clients""",
        )
    )


def estimate_amount_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase amounts per product.

    Each result is an actual purchase amount, with a relative rank error of at most
    ``1 / accuracy``.
    """
    return (
        ledger.filter(f"{IS_ACTIVE} AND {IS_ACCRUAL} AND amount > 0")
        .groupBy(with_null_label("product_name").alias("product_name"))
        .agg(
            F.expr("count(*) AS purchases"),
            F.expr(
                f"percentile_approx(amount, array(0.5, 0.9, 0.99), {accuracy}) AS found"
            ),
        )
        .selectExpr(
            "product_name",
            "purchases",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def find_heavy_hitters(ledger: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the clients who make at least ``min_percent`` per cent of a channel's purchases.

    Partial aggregation before the shuffle makes exact counts about as cheap as approximate ones.
    """
    client_counts = (
        ledger.filter(f"{IS_ACTIVE} AND {IS_ACCRUAL}")
        .dropna(subset=["channel_type", "cli_code"])
        .groupBy("channel_type", "cli_code")
        .agg(F.expr("count(*) AS purchases"))
    )
    channel_totals = client_counts.groupBy("channel_type").agg(
        F.expr("sum(purchases) AS channel_purchases")
    )
    return skew_join(client_counts, channel_totals, "channel_type", "inner").filter(
        f"purchases * 100 >= channel_purchases * {min_percent}"
    )


def _union_estimate_sql(sketch_expr: str) -> str:
    return (
        f"theta_sketch_estimate(theta_union_agg({sketch_expr}, {_LG_NOMINAL_ENTRIES}))"
    )
