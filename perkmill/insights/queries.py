"""Query entry points that run the estimates and models against a data directory."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from perkmill.insights import reach, risk
from perkmill.insights.conversion import compute_daily_conversion
from perkmill.insights.earnings import compute_earnings_per_person
from perkmill.insights.forecast import forecast_cost
from perkmill.insights.recommendations import recommend_partners
from perkmill.insights.segments import segment_clients
from perkmill.marks.feed import read_events
from perkmill.sources.inputs import read_input
from perkmill.sources.lookups import Lookups

LEDGER_START = date(2025, 6, 1)
LEDGER_CUTOFF = date(2025, 9, 1)
SEGMENT_DATE = date(2025, 9, 25)
GRADE_CUTOFF = date(2025, 10, 1)


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyers per partner and month, and across partners and months."""
    return reach.estimate_active_clients(_read_ledger(spark, data_dir))


def approx_rolling_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for every day."""
    return reach.estimate_rolling_clients(_read_ledger(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amounts per product."""
    return reach.estimate_amount_quantiles(_read_ledger(spark, data_dir))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clients who account for a large share of a partner's purchases."""
    return reach.find_heavy_hitters(_read_ledger(spark, data_dir))


def approx_partner_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared buyers for each pair of partners."""
    return reach.estimate_partner_overlap(
        _read_ledger(spark, data_dir), Lookups.read(spark, data_dir)
    )


def refund_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: date = LEDGER_CUTOFF
) -> DataFrame:
    """Predict the refund probability of each purchase."""
    return risk.refund_risk(_read_ledger(spark, data_dir), cutoff)


def client_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = LEDGER_CUTOFF
) -> DataFrame:
    """Predict the churn probability of each client."""
    return risk.churn_risk(_read_ledger(spark, data_dir), cutoff)


def marks_top_grade_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = GRADE_CUTOFF
) -> DataFrame:
    """Predict the probability that a student's next everyday grade earns a reward."""
    return risk.predict_top_grade_probability(
        read_events(read_input(spark, data_dir, "mark_pages")), cutoff
    )


def client_segments(
    spark: SparkSession, data_dir: str, as_of: date = SEGMENT_DATE
) -> DataFrame:
    """Cluster clients into five segments by recency, frequency and monetary value (RFM)."""
    return segment_clients(_read_ledger(spark, data_dir), as_of)


def partner_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LEDGER_CUTOFF
) -> DataFrame:
    """Recommend to each client three partners that they have not bought from."""
    return recommend_partners(
        _read_ledger(spark, data_dir), Lookups.read(spark, data_dir), cutoff
    )


def cashback_cost_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = LEDGER_START,
    cutoff: date = LEDGER_CUTOFF,
) -> DataFrame:
    """Forecast each partner's daily cashback cost for the next 30 days."""
    return forecast_cost(_read_ledger(spark, data_dir), start_date, cutoff)


def quote_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quote-to-purchase conversion per partner and day."""
    return compute_daily_conversion(read_input(spark, data_dir, "cashback_requests"))


def rewards_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each person's earnings from purchases, referrals and grades."""
    return compute_earnings_per_person(partial(read_input, spark, data_dir))


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "cashback_ledger")
