"""Probability models for refunds, client churn and top grades.

Each model trains only on data from before ``cutoff``. The actual outcome is returned alongside the
score so that the model can be evaluated.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.text import parse_integer
from perkmill.insights.scoring import (
    BASE_RATE,
    log_odds,
    score_unlabelled,
    with_group_mean,
)
from perkmill.ledger.rows import IS_ACCRUAL, IS_ACTIVE, IS_REVERSAL, purchases
from perkmill.marks.feed import IS_EVERYDAY_GRADE, deduplicate_events
from perkmill.plans.lineage import materialize_observed


def refund_risk(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Predict the refund probability of purchases made on or after ``cutoff``.

    The features are the amount and the refund rates of the product, channel and client. References
    with multiple accruals are excluded because a refund cannot be attributed to one of them.
    """
    prior_weights = {"product_name": 50, "channel_type": 200, "cli_code": 30}
    purchase_struct = f"struct(tran_datetime, amount, {', '.join(prior_weights)})"
    df, metrics = materialize_observed(
        ledger.filter(IS_ACTIVE)
        .groupBy("apt_trn_id")
        .agg(
            F.expr(f"count_if({IS_ACCRUAL}) AS accruals"),
            F.expr(f"bool_or({IS_REVERSAL}) AS refunded"),
            F.expr(f"max({purchase_struct}) FILTER (WHERE {IS_ACCRUAL}) AS facts"),
        )
        .filter("accruals = 1 AND facts.tran_datetime IS NOT NULL")
        .selectExpr(
            "apt_trn_id",
            "refunded",
            "facts.*",
            f"IF(to_date(facts.tran_datetime) < date'{cutoff}', int(refunded), NULL) AS label",
        ),
        "purchases",
        base_rate=BASE_RATE,
    )
    for key, weight in prior_weights.items():
        df = with_group_mean(
            df, key, "label", f"{key}_rate", metrics["base_rate"], weight
        )
    features = [
        "ln(greatest(amount, 1))",
        *[log_odds(f"{key}_rate") for key in prior_weights],
    ]
    return score_unlabelled(df, features, keep=["apt_trn_id", "refunded"])


def churn_risk(ledger: DataFrame, cutoff: date, days: int = 24) -> DataFrame:
    """Predict each existing buyer's probability of no purchases in ``days`` days from ``cutoff``.

    Trains on three earlier snapshots whose labels were known by the cutoff. The key feature is the
    expected number of purchases during a client's inactive period, given their usual purchase rate.
    """
    snapshot_dates = [
        cutoff,
        *(cutoff - timedelta(days=days + 7 * weeks) for weeks in range(3)),
    ]
    client_activity = (
        purchases(ledger)
        .select("cli_code", "tran_day")
        .distinct()
        .withColumn("moment", F.explode(F.lit(snapshot_dates)))
        .selectExpr("cli_code", "moment", "datediff(moment, tran_day) AS age")
        .groupBy("cli_code", "moment")
        .agg(
            F.expr("count_if(age > 0) AS active_days"),
            F.expr("count_if(age BETWEEN 1 AND 28) AS recent_days"),
            F.expr("min(age) FILTER (WHERE age > 0) AS idle"),
            F.expr("max(age) AS tenure"),
            F.expr(f"count_if(age <= 0 AND age > -{days}) = 0 AS lapsed"),
        )
        .filter("active_days > 0")
        .selectExpr("*", f"IF(moment < date'{cutoff}', int(lapsed), NULL) AS label")
    )
    rate_sql = "active_days / (tenure - idle + 14)"
    features = [
        f"ln({rate_sql})",
        f"log1p(idle * {rate_sql})",
        "log1p(idle)",
        "log1p(recent_days)",
    ]
    return score_unlabelled(client_activity, features, keep=["cli_code", "lapsed"])


def predict_top_grade_probability(
    events: DataFrame, cutoff: date, top_mark: int = 10
) -> DataFrame:
    """Score everyday grades on or after ``cutoff`` using student and subject grade history."""
    valid_events = events.filter(IS_EVERYDAY_GRADE).dropna(
        subset=["studentiin", "dateaction"]
    )
    is_training = f"action_day < date'{cutoff}'"
    df, metrics = materialize_observed(
        deduplicate_events(
            valid_events, "studentiin", "subjectid", "action_day", "new_score"
        )
        .withColumn("mark", parse_integer("new_score"))
        .selectExpr(
            "mark_uuid",
            "studentiin",
            "subjectid",
            f"mark <=> {top_mark} AS rewarded",
            f"IF({is_training}, int(rewarded), NULL) AS label",
            f"IF({is_training} AND mark BETWEEN 0 AND {top_mark}, mark, NULL) AS known_mark",
        ),
        "grades",
        base_rate=BASE_RATE,
        mean_mark="coalesce(avg(known_mark), 0)",
    )
    df = with_group_mean(
        df, "studentiin", "known_mark", "student_mark", metrics["mean_mark"], 1
    )
    df = with_group_mean(
        df, "subjectid", "known_mark", "subject_mark", metrics["mean_mark"], 50
    )
    df = with_group_mean(
        df, "studentiin", "label", "student_rate", metrics["base_rate"], 3
    )
    features = ["student_mark", "subject_mark", log_odds("student_rate")]
    return score_unlabelled(df, features, keep=["mark_uuid", "studentiin", "rewarded"])
