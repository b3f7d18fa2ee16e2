"""Monitoring and payout reports for the grade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.text import parse_integer
from perkmill.marks.feed import (
    IS_EVERYDAY_GRADE,
    IS_LATE,
    extract_events,
    deduplicate_events,
    parse_pages,
)
from perkmill.marks.grades import CHANGE_ORDER, GRADE_KEY
from perkmill.marks.rewards import payouts
from perkmill.operators.keyed import top_n_per_key
from perkmill.operators.sequences import with_previous_row
from perkmill.plans.lineage import materialize
from perkmill.plans.skew import skew_join

NET_PAYOUT = "IF(is_return = 1, -cashback_sum, cashback_sum)"


def feed_health(pages: DataFrame) -> DataFrame:
    """Count failed and empty pages and duplicate, incomplete and late events per fetch date.

    All metrics are computed in a single scan. Counts are pre-aggregated by UUID and date, which
    identifies each UUID's first delivery date regardless of how often it was redelivered.
    """
    metrics = {
        "page_count": "starts_page",
        "unreadable_pages": "NOT readable",
        "empty_pages": "readable AND event_pos IS NULL",
        "event_count": "event_pos IS NOT NULL",
        "no_uuid": "event_pos IS NOT NULL AND mark_uuid IS NULL",
        "redelivered": "mark_uuid IS NOT NULL",
        "no_time": "event_pos IS NOT NULL AND dateaction IS NULL",
        "late": IS_LATE,
    }
    is_first_day = "fetch_date = min(fetch_date) OVER (PARTITION BY mark_uuid)"
    return (
        extract_events(parse_pages(pages), keep_pages=True)
        .groupBy("mark_uuid", F.expr("to_date(fetched_at) AS fetch_date"))
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in metrics.items()
            ]
        )
        .withColumn(
            "redelivered",
            F.expr(f"redelivered - int(redelivered > 0 AND {is_first_day})"),
        )
        .groupBy("fetch_date")
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in metrics])
    )


def student_balances(priced_events: DataFrame) -> DataFrame:
    """Sum each student's rewards and clawbacks per UTC month, with a running balance."""
    return (
        payouts(priced_events, "studentiin", "action_day", "cashback_sum", "is_return")
        .dropna(subset=["studentiin", "action_day"])
        .groupBy("studentiin", F.expr("trunc(action_day, 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS changes"),
            F.expr("sum(IF(is_return = 0, cashback_sum, 0)) AS paid"),
            F.expr("sum(IF(is_return = 1, cashback_sum, 0)) AS clawed_back"),
        )
        .selectExpr(
            "*",
            """sum(paid - clawed_back) OVER (PARTITION BY studentiin ORDER BY month_start)
               AS balance""",
        )
    )


def payout_audit(priced_events: DataFrame) -> DataFrame:
    """Find grades whose net payout differs from the reward due for their latest change."""
    last_change = """max_by(struct(studentiin, IF(is_return = 0, cashback_sum, 0L) AS deserved),
                            struct(dateaction, mark_uuid))"""
    return (
        payouts(
            priced_events,
            *GRADE_KEY,
            "dateaction",
            "studentiin",
            "cashback_sum",
            "is_return",
        )
        .dropna(subset=["entityid", "dateaction"])
        .groupBy(*GRADE_KEY)
        .agg(
            F.expr("count(*) AS changes"),
            F.expr(f"sum({NET_PAYOUT}) AS net_paid"),
            F.expr(f"{last_change} AS latest"),
        )
        .selectExpr(
            *GRADE_KEY,
            "latest.studentiin AS studentiin",
            "changes",
            "net_paid",
            "latest.deserved AS deserved",
            "net_paid - latest.deserved AS overpaid",
        )
        .filter("overpaid != 0")
    )


def payout_corrections(priced_events: DataFrame) -> DataFrame:
    """Compute corrections for payouts that differ from the change in their grade's reward value.

    Applying every ``correction`` makes each grade's net payout equal the reward due for its
    latest change.
    """
    reward_sql = "IF(is_return = 0, cashback_sum, 0) AS worth"
    paid_events = payouts(
        priced_events,
        *GRADE_KEY,
        "dateaction",
        "studentiin",
        f"{NET_PAYOUT} AS paid",
        reward_sql,
    )
    changes = materialize(
        paid_events.dropna(subset=["entityid", "dateaction"]), "changes"
    )
    return (
        with_previous_row(changes, GRADE_KEY, CHANGE_ORDER, ["worth"])
        .selectExpr(
            "mark_uuid",
            *GRADE_KEY,
            "studentiin",
            "paid",
            "worth - coalesce(previous.worth, 0) AS due",
            "due - paid AS correction",
        )
        .filter("correction != 0")
    )


def cursor_gaps(priced_events: DataFrame) -> DataFrame:
    """Find late-arriving payouts that a daily load using a UUID cursor would miss."""
    columns = ("studentiin", "cashback_sum", "is_return")
    paid_events = materialize(
        payouts(priced_events, "to_date(fetched_at) AS fetch_date", *columns), "payouts"
    )
    # This window is unpartitioned, but its input has only one row per calendar day.
    prior_days_window = (
        "OVER (ORDER BY fetch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    cursors = (
        paid_events.groupBy("fetch_date")
        .agg(F.expr("max(mark_uuid) AS highest"))
        .selectExpr("fetch_date", f"max(highest) {prior_days_window} AS cursor_uuid")
    )
    return (
        skew_join(paid_events, cursors, "fetch_date", "inner")
        .filter("mark_uuid < cursor_uuid")
        .selectExpr("mark_uuid", "fetch_date", "cursor_uuid", *columns)
    )


def top_students(events: DataFrame, n: int = 10, min_grades: int = 3) -> DataFrame:
    """Rank the top ``n`` students per subject by mean everyday grade, ignoring later changes."""
    grade_events = (
        events.filter(IS_EVERYDAY_GRADE)
        .withColumn("mark", parse_integer("new_score", "bigint"))
        .dropna(subset=["studentiin", "subjectid", "mark"])
    )
    student_stats = (
        deduplicate_events(grade_events, "subjectid", "studentiin", "mark")
        .groupBy("subjectid", "studentiin")
        .agg(
            F.expr("count(*) AS grades"),
            F.expr("avg(mark) AS mean_mark"),
            F.expr("count_if(mark = 10) AS tens"),
        )
        .filter(f"grades >= {min_grades}")
    )
    ranked = top_n_per_key(
        student_stats, ["subjectid"], "mean_mark DESC, grades DESC, studentiin", n
    )
    return ranked.selectExpr(
        "subjectid", "place", "studentiin", "grades", "mean_mark", "tens"
    )
