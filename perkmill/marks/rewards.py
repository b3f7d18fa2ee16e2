"""Reward and clawback calculation for grade changes.

The rules are stateless and evaluate each event independently. A deletion therefore claws back a
reward that may never have been paid, and every qualifying update pays again;
``reports.payout_audit`` measures the resulting discrepancies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.config import MARKS, MarkRules, RewardStatus
from perkmill.functions.text import parse_integer
from perkmill.functions.times import as_utc
from perkmill.marks.feed import FEED_ORDER, IS_CHANGE, deduplicate_events
from perkmill.plans.barriers import with_column_once

PAYOUT_SCHEMA = """
    mark_uuid string, change_date timestamp, dateaction timestamp, eventdate date, subjectid bigint,
    subjecttitle string, old_mark int, new_mark int, datatypechanged string, entitytype string,
    actiontype string, entityid string, studentiin string, createdat timestamp, updatedat timestamp,
    cashback_sum int, is_return smallint, loyalty_status smallint, is_transaction smallint,
    markmax int"""

DELIVERY_KEY = ("page_id", "event_pos")

_EVENT_COLUMNS = (
    "dateaction",
    "action_day",
    "eventdate",
    "subjectid",
    "subjecttitle",
    "datatypechanged",
    "entitytype",
    "actiontype",
    "entityid",
    "studentiin",
    "createdat",
    "updatedat",
)

# The field holding the maximum score depends on the entity type, not the grade type.
_MAX_SCORE_SQL = """CASE entitytype WHEN 'student_mark' THEN new_image['markMax']
                              WHEN 'final_score' THEN new_image['recommended_year_score'] END"""

_VALIDATION_ERROR_SQL = """
    CASE WHEN new_mark IS NULL OR (_maximum IS NOT NULL AND markmax IS NULL) THEN 'BadScore'
         WHEN markmax = 0 AND _tariff.min_percent IS NOT NULL AND actiontype != 'deleted'
         THEN 'ZeroMaximum'
    END"""

_EARNS_REWARD = """
    (actiontype != 'deleted' AND (new_mark = _tariff.top_score
        OR try_divide(new_mark, markmax) * 100 >= _tariff.min_percent)) IS TRUE"""


def price_events(events: DataFrame, rules: MarkRules = MARKS) -> DataFrame:
    """Filter to eligible events and add ``cashback_sum``, ``is_return`` and ``fault``.

    A top grade earns the tariff for its type. Any other new grade earns 0, and any other update or
    deletion claws the tariff back. A missing or not-graded score counts as 0. ``fault`` is set when
    the score or its maximum is invalid, in which case the amounts should be ignored.
    """

    def null_if_not_graded(column: str) -> Column:
        return F.when(~F.col(column).isin(*rules.not_graded), F.col(column))

    eligible = (
        events.withColumn("_tariff", _tariff(rules))
        .filter(f"_tariff IS NOT NULL AND {IS_CHANGE}")
        .filter(F.col("entitytype").isin(*rules.entity_types))
    )
    return (
        with_column_once(
            eligible, "_text", F.expr(f"struct(new_score, {_MAX_SCORE_SQL} AS maximum)")
        )
        .withColumns(
            {
                "_score": null_if_not_graded("_text.new_score"),
                "_maximum": null_if_not_graded("_text.maximum"),
            }
        )
        .withColumns(
            {
                "new_mark": parse_integer("coalesce(_score, '0')"),
                "markmax": parse_integer("_maximum"),
            }
        )
        .selectExpr(
            "mark_uuid",
            *FEED_ORDER,
            *_EVENT_COLUMNS,
            "new_mark",
            "markmax",
            f"IF({_EARNS_REWARD} OR actiontype != 'created', _tariff.amount, 0) AS cashback_sum",
            f"IF({_EARNS_REWARD} OR actiontype = 'created', 0S, 1S) AS is_return",
            f"{_VALIDATION_ERROR_SQL} AS fault",
        )
    )


def payouts(priced_events: DataFrame, *columns: str) -> DataFrame:
    """Return the first valid delivery of each UUID, with ``columns`` (all columns by default)."""
    selected_columns = columns or priced_events.drop("mark_uuid").columns
    return deduplicate_events(priced_events.filter("fault IS NULL"), *selected_columns)


def build_dead_letters(priced_events: DataFrame, paid_events: DataFrame) -> DataFrame:
    """Return deliveries with no matching row in ``paid_events``, adding an ``error_message``.

    ``IntegrityError`` indicates a UUID that is missing or was paid from another delivery.
    """
    unpaid = priced_events.join(
        paid_events.select(*DELIVERY_KEY), list(DELIVERY_KEY), "left_anti"
    )
    return unpaid.selectExpr("*", "coalesce(fault, 'IntegrityError') AS error_message")


def to_payout_records(priced_events: DataFrame, run_time: datetime) -> DataFrame:
    """Add the remaining payout table columns. ``old_mark`` is a copy of ``new_mark``."""
    return priced_events.withColumn("change_date", F.lit(as_utc(run_time))).selectExpr(
        "*",
        "new_mark AS old_mark",
        f"{RewardStatus.PAYABLE:d}S AS loyalty_status",
        "1S AS is_transaction",
    )


def _tariff(rules: MarkRules) -> Column:
    def to_int_sql(value: int | None) -> str:
        return f"CAST({'NULL' if value is None else value} AS int)"

    entries = []
    for tariff in rules.tariffs:
        tariff_sql = f"""struct({tariff.amount} AS amount, {to_int_sql(tariff.top_score)} AS top_score,
                           {to_int_sql(tariff.min_percent)} AS min_percent)"""
        entries += [F.lit(tariff.kind), F.expr(tariff_sql)]
    return F.try_element_at(F.create_map(*entries), "datatypechanged")
