"""Per-page reconciliation of the grade feed: paid, rejected and skipped events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.money import total
from perkmill.marks.feed import parse_pages
from perkmill.plans.lineage import materialize_counted
from perkmill.plans.skew import assign_range_slices

RECEIPT_SCHEMA = """
    page_id bigint, readable boolean, event_count bigint, payouts bigint, errors bigint,
    skipped bigint, paid bigint, clawed_back bigint, cursor_uuid string"""


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return ``readable`` and ``event_count`` per page, keeping ``body`` only if unreadable."""
    return parse_pages(pages).selectExpr(
        "page_id",
        "fetched_at",
        "readable",
        "IF(readable, size(filter(items, item -> startswith(item, '{'))), 0L) AS event_count",
        "IF(readable, NULL, body) AS body",
    )


def build_page_receipts(
    page_summaries: DataFrame, payouts: DataFrame, errors: DataFrame, cursor: str | None
) -> DataFrame:
    """Build one receipt per page from :func:`summarize_pages` and the stored payouts and errors.

    ``cursor_uuid`` is the running maximum paid UUID through that page, starting from ``cursor``.
    """
    payout_totals = payouts.groupBy("page_id").agg(
        F.expr("count(*) AS payouts"),
        total("cashback_sum", "is_return = 0", "bigint").alias("paid"),
        total("cashback_sum", "is_return = 1", "bigint").alias("clawed_back"),
        F.expr("max(mark_uuid) AS top_uuid"),
    )
    error_counts = errors.groupBy("page_id").agg(F.expr("count(*) AS errors"))
    page_stats, page_count = materialize_counted(
        page_summaries.drop("body")
        .join(payout_totals, "page_id", "left")
        .join(error_counts, "page_id", "left")
        .fillna(0, ["payouts", "errors", "paid", "clawed_back"]),
        "receipts",
    )
    sliced = assign_range_slices(page_stats, ["fetched_at", "page_id"], page_count)
    prior_window = (
        "OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    prior_max = sliced.groupBy("slice").agg(
        F.expr(f"max(max(top_uuid)) {prior_window} AS carried")
    )
    running_max = F.expr(
        "max(top_uuid) OVER (PARTITION BY slice ORDER BY fetched_at, page_id)"
    )
    return sliced.join(prior_max, "slice").withColumns(
        {
            "skipped": F.expr("event_count - payouts - errors"),
            "cursor_uuid": F.greatest(
                running_max, "carried", F.lit(cursor).cast("string")
            ),
        }
    )
