"""Conversion metrics from cashback quotes to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.cashback.screening import request_kind
from perkmill.functions.times import epoch_micros
from perkmill.operators.keyed import first_per_key, union_all

_OFFER_KEYS = ("iin", "company_name", "company_product")


def compute_daily_conversion(requests_df: DataFrame, minutes: int = 30) -> DataFrame:
    """Return quotes, conversions within ``minutes`` and mean time to purchase per day and partner.

    Events are grouped into time buckets of that length, and each purchase is replicated into the
    preceding bucket. Each quote then finds its next purchase with a window over a single bucket,
    which limits the window partition size for very active users.
    """
    bucket_micros = minutes * 60_000_000
    events_df = requests_df.dropna(subset=_OFFER_KEYS).withColumns(
        {"kind": request_kind(), "micros": epoch_micros("request_ts")}
    )
    postings_df = events_df.filter("kind = 'post'").select(
        "refer", *_OFFER_KEYS, "micros", "request_id"
    )
    purchases_df = first_per_key(
        postings_df, ["refer"], ["micros", "request_id"]
    ).selectExpr(
        *_OFFER_KEYS,
        "micros",
        "micros AS bought_at",
        f"explode(array(micros DIV {bucket_micros}, micros DIV {bucket_micros} - 1)) AS slot",
    )
    quotes_df = events_df.filter("kind = 'quote'").selectExpr(
        *_OFFER_KEYS,
        "micros",
        f"micros DIV {bucket_micros} AS slot",
        "to_date(request_ts) AS quote_date",
    )
    timeline_df = (
        union_all([quotes_df, purchases_df])
        .groupBy(*_OFFER_KEYS, "slot", "micros")
        .agg(
            F.expr("count(quote_date) AS quotes"),
            F.expr("max(quote_date) AS quote_date"),
            F.expr("max(bought_at) AS bought_at"),
        )
    )
    lookahead_window = (
        f"OVER (PARTITION BY {', '.join(_OFFER_KEYS)}, slot ORDER BY micros DESC)"
    )
    return (
        timeline_df.selectExpr(
            "*", f"min(bought_at) {lookahead_window} - micros AS wait"
        )
        .filter("quotes > 0")
        .selectExpr("*", f"IF(wait <= {bucket_micros}, quotes, 0) AS hits")
        .groupBy("quote_date", "company_name")
        .agg(
            F.expr("sum(quotes) AS quotes"),
            F.expr("sum(hits) AS converted"),
            F.expr(
                "try_divide(sum(hits * (wait / 1e6)), sum(hits)) AS mean_wait_seconds"
            ),
        )
    )
