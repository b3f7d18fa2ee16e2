"""Match refunds to their original purchases and build the compensating ledger rows.

``originals`` are the app's accruals, either already stored or booked earlier in the log, each with
its ``arrival`` key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.cashback.retries import is_retry_sql, with_replayed_request
from perkmill.config import CashbackCodes
from perkmill.functions.money import MONEY, percent_of, share_percent
from perkmill.plans.skew import skew_join


def classify_refunds(
    refunds: DataFrame,
    originals: DataFrame,
    stored_reversals: DataFrame,
    codes: CashbackCodes,
) -> DataFrame:
    """Add ``outcome``: ``reversed``, ``retry``, ``no_original`` or ``zero_original``.

    A reversal inherits the purchase date. A second refund of a recent purchase is therefore a
    retry, while refunds of a purchase outside the lookback window are never deduplicated.
    """
    # A posting within the lookback window is booked at most once a day, which bounds this list.
    recent_posting_sql = f"IF({is_retry_sql('row_date', 'arrival', codes)}, struct(arrival, row_date), NULL)"
    purchases = (
        originals.selectExpr(
            "apt_trn_id AS refer",
            "arrival",
            "amount",
            "to_date(tran_datetime) AS row_date",
        )
        .groupBy("refer")
        .agg(
            F.expr("min(arrival) AS _first_booked"),
            F.expr("min(arrival) FILTER (WHERE amount = 0) AS _first_zero"),
            F.expr(
                "max(row_date) FILTER (WHERE arrival.request_id IS NULL) AS _stored_date"
            ),
            F.expr(f"collect_list({recent_posting_sql}) AS _recent"),
        )
    )
    matched = skew_join(refunds, purchases, "refer").selectExpr(
        "* EXCEPT (_first_booked, _first_zero, _stored_date, _recent)",
        """CASE WHEN _first_zero < arrival THEN 'zero_original'
                WHEN _first_booked < arrival THEN 'reversed'
                ELSE 'no_original' END AS outcome""",
        """IF(outcome = 'reversed',
              greatest(_stored_date, array_max(filter(_recent, r -> r.arrival < arrival).row_date)),
              NULL) AS row_date""",
    )
    return with_replayed_request(matched, stored_reversals, codes).withColumn(
        "outcome", F.expr("IF(replays IS NULL, outcome, 'retry')")
    )


def reversal_rows(classified_refunds: DataFrame, originals: DataFrame) -> DataFrame:
    """Build one compensating row per booked refund and matching original accrual.

    A partial refund reverses a prorated share of the cashback, with the share first rounded to a
    whole percentage; any other refund reverses the full amount. ``factor`` is that signed
    percentage. If the original is a posting that has not been priced yet, ``origin_id`` identifies
    it and the amount is computed later.
    """
    refunds = classified_refunds.filter("outcome = 'reversed'").drop("refer")
    refunds = refunds.withColumnRenamed("row_date", "booked_through")
    purchases = originals.selectExpr(
        "apt_trn_id",
        "refer",
        "tran_datetime",
        "cli_code",
        "channel_type",
        "product_name",
        "user_channel",
        "arrival.request_id AS origin_id",
        "struct(arrival, amount, cashback_amount) AS _original",
    )
    factor_sql = """CASE WHEN amount < _original.amount THEN -cashback_percent
                     WHEN amount >= _original.amount THEN -100 END"""
    return (
        skew_join(refunds, purchases, "apt_trn_id", "inner")
        .filter("_original.arrival < arrival")
        .withColumn("cashback_percent", share_percent("amount", "_original.amount"))
        .withColumn("factor", F.expr(f"CAST({factor_sql} AS bigint)"))
        .withColumn(
            "cashback_amount",
            percent_of("_original.cashback_amount", "factor").cast(MONEY),
        )
        .drop("_original")
    )
