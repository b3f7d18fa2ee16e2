"""Per-client cashback totals, pre-aggregated at the coarsest grain that supports every budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.config import CASHBACK, CashbackCodes
from perkmill.functions.money import TOTAL, total
from perkmill.ledger.rows import IS_ACTIVE
from perkmill.ledger.store import LedgerTable
from perkmill.ledger.summary import LedgerSummary
from perkmill.operators.keyed import union_all
from perkmill.sources.tables import KeyedTable

_KEY_COLUMNS = ("cli_code", "channel_type", "month_key", "day")
_SCHEMA = f"""
    cli_code string, channel_type string, month_key string, day int, tran_datetime timestamp_ntz,
    cashback_amount {TOTAL}"""


class UsageTotals(LedgerSummary):
    """Cashback totals by client, channel and month, at daily grain for the capped partner."""

    def __init__(self, ledger: LedgerTable, path: str, codes: CashbackCodes = CASHBACK):
        table = KeyedTable(
            ledger.spark, path, _SCHEMA, _KEY_COLUMNS, bucket_by="cli_code"
        )
        super().__init__(ledger, table)
        self.codes = codes

    def as_ledger(self, clients: DataFrame) -> DataFrame:
        """Return aggregated rows for ``clients`` with the same budget usage as the full ledger."""
        self.catch_up()
        totals = self.entries.read(matching=clients.select("cli_code"))
        return totals.selectExpr("*", "string(NULL) AS row_status")

    def _added_up(self, totals: DataFrame, new_rows: DataFrame) -> DataFrame:
        is_capped = F.col("channel_type") == self.codes.capped_partner
        day = F.zeroifnull(F.when(is_capped, F.day("tran_datetime")))
        valid = (
            new_rows.filter(IS_ACTIVE)
            .withColumn("day", day)
            .dropna(subset=list(_KEY_COLUMNS))
        )
        return (
            union_all([totals, valid])
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.expr("min(tran_datetime) AS tran_datetime"),
                total("cashback_amount").alias("cashback_amount"),
            )
        )
