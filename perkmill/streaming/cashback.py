"""Cashback streaming jobs that post requests to the ledger and track budget usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.cashback.books import CashbackBooks
from perkmill.cashback.journal import get_booked_rows
from perkmill.cashback.programme import Programme
from perkmill.cashback.usage import compute_monthly_usage
from perkmill.sources.inputs import read_input
from perkmill.sources.lookups import Lookups
from perkmill.sources.tables import KeyedTable
from perkmill.streaming.job import StreamJob
from perkmill.streaming.ordered import OrderedStreamJob

_USAGE_SCHEMA = """
    cli_code string, month_start date, ledger_rows bigint, used_general decimal(29,2),
    used_eco_a decimal(29,2), used_eco_b decimal(29,2), used_capped decimal(29,2)"""


class LedgerStream(OrderedStreamJob):
    """Posts cashback requests from incoming files to the ledger, in arrival order.

    Lifetime caps never expire and a refund may reference a purchase of any age, so state is kept in
    the ledger rather than a state store. Each micro-batch runs the same code as the batch job.
    """

    source_table = "cashback_requests"
    order = ("request_ts", "request_id")

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        programme: Programme,
        ledger: DataFrame,
    ):
        super().__init__(spark, inbox, folder)
        self.books = CashbackBooks(spark, folder, programme.for_many_runs())
        self.books.start_with(ledger)

    @classmethod
    def static_inputs(cls, spark: SparkSession, data_dir: str) -> list:
        return [
            Programme.read(spark, data_dir),
            read_input(spark, data_dir, "cashback_ledger"),
        ]

    def store(self, batch_df: DataFrame, load_name: str) -> None:
        self.books.process(batch_df)

    def result(self) -> DataFrame:
        return get_booked_rows(self.books.journal.read())


class UsageStream(StreamJob):
    """Aggregates each client's monthly usage from ledger rows, which may arrive in any order.

    There is no watermark: a reversal has the original purchase's timestamp and can update any month.
    """

    source_table = "cashback_ledger"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, programme: Programme
    ):
        super().__init__(spark, inbox, folder)
        self.programme = programme
        self.totals = KeyedTable(
            spark, f"{folder}/usage", _USAGE_SCHEMA, ["cli_code", "month_start"]
        )

    @classmethod
    def static_inputs(cls, spark: SparkSession, data_dir: str) -> list:
        return [Programme(Lookups.read(spark, data_dir))]

    def transform(self, df: DataFrame) -> DataFrame:
        return compute_monthly_usage(df, self.programme)

    def store(self, batch_df: DataFrame, load_name: str) -> None:
        self.totals.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.totals.read()
