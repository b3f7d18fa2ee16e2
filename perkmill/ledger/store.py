"""The persisted ledger table, partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.times import month_key
from perkmill.sources.schemas import INPUT_SCHEMAS, conform_to_schema
from perkmill.sources.tables import INITIAL_LOAD_NAME, AppendTable

UNDATED = "undated"

_LEDGER_SCHEMA = f"{INPUT_SCHEMAS['cashback_ledger']}, booked_through date"


class LedgerTable(AppendTable):
    """Append-only ledger, partitioned by ``month_key`` and range-bucketed by ``apt_trn_id``.

    Reversals use the original purchase's timestamp, so they are written to older partitions. Each
    load adds files without rewriting existing ones. ``booked_through`` comes from the journal and
    lets a later retry find all rows of a refund.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_LEDGER_SCHEMA}, month_key string"
        super().__init__(spark, path, schema, ["month_key"], bucket_by="apt_trn_id")

    def append(self, df: DataFrame, name: str | None = None) -> str:
        """Append ``df`` as one load. Without a ``row_status`` column, rows are stored as active."""
        return super().append(_with_month_key(df), name)

    def start_with(self, df: DataFrame) -> None:
        """Write the historical ledger as the initial load, unless that load already exists.

        File sources can be rescanned, so their rows are counted first and written directly to
        their buckets. Any other source, such as a database, is read only once.
        """
        if INITIAL_LOAD_NAME not in self.load_names():
            self._commit(
                _with_month_key(df),
                INITIAL_LOAD_NAME,
                df.count() if df.inputFiles() else None,
            )


def _with_month_key(df: DataFrame) -> DataFrame:
    month = F.coalesce(month_key("tran_datetime"), F.lit(UNDATED))
    return conform_to_schema(df, _LEDGER_SCHEMA).withColumn("month_key", month)
