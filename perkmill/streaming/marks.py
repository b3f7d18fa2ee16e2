"""Streaming jobs that ingest pages of the grade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.config import MARKS, MarkRules
from perkmill.marks.feed import FEED_ORDER, IS_LATE, deduplicate_events, read_events
from perkmill.marks.loader import PayoutLoader
from perkmill.marks.receipts import RECEIPT_SCHEMA, summarize_pages, build_page_receipts
from perkmill.marks.rewards import PAYOUT_SCHEMA
from perkmill.plans.lineage import materialize
from perkmill.sources.schemas import INPUT_SCHEMAS, conform_to_schema
from perkmill.sources.tables import AppendTable
from perkmill.streaming.ordered import OrderedStreamJob

_PAGE_ORDER_COLUMNS = ("fetched_at", "page_id")

_EVENTS_SCHEMA = """
    mark_uuid string, page_id bigint, dateaction timestamp, datatypechanged string,
    entitytype string, actiontype string, entityid string, studentiin string"""


class PayoutStream(OrderedStreamJob):
    """Pays grade rewards as pages arrive, once per event despite late or duplicate deliveries."""

    source_table = "mark_pages"
    order = _PAGE_ORDER_COLUMNS

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, rules: MarkRules = MARKS
    ):
        super().__init__(spark, inbox, folder)
        self.loader = PayoutLoader(
            spark, f"{folder}/payouts", f"{folder}/errors", rules
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.loader.load_all(batch_df, name=batch_name)

    def result(self) -> DataFrame:
        return conform_to_schema(self.loader.payouts.read(), PAYOUT_SCHEMA)


class PageReceiptStream(PayoutStream):
    """Pays grade rewards from raw pages and writes a receipt for every page.

    Unreadable pages are also quarantined in ``set_aside``.
    """

    file_format = "jsonl"

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, rules: MarkRules = MARKS
    ):
        super().__init__(spark, inbox, folder, rules)
        self.receipts = AppendTable(
            spark, f"{folder}/receipts", RECEIPT_SCHEMA, bucket_by="cursor_uuid"
        )
        self.set_aside = AppendTable(
            spark, f"{folder}/unreadable", INPUT_SCHEMAS["mark_pages"]
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        super().store(batch_df, batch_name)
        pages = materialize(summarize_pages(batch_df), "pages")
        self.set_aside.append(pages.filter("NOT readable"), batch_name)
        cursor = self.receipts.high_water_mark()
        payouts = self.loader.payouts.read(batch_name)
        errors = self.loader.errors.read(batch_name)
        self.receipts.append(
            build_page_receipts(pages, payouts, errors, cursor), batch_name
        )

    def result(self) -> DataFrame:
        return self.receipts.read()


class UniqueEventStream(OrderedStreamJob):
    """Emits the first on-time delivery of each event and counts late deliveries per day.

    Lateness is measured against the page's fetch time, and duplicates are checked against stored
    events. A watermark would make both checks depend on micro-batch boundaries.
    """

    source_table = "mark_pages"
    order = _PAGE_ORDER_COLUMNS

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.events = AppendTable(
            spark, f"{folder}/events", _EVENTS_SCHEMA, bucket_by="mark_uuid"
        )
        self.dropped = AppendTable(
            spark, f"{folder}/dropped", "fetch_date date, too_late bigint"
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        value_columns = [
            c for c in self.events.schema.names if c not in ("mark_uuid", "page_id")
        ]
        deliveries = materialize(
            read_events(batch_df)
            .dropna(subset=["mark_uuid", "dateaction"])
            .selectExpr("mark_uuid", *FEED_ORDER, *value_columns, f"{IS_LATE} AS late"),
            "deliveries",
        )
        late_by_day = deliveries.filter("late").groupBy(
            F.expr("to_date(fetched_at) AS fetch_date")
        )
        self.dropped.append(late_by_day.agg(F.expr("count(*) AS too_late")), batch_name)
        deduplicated = deduplicate_events(
            deliveries.filter("NOT late"), "page_id", *value_columns
        )
        existing = self.events.read_around(deliveries)
        self.events.append(
            deduplicated.join(existing, "mark_uuid", "left_anti"), batch_name
        )

    def result(self) -> DataFrame:
        return self.events.read()
