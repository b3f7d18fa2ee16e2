"""Archive the raw feed as a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.marks.feed import parse_pages, read_events
from perkmill.operators.keyed import anti_join
from perkmill.plans.lineage import materialize
from perkmill.sources.schemas import INPUT_SCHEMAS
from perkmill.sources.tables import AppendTable

_ARCHIVE_SCHEMA = """
    page_id bigint, event_pos int, mark_uuid string, dateaction timestamp, datatypechanged string,
    entitytype string, actiontype string, entityid string, studentiin string, eventdate date,
    subjectid bigint, subjecttitle string, old_mark string, new_mark string, has_new_mark boolean"""


class EventArchive:
    """Stores all delivered events in one table and quarantines malformed pages in another."""

    def __init__(self, spark: SparkSession, folder: str):
        self.events = AppendTable(spark, f"{folder}/events", _ARCHIVE_SCHEMA)
        self.unreadable = AppendTable(
            spark, f"{folder}/unreadable", INPUT_SCHEMAS["mark_pages"]
        )

    def add(self, pages: DataFrame, load_name: str) -> None:
        """Archive a batch of pages. Retrying a ``load_name`` only completes the missing writes."""
        renames = {
            "old_score": "old_mark",
            "new_score": "new_mark",
            "has_new_score": "has_new_mark",
        }
        self.events.append(read_events(pages).withColumnsRenamed(renames), load_name)
        # Reparse only the few pages with no events, to distinguish malformed pages from empty ones.
        pages_without_events = materialize(
            anti_join(pages, self.events.read(load_name), ["page_id"]), "pages"
        )
        self.unreadable.append(
            parse_pages(pages_without_events).filter("NOT readable"), load_name
        )
