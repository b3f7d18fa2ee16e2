"""Maintain the current state of each grade from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.marks.feed import IS_CHANGE, deduplicate_events
from perkmill.operators.keyed import get_rows_to_upsert
from perkmill.operators.sequences import with_previous_row
from perkmill.plans.lineage import materialize
from perkmill.sources.folders import scratch_scope
from perkmill.sources.tables import AppendTable, KeyedTable

GRADE_KEY = ("entitytype", "entityid")
CHANGE_ORDER = ("dateaction", "mark_uuid")

_GRADE_SCHEMA = """
    entitytype string, entityid string, mark_uuid string, dateaction timestamp,
    datatypechanged string, studentiin string, subjectid bigint, score string, actiontype string"""


class GradeBook:
    """An incrementally loaded table of the latest change to each grade.

    Deletes are kept as tombstones so that an older, late-arriving change cannot restore a grade. A
    second table tracks the uuids already applied, so that redelivered events are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.last_changes = KeyedTable(
            spark, f"{folder}/grades", _GRADE_SCHEMA, GRADE_KEY, bucket_by="entityid"
        )
        self.applied = AppendTable(
            spark, f"{folder}/applied", "mark_uuid string", bucket_by="mark_uuid"
        )

    def merge(self, events: DataFrame) -> None:
        """Apply inserts, updates and deletes. Idempotent, even when retrying a failed load."""
        changes = extract_grade_changes(
            events, "datatypechanged", "studentiin", "subjectid", "new_score AS score"
        )
        with scratch_scope(self.applied.spark):
            changes = materialize(changes, "changes")
            new_changes = changes.join(
                self.applied.read_around(changes), "mark_uuid", "left_anti"
            )
            existing = self.last_changes.read(matching=new_changes)
            self.last_changes.upsert(
                get_rows_to_upsert(new_changes, existing, GRADE_KEY, CHANGE_ORDER)
            )
            self.applied.append(new_changes)

    def current(self) -> DataFrame:
        """Return the grades that have not been deleted."""
        return (
            self.last_changes.read()
            .filter("actiontype != 'deleted'")
            .drop("actiontype")
        )


def extract_grade_changes(events: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated changes that have a grade key and a timestamp.

    ``columns`` are additional SQL expressions to select.
    """
    valid_changes = events.filter(IS_CHANGE).dropna(subset=[*GRADE_KEY, "dateaction"])
    return deduplicate_events(
        valid_changes, *GRADE_KEY, "dateaction", "actiontype", *columns
    )


def find_chain_breaks(events: DataFrame) -> DataFrame:
    """Find updates and deletes inconsistent with the previous change, a sign of missing events."""
    changes = materialize(
        extract_grade_changes(events, "old_score", "new_score"), "changes"
    )
    return (
        with_previous_row(
            changes, GRADE_KEY, CHANGE_ORDER, ["mark_uuid", "actiontype", "new_score"]
        )
        .filter("actiontype != 'created'")
        .selectExpr(
            "mark_uuid",
            *GRADE_KEY,
            """CASE WHEN previous IS NULL THEN 'no_predecessor'
                    WHEN previous.actiontype = 'deleted' THEN 'after_delete'
                    WHEN old_score IS DISTINCT FROM previous.new_score THEN 'score_mismatch'
               END AS problem""",
            "previous.mark_uuid AS previous_uuid",
            "old_score",
            "previous.new_score AS previous_score",
        )
        .filter("problem IS NOT NULL")
    )
