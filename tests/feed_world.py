"""Test data builders for grade feed pages. All students and events are synthetic."""

import json

from tests.support import create_df


def event(
    uuid, new_value=None, when="2025-09-10T08:00:00.000000Z", **overrides
) -> dict:
    """Build a feed event, by default the creation of a regular grade of 10."""
    return {
        "uuid": uuid,
        "dateAction": when,
        "dataTypeChanged": "student_mark_formatted_score",
        "entityType": "student_mark",
        "actionType": "created",
        "entityId": "grade",
        "studentIin": "kim",
        "newValue": {"mark": 10} if new_value is None else new_value,
        **overrides,
    }


def page(page_id: int, *events: dict, fetched="2025-09-10 09:00") -> tuple:
    """Build a ``mark_pages`` row. Odd pages are bare JSON arrays; even ones have a ``data`` key."""
    return (
        page_id,
        fetched,
        json.dumps(events if page_id % 2 else {"data": events, "meta": {}}),
    )


def pages(spark, *rows: tuple):
    return create_df(spark, "mark_pages", rows)
