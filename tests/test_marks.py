"""Tests for grade feed parsing, event pricing and exactly-once loading."""

from datetime import date, datetime

import pytest

from perkmill.marks.archive import EventArchive
from perkmill.marks.feed import read_events
from perkmill.marks.grades import GradeBook
from perkmill.marks.loader import PayoutLoader
from perkmill.marks.reports import feed_health
from perkmill.marks.rewards import price_events
from tests.feed_world import event, page, pages
from tests.support import Crash, crash, create_df, collect_tuples

# Edge cases and intentionally malformed page bodies.
PAGE_BODIES = [
    ' \n[5, null, {"uuid": "A", "newValue": {"mark": 4.50}}, [], {"newValue": {"mark": null}}]',
    '{"data": [{"uuid": "\\u0042", "subjectId": "x", "oldValue": [], "newValue": []}]}',
    '{"data": []}',
    '{"data": [{"uuid": "whole"}, {"uuid": "cut',
    '[{"uuid": "followed"}] by text',
    '{"data": null}',
    '{"data": {"uuid": "no array"}}',
    '{"message": "busy"}',
    "<html>502</html>",
    "",
    None,
]


@pytest.fixture
def odd_pages(spark):
    return pages(
        spark, *[(n, "2025-09-10", body) for n, body in enumerate(PAGE_BODIES)]
    )


@pytest.fixture
def loader(spark, tmp_path):
    return PayoutLoader(spark, str(tmp_path / "payouts"), str(tmp_path / "errors"))


def test_unreadable_pages_are_quarantined_in_full(spark, tmp_path, odd_pages):
    archive = EventArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.add(odd_pages, "landed")
    events = collect_tuples(
        archive.events.read(),
        "page_id",
        "event_pos",
        "mark_uuid",
        "new_mark",
        "has_new_mark",
    )
    assert events == [
        (0, 2, "a", "4.50", True),
        (0, 4, None, None, True),
        (1, 0, "b", None, False),
    ]
    assert collect_tuples(archive.unreadable.read(), "page_id") == [
        (n,) for n in range(3, len(PAGE_BODIES))
    ]


def test_feed_health_distinguishes_empty_from_unreadable_pages(odd_pages):
    assert collect_tuples(feed_health(odd_pages)) == [
        (date(2025, 9, 10), 11, 8, 1, 3, 1, 0, 3, 0)
    ]


def test_price_events_returns_expected_payouts_and_errors(spark):
    daily = "student_mark_formatted_score"
    quarter = "attestation_quarter"
    final = "final_score"
    cases = [
        (daily, "created", {"mark": "10"}, (10, 100, 0)),
        (daily, "created", {"mark": 9}, (9, 0, 0)),
        (daily, "updated", {"mark": 9}, (9, 100, 1)),
        (daily, "deleted", {"mark": 10}, (10, 100, 1)),
        ("student_mark_sor", "created", {"mark": 17, "markMax": 20}, (17, 200, 0)),
        ("student_mark_soch", "updated", {"mark": 16, "markMax": "20"}, (16, 200, 1)),
        (
            "student_mark_sor",
            "created",
            {"mark": 20, "markMax": "notstudy"},
            (20, 0, 0),
        ),
        ("student_mark_sor", "deleted", {"mark": 1, "markMax": 0}, (1, 200, 1)),
        (quarter, "updated", {"mark": "exemption"}, (0, 300, 1)),
        (final, "created", {"year_score": 5, "mark": 2}, (5, 300, 0)),
        (final, "deleted", [], (0, 300, 1)),
        ("student_mark_sor", "created", {"mark": 1, "markMax": 0}, "ZeroMaximum"),
        (daily, "created", {"mark": 10.0}, "BadScore"),
        (daily, "deleted", {"mark": 10, "markMax": "n/a"}, "BadScore"),
    ]
    events = [
        event("u", new_value, dataTypeChanged=grade_type, actionType=action)
        for grade_type, action, new_value, _ in cases
    ]
    events += [
        event("u", **{field: "other"})
        for field in ("dataTypeChanged", "entityType", "actionType")
    ]
    priced_df = price_events(read_events(pages(spark, page(1, *events))))
    actual = collect_tuples(
        priced_df, "event_pos", "fault", "new_mark", "cashback_sum", "is_return"
    )
    assert [row[1] or row[2:] for row in actual] == [case[-1] for case in cases]


def test_retrying_failed_load_causes_no_data_loss_or_duplicates(
    spark, loader, monkeypatch
):
    first_page = page(
        1, event("a", {"mark": "absent"}), event("A"), event("b"), event(None)
    )
    pages_df = pages(
        spark, first_page, page(2, event("B")), (3, "2025-09-10", "cut off")
    )
    original_append = loader.errors.append
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(
            loader.errors, "append", lambda *args: crash(original_append(*args))
        )
        loader.load_after_cursor(pages_df)
    assert (loader.errors.read().count(), loader.payouts.read().count()) == (3, 0)
    assert loader.load_after_cursor(pages_df) == (1, 1)
    loader.load_all(pages_df)
    assert collect_tuples(
        loader.payouts.read(), "mark_uuid", "page_id", "event_pos"
    ) == [
        ("a", 1, 1),
        ("b", 1, 2),
    ]
    assert collect_tuples(
        loader.errors.read(), "page_id", "event_pos", "error_message"
    ) == [
        (1, 0, "BadScore"),
        (1, 3, "IntegrityError"),
        (2, 0, "IntegrityError"),
    ]


def test_range_load_backfills_events_skipped_by_cursor(spark, loader):
    event_times = {
        "a": "07T23:59:59.999999",
        "b": "08T00:00:00.0",
        "c": "10T05:00:00.0",
        "d": "10T05:00:00.000001",
    }
    late_page = page(
        2,
        *[event(uuid, when=f"2025-09-{time}Z") for uuid, time in event_times.items()],
        event("z"),
    )
    loader.load_after_cursor(pages(spark, page(1, event("m"))))
    loader.load_after_cursor(pages(spark, page(1, event("m")), late_page))
    for _ in range(2):
        loader.load_range(pages(spark, late_page), datetime(2025, 9, 10, 5))
    assert collect_tuples(loader.payouts.read(), "mark_uuid", "run_no") == [
        ("b", 3),
        ("c", 3),
        ("m", 1),
        ("z", 2),
    ]
    assert loader.errors.read().count() == 0


def test_backfill_loads_only_specified_students(spark, loader):
    excluded_events = (
        event("b", studentIin="lee"),
        event("c", studentIin=None),
        event("d", when=None),
    )
    students_df = create_df(spark, "iin string", [("kim",), ("kim",), (None,)])
    loader.load_students(
        pages(spark, page(1, event("a"), *excluded_events)),
        students_df,
        date(2025, 9, 10),
    )
    assert collect_tuples(loader.payouts.read(), "mark_uuid") == [("a",)]


def test_late_or_duplicate_events_do_not_overwrite_or_undelete_grades(spark, tmp_path):
    def make_change_event(uuid, grade_id, day, mark, action="updated"):
        return event(
            uuid,
            {"mark": mark},
            f"2025-09-0{day}T00:00:00Z",
            entityId=grade_id,
            actionType=action,
        )

    first_page = page(
        1,
        make_change_event("a", "kept", 5, 7),
        make_change_event("b", "gone", 5, 7, "deleted"),
    )
    second_page = page(
        2,
        make_change_event("c", "kept", 4, 1),
        make_change_event("A", "kept", 9, 2),
        make_change_event("d", "gone", 4, 3),
    )
    grade_book = GradeBook(spark, str(tmp_path))
    for feed_page in (first_page, second_page, first_page):
        grade_book.merge(read_events(pages(spark, feed_page)))
    assert collect_tuples(grade_book.current(), "entityid", "mark_uuid", "score") == [
        ("kept", "a", "7")
    ]
