from perkmill.marks import queries
from tests.feed_world import event, page


def make_change_event(uuid, action, old_mark, new_mark, day="09-10", **fields):
    timestamp = f"2025-{day}T00:00:00.000000Z"
    return event(
        uuid,
        {"mark": new_mark},
        timestamp,
        actionType=action,
        oldValue={"mark": old_mark},
        **fields,
    )


# A top grade with two payouts of 100 and one clawback, plus a deleted grade with no prior payout.
FEED_PAGES = [
    page(
        1,
        make_change_event("a", "created", None, 10, "08-31"),
        make_change_event("b", "updated", "10", 10),
    ),
    page(
        2,
        make_change_event("B", "updated", 1, 1),
        make_change_event("c", "deleted", 9, None),
    ),
    page(
        3,
        make_change_event("d", "deleted", 7, None, entityId="other", studentIin="lee"),
    ),
]


def test_detects_breaks_in_grade_event_chain(run):
    pages = [*FEED_PAGES, page(4, make_change_event("e", "updated", None, 8))]
    assert run(queries.marks_chain_breaks, mark_pages=pages) == [
        ("c", "student_mark", "grade", "score_mismatch", "b", "9", "10"),
        ("d", "student_mark", "other", "no_predecessor", None, "7", None),
        ("e", "student_mark", "grade", "after_delete", "c", None, None),
    ]


def test_balances_carry_over_and_may_be_negative(run):
    assert run(queries.marks_student_balances, mark_pages=FEED_PAGES) == [
        ("kim", "2025-08-01", 1, 100, 0, 100),
        ("kim", "2025-09-01", 2, 100, 100, 100),
        ("lee", "2025-09-01", 1, 0, 100, -100),
    ]


def test_payout_audit_expects_zero_payout_for_deleted_grade(run):
    assert run(queries.marks_payout_audit, mark_pages=FEED_PAGES) == [
        ("student_mark", "grade", "kim", 3, 100, 0, 100),
        ("student_mark", "other", "lee", 1, -100, 0, -100),
    ]


def test_corrections_reverse_duplicate_payout_and_invalid_clawback(run):
    columns = ("mark_uuid", "paid", "due", "correction")
    result = run(queries.marks_payout_corrections, *columns, mark_pages=FEED_PAGES)
    assert result == [("b", 100, 0, -100), ("d", -100, 0, 100)]


def test_student_ranking_breaks_ties_by_grade_count_then_iin(run):
    marks_by_student = {
        "b": [8, "9", 10],
        "a": [9, 9, 9],
        "c": [9, 9, 9, 9],
        "too few": [10, 10, 9.5],
    }
    events = [
        event(f"{student}{index}", {"mark": mark}, studentIin=student, subjectId=5)
        for student, marks in marks_by_student.items()
        for index, mark in enumerate(marks)
    ]
    assert run(
        queries.marks_top_students, mark_pages=[page(1, *events), page(2, *events)]
    ) == [
        (5, 1, "c", 4, 9, 0),
        (5, 2, "a", 3, 9, 0),
        (5, 3, "b", 3, 9, 1),
    ]


def test_cursor_gaps_include_only_first_deliveries_below_prior_day_cursor(run):
    pages = [
        page(1, event("m"), event("c")),
        page(2, event("b"), fetched="2025-09-10 23:59"),
    ]
    pages += [
        page(3, event("z"), event("n"), event("c"), event("a"), fetched="2025-09-11")
    ]
    result = run(queries.marks_cursor_gaps, mark_pages=pages)
    assert result == [("a", "2025-09-11", "m", "kim", 100, 0)]
