"""Tests that persisted ``CashbackBooks`` handle restarts, crashes and duplicate input."""

import pytest

from perkmill.cashback.books import CashbackBooks
from perkmill.ledger.rows import BOOKED_COLUMNS
from perkmill.session import changed_settings
from perkmill.sources.buckets import BUCKET_ROWS_CONF
from tests.cashback_world import (
    IS_PROCESSED,
    make_call,
    run_reference_model,
    programme,
    generate_random_log,
    stored,
)
from tests.support import (
    Crash,
    create_arrow_table,
    assert_rows_equal,
    crash,
    create_df,
    rows_opened,
    collect_tuples,
    written_plans,
)


def test_recovers_from_crash_after_journal_write_without_duplicates(spark, tmp_path):
    requests, ledger = generate_random_log(6, calls=400)
    requests.sort(key=lambda row: (row["request_ts"], row["request_id"]))

    def open_books():
        books = CashbackBooks(spark, str(tmp_path), programme(spark))
        books.start_with(create_df(spark, "cashback_ledger", ledger))
        return books

    failing_books = open_books()
    failing_books.ledger.append = crash
    with pytest.raises(Crash):
        failing_books.process(create_df(spark, "cashback_requests", requests[:170]))
    books = open_books()
    books.process(create_df(spark, "cashback_requests", requests))

    expected = run_reference_model(requests, ledger)

    def get_expected_rows(*outcomes):
        return [row for row in expected if row["outcome"] in outcomes]

    expected_ledger = create_arrow_table(
        "cashback_ledger", ledger
    ).to_pylist() + get_expected_rows("accrued", "reversed")
    assert_rows_equal(
        books.ledger.read().select(*BOOKED_COLUMNS),
        collect_tuples(expected_ledger, *BOOKED_COLUMNS),
    )
    rejects_df = books.rejects.read()
    assert_rows_equal(
        rejects_df.select("request_id"),
        collect_tuples(get_expected_rows("rejected", "zero_original"), "request_id"),
    )
    assert set(collect_tuples(rejects_df, "reason")) == {
        ("malformed_param",),
        ("bad_override",),
        ("zero_original",),
    }
    response_columns = ("request_id", "status", "cashback_amount", "avl")
    responses_df = books.responses.read().filter(IS_PROCESSED).select(*response_columns)
    assert_rows_equal(
        responses_df,
        collect_tuples(
            get_expected_rows("quoted", "accrued", "reversed", "retry"),
            *response_columns,
        ),
    )


def test_incremental_runs_enforce_lifetime_caps_without_scanning_ledger(
    spark, tmp_path
):
    capped_partner = {"company_name": "KAZH", "company_product": "KAZH"}
    books = CashbackBooks(spark, str(tmp_path), programme(spark).for_many_runs())
    ledger = [stored("a", 4000, "2025-01-05", channel_type="KAZH")]
    ledger += [stored("b", 500, None, channel_type="KAZH")]
    books.start_with(create_df(spark, "cashback_ledger", ledger))
    for request_id, day in enumerate(["2025-07-20", "2025-08-20", "2025-10-03"]):
        with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            with written_plans() as plans:
                books.post(
                    create_df(
                        spark,
                        "cashback_requests",
                        [make_call(request_id, day, **capped_partner)],
                    )
                )
    booked_rows = collect_tuples(books.journal.read(), "request_id", "cashback_amount")
    assert booked_rows == [(0, 200), (1, 200), (2, 100)]

    plan_lines = [line for plan in plans for line in plan.splitlines()]
    assert not any(
        "/ledger/load=000000000." in line or "report_date" in line
        for line in plan_lines
    )


@pytest.mark.parametrize("history", [500, 5000])
def test_rows_scanned_stay_bounded_as_ledger_grows(spark, tmp_path, history):
    ledger = [
        stored(f"S{n:04}", 900, f"2025-0{8 + n % 2}-20", cli_code=f"{n // 5:03}")
        for n in range(history)
    ]
    requests = [
        make_call(1, refer="S0007"),
        make_call(2, refer="S0008", is_reverse=1),
        make_call(3, amount=9000),
    ]
    books = CashbackBooks(spark, str(tmp_path), programme(spark))
    with changed_settings(spark, {BUCKET_ROWS_CONF: 100}):
        books.start_with(create_df(spark, "cashback_ledger", ledger))
        books.summarise()
    with rows_opened(".opening/") as count_input_rows:
        books.process(create_df(spark, "cashback_requests", requests))
    assert 0 < count_input_rows() <= 450
    response_columns = ("request_id", "cashback_amount", "avl")
    assert collect_tuples(books.responses.read(), *response_columns) == collect_tuples(
        run_reference_model(requests, ledger), *response_columns
    )


def test_retry_in_later_run_replays_all_refund_rows(spark, tmp_path):
    books = CashbackBooks(spark, str(tmp_path), programme(spark))
    ledger = [stored("A", 70), stored("A", 30, "2025-01-01")]
    books.start_with(create_df(spark, "cashback_ledger", ledger))
    for request_id in (1, 2):
        refund = make_call(request_id, refer="A", amount=3000, is_reverse=1)
        books.process(create_df(spark, "cashback_requests", [refund]))
    replayed_df = books.responses.read().filter("reason = 'replayed'")
    assert collect_tuples(replayed_df, "request_id", "cashback_amount") == [
        (2, -70),
        (2, -30),
    ]
