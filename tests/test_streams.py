"""Test that streaming jobs recover from a crash between writing a batch and Spark committing it."""

import itertools
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from perkmill.marks.queries import marks_dead_letters, marks_rewards
from perkmill.session import changed_settings
from perkmill.sources.inputs import read_input
from perkmill.streaming.cashback import UsageStream
from perkmill.streaming.marks import PageReceiptStream, PayoutStream, UniqueEventStream
from perkmill.streaming.queries import stream_marks_page_receipts
from perkmill.streaming.referrals import RewardSyncStream, SettlementStream
from perkmill.streaming.traffic import PartnerHoursStream, SessionStream
from perkmill.streaming.weather import VenueWeatherStream
from tests.cashback_world import make_call, programme, stored
from tests.feed_world import event, page
from tests.support import crash, data_dir, create_df, write_landing_file, collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on each input batch, using a new instance per run and crashing once on the first.

    Each batch's files are backdated a month before the previous ones, as if restored from a backup.
    """
    batch_ids = itertools.count()

    def run_batches(job_cls, *batches, static=()):
        def make_job():
            return job_cls(
                spark, str(tmp_path / "inbox"), str(tmp_path / "job"), *static
            )

        for rows in batches:
            batch_id = next(batch_ids)
            for part, row in enumerate(rows):
                path = (
                    tmp_path / "inbox" / str(batch_id) / f"{part}.{job_cls.file_format}"
                )
                write_landing_file(
                    path, job_cls.source_table, [row], days_old=30 * batch_id
                )
            if batch_id == 0:
                failing_job = make_job()
                failing_job.store = lambda *args: crash(
                    job_cls.store(failing_job, *args)
                )
                with pytest.raises(StreamingQueryException, match="Crash"):
                    failing_job.catch_up()
            make_job().catch_up()
        return make_job()

    with changed_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield run_batches


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"2025-09-24 {time}")


def test_late_reversal_updates_usage_for_original_month(spark, run):
    first = [stored("a", 50, "2025-01-31"), stored("b", 7, channel_type="KAZH")]
    second = [
        stored("a", -20, "2025-01-31", is_return=1),
        stored("c", 99, row_status="D"),
    ]
    job = run(UsageStream, first, second, static=[programme(spark)])
    assert collect_tuples(
        job.result(), "month_start", "ledger_rows", "used_general", "used_capped"
    ) == [
        (date(2025, 1, 1), 2, 30, 0),
        (date(2025, 9, 1), 1, 0, 7),
    ]


def test_hourly_aggregates_accumulate_across_batches(run):
    second = [
        make_call(2, at("10:59:59"), is_reverse=1),
        make_call(3, at("11:00"), iin=None, company_name=None),
    ]
    assert collect_tuples(
        run(PartnerHoursStream, [make_call(1, at("10:00"))], second).result()
    ) == [
        (at("10:00"), "SHOP", 0, 1, 1, 0, 1000, 1000),
        (at("11:00"), "(none)", 0, 0, 0, 1, 0, 0),
    ]


def test_counts_file_arriving_three_days_late(run):
    batches = [
        [make_call(1, at("10:00"))],
        [make_call(2, "2025-09-27 10:00")],
        [make_call(3, at("10:30"))],
    ]
    hourly_df = run(PartnerHoursStream, *batches).result()
    assert collect_tuples(hourly_df, "day(hour_start)", "postings") == [
        (24, 2),
        (27, 1),
    ]


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path):
    for request_id in range(3):
        df = create_df(spark, "cashback_requests", [make_call(request_id)]).coalesce(1)
        df.write.parquet(str(tmp_path / "inbox" / str(request_id)))
    job = PartnerHoursStream(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    job.catch_up(state_partitions=1, files_per_batch=2)
    assert (len(job.hours.load_names()), collect_tuples(job.result(), "postings")) == (
        2,
        [(3,)],
    )


def test_late_calls_extend_and_merge_sessions(run):
    first = [
        make_call(1, at("10:00")),
        make_call(2, at("10:30")),
        make_call(3, at("11:20")),
    ]
    second = [
        make_call(4, at("11:50:00.000001")),
        make_call(5, at("10:55"), refer=None),
        make_call(6, at("09:45")),
    ]
    assert collect_tuples(run(SessionStream, first, second).result()) == [
        ("ann", at("09:45"), at("11:20"), 5, 1, 4, 0, 4000),
        ("ann", at("11:50:00.000001"), at("11:50:00.000001"), 1, 0, 1, 0, 1000),
    ]


def test_event_is_paid_exactly_once_regardless_of_lateness(run):
    second = [
        page(2, event("M"), event("a", when="2020-01-01T00:00:00Z")),
        (3, "2025-09-11", None),
    ]
    job = run(PayoutStream, [page(1, event("m"), event(None))], second)
    assert collect_tuples(job.result(), "mark_uuid") == [("a",), ("m",)]
    assert collect_tuples(job.loader.errors.read(), "page_id", "event_pos") == [
        (1, 1),
        (2, 0),
    ]


def test_emits_one_receipt_per_raw_page(run):
    first = [(0, "2025-09-01", "[]"), (2, "2025-09-11", "[{")]
    first += [page(1, event("m"), event(None), event("x", actionType="seen"))]
    second = [
        page(4, event("M"), event("a", actionType="deleted"), fetched="2025-09-12")
    ]
    job = run(PageReceiptStream, first, [*second, (3, "2025-09-13", None)])
    assert collect_tuples(job.result()) == [
        (0, True, 0, 0, 0, 0, 0, 0, None),
        (1, True, 3, 1, 1, 1, 100, 0, "m"),
        (2, False, 0, 0, 0, 0, 0, 0, "m"),
        (3, False, 0, 0, 0, 0, 0, 0, "m"),
        (4, True, 2, 1, 1, 0, 0, 100, "m"),
    ]
    assert collect_tuples(job.set_aside.read(), "page_id", "body") == [
        (2, "[{"),
        (3, None),
    ]


def test_receipt_totals_match_batch_load(spark):
    receipts_df = stream_marks_page_receipts(spark, data_dir())
    reward_aggs = ("count(*)", "sum(cashback_sum)", "max(mark_uuid)")
    actual = collect_tuples(
        receipts_df, "sum(payouts)", "sum(paid + clawed_back)", "max(cursor_uuid)"
    )
    assert actual == collect_tuples(marks_rewards(spark, data_dir()), *reward_aggs)
    pages_df = read_input(spark, data_dir(), "mark_pages")
    errors_df = marks_dead_letters(spark, data_dir())
    assert collect_tuples(receipts_df, "count(*)", "sum(errors)") == [
        (pages_df.count(), errors_df.count())
    ]


def test_referrals_are_merged_exactly_once_after_crash(spark, run):
    client_rows = [
        (1, 1, "client", "C"),
        (1, 1, "version", None, "a", "2025-01-01", "2099-12-31", "1"),
    ]
    static = [
        create_df(spark, "app_customers", [(1, "a"), (2, "b")]),
        create_df(spark, "client_records", client_rows),
        create_df(
            spark,
            "partner_rewards",
            [(7, 1, "old", "2025-01-01", "C", None, "event", 5, 2)],
        ),
        at("12:00"),
    ]
    first = [(7, "a", "b", "arbuz_remote", True), (8, "a", "b", "arbuz_remote", None)]
    second = [first[1], (9, "b", "a", "arbuz_remote", False)]
    job = run(RewardSyncStream, first, second, static=static)
    actual = collect_tuples(
        job.result(), "orig_id", "cashback_amount", "loyalty_status"
    )
    assert actual == [(7, 5, 3), (8, 2000, 2), (9, 2000, 0)]


def test_late_events_are_counted_and_dropped(run):
    late_ts = "2025-09-07T23:59:59Z"
    cutoff_ts = "2025-09-08T00:00:00Z"
    first = [
        page(
            1,
            event("a", when=cutoff_ts),
            event("b", when=late_ts),
            event("c", when=late_ts),
        )
    ]
    job = run(UniqueEventStream, first, [page(2, event("A"), event("b"))])
    assert collect_tuples(job.result(), "mark_uuid", "page_id") == [("a", 1), ("b", 2)]
    assert collect_tuples(job.dropped.read()) == [(date(2025, 9, 10), 2)]


def reward(trn_id, day):
    defaults = {"kind": "txn", "loyalty_status": 1}
    return {**defaults, "trn_id": trn_id, "invitation_date": f"2025-09-{day}"}


def payout(trn_id, day):
    defaults = {"kind": "settlement", "rrn": "REFERRAL", "status": "11"}
    return {**defaults, "merchant_id": trn_id, "trn_date": f"2025-09-{day}"}


def test_rewards_time_out_without_payouts_and_settle_on_late_arrival(run):
    job = run(
        SettlementStream, [reward("a", "01")], [reward("b", "15")], [reward("c", "30")]
    )
    assert collect_tuples(job.decided.read(), "trn_id", "settled") == [
        ("a", False),
        ("b", False),
    ]
    result = run(SettlementStream, [payout("a", "02"), reward("b", "15")]).result()
    assert collect_tuples(result, "trn_id", "settled") == [
        ("a", True),
        ("b", False),
        ("c", False),
    ]
    assert not any("/inbox/" in path for path in result.inputFiles())


def test_reward_is_stored_as_unsettled_after_one_week(run):
    first = [reward("in time", "01"), reward("in time", "01"), reward("too late", "01")]
    second = [
        payout("in time", "08"),
        payout("in time", "08"),
        payout("too late", "08 00:00:01"),
    ]
    job = run(
        SettlementStream,
        first,
        [*second, reward("waiting", "20"), payout("stray", "20")],
    )
    assert collect_tuples(job.decided.read(), "trn_id", "settled") == [
        ("in time", True),
        ("too late", False),
    ]
    assert collect_tuples(job.result(), "trn_id") == [
        ("in time",),
        ("too late",),
        ("waiting",),
    ]


def test_older_weather_reading_does_not_replace_newer_one(spark, run):
    venues_df = create_df(
        spark, "restaurants", [(1, "A", "X", 10.0, 10.0), (2, "A", "X", 50.0, 50.0)] * 2
    )
    first = [(10.01, 10.0, None, 20.0, "2025-09-02")]
    second = [
        (10.0, 10.0, None, temp_c, f"2025-09-0{day}")
        for temp_c, day in ((18.0, 2), (40.0, 1))
    ]
    job = run(VenueWeatherStream, first, second, static=[venues_df])
    assert collect_tuples(job.result(), "id", "weather_date", "min_c", "max_c") == [
        (1, date(2025, 9, 2), 18.0, 20.0),
        (2, None, None, None),
    ]
