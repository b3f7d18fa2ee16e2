"""Test that stream results are independent of file modification times and micro-batch size."""

import random
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from perkmill.plans.skew import HOT_KEY_ROWS_CONF
from perkmill.session import changed_settings
from perkmill.sources.schemas import INPUT_SCHEMAS
from perkmill.sources.tables import AppendTable
from perkmill.streaming.call_order import CallOrderStream
from perkmill.streaming.cashback import LedgerStream
from perkmill.streaming.marks import PageReceiptStream, UniqueEventStream
from perkmill.streaming.ordered import OrderedStreamJob
from tests.cashback_world import make_call, run_reference_model, programme
from tests.feed_world import event, page
from tests.support import Crash, crash, create_df, write_landing_file, collect_tuples

PARAMETRIZE_BATCH_SIZE = pytest.mark.parametrize("files_per_batch", [1, 2, None])


class RecordingStreamJob(OrderedStreamJob):
    source_table = "cashback_requests"
    order = ("request_ts", "request_id")

    def __init__(self, spark, inbox, folder):
        super().__init__(spark, inbox, folder)
        self.calls = AppendTable(
            spark, f"{folder}/calls", INPUT_SCHEMAS[self.source_table]
        )

    def store(self, batch_df, load_name):
        self.calls.append(batch_df, load_name)

    def result(self):
        batches = map(self.calls.read, self.calls.load_names())
        return [
            request_id
            for batch_df in batches
            for _, request_id in collect_tuples(batch_df, *self.order)
        ]


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box"


@pytest.fixture
def job(spark, tmp_path, inbox):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield lambda job_cls, *args: job_cls(
            spark, str(inbox), str(tmp_path / "job"), *args
        )


def calls(*request_ids):
    return [make_call(request_id) for request_id in request_ids]


@PARAMETRIZE_BATCH_SIZE
def test_interleaved_files_are_processed_in_event_time_order(
    job, inbox, files_per_batch
):
    rng = random.Random(0)
    start = datetime(2025, 9, 24)
    timestamps = [
        start + timedelta(seconds=offset) for offset in (0, 0.000001, 0.5, 0.55, 1, 10)
    ]
    rows = [
        make_call(request_id, rng.choice(timestamps))
        for request_id in (-(2**63), *range(-20, 20), 2**63 - 1)
    ]
    expected = [
        request_id for _, request_id in collect_tuples(rows, "request_ts", "request_id")
    ]
    rows.sort(key=lambda row: expected.index(row["request_id"]) + rng.randrange(15))
    for part in range(6):
        days_old = rng.randrange(60)
        write_landing_file(
            inbox / f"{part}.parquet",
            "cashback_requests",
            rows[9 * part :][:9],
            days_old,
        )
    recorder = job(RecordingStreamJob)
    recorder.catch_up(files_per_batch=files_per_batch)
    assert recorder.result() == expected
    assert recorder.late.read().count() == recorder.unprocessed_files().count() == 0


def test_replayed_batch_keeps_same_rows_and_late_rows_are_reported(job, inbox):
    write_landing_file(
        inbox / "a.parquet", "cashback_requests", calls(1, 3, 7), days_old=3
    )
    write_landing_file(
        inbox / "b.parquet", "cashback_requests", calls(5, 8), days_old=2
    )
    failing_job = job(RecordingStreamJob)
    failing_job.store = lambda *args: crash(
        RecordingStreamJob.store(failing_job, *args)
    )
    with pytest.raises(StreamingQueryException, match="Crash"):
        failing_job.catch_up(files_per_batch=1)
    assert collect_tuples(
        failing_job.unprocessed_files(), "landed_rows", "processed_rows"
    ) == [(2, 0), (3, 0)]

    write_landing_file(
        inbox / "c.parquet", "cashback_requests", calls(2, 6), days_old=1
    )
    recorder = job(RecordingStreamJob)
    for _ in range(2):
        recorder.catch_up(files_per_batch=1)
    assert recorder.result() == [1, 3, 2, 5, 6, 7, 8]
    assert collect_tuples(recorder.late.read(), "request_id", "right(file, 9)") == [
        (2, "c.parquet")
    ]

    write_landing_file(inbox / "c.parquet", "cashback_requests", calls(2, 6, 9))
    assert collect_tuples(
        recorder.unprocessed_files(), "landed_rows", "processed_rows"
    ) == [(3, 2)]


def test_inbox_is_listed_once_per_batch(job, inbox):
    write_landing_file(
        inbox / "a.parquet", "cashback_requests", calls(1, 3), days_old=2
    )
    write_landing_file(
        inbox / "b.parquet", "cashback_requests", calls(2, 4), days_old=1
    )
    recorder = job(RecordingStreamJob)
    with patch.object(recorder, "read", wraps=recorder.read) as read_spy:
        recorder.catch_up(files_per_batch=1)
    assert (
        sum(
            isinstance(call.args[0], DataFrameReader)
            for call in read_spy.call_args_list
        )
        == 2
    )
    assert recorder.result() == [1, 2, 3, 4]


def test_buffer_reorders_late_rows_and_survives_failed_flush(job, inbox):
    def make_recorder():
        buffered_job = job(RecordingStreamJob)
        buffered_job.hold_back = timedelta(seconds=20)
        return buffered_job

    for seconds, expected_ids in (((9, 10, 30), [9]), ((20, 40), [9, 10])):
        rows = [
            make_call(second, f"2025-09-24 12:00:{second:02}") for second in seconds
        ]
        write_landing_file(inbox / f"{seconds[0]}.parquet", "cashback_requests", rows)
        make_recorder().catch_up()
        assert make_recorder().result() == expected_ids
    failing_job = make_recorder()
    failing_job.store = crash
    with pytest.raises(Crash):
        failing_job.flush()
    write_landing_file(
        inbox / "last.parquet",
        "cashback_requests",
        [make_call(50, "2025-09-24 12:00:50")],
    )
    make_recorder().flush()
    assert make_recorder().result() == [9, 10, 20, 30, 40, 50]
    assert (
        make_recorder().late.read().count()
        == make_recorder().unprocessed_files().count()
        == 0
    )


def test_later_rows_stay_buffered_when_file_arrives_during_flush(job, inbox):
    write_landing_file(inbox / "a.parquet", "cashback_requests", calls(1, 3))
    recorder = job(RecordingStreamJob)
    recorder.hold_back = timedelta(minutes=1)
    recorder.catch_up()
    recorder.catch_up = lambda: write_landing_file(
        inbox / "b.parquet", "cashback_requests", calls(2)
    )
    recorder.flush()
    assert recorder.result() == [1]
    job(RecordingStreamJob).catch_up()
    assert recorder.result() == [1, 2, 3]


@PARAMETRIZE_BATCH_SIZE
def test_refund_in_older_file_matches_its_purchase(spark, job, inbox, files_per_batch):
    rows = [make_call(request_id, amount=10000) for request_id in range(6)]
    rows += [
        make_call(6, refer="R2", amount=10000, is_reverse=1),
        make_call(7, amount=10000),
    ]
    for index, file_rows in enumerate(
        [rows[2:5], [rows[6]], [*rows[:2], rows[5], rows[7]]]
    ):
        write_landing_file(
            inbox / f"{index}.parquet", "cashback_requests", file_rows, 20 * index
        )
    stream = job(LedgerStream, programme(spark), create_df(spark, "cashback_ledger"))
    stream.catch_up(files_per_batch=files_per_batch)
    columns = ("request_id", "cashback_amount")
    assert collect_tuples(stream.result(), *columns) == collect_tuples(
        run_reference_model(rows, []), *columns
    )


def write_page_files(inbox, suffix):
    rows = [
        page(1, event("b")),
        page(2, event("B"), event("c")),
        page(3, event("a"), event("C")),
    ]
    for row, days_old in zip(rows, (20, 0, 40)):
        write_landing_file(inbox / f"{row[0]}.{suffix}", "mark_pages", [row], days_old)


@PARAMETRIZE_BATCH_SIZE
def test_deduplication_keeps_first_delivery_of_each_event(job, inbox, files_per_batch):
    write_page_files(inbox, "parquet")
    stream = job(UniqueEventStream)
    stream.catch_up(files_per_batch=files_per_batch)
    assert collect_tuples(stream.result(), "mark_uuid", "page_id") == [
        ("a", 3),
        ("b", 1),
        ("c", 2),
    ]


@PARAMETRIZE_BATCH_SIZE
def test_receipts_are_computed_in_feed_order(job, inbox, files_per_batch):
    write_page_files(inbox, "jsonl")
    stream = job(PageReceiptStream)
    stream.catch_up(files_per_batch=files_per_batch)
    receipts = collect_tuples(
        stream.result(), "page_id", "payouts", "errors", "cursor_uuid"
    )
    assert receipts == [(1, 1, 0, "b"), (2, 1, 1, "c"), (3, 1, 1, "c")]


def test_raw_responses_are_ordered_by_file_modification_time(job, inbox):
    inbox.mkdir()
    (inbox / "page.json").write_text(
        page(1, event("a", when="2100-01-01T00:00:00Z"))[2]
    )
    stream = job(UniqueEventStream)
    stream.file_format = "json"
    stream.catch_up()
    assert collect_tuples(stream.result(), "mark_uuid") == [("a",)]


class TestCallOrder:
    def places(self, rows, delay):
        """Return each call's expected rank among that person's calls, or None if it is too late."""
        on_time_keys = {
            (row["iin"], row["request_ts"], row["request_id"])
            for index, row in enumerate(rows)
            if row["iin"]
            and all(
                previous["request_ts"] - row["request_ts"] <= delay
                for previous in rows[:index]
                if previous["iin"] == row["iin"]
            )
        }
        ranks = {
            key[2]: sum(key[:1] < other <= key for other in on_time_keys)
            for key in on_time_keys
        }
        return [
            (row["request_id"], ranks.get(row["request_id"]))
            for row in rows
            if row["iin"]
        ]

    @pytest.mark.parametrize(("minutes", "hot_above"), [(2, 20), (0, 1000)])
    def test_ranks_are_stable_after_crash_recovery(
        self, spark, job, inbox, minutes, hot_above
    ):
        rng = random.Random(0)
        start = datetime(2025, 9, 24)
        delay = timedelta(minutes=minutes)
        iins = ["busy"] * 6 + ["ann", "ann ", "bo", None]
        rows = [
            make_call(
                n,
                start + timedelta(minutes=n // 8 + rng.randrange(5)),
                iin=rng.choice(iins),
            )
            for n in range(150)
        ]
        with changed_settings(spark, {HOT_KEY_ROWS_CONF: hot_above}):
            for offset, end in ((0, 100), (100, 102), (102, 150)):
                write_landing_file(
                    inbox / f"{offset}.parquet",
                    "cashback_requests",
                    rows[offset:end],
                    offset,
                )
                if offset == 100:
                    failing_job = job(CallOrderStream, delay)
                    failing_job.waiting.upsert = crash
                    with pytest.raises(StreamingQueryException, match="Crash"):
                        failing_job.catch_up()
                stream = job(CallOrderStream, delay)
                stream.catch_up()
        expected = self.places(rows, delay)
        assert collect_tuples(stream.result(), "request_id", "place") == expected
        assert (
            stream.too_late.read().count()
            == sum(rank is None for _, rank in expected)
            > 5
        )
        assert stream.placed.read().count() > 30
