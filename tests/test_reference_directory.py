"""Tests for the ledger reference index: crash recovery and partition pruning for refunds."""

import pytest

from perkmill.cashback.books import CashbackBooks
from perkmill.ledger.directory import ReferenceIndex
from perkmill.ledger.store import LedgerTable
from perkmill.session import changed_settings
from perkmill.sources.buckets import BUCKET_ROWS_CONF
from tests.cashback_world import make_call, programme, stored
from tests.support import Crash, crash, create_df, rows_opened, collect_tuples


def test_next_lookup_recovers_interrupted_load_without_double_counting(spark, tmp_path):
    def open_index():
        return ReferenceIndex(
            LedgerTable(spark, f"{tmp_path}/ledger"), f"{tmp_path}/entries"
        )

    first_batch = [
        stored("A", 1, "2025-01-31"),
        stored("A", 2, "2025-02-01", user_channel=None),
    ]
    second_batch = [
        stored("A", 3, "2025-01-01", row_status="D"),
        stored("A", 4, None),
        stored("a", 5),
    ]
    second_batch += [stored("A", -1, "2025-01-31", is_return=1, user_channel="WEB")] * 2
    failing_index = open_index()
    failing_index.load(create_df(spark, "cashback_ledger", first_batch), "first")
    failing_index.entries.upsert = crash
    with pytest.raises(Crash):
        failing_index.load(create_df(spark, "cashback_ledger", second_batch), "second")

    index = open_index()
    references_df = create_df(
        spark, "apt_trn_id string", [("A",), ("A",), ("unknown",), (None,)]
    )
    assert collect_tuples(index.originals(references_df), "cashback_amount") == [
        (1,),
        (3,),
        (4,),
    ]
    index.load(create_df(spark, "cashback_ledger", second_batch), "second")
    assert collect_tuples(index.entries.read()) == [
        ("A", "2025-01", 4, 2, 2),
        ("A", "2025-02", 1, 0, 0),
        ("A", "undated", 1, 1, 0),
        ("a", "2025-09", 1, 1, 0),
    ]


def test_refunds_read_only_matching_month_partitions_and_index_bucket(spark, tmp_path):
    ledger_rows = [
        stored(f"R{n:04}", 10, f"2024-{1 + n % 12:02}-15") for n in range(2400)
    ]
    books = CashbackBooks(spark, str(tmp_path), programme(spark))

    def process_refund(request_id, reference):
        refund_request = make_call(
            request_id, refer=reference, amount=3000, is_reverse=1
        )
        books.reverse(create_df(spark, "cashback_requests", [refund_request]))

    with changed_settings(spark, {BUCKET_ROWS_CONF: 100}):
        books.start_with(create_df(spark, "cashback_ledger", ledger_rows).coalesce(1))
        books.summarise()
    # Corrupt all other month partitions so that reading any of them fails the test.
    for file in tmp_path.glob("ledger/*/*/*.parquet"):
        if file.parent.name != "month_key=2024-03":
            file.write_bytes(b"not parquet")
    with rows_opened(f"{tmp_path}/references/load=") as count_scanned_rows:
        process_refund(1, "R1202")
        process_refund(2, "R1202")
    assert 0 < count_scanned_rows() <= 110
    assert (
        collect_tuples(books.journal.read(), "month(tran_datetime)", "cashback_amount")
        == [(3, -10)] * 2
    )
