"""Tests that booking minimizes shuffles and writes and keeps partition sizes bounded as tables grow."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from perkmill.cashback import booking, counters
from perkmill.cashback.booking import post_purchases, process_log
from perkmill.cashback.books import CashbackBooks
from perkmill.cashback.screening import screen_requests
from perkmill.cashback.usage import compute_running_usage
from perkmill.ledger.store import LedgerTable
from perkmill.operators.keyed import having_rare_key
from perkmill.plans.lineage import materialize
from perkmill.plans.sizing import TASK_ROWS_CONF
from perkmill.session import changed_settings
from perkmill.sources.buckets import BUCKET_ROWS_CONF
from tests.cashback_world import make_call, run_reference_model, programme, stored
from tests.support import (
    create_df,
    get_query_plan,
    rows_moved,
    collect_tuples,
    written_plans,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BUCKET_ROWS_CONF: 5000}
    ):
        yield


def history(num_rows):
    return [
        stored(f"S{n:05}", 10, f"2025-0{8 + n % 2}-20", cli_code=f"{n // 2:03}")
        for n in range(num_rows)
    ]


def get_max_partition_size(df):
    return max(
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    )


def test_batch_spanning_all_buckets_does_not_shuffle_ledger_or_summaries(
    spark, tmp_path
):
    ledger = history(20_000)
    refunds = [make_call(n, refer=f"S{n * 999:05}", is_reverse=1) for n in range(20)]
    books = CashbackBooks(spark, str(tmp_path), programme(spark))
    books.start_with(create_df(spark, "cashback_ledger", ledger))
    books.summarise()
    with rows_moved(spark) as metrics:
        books.reverse(create_df(spark, "cashback_requests", refunds))
    assert 0 < metrics["shuffled"] < 2000
    columns = ("request_id", "cashback_amount")
    assert collect_tuples(books.journal.read(), *columns) == collect_tuples(
        run_reference_model(refunds, ledger), *columns
    )


def test_rare_key_filter_is_exact_with_mixed_integer_types_duplicates_and_nulls(spark):
    left_df = spark.range(600_000).selectExpr("int(nullif(id DIV 2, 0)) AS key")
    right_df = spark.range(0, 3_000_000, 3).selectExpr("nullif(id, 3) AS key")
    matched_df = having_rare_key(left_df, right_df, ["key"])
    assert collect_tuples(
        matched_df, "count(*)", "count_if(key % 3 = 0 AND key > 3)"
    ) == [(199_996, 199_996)]


def test_running_usage_sorts_once_with_bounded_partition_size(spark):
    with changed_settings(spark, {TASK_ROWS_CONF: 500}):
        usage_df = compute_running_usage(
            create_df(spark, "cashback_ledger", history(12_000)), programme(spark)
        )
    assert get_query_plan(usage_df).count("- Sort [") == 1
    assert get_max_partition_size(usage_df) < 750


@pytest.mark.parametrize(
    ("cashback", "refunded", "summed_as"),
    [
        (150, 1000, "bigint"),
        (Decimal("4e15"), 3000, "decimal(30,0)"),
        (Decimal("4e9"), Decimal("-3e9"), "decimal(30,0)"),
    ],
)
def test_sums_cents_as_bigint_unless_overflow_is_possible(
    spark, monkeypatch, cashback, refunded, summed_as
):
    cents_dtypes = set()
    original_with_levels_before = counters.with_levels_before

    def with_levels_before_spy(entries_df):
        cents_dtypes.add(dict(entries_df.dtypes)["cents"])
        return original_with_levels_before(entries_df)

    monkeypatch.setattr(counters, "with_levels_before", with_levels_before_spy)
    ledger = [stored("A", cashback, "2025-09-01")]
    requests = [
        *(make_call(n, refer="A", amount=refunded, is_reverse=1) for n in range(30)),
        make_call(30),
    ]
    inputs = create_df(spark, "cashback_requests", requests), create_df(
        spark, "cashback_ledger", ledger
    )
    journal_df = process_log(*inputs, programme(spark))
    assert cents_dtypes == {summed_as}
    assert len(re.findall(r"Sort \[account", get_query_plan(journal_df))) == 2
    response_columns = ("request_id", "cashback_amount", "avl")
    assert collect_tuples(journal_df, *response_columns) == collect_tuples(
        run_reference_model(requests, ledger), *response_columns
    )


def test_pricing_shuffles_once_with_bounded_partition_size(spark):
    requests = [make_call(n, iin="nobody", refer=f"R{n % 7990}") for n in range(8000)]
    rules = programme(
        spark, bonus=create_df(spark, "partner_bonuses", [(1, 5), (7999, 7)])
    )
    inputs = create_df(spark, "cashback_requests", requests), create_df(
        spark, "cashback_ledger"
    )
    with changed_settings(spark, {TASK_ROWS_CONF: 400}):
        accruals_df = post_purchases(*inputs, rules).filter("outcome = 'accrued'")
    with rows_moved(spark) as metrics:
        assert (
            sum(amount for (amount,) in collect_tuples(accruals_df, "cashback_amount"))
            == 5
        )
    assert metrics["shuffled"] == 7990
    assert get_max_partition_size(accruals_df) < 600


def test_file_backed_opening_ledger_is_written_once_and_bucketed(spark, tmp_path):
    opening_df = materialize(create_df(spark, "cashback_ledger", history(20_000)))
    table = LedgerTable(spark, str(tmp_path))
    with rows_moved(spark) as metrics:
        for _ in range(2):
            table.start_with(opening_df)
    assert metrics["written"] == 20_000
    assert collect_tuples(table.read(), *opening_df.columns) == collect_tuples(
        opening_df
    )
    bucket_rows = collect_tuples(
        table.read_around(opening_df.filter("refer = 'S05000'")), "refer"
    )
    assert ("S05000",) in bucket_rows and len(bucket_rows) <= 16_000


def test_append_does_not_sort_by_key_within_buckets(spark, tmp_path):
    with written_plans() as plans:
        LedgerTable(spark, str(tmp_path)).append(
            create_df(spark, "cashback_ledger", history(6000))
        )
    assert "rangepartitioning" in plans[-1] and not re.search(
        r"Sort \[.*apt_trn_id", plans[-1]
    )


def test_retry_detection_does_not_shuffle_postings_with_unique_references(spark):
    requests = [make_call(n, refer=f"R{n % 3990}") for n in range(4000)]
    rules = programme(spark)
    purchases_df = booking._prepare_purchases(
        screen_requests(create_df(spark, "cashback_requests", requests), rules), rules
    )
    batch = booking._stage_batch(
        purchases_df, create_df(spark, "cashback_ledger"), rules.codes, None
    )
    with rows_moved(spark) as metrics:
        outcomes_df = booking._resolve_posting_outcomes(batch, rules.codes)
    retries = collect_tuples(outcomes_df.filter("outcome = 'retry'"), "request_id")
    assert retries == [(n,) for n in range(3990, 4000)]
    # Only the reference keys are shuffled, once, to count their occurrences.
    assert metrics["shuffled"] < 1.1 * len(requests)
