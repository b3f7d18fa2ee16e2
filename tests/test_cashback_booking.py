"""Tests that parallel booking matches the sequential reference model."""

from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from perkmill.cashback import budget_walk, queries, settlement, step
from perkmill.cashback.booking import post_purchases, process_log, reverse_purchases
from perkmill.cashback.journal import IS_BOOKED, get_booked_rows
from perkmill.cashback.programme import Programme
from perkmill.cashback.quoting import with_posting_award
from perkmill.cashback.responses import journal_responses
from perkmill.ledger.rows import BOOKED_COLUMNS
from perkmill.plans.lineage import materialize
from perkmill.plans.skew import HOT_KEY_ROWS_CONF
from perkmill.session import changed_settings
from perkmill.sources.inputs import read_inputs
from perkmill.streaming.queries import stream_cashback_ledger
from tests.call_model import CallModel
from tests.cashback_world import (
    IS_PROCESSED,
    LOOKUP_ENTRIES,
    make_call,
    run_reference_model,
    programme,
    generate_random_log,
    stored,
)
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    data_dir,
    create_df,
    records,
    collect_tuples,
)

LEDGER_ROW_COLUMNS = ("request_id", *BOOKED_COLUMNS)
RESPONSE_COLUMNS = (
    "request_id",
    "status",
    "cashback_amount",
    "cashback_percent",
    "daily_avl",
    "avl",
)


@pytest.fixture
def doubted(monkeypatch):
    """Capture the request IDs of entries sent to Python to correct their estimated awards."""
    request_ids = []
    original_correct_guesses = settlement.correct_guesses

    def correct_guesses_spy(entries_df, award):
        request_ids.extend(
            request_id for (request_id,) in collect_tuples(entries_df, "request_id")
        )
        return original_correct_guesses(entries_df, award)

    monkeypatch.setattr(settlement, "correct_guesses", correct_guesses_spy)
    return request_ids


def build_journal(spark, booking_fn, requests, ledger=(), **options):
    inputs = create_df(spark, "cashback_requests", requests), create_df(
        spark, "cashback_ledger", ledger
    )
    return materialize(booking_fn(*inputs, programme(spark, **options)))


def booked(journal_rows):
    return collect_tuples(
        [row for row in journal_rows if row["outcome"] in ("accrued", "reversed")],
        *LEDGER_ROW_COLUMNS,
    )


def assert_matches_model(journal_df, expected):
    assert_rows_equal(get_booked_rows(journal_df), booked(expected))
    assert_rows_equal(
        journal_df.select("request_id", "outcome"),
        collect_tuples(expected, "request_id", "outcome"),
    )
    responses_df = (
        journal_responses(journal_df).filter(IS_PROCESSED).select(*RESPONSE_COLUMNS)
    )
    assert_rows_equal(
        responses_df,
        collect_tuples([row for row in expected if row["status"]], *RESPONSE_COLUMNS),
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_dirty_log_matches_model(spark, seed):
    requests, ledger = generate_random_log(seed)
    expected = run_reference_model(requests, ledger)
    assert len({row["outcome"] for row in expected}) == 9
    assert_matches_model(build_journal(spark, process_log, requests, ledger), expected)


def test_many_clients_near_budget_limits_match_model(spark):
    requests, ledger = generate_random_log(5, calls=12_000)
    indicators = [
        (f"{n}", "2025-08-31", f"{n:03}", "BASIC", 1, n % 9) for n in range(200)
    ]
    for row in requests:
        row["iin"] = f"{row['request_id'] % 200}"
    tables = [("cashback_ledger", ledger), ("loyalty_indicators", indicators)]
    tables += [("lookup_entries", LOOKUP_ENTRIES), ("cashback_requests", requests)]
    *model_state, request_rows = (
        create_arrow_table(*table).to_pylist() for table in tables
    )
    rules = replace(programme(spark), indicators=create_df(spark, *tables[1]))
    journal_df = materialize(
        process_log(create_df(spark, *tables[3]), create_df(spark, *tables[0]), rules)
    )
    request_types = ("quote", "post", "reverse", "ignored")
    assert_matches_model(
        journal_df, CallModel(*model_state).run(request_rows, request_types)
    )


def test_splitting_hot_keys_preserves_results(spark):
    requests, ledger = generate_random_log(3)
    with changed_settings(spark, {HOT_KEY_ROWS_CONF: 200}):
        journal_df = build_journal(spark, process_log, requests, ledger)
    assert_matches_model(journal_df, run_reference_model(requests, ledger))


@pytest.mark.parametrize(
    ("book", "kind"), [(post_purchases, "post"), (reverse_purchases, "reverse")]
)
def test_single_request_type_matches_model(spark, book, kind):
    requests, ledger = generate_random_log(4)
    journal_df = build_journal(spark, book, requests, ledger)
    expected = run_reference_model(requests, ledger, [kind])
    assert_rows_equal(get_booked_rows(journal_df), booked(expected))
    # These runs produce no responses, so a retry has one row regardless of how many it would replay.
    unbooked = [
        row for row in expected if row["outcome"] not in ("accrued", "reversed")
    ]
    actual_df = journal_df.filter(f"NOT {IS_BOOKED}").select("request_id", "outcome")
    assert_rows_equal(actual_df, set(collect_tuples(unbooked, "request_id", "outcome")))


def test_refund_percentages_are_rounded_before_being_applied(spark):
    refund_amounts = [3000, 1000, 375, 4500]
    requests = [
        make_call(n, amount=amount, is_reverse=1)
        for n, amount in enumerate(refund_amounts)
    ]
    ledger = [stored(f"R{n}", 150) for n in range(len(refund_amounts))]
    journal_df = build_journal(spark, reverse_purchases, requests, ledger)
    assert collect_tuples(
        journal_df, "request_id", "cashback_amount", "cashback_percent"
    ) == [
        (0, -150, 100),
        (1, Decimal("-49.50"), 33),
        (2, Decimal("-19.50"), 13),
        (3, -150, 150),
    ]


def test_bonus_bypasses_caps_but_counts_toward_later_limits(spark):
    requests = [make_call(1, amount=20000), make_call(2), make_call(3), make_call(4)]
    bonus = F.expr("CASE request_id WHEN 1 THEN 1600 WHEN 3 THEN NULL ELSE 0 END")
    journal_df = build_journal(spark, post_purchases, requests, bonus=bonus)
    assert collect_tuples(journal_df, "request_id", "cashback_amount") == [
        (1, 2100),
        (2, 10),
        (3, None),
        (4, 10),
    ]


def test_max_amounts_are_reversed_and_summed_without_precision_loss(spark):
    max_amount = Decimal("99999999999999999.99")
    requests = [
        make_call(1, amount=3000, is_reverse=1),
        make_call(2, refer="R1", is_reverse=1),
    ]
    ledger = [stored(reference, max_amount) for reference in ("R1", "X", "Y")]
    journal_df = build_journal(spark, process_log, [*requests, make_call(3)], ledger)
    assert collect_tuples(journal_df, "request_id", "cashback_amount", "avl") == [
        (1, -max_amount, 2 * max_amount),
        (2, -max_amount, 2 * max_amount),
        (3, 0, 2 * max_amount),
    ]


def test_every_booking_request_gets_response_and_retry_replays_all_rows(spark):
    ledger = [stored("A", 70), stored("A", 30, "2025-06-01"), stored("Z", 0, amount=0)]
    refunds = [
        make_call(n, refer=reference, amount=3000, is_reverse=1)
        for n, reference in enumerate("AAZN")
    ]
    requests = [*refunds, make_call(4, param="{"), make_call(5, bank_product="GIFT")]
    responses_df = journal_responses(
        build_journal(spark, process_log, requests, ledger)
    )
    assert collect_tuples(
        responses_df, "request_id", "reason", "status", "cashback_amount"
    ) == [
        (0, "booked", "reversed", -70),
        (0, "booked", "reversed", -30),
        (1, "replayed", "reversed", -70),
        (1, "replayed", "reversed", -30),
        (2, "failed", "zero_original", 0),
        (3, "failed", "no_original", 0),
        (4, "failed", "rejected", 0),
        (5, "banned", "forbidden", 0),
    ]


def test_sql_and_python_award_rules_match(spark):
    usage = product([0, 100, 130, 150, 170], [0, 99_990, 100_000, 100_020])
    terms = [
        [None, -5, 0, 20, 500],
        [None, -1, 30],
        [None, -2, 0, 25],
        [None, 100],
        [None, -9, 50],
    ]
    combinations = product(usage, [None, "eco_a"], [False, True], *terms)
    cases = [(*usage_totals, *rest) for usage_totals, *rest in combinations]
    column_names = ["used_cents", "today_cents", "card", "capped", *step.TERM_CENTS]
    column_types = ["long", "long", "string", "boolean", *["long"] * 5]
    cases_df = create_df(
        spark, ", ".join(map(" ".join, zip(column_names, column_types))), cases
    )

    def compute_python_award(used_cents, today_cents, card, capped, *term_cents):
        amounts = [step.MISSING if amount is None else amount for amount in term_cents]
        return step.posting_award(
            100_000, 100_000, used_cents, today_cents, (bool(card), capped, *amounts)
        )

    expected = [(*case, compute_python_award(*case)) for case in cases]
    assert_rows_equal(with_posting_award(cases_df, programme(spark), "award"), expected)


class TestPythonProcessingScope:
    @pytest.fixture
    def runs(self, monkeypatch):
        """Capture each partition's entry count and minimum account for every ``walk_accounts`` call."""
        partition_stats = []
        original_walk_accounts = budget_walk.walk_accounts

        def walk_accounts_spy(*args):
            result_df = original_walk_accounts(*args)
            by_partition = result_df.dropna(subset="request_id").groupBy(
                F.spark_partition_id()
            )
            partition_stats.append(
                [
                    row[1:]
                    for row in collect_tuples(
                        by_partition.agg(F.count("*"), F.min("account"))
                    )
                ]
            )
            return result_df

        monkeypatch.setattr(budget_walk, "walk_accounts", walk_accounts_spy)
        return partition_stats

    def test_processes_only_accounts_that_exhaust_budget_during_run(
        self, spark, runs, doubted
    ):
        requests = [
            make_call(1),
            make_call(2, amount=90000),
            make_call(3, refer="R1", is_reverse=1),
        ]
        requests += [
            make_call(4, refer=None),
            make_call(5, iin="nobody"),
            make_call(6, iin="bo"),
        ]
        requests += [
            make_call(7, iin="bo"),
            make_call(8, iin="flo"),
            make_call(9, iin="di"),
            make_call(10, iin="di"),
        ]
        ledger = [stored("a", 100), stored("b", 3490, cli_code="002")]
        ledger += [stored("spent", 9000, cli_code="003")]
        journal_df = build_journal(spark, process_log, requests, ledger)
        assert (runs, doubted) == ([], [7])
        assert_matches_model(journal_df, run_reference_model(requests, ledger))

    def test_processes_budget_only_from_first_limited_request_to_period_end(
        self, spark, doubted
    ):
        requests = [make_call(request_id, amount=10000) for request_id in range(7)]
        requests += [
            make_call(7, refer=None),
            make_call(8, bank_product="LEAF"),
            make_call(9, refer="R5"),
        ]
        requests += [
            make_call(10, refer="R4", is_reverse=1),
            make_call(11),
            make_call(12, "2025-10-01"),
        ]
        journal_df = build_journal(spark, process_log, requests)
        assert doubted == [4, 5, 6, 10, 11]
        assert_matches_model(journal_df, run_reference_model(requests, []))

    def test_processes_under_ten_percent_of_real_log(self, spark, doubted):
        input_dir = data_dir("sf0.1")
        requests_df, ledger_df = read_inputs(
            spark, input_dir, "cashback_requests", "cashback_ledger"
        )
        process_log(requests_df, ledger_df, Programme.read(spark, input_dir))
        assert 0 < len(doubted) < requests_df.count() / 10

    @pytest.mark.parametrize("kind", ["back-dated", "bonus", "refunds"])
    def test_processes_at_most_one_hot_key_slice_per_task(self, spark, runs, kind):
        def get_overrides(request_id):
            if kind == "back-dated":
                return {"tran_date": "2025-08-15"}
            is_refund = kind == "refunds" and request_id % 4 == 3
            return (
                {"refer": f"R{request_id // 2}", "is_reverse": 1} if is_refund else {}
            )

        start = datetime(2025, 9, 24)
        bonus = Decimal(kind == "bonus")
        requests = [
            make_call(n, start + timedelta(seconds=n), **get_overrides(n))
            for n in range(800)
        ]
        with changed_settings(spark, {HOT_KEY_ROWS_CONF: 50}):
            journal_df = build_journal(spark, process_log, requests, bonus=F.lit(bonus))
        assert_matches_model(
            journal_df, run_reference_model(requests, [], bonus=lambda *_: bonus)
        )
        assert (
            max(entry_count for partitions in runs for entry_count, _ in partitions)
            <= 70
        )
        num_slices, num_passes = len(runs[0]), len(runs)
        assert num_passes < num_slices and (num_passes <= 5 or kind == "refunds")


class TestQueriesOnDataset:
    @pytest.fixture
    def folder(self):
        return data_dir()

    def expected(self, folder, *request_types, **options):
        tables = ("cashback_ledger", "loyalty_indicators", "lookup_entries")
        model = CallModel(
            *(records(folder, f"FROM {table}") for table in tables), **options
        )
        return model.run(records(folder, "FROM cashback_requests"), request_types)

    def test_post(self, spark, folder):
        assert_rows_equal(
            queries.cashback_post(spark, folder), booked(self.expected(folder, "post"))
        )

    def test_reverse(self, spark, folder):
        assert_rows_equal(
            queries.cashback_reverse(spark, folder),
            booked(self.expected(folder, "reverse")),
        )

    def test_process_log(self, spark, folder):
        expected_journal = self.expected(folder, "quote", "post", "reverse", "ignored")
        result_df = queries.cashback_process_log(spark, folder)
        retry_ids = {
            row["request_id"] for row in expected_journal if row["outcome"] == "retry"
        }
        non_retry_rows = collect_tuples(
            [row for row in expected_journal if row["outcome"] != "retry"],
            *result_df.columns,
        )
        assert_rows_equal(
            result_df,
            non_retry_rows
            + [(request_id, "retry", *[None] * 5) for request_id in retry_ids],
        )

    def test_booking_responses(self, spark, folder):
        expected_responses = [
            row for row in self.expected(folder, "post", "reverse") if row["status"]
        ]
        result_df = queries.cashback_booking_responses(spark, folder).filter(
            IS_PROCESSED
        )
        assert_rows_equal(
            result_df.select("refer", *RESPONSE_COLUMNS),
            collect_tuples(expected_responses, "refer", *RESPONSE_COLUMNS),
        )

    def test_partner_bonus(self, spark, folder):
        bonuses = dict(row.values() for row in records(folder, "FROM partner_bonuses"))

        def get_bonus(request, _terms):
            return bonuses.get(request["request_id"], Decimal(0))

        expected_journal = self.expected(
            folder, "quote", "post", "reverse", bonus=get_bonus
        )
        result_df = queries.cashback_partner_bonus(spark, folder)
        assert_rows_equal(
            result_df.filter("refer IS NOT NULL").drop("bonus"),
            booked(expected_journal),
        )
        quote_columns = (
            "request_id",
            "cli_code",
            "cashback_amount",
            "cashback_percent",
        )
        expected_quotes = [
            row for row in expected_journal if row["outcome"] == "quoted"
        ]
        assert_rows_equal(
            result_df.filter("refer IS NULL").select(*quote_columns),
            collect_tuples(expected_quotes, *quote_columns),
        )
        for request_id, is_return, bonus in collect_tuples(
            result_df, "request_id", "is_return", "bonus"
        ):
            assert bonus == (0 if is_return else bonuses.get(request_id, 0))

    def test_rejects(self, spark, folder):
        expected_journal = self.expected(folder, "quote", "post", "reverse", "ignored")
        rejected_ids = {
            r["request_id"]
            for r in expected_journal
            if r["outcome"] in ("rejected", "zero_original")
        }
        rejected_requests = [
            r
            for r in records(folder, "FROM cashback_requests")
            if r["request_id"] in rejected_ids
        ]
        result_df = queries.cashback_rejects(spark, folder).drop("reason")
        assert_rows_equal(
            result_df, collect_tuples(rejected_requests, *result_df.columns)
        )

    def test_stream(self, spark, folder):
        expected = booked(self.expected(folder, "post", "reverse"))
        assert_rows_equal(stream_cashback_ledger(spark, folder), expected)
