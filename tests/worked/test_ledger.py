from perkmill.ledger import queries
from tests.cashback_world import stored


def test_monthly_statements_fill_inactive_months_through_latest_ledger_month(run):
    ledger = [
        *[stored("a", 10, "2025-07-31 23:59", amount=100)] * 2,
        stored("a", -4, "2025-07-31 23:59", is_return=1),
        stored("b", None, "2025-09-01", cli_code="002", amount=None),
        stored("c", 5, "2025-12-01", row_status="D"),
    ]
    assert run(queries.ledger_monthly_statements, cashback_ledger=ledger) == [
        ("001", "2025-07-01", 2, 200, 20, -4, 16),
        ("001", "2025-08-01", 0, 0, 0, 0, 16),
        ("001", "2025-09-01", 0, 0, 0, 0, 16),
        ("002", "2025-09-01", 1, 0, 0, 0, 0),
    ]


def test_rollup_subtotals_are_additive_except_distinct_client_count(run):
    ledger = [
        stored("a", 10, amount=100, product_name="P"),
        stored("a", -4, amount=40, is_return=1),
        stored("b", 1, amount=7, channel_type=None, cli_code=None),
        stored("undated", 9, None),
    ]
    assert run(queries.ledger_partner_rollup, cashback_ledger=ledger) == [
        (0, "(all)", "(all)", "(all)", 2, 1, 1, 107, 40, 7),
        (1, "2025-09", "(all)", "(all)", 2, 1, 1, 107, 40, 7),
        (2, "2025-09", "(none)", "(all)", 1, 0, 0, 7, 0, 1),
        (2, "2025-09", "SHOP", "(all)", 1, 1, 1, 100, 40, 6),
        (3, "2025-09", "(none)", "(none)", 1, 0, 0, 7, 0, 1),
        (3, "2025-09", "SHOP", "(none)", 0, 1, 1, 0, 40, -4),
        (3, "2025-09", "SHOP", "P", 1, 0, 1, 100, 0, 10),
    ]


def test_cap_savings_report_withheld_and_excess_cashback_separately(run):
    ledger = [
        stored("a", cashback, amount=1000, cashback_percent=5)
        for cashback in (50, 20, 57, None)
    ]
    ledger += [stored("a", -50, is_return=1, cashback_percent=100)]
    result = run(queries.ledger_cap_savings, cashback_ledger=ledger)
    assert result == [("2025-09", "SHOP", 3, 1, 150, 30, 7)]


def test_tier_takes_effect_day_after_snapshot(run):
    snapshots = [
        ("b", "2025-08-31", "001", "GOLD"),
        *[("a", "2025-08-31", "001", "BASIC")] * 2,
    ]
    snapshots += [("b", "2025-09-10", "001", None)]
    timestamps = ["2025-08-31 23:00", "2025-09-01", "2025-09-10", "2025-09-11"]
    ledger = [stored("r", 1, timestamp, amount=10) for timestamp in timestamps]
    assert run(
        queries.ledger_tier_cost, cashback_ledger=ledger, loyalty_indicators=snapshots
    ) == [
        ("2025-08-01", "(none)", 1, 1, 10, 1),
        ("2025-09-01", "(none)", 1, 1, 10, 1),
        ("2025-09-01", "BASIC", 2, 1, 20, 2),
    ]


def test_reference_audit_accepts_full_refund_and_flags_over_refund(run):
    ledger = [stored(ref, 10, amount=100) for ref in ("fine", "over", "twice", "twice")]
    ledger += [stored(ref, -10, amount=100, is_return=1) for ref in ("fine", "orphan")]
    ledger += [
        stored("over", -10, amount=100.01, is_return=1),
        stored("orphan", 9, row_status="D"),
    ]
    assert run(queries.ledger_reference_audit, cashback_ledger=ledger) == [
        ("orphan", 0, 1, 1, 0, 100, -10, False, True, False, True),
        ("over", 1, 1, 1, 100, 100.01, 0, False, False, True, False),
        ("twice", 2, 0, 1, 200, 0, 20, True, False, False, False),
    ]
