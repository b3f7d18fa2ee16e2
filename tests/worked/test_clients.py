from perkmill.clients import queries
from tests.cashback_world import make_call, stored

SNAPSHOTS = [
    *[("a", "2025-05-31", "1", "GOLD", 1, 2)] * 2,
    ("a", "2025-06-30", "1", None),
    ("a", "2025-08-31", "1", None),
    ("a", "2025-09-30", "1", "GOLD"),
    ("b", "2025-05-31", "2", "gold", 3, 4),
]


def client(client_id, code, department=1):
    return client_id, department, "client", code


def version(client_id, valid_from, valid_to, iin="ann", private="1"):
    return client_id, 1, "version", None, iin, valid_from, valid_to, private


def test_current_indicators_preserve_nulls_in_latest_snapshot(run):
    assert run(queries.indicators_current, loyalty_indicators=SNAPSHOTS) == [
        ("a", "2025-09-30", "1", "GOLD", None, None),
        ("b", "2025-05-31", "2", "gold", 3, 4),
    ]


def test_tier_intervals_span_missing_months_and_split_on_tier_change(run):
    assert run(queries.tier_intervals, loyalty_indicators=SNAPSHOTS) == [
        ("a", "2025-05-31", "2025-06-29", "1", "GOLD", 1),
        ("a", "2025-06-30", "2025-09-29", "1", None, 2),
        ("a", "2025-09-30", None, "1", "GOLD", 1),
        ("b", "2025-05-31", None, "2", "gold", 1),
    ]


def test_tier_migration_counts_each_person_once(run):
    assert run(queries.tier_migration, loyalty_indicators=SNAPSHOTS) == [
        ("2025-05-31", "(new)", "GOLD", 1, 0.5),
        ("2025-05-31", "(new)", "gold", 1, 0.5),
        ("2025-06-30", "GOLD", "(none)", 1, 1),
        ("2025-08-31", "(none)", "(none)", 1, 1),
        ("2025-09-30", "(none)", "GOLD", 1, 1),
    ]


def test_client_code_lookup_uses_inclusive_date_range_and_selects_smallest_code(run):
    records = [
        client(1, None),
        client(2, "B"),
        client(2, "B"),
        client(3, "A"),
        client(2, "0", 9),
    ]
    records += [version(1, "2025-09-24", "2025-09-25"), version(3, "2025-01-01", None)]
    records += [
        version(2, "2025-01-01", "2025-09-24"),
        version(2, "2025-09-01", "2025-09-24"),
    ]
    records += [version(3, "2025-01-01", "2099-12-31", private="0")]
    calls = [
        make_call(1),
        make_call(2, "2025-09-25 23:59"),
        make_call(3, "2025-09-26"),
        make_call(4, tran_date=None),
    ]
    tables = {"cashback_requests": calls, "client_records": records}
    assert run(queries.client_code_at_purchase, **tables) == [
        (1, 2, "B", 2, 1),
        (2, 1, None, 1, 1),
        (3, 0, None, None, None),
        (4, 0, None, None, None),
    ]


def test_version_audit_accepts_adjacent_versions_and_counts_triple_overlap_once(run):
    day_ranges_by_client = {
        1: [(1, 10), (11, 20), (11, 20)],
        2: [(1, 10), (8, 12), (9, 9), (15, 20)],
        3: [(5, 4)],
    }
    records = [
        version(client_id, f"2025-01-{start_day:02}", f"2025-01-{end_day:02}")
        for client_id, day_ranges in day_ranges_by_client.items()
        for start_day, end_day in day_ranges
    ]
    records += [client(1, "A"), client(2, "B")]
    assert run(queries.client_version_audit, client_records=records) == [
        (2, 1, 4, 0, 3, 2, True),
        (3, 1, 1, 1, 0, 0, False),
    ]


def test_name_variant_count_ignores_case_and_surrounding_whitespace(run):
    accounts = [
        (2, "a", "Ёж", "Jo", ""),
        (3, "a", " ЁЖ", "JO ", None),
        (4, "a", "Еж", "Jo", ""),
    ]
    accounts += [(5, "b", "Doe"), (6, "b", "Doe"), (7, "c"), (8, None), (9, None)]
    referrals = [(1, "a", "a"), (1, "a", "a"), (2, "c", "a")]
    tables = {"app_customers": accounts, "partner_referrals": referrals}
    assert run(queries.customer_duplicates, **tables) == [
        ("a", 3, 2, "Ёж Jo ", 2, 2),
        ("b", 2, 5, None, 1, 0),
    ]


def test_source_key_audit_counts_nulls_separately_from_violations(run):
    assert run(
        queries.source_key_audit,
        loyalty_indicators=SNAPSHOTS,
        lookup_entries=[("tier", "GOLD")],
        app_customers=[(1, "a"), (2, "a"), (3, "a"), (4, None), (5, None)],
        client_records=[
            client(1, "A"),
            client(1, "B"),
            client(1, "A", 2),
            version(1, None, None),
        ],
        cashback_requests=[
            make_call(1, iin="a"),
            make_call(2, iin="A"),
            make_call(3, iin=None),
        ],
        cashback_ledger=[stored("r", 1, cli_code="1"), stored("r", 1, row_status="D")],
        partner_rewards=[(7, 1)],
    ) == [
        ("client_key", 3, 0, 1),
        ("customer_iin", 5, 2, 2),
        ("indicator_key", 6, 0, 1),
        ("indicator_tier", 6, 2, 1),
        ("ledger_client", 2, 0, 1),
        ("referral_id", 0, 0, 0),
        ("request_person", 3, 1, 1),
        ("reward_referral", 1, 0, 1),
    ]
