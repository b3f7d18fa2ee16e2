from perkmill.insights import queries as insights
from perkmill.referrals import queries
from tests.cashback_world import make_call, stored
from tests.feed_world import event, page


def link(inviter, invitee, timestamp, invited=None, activated=None, is_error=False):
    return (
        "link",
        "l",
        inviter,
        invitee,
        timestamp,
        None,
        None,
        is_error,
        activated,
        invited,
    )


def txn(trn_id, status=1, **overrides):
    defaults = {"cust_id": 1, "cust_id_2": 2, "refer_type": "friends_invitation"}
    record = {
        "kind": "txn",
        "trn_id": trn_id,
        "loyalty_status": status,
        "referral_cashback": 1.5,
    }
    return {**record, **defaults, **overrides}


def payout(trn_id, trn_date=None, status="11"):
    record = {"kind": "settlement", "rrn": "REFERRAL", "status": status}
    return {**record, "merchant_id": trn_id, "trn_date": trn_date, "etn_count": 2}


def reward(referral_id, customer_id, status):
    return (
        referral_id,
        customer_id,
        f"p{referral_id}",
        "2025-01-01",
        "old",
        "Name",
        "event",
        1500,
        status,
    )


def test_sync_emits_changes_only_for_new_keys_or_changed_statuses(run):
    programme = "arbuz_remote"
    assert run(
        queries.referral_sync_changes,
        partner_referrals=[(n, "a", "b", programme, n != 2) for n in (1, 2, 3, 3, 4)],
        app_customers=[(1, "a"), (2, "b")],
        client_records=[
            (1, 1, "client", "new"),
            (1, 1, "version", None, "a", "2025-10-18", "2025-10-18", "1"),
        ],
        partner_rewards=[reward(1, 1, 4), reward(2, 1, 1), reward(4, 1, None)],
    ) == [
        (2, 1, "update", 1, 0, "old", "new", 1500, True),
        (3, 1, "insert", None, 3, None, "new", 2000, False),
        (4, 1, "update", None, 3, "old", "new", 1500, False),
    ]


def test_amounts_due_require_explicitly_false_flags(run):
    links = [link(1, 2, "2025-06-01", invited=False, activated=False)] * 2
    links += [link(3, 4, None), link(5, 6, None, False, False, is_error=None)]
    assert run(
        queries.referral_amounts_due,
        referral_records=links,
        partner_rewards=[reward(1, 1, 3), reward(2, 1, 1)],
        lookup_entries=[
            {
                "kind": "referral_type",
                "code": "friends_invitation",
                "referral_cashback": 7,
            }
        ],
    ) == [(1, 1, 0, 1, 1507, "2025-01-01"), (2, 0, 1, 0, 0, "2025-06-01")]


def test_reconciliation_assigns_each_status(run):
    records = [txn("a"), txn("a"), payout("a"), payout("a"), payout("A")]
    records += [
        txn("b"),
        payout("b"),
        payout("b", "2025-06-01"),
        txn("c"),
        payout("c", status="9"),
    ]
    records += [txn("d", status=3), payout("p1"), txn(None)]
    tables = {"referral_records": records, "partner_rewards": [reward(1, 1, 2)]}
    assert run(queries.referral_reconciliation, **tables) == [
        ("A", 0, 0, 1, 0, 2, "stray_payout"),
        ("a", 1, 1, 1, 1.5, 2, "matched"),
        ("b", 1, 1, 2, 1.5, 4, "double_payout"),
        ("c", 1, 1, 0, 1.5, 0, "missing_payout"),
        ("d", 1, 0, 0, 1.5, 0, "not_due"),
        ("p1", 1, 0, 1, 1500, 2, "unbooked_payout"),
    ]


def test_funnel_groups_invitations_by_week_of_first_link(run):
    # 1 June 2025 is a Sunday.
    records = [link(1, 2, "2025-06-01"), link(1, 2, "2025-06-03", activated=True)]
    records += [
        link(1, 3, "2025-06-02"),
        txn("x"),
        txn("y", status=3, cust_id_2=3),
        payout("y"),
    ]
    records += [payout("x", "2025-06-02 12:00"), payout("x", "2025-06-20")]
    assert run(queries.referral_funnel, referral_records=records) == [
        ("2025-05-26", 1, 1, 1, 1, 1.5),
        ("2025-06-02", 1, 0, 0, 0, None),
    ]


def test_agent_ranking_breaks_ties_by_fewest_referrals(run):
    referrals = [
        (1, "a", "x", "P", True),
        (2, "a", "x", "P", True),
        (3, "a", "y", "P", None),
    ]
    referrals += [(4, "b", "x", "P", True)] * 2 + [(5, "b", "b", "P", True)]
    referrals += [(6, "c", "x", "p", False)]
    assert run(queries.referral_top_agents, partner_referrals=referrals) == [
        ("P", 1, "b", 1, 1, 0, 0, 1),
        ("P", 2, "a", 3, 2, 0, 1, 1),
        ("p", 1, "c", 1, 0, 1, 0, 0),
    ]


def test_invitee_value_uses_half_open_30_day_window(run):
    timestamps = [
        "2025-06-01 11:59",
        "2025-06-01 12:00",
        "2025-07-01 11:59",
        "2025-07-01 12:00",
    ]
    assert run(
        queries.referral_invitee_value,
        referral_records=[link(1, n, timestamps[1]) for n in (2, 3, 4)]
        + [link(9, 2, timestamps[3])],
        app_customers=[(2, "a"), (3, "a")],
        loyalty_indicators=[("a", "2025-05-31", "former"), ("a", "2025-06-30", "001")],
        cashback_ledger=[
            stored("r", 1, timestamp, amount=10) for timestamp in timestamps
        ],
    ) == [("2025-06-01", 3, 2, 4, 40, 4)]


def test_rewards_per_person_sum_across_accounts_and_programmes(run):
    assert run(
        insights.rewards_per_person,
        loyalty_indicators=[("kim", "2025-05-31", "001"), ("lee", "2025-05-31", "001")],
        cashback_ledger=[
            stored("r", 5),
            stored("r", 5),
            stored("r", 9, row_status="D"),
        ],
        app_customers=[(1, "kim"), (2, "kim"), (3, None)],
        referral_records=[txn("a"), txn("a"), txn("b", cust_id=2), txn("c", cust_id=3)],
        partner_rewards=[reward(1, 2, 1), reward(2, 2, 3)],
        mark_pages=[page(1, event("a"), event("b", {"mark": 3}, studentIin="max"))],
    ) == [("kim", 10, 3, 1500, 100, 1613), ("max", 0, 0, 0, 0, 0)]


def test_quote_conversion_uses_30_minute_window_and_excludes_retries(run):
    times = ["11:29:59", "11:30", "12:00", "12:01"]
    calls = [
        make_call(10 + n, f"2025-09-24 {time}", refer=None)
        for n, time in enumerate(times)
    ]
    later_timestamp = "2025-09-24 12:05"
    calls += [
        make_call(1),
        make_call(2, later_timestamp, refer="R1"),
        make_call(3, later_timestamp, iin="bo"),
    ]
    result = run(insights.quote_conversion, cashback_requests=calls)
    assert result == [("2025-09-24", "SHOP", 4, 2, 900)]


def test_client_with_two_percent_of_purchases_is_heavy_hitter(run):
    ledger = [
        stored("r", 1, cli_code=code)
        for code in ["big"] * 4 + [*map(str, range(196)), None]
    ]
    ledger += [stored("r", -1, is_return=1)] * 50
    assert run(insights.approx_heavy_clients, cashback_ledger=ledger) == [
        ("SHOP", "big", 4, 200)
    ]
