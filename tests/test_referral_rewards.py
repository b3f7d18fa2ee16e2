"""Test the reward merge and reward history on hand-written cases. All people are fictional."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from perkmill.config import REFERRALS
from perkmill.referrals.history import publish_history, build_reward_history
from perkmill.referrals.sync import (
    RewardTable,
    compute_earned_rewards,
    get_people_as_of,
    find_unrewarded_sides,
)
from perkmill.sources.lookups import Lookups
from tests.support import create_df, collect_tuples

BEFORE = datetime(2025, 1, 1)
RUN_TIME = datetime(2025, 10, 18)
AGENT = REFERRALS.agent_event
REFERRED = REFERRALS.referred_event


@pytest.fixture
def customers(spark):
    rows = [
        (1, "ann", "A", "Ann", "X"),
        (2, "bo", "B", "Bo", None),
        (3, "bo", "Bb", "Bo", "Y"),
    ]
    return create_df(
        spark,
        "app_customers",
        [*rows, (4, "cy", "C", "Cy", "Z"), (5, "di", "D", "Di", "Z")],
    )


@pytest.fixture
def people(spark, customers):
    def make_version(client_id, iin, valid_to="2025-10-18"):
        return client_id, 9, "version", None, iin, "2020-01-01", valid_to, "1"

    clients = [(1, 9, "client", "001"), (2, 9, "client", None), (3, 9, "client", "003")]
    versions = [
        make_version(1, "ann"),
        make_version(2, "bo"),
        make_version(3, "bo"),
        make_version(8, "di"),
    ]
    records_df = create_df(
        spark,
        "client_records",
        [*clients, *versions, make_version(1, "cy", "2025-10-17")],
    )
    return get_people_as_of(customers, records_df, RUN_TIME.date())


def referrals(spark, *rows):
    staged_rows = [
        (n, agent, referred, REFERRALS.partner_programme, delivered, True)
        for n, agent, referred, delivered in rows
    ]
    return create_df(spark, "partner_referrals", staged_rows * 2)


def test_rewards_each_agent_and_referred_account_once(spark, customers, people):
    staged_df = referrals(
        spark,
        (1, "ann", "bo", True),
        (2, "ann", "ann", None),
        (3, "cy", "di", True),
        (4, "ann", None, True),
    )
    earned_df = compute_earned_rewards(staged_df, customers, people)
    assert collect_tuples(earned_df.drop("cashback_amount")) == [
        (1, 1, "001", "Bb Bo Y", AGENT, 3),
        (1, 2, "003", "A Ann X", REFERRED, 3),
        (1, 3, "003", "A Ann X", REFERRED, 3),
        (2, 1, "001", "A Ann X", AGENT, 2),
    ]
    assert collect_tuples(
        find_unrewarded_sides(staged_df, people), "orig_id", "side", "reason"
    ) == [
        (3, "agent", "no_client_version"),
        (3, "referred", "no_client_row"),
        (4, "agent", "no_other_account"),
        (4, "referred", "no_own_account"),
    ]


def test_merge_is_atomic_and_updates_only_on_status_change(
    spark, tmp_path, customers, people
):
    # Each case is (existing status, delivery flag, expected status, expected change date).
    cases = [
        (2, True, 3, RUN_TIME),
        (1, True, 1, BEFORE),
        (4, True, 4, BEFORE),
        (1, False, 0, RUN_TIME),
        (None, None, 2, RUN_TIME),
    ]
    existing_rows = [
        (n, 1, f"id-{n}", BEFORE, "old", "Old", "other", 5, case[0])
        for n, case in enumerate(cases)
    ]
    staged_rows = [(n, "ann", "cy", case[1]) for n, case in enumerate(cases)]
    earned_df = compute_earned_rewards(
        referrals(spark, *staged_rows, (9, "ann", "cy", None)), customers, people
    )
    table = RewardTable(spark, str(tmp_path))
    table.start_with(create_df(spark, "partner_rewards", existing_rows))

    with pytest.raises(SparkRuntimeException):
        table.merge(earned_df.filter("assert_true(orig_id < 9) IS NULL"), RUN_TIME)
    assert collect_tuples(table.read()) == existing_rows

    table.merge(earned_df, RUN_TIME)
    merged_rows = collect_tuples(table.read())
    assert [(row[2], row[7], row[8], row[3]) for row in merged_rows[:-1]] == [
        (f"id-{n}", 5, *case[2:]) for n, case in enumerate(cases)
    ]
    assert merged_rows[-1][3:] == (RUN_TIME, "001", "C Cy Z", AGENT, 2000, 2)
    table.merge(earned_df, datetime(2026, 1, 1))
    assert collect_tuples(table.read()) == merged_rows


def test_publish_history_replaces_existing_view(spark):
    link = {"kind": "link", "customer_id": 2, "is_error": False}
    records = [
        {
            **link,
            "trn_id": "first",
            "customer_id_hi": 1,
            "fio_agent": "Ann",
            "is_cashback_f_invite": False,
        },
        {**link, "trn_id": "second"},
        {"kind": "txn", "trn_id": "t", "cust_id": 2, "loyalty_status": 1, "fio": "Own"}
        | {"refer_type": REFERRALS.activation_type},
        {
            "kind": "txn",
            "trn_id": "u",
            "cust_id_2": 2,
            "loyalty_status": 1,
            "fio": "Own",
        }
        | {"refer_type": REFERRALS.invitation_type},
    ]
    partner_df = create_df(
        spark, "partner_rewards", [(1, 7, "p", BEFORE, None, "😀" * 300, AGENT, 5, 2)]
    )
    lookups = Lookups(create_df(spark, "lookup_entries"))
    for input_rows in ([], records * 2):
        history_df = build_reward_history(
            create_df(spark, "referral_records", input_rows), partner_df, lookups
        )
        publish_history(history_df, "some_history")
    view_df = spark.sql(
        "SELECT trn_id, loyalty_status, refer_type, fio FROM some_history"
    )
    assert collect_tuples(view_df) == [
        ("first", 1, REFERRALS.activation_type, "Ann"),
        ("first", 3, None, None),
        ("p", 2, "2", "😀" * 200),
        ("second", 1, REFERRALS.activation_type, None),
        ("u", 1, REFERRALS.invitation_type, "Own"),
    ]
