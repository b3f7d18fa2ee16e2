"""Test that query plans avoid unnecessary reads and do not repeat expensive operations."""

import re

from perkmill.cashback import queries as cashback
from perkmill.ledger import queries as ledger
from perkmill.marks import queries as marks
from perkmill.referrals import queries as referrals
from perkmill.session import changed_settings
from perkmill.venues import queries as venues
from tests.support import data_dir, get_query_plan


def get_full_plan(spark, query):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        return get_query_plan(query(spark, data_dir("sf0.001")))


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def test_quote_pushes_down_budget_filters_and_prunes_ledger_columns(spark):
    recent_scan, lifetime_scan = find_table_scans(
        get_full_plan(spark, cashback.cashback_quote), "cashback_ledger"
    )
    assert "GreaterThanOrEqual(tran_datetime,2025-09-01T00:00)" in recent_scan
    assert "EqualTo(channel_type,KAZH)" in lifetime_scan
    assert not re.search("apt_trn_id|product_name", recent_scan + lifetime_scan)


def test_referral_history_scans_records_at_most_five_times(spark):
    assert (
        len(
            find_table_scans(
                get_full_plan(spark, referrals.referral_history), "referral_records"
            )
        )
        <= 5
    )


def test_mode_filters_do_not_reparse_json_parameters(spark):
    assert get_full_plan(spark, cashback.cashback_terms).count("from_json(") == 2


def test_feed_health_scans_pages_once(spark):
    assert (
        len(
            find_table_scans(
                get_full_plan(spark, marks.marks_feed_health), "mark_pages"
            )
        )
        == 1
    )


def test_running_usage_shuffles_ledger_once_for_all_windows(spark):
    plan = get_full_plan(spark, cashback.ledger_running_usage)
    assert len(re.findall(r"Exchange hashpartitioning\(cli_code", plan)) == 1


def test_rollup_scans_ledger_once_without_expand_operator(spark):
    plan = get_full_plan(spark, ledger.ledger_partner_rollup)
    assert len(find_table_scans(plan, "cashback_ledger")) == 1 and "Expand" not in plan


def test_geohash_requires_no_python_udf_or_shuffle(spark):
    assert not re.search(
        "Python|Exchange", get_full_plan(spark, venues.geo_fill_default)
    )
