"""Compare every query expressible in SQL with its reference SQL run in DuckDB."""

import re

import pytest

from perkmill.cashback import queries as cashback
from perkmill.cashback import sql as cashback_sql
from perkmill.clients import queries as clients
from perkmill.clients import sql as clients_sql
from perkmill.insights import queries as insights
from perkmill.insights import sql as insights_sql
from perkmill.ledger import queries as ledger
from perkmill.ledger import sql as ledger_sql
from perkmill.marks import queries as marks
from perkmill.marks import sql as marks_sql
from perkmill.plans.skew import HOT_KEY_ROWS_CONF
from perkmill.referrals import queries as referrals
from perkmill.referrals import sql as referrals_sql
from perkmill.session import changed_settings
from perkmill.streaming import queries as streams
from perkmill.streaming import sql as streams_sql
from perkmill.venues import queries as venues
from perkmill.venues import sql as venues_sql
from tests.support import assert_rows_equal, connect, get_query_plan, written_plans

REFERENCE_SQL = {
    cashback.cashback_screen: cashback_sql.SCREENED_REQUESTS,
    cashback.cashback_terms: cashback_sql.PURCHASE_TERMS,
    cashback.cashback_usage: cashback_sql.BUDGET_USAGE,
    cashback.cashback_quote: cashback_sql.QUOTES,
    cashback.cashback_quote_responses: cashback_sql.QUOTE_RESPONSES,
    cashback.cashback_month_totals: cashback_sql.MONTH_TOTALS,
    cashback.cashback_retry_detect: cashback_sql.RETRY_FLAGS,
    cashback.ledger_readback: cashback_sql.MATCHING_LEDGER_ROWS,
    cashback.ledger_running_usage: cashback_sql.RUNNING_USAGE,
    cashback.ledger_cap_breaches: cashback_sql.CAP_BREACHES,
    ledger.ledger_month_store: ledger_sql.MONTH_SUMMARY,
    ledger.ledger_reference_directory: ledger_sql.REFERENCE_MONTHS,
    ledger.ledger_monthly_statements: ledger_sql.MONTHLY_STATEMENTS,
    ledger.ledger_partner_rollup: ledger_sql.PARTNER_ROLLUP,
    ledger.ledger_cap_savings: ledger_sql.CAP_SAVINGS,
    ledger.ledger_tier_cost: ledger_sql.TIER_COST,
    ledger.ledger_reference_audit: ledger_sql.SUSPECT_PURCHASES,
    clients.indicators_current: clients_sql.LATEST_INDICATORS,
    clients.tier_intervals: clients_sql.TIER_INTERVALS,
    clients.tier_migration: clients_sql.TIER_TRANSITIONS,
    clients.client_code_at_purchase: clients_sql.CLIENTS_AT_PURCHASE,
    clients.client_version_audit: clients_sql.INVALID_HISTORIES,
    clients.customer_duplicates: clients_sql.DUPLICATE_ACCOUNTS,
    clients.source_key_audit: clients_sql.KEY_VIOLATIONS,
    marks.marks_unwrap_pages: marks_sql.TYPED_EVENTS,
    marks.marks_rewards: marks_sql.PAYOUTS,
    marks.marks_dead_letters: marks_sql.DEAD_LETTERS,
    marks.marks_load_cursor: marks_sql.PAYOUTS_BY_CURSOR,
    marks.marks_load_range: marks_sql.PAYOUTS_IN_RANGE,
    marks.marks_load_students: marks_sql.PAYOUTS_OF_CUSTOMERS,
    marks.marks_current_grades: marks_sql.CURRENT_GRADES,
    marks.marks_chain_breaks: marks_sql.CHAIN_BREAKS,
    marks.marks_feed_health: marks_sql.FEED_HEALTH,
    marks.marks_top_students: marks_sql.TOP_STUDENTS,
    marks.marks_student_balances: marks_sql.STUDENT_BALANCES,
    marks.marks_payout_audit: marks_sql.MISPAID_GRADES,
    marks.marks_payout_corrections: marks_sql.PAYOUT_CORRECTIONS,
    marks.marks_cursor_gaps: marks_sql.CURSOR_GAPS,
    referrals.referral_sync: referrals_sql.MERGED_REWARDS,
    referrals.referral_sync_changes: referrals_sql.PENDING_CHANGES,
    referrals.referral_unrewarded: referrals_sql.UNREWARDED_SIDES,
    referrals.referral_history: referrals_sql.REWARD_HISTORY,
    referrals.referral_statements: referrals_sql.STATEMENTS_BEFORE_AFTER_MERGE,
    referrals.referral_amounts_due: referrals_sql.AMOUNTS_DUE,
    referrals.referral_reconciliation: referrals_sql.RECONCILIATION,
    referrals.referral_funnel: referrals_sql.WEEKLY_FUNNEL,
    referrals.referral_top_agents: referrals_sql.TOP_AGENTS,
    referrals.referral_invitee_value: referrals_sql.INVITEE_VALUE,
    referrals.referral_chains: referrals_sql.SPONSOR_CHAINS,
    referrals.referral_downline: referrals_sql.DOWNLINES,
    venues.geo_enrich: venues_sql.ENRICHED_VENUES,
    venues.geo_fill_default: venues_sql.FILLED_VENUES,
    venues.geo_quality_counts: venues_sql.QUALITY_COUNTS,
    venues.geo_misplaced_venues: venues_sql.MISPLACED_VENUES,
    venues.geo_cell_rollup: venues_sql.CELL_ROLLUP,
    venues.weather_cell_days: venues_sql.CELL_DAYS,
    venues.weather_gap_fill: venues_sql.FILLED_SERIES,
    venues.franchise_weather_days: venues_sql.FRANCHISE_WEATHER,
    venues.venue_nearest_weather: venues_sql.NEAREST_WEATHER,
    venues.venue_competitors: venues_sql.COMPETITORS,
    insights.approx_heavy_clients: insights_sql.HEAVY_HITTERS,
    insights.quote_conversion: insights_sql.QUOTE_CONVERSION,
    insights.rewards_per_person: insights_sql.EARNINGS_PER_PERSON,
    streams.stream_call_ordering: streams_sql.CALL_SEQUENCE_NUMBERS,
    streams.stream_usage_totals: streams_sql.MONTHLY_USAGE,
    streams.stream_partner_hours: streams_sql.PARTNER_HOURS,
    streams.stream_request_sessions: streams_sql.SESSIONS,
    streams.stream_marks_rewards: marks_sql.PAYOUTS,
    streams.stream_marks_dedup: streams_sql.ON_TIME_EVENTS,
    streams.stream_referral_sync: referrals_sql.MERGED_REWARDS,
    streams.stream_settlement_match: streams_sql.SETTLEMENT_MATCHES,
    streams.stream_venue_weather: streams_sql.LATEST_VENUE_WEATHER,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    expected = connect(folder).sql(REFERENCE_SQL[query]).to_arrow_table()
    with written_plans() as plans:
        result_df = query(spark, folder)
    if "change_date" not in expected.column_names:
        result_df = result_df.drop("change_date")
    assert_rows_equal(result_df, expected)
    for plan in (*plans, get_query_plan(result_df)):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


# For each query that processes a key's rows in order, a row count that its hottest keys exceed.
HOT_KEY_THRESHOLDS = {
    cashback.cashback_month_totals: 30,
    cashback.cashback_retry_detect: 30,
    cashback.ledger_running_usage: 30,
    marks.marks_chain_breaks: 3,
    marks.marks_payout_corrections: 3,
    referrals.referral_invitee_value: 30,
}


@pytest.mark.parametrize("query", HOT_KEY_THRESHOLDS, ids=lambda query: query.__name__)
def test_splitting_hot_keys_preserves_results(spark, dirty_folder, query):
    with changed_settings(spark, {HOT_KEY_ROWS_CONF: HOT_KEY_THRESHOLDS[query]}):
        result_df = query(spark, dirty_folder)
    assert any("/slices-" in path for path in result_df.inputFiles())
    assert_rows_equal(
        result_df, connect(dirty_folder).sql(REFERENCE_SQL[query]).to_arrow_table()
    )
