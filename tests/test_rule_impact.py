"""Test that a backtest matches two reference model runs, with or without shared computation."""

from collections import defaultdict

import pytest

from perkmill.cashback.rule_impact import compute_rule_impact
from perkmill.sources.lookups import Lookups
from tests.call_model import CallModel
from tests.cashback_world import (
    LOOKUP_ENTRIES,
    INDICATORS,
    programme,
    generate_random_log,
)
from tests.support import create_arrow_table, assert_rows_equal, create_df

PRICING_COLUMNS = ("rate", "app_rate", "trn_limit", "month_limit", "reduced_limit")


def rules(times=1, without=()):
    """Return the default lookup entries with rates and limits multiplied by ``times``.

    Codes listed in ``without`` are excluded.
    """
    return [
        entry
        | {
            column: entry[column] and times * entry[column]
            for column in PRICING_COLUMNS
        }
        for entry in create_arrow_table("lookup_entries", LOOKUP_ENTRIES).to_pylist()
        if entry["code"] not in without
    ]


def expected_impact(requests, ledger, proposed_entries):
    tables = {"cashback_requests": requests, "cashback_ledger": ledger}
    requests, ledger = (
        create_arrow_table(*table).to_pylist() for table in tables.items()
    )
    indicators = create_arrow_table("loyalty_indicators", INDICATORS).to_pylist()
    groups = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for scenario, entries in enumerate([rules(), proposed_entries]):
        for row in CallModel(ledger, indicators, entries).run(
            requests, ["post", "reverse"]
        ):
            if row["outcome"] in ("accrued", "reversed"):
                key = (row["cli_code"] or "(none)", row["channel_type"] or "(none)")
                groups[key][row["request_id"]][scenario] += row["cashback_amount"] or 0
    for key, amounts_by_request in groups.items():
        before, after = map(sum, zip(*amounts_by_request.values()))
        changed_count = sum(
            current != proposed for current, proposed in amounts_by_request.values()
        )
        yield (
            *key,
            len(amounts_by_request),
            changed_count,
            before,
            after,
            after - before,
        )


@pytest.mark.parametrize(
    ("dropped", "shares_work"),
    [(["TICKETS"], True), (["GIFT", "LEAF", "PROMO"], False)],
)
def test_rule_impact_matches_reference_model_on_random_log(spark, dropped, shares_work):
    (requests, ledger), entries = generate_random_log(3), rules(
        times=2, without=dropped
    )
    current = programme(spark)
    proposed = Lookups(create_df(spark, "lookup_entries", entries))
    assert current.routes_like(proposed) == shares_work
    tables = create_df(spark, "cashback_requests", requests), create_df(
        spark, "cashback_ledger", ledger
    )
    assert_rows_equal(
        compute_rule_impact(*tables, current, proposed),
        expected_impact(requests, ledger, entries),
    )


@pytest.mark.parametrize("code", ["GIFT", "7995", "LEAF", "WILD", "PROMO"])
def test_removing_ban_card_or_excluded_channel_changes_routing(spark, code):
    entries = rules(without=[code])
    assert not programme(spark).routes_like(
        Lookups(create_df(spark, "lookup_entries", entries))
    )
