"""Example-based tests for screening, pricing and responding to individual requests."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from perkmill.cashback import step
from perkmill.cashback.booking import post_purchases, process_log
from perkmill.cashback.programme import Programme
from perkmill.cashback.quoting import quote_purchases
from perkmill.cashback.responses import journal_responses
from perkmill.cashback.screening import screen_requests
from perkmill.operators.keyed import KeyConflictError
from perkmill.sources.lookups import Lookups
from tests.call_model import percent_of
from tests.cashback_world import (
    LOOKUP_ENTRIES,
    INDICATORS,
    make_call,
    programme,
    stored,
)
from tests.support import create_df, collect_tuples

ECO = {"bank_product": "LEAF"}, {"channel_type": "ECO_CARD"}
CAPPED = {"company_name": "KAZH", "company_product": "KAZH"}, {"channel_type": "KAZH"}
CAPPED_LONG_AGO = CAPPED[0], {"channel_type": "KAZH", "when": "2024-01-01"}
ORDINARY = {}, {}

# Each case: purchase type, prior usage, amount, quoted (award, percent), booked (award, percent).
EXAMPLES = {
    "under every cap": (ORDINARY, 0, 1000, (50, 5), (50, 5)),
    "half a cent": (ORDINARY, 0, "10.10", (Decimal("0.51"), 5), (Decimal("0.51"), 5)),
    "purchase cap": (ORDINARY, 0, 20000, (500, 5), (500, 5)),
    "crosses the full-rate budget": (ORDINARY, 1900, 6000, (300, 5), (300, 5)),
    "over both cap and budget": (ORDINARY, 1900, 20000, (400, 5), (400, 5)),
    "over the budget only": (ORDINARY, 1900, 9000, (400, 5), (400, 5)),
    "reduced rate": (ORDINARY, 2000, 1000, (10, 1), (10, 1)),
    "budget spent": (ORDINARY, 2300, 1000, (0, 0), (0, 0)),
    "unknown customer": (({"iin": "nobody"}, {}), 0, 1000, (0, None), (0, None)),
    "eco purchase cap": (ECO, 0, 5000, (300, 10), (300, 10)),
    "eco remainder above its cap": (ECO, 400, 8000, (600, 10), (600, 10)),
    "eco overrun": (ECO, 1100, 1000, (-100, 1), (0, 0)),
    "rest of the day": (CAPPED, 700, 2500, (300, 20), (300, 20)),
    "day exactly spent": (CAPPED, 1000, 2500, (0, 20), (0, 20)),
    "day overrun": (CAPPED, 1100, 2500, (-100, 20), (-100, 20)),
    "rest of the lifetime": (CAPPED_LONG_AGO, 4900, 2500, (100, 20), (100, 20)),
    "daily limit beats the lifetime": (
        CAPPED_LONG_AGO,
        4900,
        10000,
        (1000, 20),
        (1000, 20),
    ),
}


@pytest.mark.parametrize("booking", [False, True])
def test_pricing_examples(spark, booking):
    requests = []
    ledger = []
    indicators = []
    expected = {}
    for n, (
        name,
        ((request_fields, ledger_fields), prior_usage, amount, quoted, booked),
    ) in enumerate(EXAMPLES.items()):
        fields = {
            "iin": name,
            "amount": amount,
            "refer": name if booking else None,
            **request_fields,
        }
        requests.append(make_call(n, **fields))
        ledger.append(stored("earlier", prior_usage, cli_code=name, **ledger_fields))
        indicators.append((name, "2025-08-31", name, "BASIC", 1, 0))
        expected[name] = booked if booking else quoted
    rules = Programme(
        programme(spark).lookups, create_df(spark, "loyalty_indicators", indicators)
    )
    requests_df = create_df(spark, "cashback_requests", requests)
    inputs = requests_df, create_df(spark, "cashback_ledger", ledger), rules
    priced_df = (
        post_purchases(*inputs)
        if booking
        else quote_purchases(*inputs, date(2025, 9, 24))
    )
    actual = collect_tuples(
        priced_df, "request_id", "cashback_amount", "cashback_percent"
    )
    assert {name: row[1:] for name, row in zip(EXAMPLES, actual)} == expected


def test_screening(spark):
    override = {"company_product": "OGPO"}
    # Some param values are intentionally malformed.
    cases = [
        ({"param": '{"MCC": 5411, "CB_PERCENT": "x"}'}, ("post", False, "5411", None)),
        (
            {"param": '{"CB_PERCENT": "7"}', "refer": None, **override},
            ("quote", False, None, 7),
        ),
        (
            {"param": '{"CB_PERCENT": null}', "is_reverse": 1, **override},
            ("reverse", False, None, None),
        ),
        (
            {"param": '{"MCC":"7995","CB_PERCENT":7.0}', **override},
            ("rejected", False, None, None),
        ),
        ({"param": ""}, ("rejected", False, None, None)),
        ({"param": '{"MCC":"1"} trailing'}, ("rejected", False, None, None)),
        ({"param": '{"MCC":"7995"}', "iin": None}, ("banned", False, "7995", None)),
        (
            {"param": '{"mcc":"7995","till":{"MCC":"7995"}}'},
            ("post", False, None, None),
        ),
        ({"param": '[{"MCC":"7995"}]'}, ("post", False, None, None)),
        (
            {"bank_product": "GIFT", "company_name": "shop"},
            ("banned", True, None, None),
        ),
        (
            {"company_name": None, "refer": None, "is_reverse": 1},
            ("ignored", False, None, None),
        ),
    ]
    requests = [make_call(n, **fields) for n, (fields, _) in enumerate(cases)]
    screened_df = screen_requests(
        create_df(spark, "cashback_requests", requests), programme(spark)
    )
    actual = collect_tuples(
        screened_df, "request_id", "mode", "unknown_partner", "mcc", "override_percent"
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_json_keys_depend_on_response_type(spark):
    requests = [
        make_call(1, **CAPPED[0]),
        make_call(2, refer="R1", **CAPPED[0]),
        make_call(3, refer=None),
    ]
    requests += [
        make_call(4, refer="twice", is_reverse=1, amount=3000, company_name="UNHEARD")
    ]
    ledger = [stored("twice", 30), stored("twice", 30), stored("other", 5)]
    inputs = create_df(spark, "cashback_requests", requests), create_df(
        spark, "cashback_ledger", ledger
    )
    responses_df = journal_responses(
        process_log(*inputs, programme(spark)), {"accrued": "Thank you"}
    )

    def build_response(amount, percent, comment):
        return {
            "cashbackAmount": amount,
            "cashbackPercent": percent,
            "comment": comment,
        }

    accrual_body = {"refer": "R1", **build_response("200.00", "20.00", "Thank you")}
    accrual_body |= {"dailyAvlCashback": "800.00", "avlCashback": "4800.00"}
    quote_body = {
        **build_response("50.00", "5.00", "quoted"),
        "dailyAvlCashback": "65.00",
        "avlCashback": None,
    }
    reversal_body = {
        "refer": "twice",
        **build_response("-30.00", "100.00", "reversed"),
        "avlCashback": "5.00",
    }
    actual = collect_tuples(responses_df, "request_id", "reason", "j")
    assert [(n, reason, json.loads(body)) for n, reason, body in actual] == [
        (1, "booked", accrual_body),
        (2, "replayed", accrual_body),
        (3, "priced", quote_body),
        (4, "booked", reversal_body),
        (4, "booked", reversal_body),
        (4, "unknown_partner", build_response("0.00", "0.00", "forbidden")),
    ]


@pytest.mark.parametrize(
    ("entries", "snapshots"),
    [([("tier", "GOLD")], []), ([], [("ann", "2025-08-31", "001", "GOLD", 1, 0)])],
    ids=["rule", "snapshot"],
)
def test_conflicting_keys_fail_validation(spark, entries, snapshots):
    programme(spark).validate()
    lookups = Lookups(create_df(spark, "lookup_entries", LOOKUP_ENTRIES + entries))
    with pytest.raises(KeyConflictError):
        Programme(
            lookups, create_df(spark, "loyalty_indicators", INDICATORS + snapshots)
        ).validate()


CENTS = st.integers(0, 3000)


@given(
    used=st.integers(-500, 7000),
    amounts=st.tuples(CENTS, CENTS, st.integers(1, 3000), CENTS, CENTS),
)
def test_ordinary_purchase_is_limited_by_smallest_cap(used, amounts):
    terms = (False, False, *amounts)
    assert step.posting_award(1000, 1000, used, 0, terms) == step.ordinary_award(
        used, 0, terms
    )


@given(cents=st.integers(-(10**15), 10**15), percent=st.integers(-100, 300))
def test_integer_cent_rounding_matches_decimal_rounding(cents, percent):
    assert (
        step.percent_of_cents(cents, percent)
        == percent_of(Decimal(cents) / 100, percent) * 100
    )
