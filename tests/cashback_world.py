"""Small cashback test dataset with key collisions and invalid values. All data is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from perkmill.cashback.programme import Programme
from perkmill.sources.lookups import Lookups
from tests.call_model import CallModel
from tests.support import create_arrow_table, create_df


def _make_limit_entry(kind, code, rate, trn_limit, month_limit, reduced_limit=None):
    return {
        "kind": kind,
        "code": code,
        "rate": rate,
        "trn_limit": trn_limit,
        "month_limit": month_limit,
        "reduced_limit": reduced_limit,
    }


LOOKUP_ENTRIES = [
    _make_limit_entry("tier", "BASIC", 1, 500, 2000, 300),
    _make_limit_entry("tier", "GOLD", 1.25, 800, 3000, 500),
    _make_limit_entry("tier", "TRIAL", None, 500, 1000),
    _make_limit_entry("partner_limit", "KAZH", None, 1000, 5000),
    _make_limit_entry("partner_limit", "TICKETS", None, 40, 2500),
    _make_limit_entry("partner_limit", "TOURS", None, 30, 900),
    _make_limit_entry("eco_a", "LEAF", 10, 300, 1000),
    _make_limit_entry("eco_a", "BOTH", 6, None, 700),
    _make_limit_entry("eco_b", "BOTH", 9, 500, 1500),
    _make_limit_entry("eco_b", "WILD", 8, 250, 600),
    ("partner_rate", "SHOP", "GOODS", None, 3, 1),
    ("partner_rate", "SHOP", "TICKETS", None, 2.5, None),
    ("partner_rate", "SHOP", "TOURS", None, 4, 2),
    ("partner_rate", "SHOP", "OGPO", None, 3, 1),
    ("partner_rate", "KAZH", "KAZH", None, 20, 0),
    ("banned_product", "GIFT"),
    ("banned_mcc", "7995"),
    ("excluded_channel", "KAZH"),
    ("excluded_channel", "ARAL_SAQTA"),
    ("excluded_channel", "PROMO"),
]

INDICATORS = [
    ("ann", "2025-07-31", "old", "GOLD", 9, 9),
    ("ann", "2025-08-31", "001", "BASIC", 1, 0),
    ("ann", "2025-08-31", "001", "BASIC", 1, 0),
    ("bo", "2025-08-31", "002", "GOLD", 1, 0.5),
    ("cy", "2025-08-31", "002", "BASIC", 0.5, 0.25),
    ("di", "2025-08-31", "003", "TRIAL", 1, 1),
    ("ed", "2025-08-31", None, "BASIC", 1, 1),
    ("flo", "2025-08-31", "004", "UNHEARD", None, 1),
]

# Matches responses to requests that were not rejected.
IS_PROCESSED = "reason IN ('priced', 'booked', 'replayed')"


def make_call(request_id: int, when: str = "2025-09-24 12:00", **overrides) -> dict:
    """Build a request row. Defaults to a posting of 1000 at a standard partner, earning 5%."""
    defaults = {
        "iin": "ann",
        "amount": 1000,
        "company_name": "SHOP",
        "company_product": "GOODS",
    }
    timestamps = {"request_ts": when, "tran_date": when}
    return {
        "request_id": request_id,
        "refer": f"R{request_id}",
        "is_reverse": 0,
        **timestamps,
        **defaults,
        **overrides,
    }


def stored(
    reference: str, cashback, when: str = "2025-09-24 08:00", **overrides
) -> dict:
    """Build an app accrual ledger row for the default client of :func:`make_call`."""
    defaults = {
        "cli_code": "001",
        "amount": 3000,
        "channel_type": "SHOP",
        "user_channel": "SUPER_APP",
    }
    row = {
        "apt_trn_id": reference,
        "refer": reference,
        "tran_datetime": when,
        "is_return": 0,
    }
    return {**row, "cashback_amount": cashback, **defaults, **overrides}


def programme(spark: SparkSession, **options) -> Programme:
    lookups = Lookups(create_df(spark, "lookup_entries", LOOKUP_ENTRIES))
    return Programme(
        lookups, create_df(spark, "loyalty_indicators", INDICATORS), **options
    )


def run_reference_model(
    requests, ledger, kinds=("quote", "post", "reverse", "ignored"), **options
) -> list:
    tables = {
        "cashback_ledger": ledger,
        "loyalty_indicators": INDICATORS,
        "lookup_entries": LOOKUP_ENTRIES,
    }
    model = CallModel(
        *(create_arrow_table(*table).to_pylist() for table in tables.items()), **options
    )
    return model.run(
        create_arrow_table("cashback_requests", requests).to_pylist(), kinds
    )


def generate_random_log(seed: int, calls: int = 1500) -> tuple[list[dict], list[dict]]:
    """Generate requests and a ledger covering duplicate references, timestamp ties and all caps."""
    rng = random.Random(seed)
    start = datetime(2025, 9, 24)

    def random_reference():
        return "STORM" if rng.random() < 0.03 else f"R{rng.randrange(calls // 3)}"

    def random_amount():
        edge_cases = [None, 0, -350, 2500, 2500, 5000, 40000]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.25
            else Decimal(rng.randrange(400_000)) / 100
        )

    def random_transaction_ts(base_ts):
        days_back = rng.choice([0] * 12 + [-3, 1, 7, 8, 40, None])
        return None if days_back is None else base_ts - timedelta(days=days_back)

    ledger = [
        stored(
            random_reference(),
            rng.choice([None, 0, 35.55, 120, 500, -80]),
            random_transaction_ts(start - timedelta(hours=rng.randrange(300))),
            cli_code=rng.choice(["001", "002", "003", "004", None]),
            amount=random_amount(),
            channel_type=rng.choice(
                ["SHOP", "KAZH", "ECO_CARD", "TIGER_CARD", "PROMO", "kazh", None]
            ),
            is_return=rng.choice([0, 0, 0, 1]),
            user_channel=rng.choice(["SUPER_APP"] * 4 + ["WEB", None]),
            row_status=rng.choice([None, "A", "d", "D"]),
        )
        for _ in range(calls // 12)
    ]
    offers = [("SHOP", "GOODS")] * 4 + [("KAZH", "KAZH")] * 3
    offers += [("SHOP", product) for product in ("TICKETS", "TOURS", "OGPO", None)]
    offers += [
        ("KAZH", "PARKING"),
        ("PROMO", "GOODS"),
        ("ECO_CARD", "GOODS"),
        (None, "TOURS"),
    ]
    param_payloads = [None] * 12 + [
        '{"MCC": 7995}',
        '{"CB_PERCENT":"7"}',
        '{"CB_PERCENT":1.5}',
        "{",
        "[1]",
    ]
    requests = []
    for request_id in rng.sample(range(calls), calls):
        request_ts = start + timedelta(hours=rng.randrange(24 * 25))
        company, product = rng.choice(offers)
        requests.append(
            make_call(
                request_id,
                request_ts,
                tran_date=random_transaction_ts(request_ts),
                refer=None if rng.random() < 0.25 else random_reference(),
                iin=rng.choice(
                    ["ann"] * 5 + ["bo", "bo", "cy", "di", "ed", "flo", "nobody", None]
                ),
                amount=random_amount(),
                company_name=company,
                company_product=product,
                bank_product=rng.choice([None] * 9 + ["LEAF", "BOTH", "WILD", "GIFT"]),
                is_reverse=rng.choice([0] * 14 + [1] * 6 + [2, None]),
                param=rng.choice(param_payloads),
            )
        )
    return requests, ledger + ledger[:5]
