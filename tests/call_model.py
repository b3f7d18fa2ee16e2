"""Reference model that applies the cashback rules to an in-memory ledger, one call at a time.

It deliberately favours clarity over speed and shares no code with the library.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from operator import attrgetter

ZERO = Decimal(0)
ECO_A_CHANNELS = ("ECO_CARD", "ARAL_SAQTA")
ECO_B_CHANNELS = ("TIGER_CARD",)
CAPPED_CHANNELS = ("KAZH",)
DAY = attrgetter("year", "month", "day")
MONTH = attrgetter("year", "month")
EVER = None


def round_to_cents(value):
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def sum_or_null(*values):
    return None if None in values else sum(values)


def is_less_than(a, b):
    return None not in (a, b) and a < b


def is_at_most(a, b):
    return None not in (a, b) and a <= b


def coalesce(*values):
    return next((value for value in values if value is not None), None)


def percent_of(amount, percent):
    return None if None in (amount, percent) else round_to_cents(amount * percent / 100)


class CallModel:
    def __init__(
        self, ledger, indicators, lookup_entries, bonus=lambda call, terms: ZERO
    ):
        self.by_client = defaultdict(list)
        self.by_purchase = defaultdict(list)
        for row in ledger:
            self.store(row)
        self.people = {
            row["iin"]: row
            for row in sorted(indicators, key=lambda r: r["report_date"])
        }
        self.entries = {
            (
                e["kind"],
                e["code"],
                e["product_name"] if e["kind"] == "partner_rate" else "",
            ): e
            for e in lookup_entries
            if e["kind"] != "partner_rate" or e["product_name"] is not None
        }
        self.bonus = bonus

    def run(self, requests, kinds=("quote", "post", "reverse", "ignored")):
        """Process requests in time order and return journal rows as dicts defaulting to ``None``."""
        handlers = {"quote": self.quote, "post": self.post, "reverse": self.reverse}
        journal = []
        for call in sorted(requests, key=lambda r: (r["request_ts"], r["request_id"])):
            if self.kind(call) in kinds:
                mode = self.mode(call)
                rows = handlers[mode](call) if mode in handlers else [{"outcome": mode}]
                journal += [
                    defaultdict(lambda: None, r, request_id=call["request_id"])
                    for r in rows
                ]
        return journal

    def store(self, row):
        self.by_client[row["cli_code"]].append(row)
        self.by_purchase[row["apt_trn_id"], row["is_return"]].append(row)

    def entry(self, kind, code, product=""):
        return self.entries.get((kind, code, product), {})

    def kind(self, call):
        kinds = {(False, 0): "quote", (True, 0): "post", (True, 1): "reverse"}
        call_kind = kinds.get(
            (call["refer"] is not None, call["is_reverse"]), "ignored"
        )
        return "ignored" if call["iin"] is None else call_kind

    def parameters(self, call):
        parsed = json.loads("{}" if call["param"] is None else call["param"])
        params = parsed if isinstance(parsed, dict) else {}
        override = (
            params.get("CB_PERCENT") if call["company_product"] == "OGPO" else None
        )
        if override is not None and not re.fullmatch(r"[+-]?\d+", str(override)):
            raise ValueError(override)
        return str(params.get("MCC")), None if override is None else int(override)

    def mode(self, call):
        try:
            mcc, _ = self.parameters(call)
        except ValueError:
            return "rejected"
        if self.entry("banned_product", call["bank_product"]) or self.entry(
            "banned_mcc", mcc
        ):
            return "banned"
        return self.kind(call)

    def used(self, client, as_of, channels=None, period=MONTH):
        def counts_toward_limit(row):
            channel = row["channel_type"]
            timestamp = row["tran_datetime"]
            is_general_channel = channel is not None and not self.entry(
                "excluded_channel", channel
            )
            in_period = not period or (timestamp and period(timestamp) == period(as_of))
            return (
                in_period
                and row.get("row_status") != "D"
                and (channel in channels if channels else is_general_channel)
            )

        rows = (
            []
            if client is None
            else filter(counts_toward_limit, self.by_client[client])
        )
        return sum((row["cashback_amount"] or ZERO for row in rows), ZERO)

    def remaining(self, client, as_of, limit_key, period):
        limit = self.entry("partner_limit", "KAZH").get(limit_key)
        return (
            ZERO
            if limit is None
            else limit - self.used(client, as_of, CAPPED_CHANNELS, period)
        )

    def terms(self, call):
        product = call["company_product"]
        is_capped = call["company_name"] == "KAZH"
        profile = self.people.get(call["iin"], {})
        tier = self.entry("tier", profile.get("loyalty_category"))
        offer = self.entry("partner_rate", call["company_name"], product)
        partner_limits = (
            {}
            if product in ("TOURS", "DRIVE")
            else self.entry("partner_limit", product)
        )
        eco_a_card = self.entry("eco_a", call["bank_product"])
        eco_card = eco_a_card or self.entry("eco_b", call["bank_product"])
        personal_rate = sum_or_null(
            profile.get("guaranteed_percent"), profile.get("transaction_percent")
        )
        offer_rate = (
            0
            if product == "TOURS"
            else coalesce(self.parameters(call)[1], offer.get("rate"))
        )
        partner_rate = (
            eco_card["rate"]
            if eco_card
            else sum_or_null(offer_rate, offer.get("app_rate"))
        )
        return {
            "client": profile.get("cli_code"),
            "card": bool(eco_card),
            "capped": is_capped,
            "channels": (
                ECO_A_CHANNELS
                if eco_a_card
                else (
                    ECO_B_CHANNELS
                    if eco_card
                    else CAPPED_CHANNELS if is_capped else None
                )
            ),
            "rate": sum_or_null(
                0 if eco_card or is_capped else personal_rate, partner_rate or 0
            ),
            "shown": offer.get("rate") if product == "TOURS" else 0,
            "reduced": 0 if is_capped else tier.get("rate"),
            "T": (
                eco_card["trn_limit"]
                if eco_card
                else coalesce(partner_limits.get("trn_limit"), tier.get("trn_limit"))
            ),
            "M": (eco_card or (partner_limits if is_capped else tier)).get(
                "month_limit"
            ),
            "G": 0 if is_capped else tier.get("reduced_limit"),
        }

    def price(self, call, terms, posting):
        as_of, client, is_eco_card, is_capped = call["request_ts"], *map(
            terms.get, ("client", "card", "capped")
        )
        trn_limit, period_limit = terms["T"], terms["M"]
        used = self.used(
            client,
            as_of,
            terms["channels"],
            EVER if is_capped and not is_eco_card else MONTH,
        )
        remaining = sum_or_null(period_limit, terms["G"], -used)
        limit_reached = is_at_most(remaining, 0)
        daily_remaining = (
            0
            if posting and limit_reached
            else self.remaining(client, as_of, "trn_limit", DAY)
        )
        daily_limit_reached = (
            is_capped and self.used(client, as_of, CAPPED_CHANNELS, DAY) == 1000
        )

        if is_less_than(used, period_limit):
            raw_cashback = percent_of(call["amount"], terms["rate"])
            percent = sum_or_null(terms["rate"], terms["shown"])
        elif is_less_than(0, remaining):
            raw_cashback = percent_of(call["amount"], terms["reduced"])
            percent = terms["reduced"]
        else:
            raw_cashback = percent = 0 if limit_reached else None
        if is_eco_card and not is_less_than(used, period_limit):
            raw_cashback = 0
            percent = 0 if posting else percent
        if daily_limit_reached and raw_cashback is not None:
            raw_cashback = 0

        cases = [
            (daily_limit_reached, 0, "daily_limit"),
            (
                is_capped
                and is_at_most(daily_remaining, raw_cashback)
                and is_at_most(0, remaining),
                daily_remaining,
                "quoted",
            ),
            (
                is_at_most(raw_cashback, trn_limit)
                and is_at_most(raw_cashback, remaining)
                and is_less_than(0, remaining),
                raw_cashback,
                "quoted",
            ),
            (
                is_less_than(trn_limit, raw_cashback)
                and is_at_most(trn_limit, remaining),
                trn_limit,
                "quoted",
            ),
            (
                is_less_than(remaining, trn_limit)
                and (
                    is_at_most(trn_limit, raw_cashback) or is_less_than(0, raw_cashback)
                ),
                remaining,
                "quoted",
            ),
            (True, 0, "limit_reached" if limit_reached else "error"),
        ]
        _, amount, status = next(case for case in cases if case[0])
        if is_eco_card and (is_less_than(0, raw_cashback) or not posting):
            within_limit = is_at_most(sum_or_null(raw_cashback, used), period_limit)
            amount = (
                min(raw_cashback, coalesce(trn_limit, raw_cashback))
                if within_limit
                else sum_or_null(period_limit, -used)
            )
        pricing = {
            "cli_code": client,
            "cashback_amount": sum_or_null(amount, self.bonus(call, terms)),
            "cashback_percent": percent,
        }
        return pricing, status, limit_reached

    def quote(self, call):
        terms = self.terms(call)
        pricing, status, limit_reached = self.price(call, terms, posting=False)
        usage_args = terms["client"], call["request_ts"]
        if limit_reached:
            daily_balance, overall_balance = 0, 0
        elif terms["capped"]:
            daily_balance = self.remaining(*usage_args, "trn_limit", DAY)
            overall_balance = self.remaining(*usage_args, "month_limit", EVER)
        else:
            daily_balance = self.used(*usage_args)
            overall_balance = None
        return [
            {
                **pricing,
                "outcome": "quoted",
                "status": status,
                "daily_avl": daily_balance,
                "avl": overall_balance,
            }
        ]

    def post(self, call):
        if existing_rows := self.replayed(call):
            return [self.answer(call, row, "retry") for row in existing_rows]
        terms = self.terms(call)
        row = {
            **self.price(call, terms, posting=True)[0],
            "apt_trn_id": call["refer"],
            "refer": call["refer"],
            "tran_datetime": call["tran_date"],
            "amount": call["amount"],
            "channel_type": (
                terms["channels"][-1] if terms["card"] else call["company_name"]
            ),
            "is_return": 0,
            "product_name": call["company_product"],
            "user_channel": "SUPER_APP",
        }
        self.store(row)
        return [self.answer(call, row, "accrued")]

    def reverse(self, call):
        if existing_rows := self.replayed(call):
            return [self.answer(call, row, "retry") for row in existing_rows]
        originals = [
            r
            for r in self.by_purchase[call["refer"], 0]
            if r["user_channel"] == "SUPER_APP"
        ]
        if not originals or any(row["amount"] == 0 for row in originals):
            return [{"outcome": "zero_original" if originals else "no_original"}]
        reversals = [self.reversal(call["amount"], original) for original in originals]
        for row in reversals:
            self.store({**row, "booked_together": reversals})
        return [self.answer(call, row, "reversed") for row in reversals]

    def reversal(self, refund, original):
        cashback = percent = None
        if None not in (refund, original["amount"]):
            percent = round_to_cents(refund / original["amount"]) * 100
            reversal_percent = percent if refund < original["amount"] else 100
            cashback = percent_of(original["cashback_amount"], -reversal_percent)
        overrides = {
            "amount": refund,
            "cashback_amount": cashback,
            "cashback_percent": percent,
        }
        return {**original, **overrides, "is_return": 1, "row_status": None}

    def replayed(self, call):
        cutoff_date = call["request_ts"].date() - timedelta(days=7)
        rows = self.by_purchase[call["refer"], call["is_reverse"]]

        def is_recent(row):
            return row["tran_datetime"] and row["tran_datetime"].date() >= cutoff_date

        return [
            row
            for row in rows
            if any(map(is_recent, row.get("booked_together", [row])))
        ]

    def answer(self, call, row, outcome):
        usage_args = (row["cli_code"], call["request_ts"])
        posting = row["is_return"] == 0
        channels = next(
            (
                c
                for c in (ECO_A_CHANNELS, ECO_B_CHANNELS, CAPPED_CHANNELS)
                if row["channel_type"] in c
            ),
            None,
        )
        overall_balance = self.used(
            *usage_args, channels, EVER if channels == CAPPED_CHANNELS else MONTH
        )
        if posting and channels == CAPPED_CHANNELS and row["cli_code"] is not None:
            overall_balance = self.remaining(*usage_args, "month_limit", EVER)
        is_capped = posting and call["company_name"] == "KAZH"
        return {
            **row,
            "outcome": outcome,
            "status": "accrued" if posting else "reversed",
            "daily_avl": (
                self.remaining(*usage_args, "trn_limit", DAY) if is_capped else None
            ),
            "avl": overall_balance,
        }
