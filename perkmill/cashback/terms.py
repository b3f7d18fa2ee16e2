"""Resolve the rates, caps and channel that apply to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.cashback.programme import Programme
from perkmill.functions.money import MONEY, percent_of, to_cents
from perkmill.plans.skew import skew_join

TERM_COLUMNS = (
    "cli_code",
    "channel_type",
    "base_rate",
    "partner_rate",
    "shown_rate",
    "reduced_rate",
    "trn_cap",
    "full_budget",
    "reduced_budget",
)

PRICE_TERMS = (
    "card",
    "capped",
    "full_percent",
    "reduced_rate",
    "full_cents",
    "reduced_cents",
    "cap_cents",
    "budget_cents",
    "extra_cents",
    "bonus_cents",
)

_RATE_EXPRS = {
    "base_rate": "IF(card IS NOT NULL OR capped, 0, _personal_rate)",
    "partner_rate": """coalesce(
        CASE WHEN card IS NOT NULL THEN _card.rate
             WHEN _split_rate THEN _offer.app_rate
             ELSE coalesce(override_percent, _offer.rate) + _offer.app_rate END, 0)""",
    "shown_rate": "IF(_split_rate, _offer.rate, 0)",
    "reduced_rate": "IF(capped, 0, _tier.rate)",
}

_CAP_EXPRS = {
    "trn_cap": "IF(card IS NOT NULL, _card.trn_limit, coalesce(_limit.trn_limit, _tier.trn_limit))",
    "full_budget": """CASE WHEN card IS NOT NULL THEN _card.month_limit
                           WHEN capped THEN _limit.month_limit
                           ELSE _tier.month_limit END""",
    "reduced_budget": "IF(capped, 0, _tier.reduced_limit)",
}


def with_terms(requests: DataFrame, programme: Programme) -> DataFrame:
    """Enrich screened requests with the pricing terms that do not depend on budget usage.

    A purchase earns ``base_rate + partner_rate`` until ``full_budget`` is exhausted, then
    ``reduced_rate`` for a further ``reduced_budget``, capped at ``trn_cap`` per transaction.
    ``shown_rate`` is reported to the customer but paid by the partner. The terms and channel of an
    eco ``card`` (``eco_a`` or ``eco_b``) take precedence, followed by the ``capped`` partner's
    terms, then those of the customer's tier.
    """
    codes = programme.codes
    channel = (
        F.when(F.isnotnull("_eco_a"), codes.eco_a_channel)
        .when(F.isnotnull("_eco_b"), codes.eco_b_channel)
        .otherwise(F.expr("company_name"))
    )
    return (
        _with_rules(requests, programme)
        .withColumns(
            {
                "card": F.expr("nvl2(_eco_a, 'eco_a', nvl2(_eco_b, 'eco_b', NULL))"),
                "capped": F.equal_null("company_name", F.lit(codes.capped_partner)),
                "channel_type": channel,
                "_card": F.coalesce("_eco_a", "_eco_b"),
                "_split_rate": F.equal_null(
                    "company_product", F.lit(codes.split_rate_product)
                ),
            }
        )
        .selectExpr(
            "* EXCEPT (_personal_rate, _tier, _offer, _limit, _eco_a, _eco_b, _card, _split_rate)",
            *[
                f"try_cast({rate} AS decimal(9,2)) AS {name}"
                for name, rate in _RATE_EXPRS.items()
            ],
            *[f"CAST({cap} AS {MONEY}) AS {name}" for name, cap in _CAP_EXPRS.items()],
        )
    )


def with_price_terms(requests: DataFrame, programme: Programme) -> DataFrame:
    """Apply :func:`with_terms` and add the ``PRICE_TERMS`` columns, with amounts in integer cents.

    ``full_cents`` and ``reduced_cents`` are the uncapped cashback at the full and reduced rates.
    """
    bonus = F.lit(0) if programme.bonus is None else programme.bonus
    if isinstance(bonus, DataFrame):
        max_bonus = F.expr("struct(max(bonus_amount) AS amount) AS _granted")
        requests = requests.join(
            bonus.groupBy("request_id").agg(max_bonus), "request_id", "left"
        )
        bonus = F.expr("IF(_granted IS NULL, 0, _granted.amount)")
    amount_cols = {
        "_full": percent_of("amount", "base_rate + partner_rate"),
        "_reduced": percent_of("amount", "reduced_rate"),
        "_bonus": bonus.cast(MONEY),
    }
    pricing_cols = {
        "full_percent": F.expr("base_rate + partner_rate + shown_rate"),
        "full_cents": to_cents("_full"),
        "reduced_cents": to_cents("_reduced"),
        "cap_cents": to_cents("trn_cap"),
        "budget_cents": to_cents("full_budget"),
        "extra_cents": to_cents("reduced_budget"),
        "bonus_cents": to_cents("_bonus"),
    }
    enriched = (
        with_terms(requests, programme)
        .withColumns(amount_cols)
        .withColumns(pricing_cols)
    )
    return enriched.drop(*amount_cols, "_granted")


def _with_rules(requests: DataFrame, programme: Programme) -> DataFrame:
    """Join the latest customer snapshot and add one struct column per matching lookup entry."""
    lookups = programme.lookups
    customers = programme.people().selectExpr(
        "iin",
        "cli_code",
        "loyalty_category",
        "guaranteed_percent + transaction_percent AS _personal_rate",
    )
    tiers = lookups.of(
        "tier",
        "code AS loyalty_category",
        "struct(rate, trn_limit, month_limit, reduced_limit) AS _tier",
    )
    offers = lookups.of(
        "partner_rate",
        "code AS company_name",
        "product_name AS company_product",
        "struct(rate, app_rate) AS _offer",
    )
    limits = lookups.of(
        "partner_limit",
        "code AS company_product",
        "struct(trn_limit, month_limit) AS _limit",
    ).filter(~F.col("company_product").isin(*programme.codes.limit_exempt_products))

    requests = skew_join(requests, customers, "iin")
    requests = lookups.attach(requests, tiers, "loyalty_category")
    requests = lookups.attach(requests, offers, "company_name", "company_product")
    requests = lookups.attach(requests, limits, "company_product")
    for card_type in ("eco_a", "eco_b"):
        card_terms = f"struct(rate, trn_limit, month_limit) AS _{card_type}"
        cards = lookups.of(card_type, "code AS bank_product", card_terms)
        requests = lookups.attach(requests, cards, "bank_product")
    return requests
