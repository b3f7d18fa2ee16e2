"""Validate and route requests before pricing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.cashback.programme import Programme
from perkmill.functions.jsontext import with_strict_json
from perkmill.functions.text import parse_integer
from perkmill.plans.sizing import repartition_if_small


def request_kind() -> Column:
    """Classify a request as ``quote``, ``post``, ``reverse`` or ``ignored``."""
    return F.expr("""CASE WHEN iin IS NULL THEN 'ignored'
                WHEN is_reverse = 0 THEN IF(refer IS NULL, 'quote', 'post')
                WHEN is_reverse = 1 AND refer IS NOT NULL THEN 'reverse'
                ELSE 'ignored' END""")


def screen_requests(requests: DataFrame, programme: Programme) -> DataFrame:
    """Validate each request and assign its processing mode.

    ``mode`` is ``rejected`` for malformed parameters (see ``reject_reason``), ``banned`` for an
    ineligible card product or merchant category, and otherwise the request's ``kind``. A partner
    without rates only sets ``unknown_partner``: the caller is warned, but the request is still
    processed. ``mcc`` and ``override_percent`` are parsed from ``param``.
    """
    lookups = programme.lookups
    parsed = _parse_parameters(
        repartition_if_small(requests), programme.codes.override_product
    )
    parsed = lookups.flag(parsed, "banned_product", "bank_product", "_banned_card")
    parsed = lookups.flag(parsed, "banned_mcc", "mcc", "_banned_merchant")
    parsed = lookups.flag(parsed, "partner_rate", "company_name", "_has_rates")
    return (
        parsed.withColumn("kind", request_kind())
        .selectExpr(
            "*",
            """CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                    WHEN _banned_card OR _banned_merchant THEN 'banned'
                    ELSE kind END AS mode""",
            "company_name IS NOT NULL AND NOT _has_rates AS unknown_partner",
        )
        .drop("_banned_card", "_banned_merchant", "_has_rates")
    )


def _parse_parameters(requests: DataFrame, override_product: str) -> DataFrame:
    param_schema = "struct<MCC: string, CB_PERCENT: string>"
    parsed = with_strict_json(requests, "_object", F.expr("param"), param_schema)
    # Valid non-object JSON is treated as having no keys. Few requests need this second parse.
    parsed = with_strict_json(
        parsed, "_other", F.expr("IF(_object IS NULL, param, NULL)"), "string"
    )
    override = F.when(
        F.col("company_product") == override_product, F.expr("_object.value.CB_PERCENT")
    )
    return (
        parsed.withColumn("_override", override)
        .withColumn("override_percent", parse_integer("_override"))
        .selectExpr(
            "* EXCEPT (_object, _other, _override)",
            """CASE WHEN param IS NOT NULL AND _object IS NULL AND _other IS NULL
                    THEN 'malformed_param'
                    WHEN _override IS NOT NULL AND override_percent IS NULL THEN 'bad_override'
               END AS reject_reason""",
            "IF(reject_reason IS NULL, _object.value.MCC, NULL) AS mcc",
        )
    )
