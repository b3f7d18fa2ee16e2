"""Pricing rules and reference data for a cashback run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from perkmill.clients.indicators import get_latest_indicators
from perkmill.config import CASHBACK, CashbackCodes
from perkmill.operators.keyed import require_one_value_per_key
from perkmill.plans.concurrent import run_concurrently
from perkmill.plans.lineage import materialize
from perkmill.sources.inputs import read_input
from perkmill.sources.lookups import Lookups

# These lookups determine whether a request is booked, and to which channel and budgets.
_ROUTING_LOOKUP_KINDS = (
    "banned_product",
    "banned_mcc",
    "eco_a",
    "eco_b",
    "excluded_channel",
)


class CappedLimits(NamedTuple):
    """Per-client daily and lifetime cashback limits for the capped partner; ``None`` if not set."""

    daily: Decimal | None
    lifetime: Decimal | None


@dataclass(frozen=True, eq=False)
class Programme:
    """Lookup tables, customer snapshots and business codes of the cashback programme.

    ``indicators`` is required only to price purchases. ``bonus`` is an amount added to the award:
    either an expression over a request's columns and terms, or a sparse table of ``request_id``
    and ``bonus_amount``. It is added after the caps, so it is exempt from the current purchase's
    limits but counts towards later ones. A null bonus makes the whole amount null.
    """

    lookups: Lookups
    indicators: DataFrame | None = None
    codes: CashbackCodes = CASHBACK
    bonus: Column | DataFrame | None = None
    stored_people: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Programme:
        """Load the lookup tables and customer snapshots from ``data_dir``."""
        return cls(
            Lookups.read(spark, data_dir),
            read_input(spark, data_dir, "loyalty_indicators"),
        )

    @cached_property
    def capped_limits(self) -> CappedLimits:
        """The limits of the capped partner, whose ``month_limit`` never resets."""
        entry = self.lookups.entry("partner_limit", self.codes.capped_partner)
        if entry is None:
            return CappedLimits(None, None)
        return CappedLimits(entry["trn_limit"], entry["month_limit"])

    def people(self) -> DataFrame:
        """Return the latest snapshot for each customer."""
        if self.indicators is None:
            raise ValueError(
                "pricing purchases needs the programme's loyalty indicators"
            )
        return self.stored_people or get_latest_indicators(self.indicators)

    def for_many_runs(self) -> Programme:
        """Return a copy with the latest snapshots eagerly materialized for reuse across runs."""
        return replace(self, stored_people=materialize(self.people(), "people"))

    def routes_like(self, other: Lookups) -> bool:
        """Return whether ``other`` routes requests identically, so only the amounts can differ."""
        return self.lookups.has_codes_of(other, *_ROUTING_LOOKUP_KINDS)

    def validate(self) -> None:
        """Raise if conflicting rules, snapshots or bonuses would make pricing ambiguous."""
        key_specs = [
            (self.indicators, ["iin", "report_date"], "loyalty_indicators"),
            (self.bonus, ["request_id"], "partner_bonuses"),
        ]
        table_specs = [spec for spec in key_specs if isinstance(spec[0], DataFrame)]
        checks = [partial(require_one_value_per_key, *spec) for spec in table_specs]
        run_concurrently(
            self.lookups.entries.sparkSession, self.lookups.validate, *checks
        )


def remaining_cents_sql(limit: Decimal | None, used_cents_sql: str) -> str:
    """Return SQL for the remaining cents of ``limit``: negative if exceeded, 0 if not set."""
    return "0" if limit is None else f"({int(limit * 100)} - {used_cents_sql})"
