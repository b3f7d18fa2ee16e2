"""Exact decimal arithmetic on monetary amounts. Rounding is always half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,2)"
TOTAL = "decimal(29,2)"
CENTS = "decimal(30,0)"


def total(value: str, where: str | None = None, dtype: str = TOTAL) -> Column:
    """Sum the non-null values of ``value`` in rows matching ``where``, or 0 if there are none."""
    filtered_value = value if where is None else f"IF({where}, {value}, NULL)"
    return F.expr(f"CAST(coalesce(sum({filtered_value}), 0) AS {dtype})")


def percent_of(amount: str, percent: str) -> Column:
    """Return ``percent`` per cent of ``amount``, rounded to cents."""
    return F.expr(f"round(({amount}) * ({percent}) * 0.01, 2)")


def share_percent(numerator: str, denominator: str) -> Column:
    """Return the ratio as a whole-number percentage, or null if ``denominator`` is zero."""
    return F.expr(
        f"try_cast(round(try_divide({numerator}, {denominator}), 2) * 100 AS {MONEY})"
    )


def to_cents(amount: str) -> Column:
    """Convert ``amount`` to whole cents, as a decimal since the largest amounts exceed 64 bits."""
    return F.expr(f"CAST(({amount}) * 100 AS {CENTS})")


def from_cents(cents: str, dtype: str = MONEY) -> Column:
    """Convert whole cents to a monetary amount."""
    return F.expr(f"CAST(({cents}) * 0.01 AS {dtype})")
