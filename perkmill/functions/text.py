"""Column expressions for names, codes and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE_LABEL = "(none)"
ALL_LABEL = "(all)"


def with_null_label(code: str) -> Column:
    """Replace a null code with the placeholder label used in reports."""
    return F.expr(f"coalesce({code}, '{NONE_LABEL}')")


def full_name(
    last: str = "last_name", first: str = "first_name", middle: str = "middle_name"
) -> Column:
    """Concatenate the three name parts with spaces, returning null if any part is null."""
    return F.expr(f"concat({last}, ' ', {first}, ' ', {middle})")


def parse_integer(text: str, dtype: str = "int") -> Column:
    """Parse digits with an optional sign as an integer, returning null for any other input."""
    return F.expr(
        rf"IF({text} RLIKE r'^[+-]?[0-9]+\z', try_cast({text} AS {dtype}), NULL)"
    )


def deterministic_uuid(*keys: str) -> Column:
    """Derive a lowercase UUID from ``keys`` that is stable across reruns and task retries."""
    digest = F.md5(F.to_json(F.struct(*keys)))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
