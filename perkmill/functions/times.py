"""Date and time expressions. ``timestamp_ntz`` values are always interpreted as UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
_ZONE = "(Z|[+-][0-9]{2}:[0-9]{2})"


def month_key(timestamp: str) -> Column:
    """Return the calendar month of a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.expr(f"left(CAST(to_date({timestamp}) AS string), 7)")


def epoch_micros(timestamp_ntz: str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return F.expr(
        f"CAST(CAST({timestamp_ntz} - {_EPOCH} AS decimal(18,6)) * 1000000 AS bigint)"
    )


def ntz_to_instant(timestamp_ntz: str) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp``."""
    return F.timestamp_micros(epoch_micros(timestamp_ntz))


def instant_to_ntz(instant: str) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})")


def parse_instant(text: str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    return F.expr(
        f"""CASE WHEN {text} RLIKE '^{_DATE}{_TIME}{_ZONE}$' THEN try_cast({text} AS timestamp)
                 WHEN {text} RLIKE '^{_DATE}{_TIME}$' THEN try_cast({text} || 'Z' AS timestamp)
            END"""
    )


def parse_date(text: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Return null if invalid."""
    return F.expr(rf"IF({text} RLIKE r'^{_DATE}\z', try_cast({text} AS date), NULL)")


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def ntz_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return F.expr(f"timestamp_ntz'{as_utc(dt):%Y-%m-%d %H:%M:%S.%f}'")
