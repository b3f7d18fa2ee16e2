"""Cashback budgets encoded as counters for the budget scan.

A counter id is the first day of its period (in days since the epoch) times eight, plus the budget
id. A purchase reads the counters for its arrival date and writes to those for its transaction date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.cashback.budget_walk import ENTRY_ORDER
from perkmill.cashback.step import WRITE_COUNTERS

_GENERAL, _ECO_A, _ECO_B, _CAPPED_DAY, _CAPPED_LIFETIME = range(1, 6)

BALANCE_IS_LIFETIME = f"balance_counter = {_CAPPED_LIFETIME}"

# Start of a ``counter``'s period. Null for the lifetime counter, so it sorts before every request.
PERIOD_START = f"""IF(counter = {_CAPPED_LIFETIME}, NULL,
    CAST(date_from_unix_date(shiftright(counter, 3)) AS timestamp_ntz))"""

# Each window partitions by a prefix of these columns and orders by the rest, so all share one sort.
_SORT_COLUMNS = ("account", "_month", "_day", "request_ts", "request_id", "_only_reads")
_LIFETIME, _MONTH, _DAY = (
    f"PARTITION BY {', '.join(_SORT_COLUMNS[:prefix_len])} ORDER BY {', '.join(_SORT_COLUMNS[prefix_len:])}"
    for prefix_len in (1, 2, 3)
)

# Sets of budgets are bitmasks indexed by budget id. Bit 0 represents any posting.
_CAPPED_BITS = 1 << _CAPPED_DAY | 1 << _CAPPED_LIFETIME


def write_counter_exprs(counts: str) -> list[str]:
    """Return SQL for a row's write counters, from its budget flags, where ``counts`` is true."""
    ts_column = "tran_datetime"
    return [
        f"IF({counts} AND in_general, {_monthly_counter_sql(_GENERAL, ts_column)}, NULL) AS general_counter",
        f"IF({counts}, {_channel_counter_sql(ts_column)}, NULL) AS channel_counter",
        f"IF({counts} AND in_capped, {_daily_counter_sql(ts_column)}, NULL) AS day_counter",
    ]


def read_counter_exprs() -> list[str]:
    """Return SQL for the counters used to price a request and to populate its response."""
    ts_column = "request_ts"
    general_counter = _monthly_counter_sql(_GENERAL, ts_column)
    partner_counter = f"IF(capped, {_CAPPED_LIFETIME}, {general_counter})"
    channel_counter = f"coalesce({_channel_counter_sql(ts_column)}, {general_counter})"
    return [
        f"""CASE card WHEN 'eco_a' THEN {_monthly_counter_sql(_ECO_A, ts_column)}
                      WHEN 'eco_b' THEN {_monthly_counter_sql(_ECO_B, ts_column)}
                      ELSE {partner_counter} END AS budget_counter""",
        f"{_daily_counter_sql(ts_column)} AS today_counter",
        f"IF(outcome = 'quoted', {partner_counter}, {channel_counter}) AS balance_counter",
    ]


def with_deferred_writes(entries: DataFrame) -> DataFrame:
    """For each write to a future period's counter, add a deferred entry at that period's start."""
    future_counters = ", ".join(
        f"IF({_is_future_period_sql(counter)}, {counter}, NULL)"
        for counter in WRITE_COUNTERS
    )
    overrides = {
        "request_ts": PERIOD_START,
        "request_id": "NULL",
        "priced": "false",
        "reports": "false",
        **dict(zip(WRITE_COUNTERS, ("counter", "NULL", "NULL"))),
    }
    exploded = entries.selectExpr(
        "*", f"explode(array_distinct(array(NULL, {future_counters}))) AS counter"
    )
    return exploded.selectExpr(
        f"* EXCEPT (counter, {', '.join(overrides)})",
        *[
            f"IF(counter IS NULL, {name}, {value}) AS {name}"
            for name, value in overrides.items()
        ],
    )


def with_levels_before(entries: DataFrame) -> DataFrame:
    """Set ``used_cents``, ``today_cents`` and ``balance_cents`` to the balances before each entry.

    These are running sums of ``cents`` within the arrival period. Writes to past periods are never
    read again, and writes to future periods must already have been deferred.
    """
    counter_windows = {
        _GENERAL: (f"_month + {_GENERAL}", _MONTH),
        _ECO_A: (f"_month + {_ECO_A}", _MONTH),
        _ECO_B: (f"_month + {_ECO_B}", _MONTH),
        _CAPPED_DAY: ("_day", _DAY),
        _CAPPED_LIFETIME: (str(_CAPPED_LIFETIME), _LIFETIME),
    }
    running_sums = ", ".join(
        f"sum({counter_increment_sql(counter)}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        for counter, window in counter_windows.values()
    )
    counter_prefixes = {
        "used_cents": "budget",
        "today_cents": "today",
        "balance_cents": "balance",
    }
    balances = {
        name: F.expr(f"coalesce(element_at(_levels, {prefix}_counter & 7), 0)")
        for name, prefix in counter_prefixes.items()
    }
    with_sort_keys = entries.selectExpr(
        "*",
        f"{_monthly_counter_sql(0, 'request_ts')} AS _month",
        f"{_daily_counter_sql('request_ts')} AS _day",
        f"{ENTRY_ORDER[-1]} AS _only_reads",
    )
    return with_sort_keys.withColumn(
        "_levels", F.expr(f"array({running_sums})")
    ).withColumns(balances)


def with_balances_after(entries: DataFrame) -> DataFrame:
    """Update ``today_cents`` and ``balance_cents`` to include each entry's own writes."""
    updated_balances = {
        f"{name}_cents": F.expr(
            f"{name}_cents + nvl({counter_increment_sql(f'{name}_counter')}, 0)"
        )
        for name in ("today", "balance")
    }
    return entries.withColumns(updated_balances)


def find_affected_entries(entries: DataFrame, is_misestimated: str) -> DataFrame:
    """Return the entries whose amount may depend on an entry matching ``is_misestimated``.

    ``entries`` must already have their balances. An incorrect amount invalidates the budgets it is
    written to: monthly budgets for the rest of the month, and the capped partner's permanently. A
    posting is affected if it reads an invalidated budget. If it also writes to another budget or a
    future period, all later postings of the account are affected. Once any posting is incorrect,
    so are all later derived entries. The result is sorted within partitions.
    """
    running_frame = "ROWS UNBOUNDED PRECEDING"
    write_mask = " | ".join(
        f"shiftleft(1, nvl({counter}, 0) & 7)" for counter in WRITE_COUNTERS
    )
    read_mask = f"shiftleft(1, budget_counter & 7) | IF(capped, {_CAPPED_BITS}, 0)"
    writes_future_period = " OR ".join(map(_is_future_period_sql, WRITE_COUNTERS))
    return (
        entries.filter(
            "cents IS NOT NULL AND request_id IS NOT NULL AND origin_id IS NOT NULL"
        )
        .selectExpr("*", f"IF({is_misestimated}, 1 | {write_mask}, 0) AS _spoils")
        .selectExpr(
            "*",
            f"""bit_or(_spoils) OVER ({_MONTH} {running_frame})
                | (bit_or(_spoils) OVER ({_LIFETIME} {running_frame}) & {1 | _CAPPED_BITS}) AS _spoilt""",
        )
        .selectExpr(
            "*",
            f"priced AND (_spoils != 0 OR (({read_mask}) & _spoilt) != 0) AS _doubted",
        )
        .selectExpr(
            "*",
            f"""bool_or(_doubted AND ((({write_mask}) & ~_spoilt) != 0 OR {writes_future_period}))
                OVER ({_LIFETIME} {running_frame}) AS _spread""",
        )
        .filter("IF(priced, _doubted OR _spread, _spoilt != 0)")
        .sortWithinPartitions(*_SORT_COLUMNS)
    )


def counter_increment_sql(counter: str) -> str:
    """Return SQL for an entry's increment to ``counter``: its ``cents``, or null."""
    return f"IF({counter} IN ({', '.join(WRITE_COUNTERS)}), cents, NULL)"


def _is_future_period_sql(counter: str) -> str:
    starts_after_request = f"shiftright({counter}, 3) > unix_date(to_date(request_ts))"
    return f"{counter} != {_CAPPED_LIFETIME} AND {starts_after_request}"


def _channel_counter_sql(ts_column: str) -> str:
    return f"""CASE WHEN in_eco_a THEN {_monthly_counter_sql(_ECO_A, ts_column)}
                    WHEN in_eco_b THEN {_monthly_counter_sql(_ECO_B, ts_column)}
                    WHEN in_capped THEN {_CAPPED_LIFETIME} END"""


def _monthly_counter_sql(budget: int, ts_column: str) -> str:
    return f"unix_date(trunc(to_date({ts_column}), 'month')) * 8 + {budget}"


def _daily_counter_sql(ts_column: str) -> str:
    return f"unix_date(to_date({ts_column})) * 8 + {_CAPPED_DAY}"
