"""Sequential cashback calculation: each award changes the budget available to the next posting.

This module is shipped with tasks and runs on executors, so it imports nothing from the package.
Amounts are integer cents. A missing amount is NaN, which fails comparisons like NULL in SQL.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Cents = int | float
Terms = tuple[bool, bool, Cents, Cents, Cents, Cents, Cents]
AwardFn = Callable[[int, int, Terms], Cents]

MISSING = math.nan

AMOUNT_COLUMNS = ("origin_id", "factor", "given_cents")
READ_COUNTERS = ("budget_counter", "today_counter", "balance_counter")
WRITE_COUNTERS = ("general_counter", "channel_counter", "day_counter")
TERM_CENTS = ("full_cents", "reduced_cents", "cap_cents", "budget_cents", "extra_cents")
_ESTIMATE_FIELDS = (
    "origin_id",
    "factor",
    "guess",
    "cents",
    "used_cents",
    "today_cents",
)
INPUT_COLUMNS = (
    "priced",
    "referred",
    "card",
    "capped",
    *AMOUNT_COLUMNS,
    *TERM_CENTS,
    *READ_COUNTERS,
    *WRITE_COUNTERS,
)
ESTIMATE_COLUMNS = (
    "account",
    "priced",
    "card",
    "capped",
    *_ESTIMATE_FIELDS,
    *TERM_CENTS,
    *READ_COUNTERS[:2],
    *WRITE_COUNTERS,
)
RESULT_COLUMNS = ("cents", "used_cents", "today_cents", "balance_cents")


def posting_award(
    daily_limit: int | None, daily_stop: int, used: int, used_today: int, terms: Terms
) -> Cents:
    """Return a posting's cashback after all caps. May be negative if a budget is exceeded."""
    has_card, is_capped, full_award, reduced_award, cap, full_budget, reduced_budget = (
        terms
    )
    if is_capped and used_today == daily_stop:
        return 0
    remaining = full_budget + reduced_budget - used
    if used < full_budget:
        earned = full_award
    elif has_card or remaining <= 0:
        earned = 0
    else:
        earned = reduced_award if remaining > 0 else MISSING

    if has_card and earned > 0:
        if earned > full_budget - used:
            return full_budget - used
        return cap if cap < earned else earned
    if is_capped and remaining >= 0:
        remaining_today = (
            0 if remaining == 0 or daily_limit is None else daily_limit - used_today
        )
        if remaining_today <= earned:
            return remaining_today
    if remaining > 0 and earned <= remaining and earned <= cap:
        return earned
    if cap <= remaining:
        return cap if earned > cap else 0
    return remaining if cap > remaining and (earned > 0 or earned >= cap) else 0


def ordinary_award(used: int, used_today: int, terms: Terms) -> Cents:
    """Return cashback under tier caps only, floored at zero. Assumes no terms are missing."""
    _, _, full, reduced, cap, budget, reduced_budget = terms
    return max(
        0, min(full if used < budget else reduced, cap, budget + reduced_budget - used)
    )


def percent_of_cents(cents: Cents, percent: Cents) -> Cents:
    """Return an integer percentage of an amount, rounding half away from zero."""
    scaled = cents * percent
    return (scaled + 50) // 100 if scaled >= 0 else -((50 - scaled) // 100)


def correct(
    award: AwardFn, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reprice postings and yield corrections, tracking each counter's delta from its estimate.

    Entries with fixed amounts contribute no delta and can be omitted from the input.
    """
    current_account = None
    for batch in batches:
        changed_mask, amounts = [], []
        for (
            account,
            is_priced,
            estimate_fields,
            read_counters,
            write_counters,
            terms,
        ) in zip(
            batch["account"].to_pylist(),
            _to_bool_list(batch["priced"]),
            _iter_amounts(batch, _ESTIMATE_FIELDS),
            _iter_counters(batch, READ_COUNTERS[:2]),
            _iter_counters(batch, WRITE_COUNTERS),
            _iter_terms(batch),
        ):
            if account != current_account:
                current_account = account
                deltas = defaultdict(int)
                corrections = {}
            origin_id, factor, estimate, cents, used, used_today = estimate_fields
            delta = 0
            if is_priced:
                budget, today = read_counters
                delta = (
                    award(used + deltas[budget], used_today + deltas[today], terms)
                    - estimate
                )
                if delta:
                    corrections[origin_id] = cents + delta
                    amounts.append(cents + delta)
            elif origin_id in corrections:
                delta = percent_of_cents(corrections[origin_id], factor) - cents
            for counter in filter(None, write_counters):
                deltas[counter] += delta
            changed_mask.append(is_priced and delta != 0)
        changed = batch.select(["account", "origin_id"]).filter(
            pa.array(changed_mask, pa.bool_())
        )
        yield changed.append_column(
            "corrected", _to_decimal_array(amounts, batch["cents"].type)
        )


def walk(
    award: AwardFn, track_exhausted: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append ``RESULT_COLUMNS`` and ``filled`` to entries sorted by ``run``, then arrival order.

    With ``track_exhausted``, ``filled`` is the counter whose remaining budget capped the award.
    Rows are streamed: state is only the current run's counters and ``referred`` entries' amounts.
    """
    current_run = None
    for batch in batches:
        results, exhausted_counters = [], []
        for (
            run,
            is_priced,
            is_referenced,
            amount,
            reads,
            writes,
            terms,
        ) in _iter_entries(batch):
            if run != current_run:
                current_run = run
                usage = defaultdict(int)
                awards = {}
            origin_id, factor, cents = amount
            budget, today, balance = reads
            used_before = usage[budget]
            exhausted_counter = None
            if is_priced:
                earned = award(used_before, usage[today], terms)
                if track_exhausted and earned:
                    if award(used_before + 1, usage[today], terms) == earned - 1:
                        exhausted_counter = budget
                    elif award(used_before, usage[today] + 1, terms) == earned - 1:
                        exhausted_counter = today
                cents += earned
                if is_referenced:
                    awards[origin_id] = cents
            elif origin_id is not MISSING:
                cents = percent_of_cents(awards.get(origin_id, cents), factor)
            if math.isnan(cents):
                cents = None
            elif cents:
                for counter in filter(None, writes):
                    usage[counter] += cents
            results.append((cents, used_before, usage[today], usage[balance]))
            exhausted_counters.append(exhausted_counter)
        for name, values in zip(RESULT_COLUMNS, zip(*results)):
            batch = batch.append_column(
                name, _to_decimal_array(values, batch["given_cents"].type)
            )
        if results:
            yield batch.append_column(
                "filled", pa.array(exhausted_counters, pa.int32())
            )


def _iter_entries(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        batch["run"].to_numpy(zero_copy_only=False),
        _to_bool_list(batch["priced"]),
        _to_bool_list(batch["referred"]),
        _iter_amounts(batch, AMOUNT_COLUMNS),
        _iter_counters(batch, READ_COUNTERS),
        _iter_counters(batch, WRITE_COUNTERS),
        _iter_terms(batch),
    )


def _iter_terms(batch: pa.RecordBatch) -> Iterator[Terms]:
    cents = (_cents(batch[name]) for name in TERM_CENTS)
    return zip(
        _to_bool_list(batch["card"].is_valid()), _to_bool_list(batch["capped"]), *cents
    )


def _to_bool_list(column: pa.BooleanArray) -> list[bool]:
    return column.fill_null(False).to_numpy(zero_copy_only=False).tolist()


def _iter_counters(
    batch: pa.RecordBatch, names: Sequence[str]
) -> Iterator[tuple[int, ...]]:
    return zip(*(batch[name].fill_null(0).to_numpy().tolist() for name in names))


def _iter_amounts(
    batch: pa.RecordBatch, names: Sequence[str]
) -> Iterator[tuple[Cents, ...]]:
    return zip(*(_cents(batch[name]) for name in names))


def _cents(column: pa.Array) -> list[Cents]:
    values = _to_int_array(column.fill_null(0))
    values[column.is_null().to_numpy(zero_copy_only=False)] = MISSING
    return values.tolist()


def _to_int_array(column: pa.Array) -> np.ndarray:
    """Convert integral decimals to Python ints, vectorized unless a value overflows int64."""
    try:
        return column.cast(pa.int64()).to_numpy().astype(object)
    except pa.ArrowInvalid:
        return np.array([int(value) for value in column.to_pylist()], object)


def _to_decimal_array(values: Sequence[int | None], dtype: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, pa.int64()).cast(dtype)
    except OverflowError:
        return pa.array(values, dtype)
