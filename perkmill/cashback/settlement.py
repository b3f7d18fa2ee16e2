"""Price postings in order, using running sums until a budget limit is hit, then a sequential scan.

1. Estimate each posting's award from the opening balances of its budgets.
2. Reprice each posting against the running sums of those estimates. By induction, all estimates
   before the first mismatch are correct.
3. Scan the postings from that mismatch to the end of the budget period to produce corrections.
4. Compute running sums of the corrected amounts to get the balances for quotes and responses.

Sums use 64-bit integers where they provably cannot overflow, and slower decimals otherwise.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.cashback import counters
from perkmill.cashback.budget_walk import (
    explode_by_counter,
    correct_guesses,
    build_opening_entries,
    scan_in_time_slices,
)
from perkmill.cashback.programme import Programme
from perkmill.cashback.quoting import NOMINAL_PERCENT, with_posting_award
from perkmill.cashback.step import TERM_CENTS, AwardFn, posting_award
from perkmill.cashback.usage import with_budget_flags
from perkmill.functions.money import CENTS, from_cents, to_cents
from perkmill.operators.keyed import having_key, union_all
from perkmill.plans.lineage import materialize, materialize_observed
from perkmill.plans.sizing import partition_count_for_rows
from perkmill.plans.skew import find_hot_keys

# The client code comes first because Spark sorts strings fastest when their prefixes differ.
_CLIENT_ACCOUNT = "cli_code || ' client'"

_CENTS_COLUMNS = (*TERM_CENTS, "bonus_cents", "given_cents")


class _EntryStats(NamedTuple):
    """The total number of ``entries``, and upper bounds that hold for every account.

    ``weight`` bounds an account's entry count, with entries that multiply an amount weighted by
    their multiplier. ``volume`` bounds that times its largest amount, limit or opening balance.
    """

    entries: int
    weight: float
    volume: float

    def cents_type(self, max_correction: float = 0) -> str:
        """Return ``bigint`` if the sums cannot overflow it, otherwise the decimal type.

        An estimate sums at most four amounts, so all usage and balances stay below ``16 * volume``.
        """
        return (
            "bigint"
            if 16 * (self.volume + self.weight * max_correction) < 2**63
            else CENTS
        )


def compute_opening_balances(
    usage: DataFrame, clients: DataFrame, programme: Programme
) -> DataFrame:
    """Materialize total ``cents`` per counter for ``clients`` from ``get_open_budget_usage``."""
    counter_updates = (
        with_budget_flags(having_key(usage, clients, ["cli_code"]), programme)
        .withColumn("cents", to_cents("cashback_amount"))
        .selectExpr(
            f"{_CLIENT_ACCOUNT} AS account",
            "cents",
            *counters.write_counter_exprs("true"),
        )
    )
    balances = (
        explode_by_counter(counter_updates)
        .groupBy("account", "counter")
        .agg(F.expr("sum(cents) AS cents"))
    )
    return materialize(balances, "opening")


def settle(
    rows: DataFrame, max_rows: int, opening: DataFrame, programme: Programme
) -> DataFrame:
    """Compute the amounts that depend on earlier requests, and the budget usage at each row.

    ``rows`` holds at most ``max_rows`` journal rows, and ``opening`` is the result of
    :func:`compute_opening_balances` for their first day. Requests from unknown clients count
    towards no budget. The usage columns are those required by ``with_quote_result``; for a ledger
    row, ``balance_cents`` is the usage of its channel's budget immediately after its request.
    """
    entries = _build_entries(rows, programme)
    award_fn = _make_award_fn(programme)
    settled_parts = []
    is_hot, hot_rows = find_hot_keys(entries, ["account"], 2 * max_rows)
    if hot_rows:
        settled_parts.append(
            scan_in_time_slices(entries.filter(is_hot), hot_rows, award_fn, opening)
        )
        entries = entries.filter(~is_hot)
        opening = opening.filter(~is_hot)

    opening_entries = build_opening_entries(
        opening.selectExpr(
            "*", f"{counters.PERIOD_START} AS request_ts", "true AS opens"
        )
    )
    stats = _compute_entry_stats(union_all([entries, opening_entries]), programme)
    entries = union_all([counters.with_deferred_writes(entries), opening_entries])
    num_partitions = partition_count_for_rows(rows.sparkSession, stats.entries)
    counter_updates = entries.filter("priced OR reports IS NOT TRUE")
    estimated = _with_running_sums(
        counter_updates, programme, stats.cents_type(), num_partitions
    )
    repriced = with_posting_award(estimated, programme, "due")
    affected_entries = counters.find_affected_entries(
        repriced, "priced AND due != guess"
    )
    corrections, metrics = materialize_observed(
        correct_guesses(affected_entries, award_fn),
        "corrections",
        largest="max(abs(double(corrected)))",
    )
    cents_type = stats.cents_type(metrics["largest"] or 0)
    corrected = _with_running_sums(
        union_all([entries, corrections]), programme, cents_type, num_partitions
    )
    settled_parts.append(counters.with_balances_after(corrected))

    percent_sql = (
        f"IF(priced OR outcome = 'quoted', {NOMINAL_PERCENT}, cashback_percent)"
    )
    output_columns = {
        "cashback_amount": from_cents("cents"),
        "cashback_percent": F.expr(percent_sql),
        "bonus": from_cents("bonus_cents"),
    }
    return union_all(settled_parts).filter("reports").withColumns(output_columns)


def _build_entries(rows: DataFrame, programme: Programme) -> DataFrame:
    # A refund may book several rows, so emit each twice: to update counters, then to read balances.
    reports_sql = (
        "explode(IF(outcome = 'reversed', array(false, true), array(true))) AS reports"
    )
    updates_counters = "(outcome = 'accrued' OR NOT reports) AND cli_code IS NOT NULL"
    return (
        with_budget_flags(
            rows.withColumn("known_cents", to_cents("cashback_amount")), programme
        )
        .selectExpr("*", reports_sql)
        .selectExpr(
            *rows.drop("cashback_amount").columns,
            "reports",
            f"coalesce({_CLIENT_ACCOUNT}, nvl(origin_id, request_id) || ' call') AS account",
            "outcome = 'accrued' AS priced",
            "IF(outcome = 'accrued', bonus_cents, nvl2(origin_id, 0, known_cents)) AS given_cents",
            *counters.read_counter_exprs(),
            *counters.write_counter_exprs(updates_counters),
        )
    )


def _compute_entry_stats(entries: DataFrame, programme: Programme) -> _EntryStats:
    """Compute the entry count and per-account upper bounds.

    Aggregating accounts by hash bucket keeps the shuffle small and can only loosen the bounds.
    """
    limits = [
        str(int(limit * 100)) for limit in programme.capped_limits if limit is not None
    ]
    abs_amounts_sql = ", ".join(
        f"abs(double({amount}))" for amount in (*_CENTS_COLUMNS, *limits)
    )
    bucket_stats = entries.groupBy(F.expr("pmod(xxhash64(account), 4096)")).agg(
        F.expr("count(*) AS entries"),
        F.expr("sum(greatest(abs(factor / 100), 1)) AS weight"),
        F.expr(f"max(greatest({abs_amounts_sql})) AS largest"),
    )
    bounds = bucket_stats.selectExpr(
        "sum(entries)", "max(weight)", "max(weight * largest)"
    ).first()
    return _EntryStats(*(bound or 0 for bound in bounds))


def _with_running_sums(
    entries: DataFrame, programme: Programme, cents_type: str, num_partitions: int
) -> DataFrame:
    """Add each entry's ``guess``, ``cents`` and preceding balances using a single shuffle."""
    amount_columns = [
        name for name in (*_CENTS_COLUMNS, "corrected") if name in entries.columns
    ]
    opening_balances_sql = (
        "collect_list(IF(opens, (general_counter, given_cents), NULL))"
    )
    by_account = (
        entries.withColumns(
            {name: F.col(name).cast(cents_type) for name in amount_columns}
        )
        .repartition(num_partitions, "account")
        .sortWithinPartitions("account", "origin_id")
        .selectExpr(
            "*",
            f"map_from_entries({opening_balances_sql} OVER (PARTITION BY account)) AS _opening",
        )
    )
    with_opening_usage = by_account.selectExpr(
        "* EXCEPT (opens, _opening)",
        "nvl(_opening[budget_counter], 0) AS used_cents",
        "nvl(_opening[today_counter], 0) AS today_cents",
    )
    origin_window = "OVER (PARTITION BY account, origin_id)"
    origin_cents_sql = f"max(IF(priced, guess + given_cents, NULL)) {origin_window}"
    if "corrected" in entries.columns:
        origin_cents_sql = (
            f"coalesce(max(corrected) {origin_window}, {origin_cents_sql})"
        )
    prorated_cents_sql = f"round(CAST({origin_cents_sql} AS {CENTS}) * factor * 0.01)"
    cents_sql = f"""CASE WHEN origin_id IS NULL THEN given_cents
                     WHEN factor = 100 THEN CAST({origin_cents_sql} AS {cents_type})
                     ELSE CAST({prorated_cents_sql} AS {cents_type}) END"""
    estimated = with_posting_award(with_opening_usage, programme, "guess")
    return counters.with_levels_before(
        estimated.selectExpr("*", f"{cents_sql} AS cents")
    )


def _make_award_fn(programme: Programme) -> AwardFn:
    daily_limit = programme.capped_limits.daily
    return partial(
        posting_award,
        None if daily_limit is None else int(daily_limit * 100),
        int(programme.codes.daily_stop * 100),
    )
