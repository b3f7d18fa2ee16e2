"""Stateful scan that applies each account's entries to its budget counters in arrival order.

An *entry* belongs to an ``account`` and is ordered by ``request_ts`` and ``request_id``. Its amount
is computed in one of three ways:

* ``priced``: the award rule's result for its terms, plus ``given_cents``;
* derived, if it has an ``origin_id``: ``factor`` per cent of the amount of that earlier priced
  entry, which is flagged as ``referred``;
* otherwise just ``given_cents``.

A *counter* is a non-zero id for one budget in one period. An entry adds its amount to the counters
in ``step.WRITE_COUNTERS``. The scan outputs that amount as ``cents``, the balance of
``budget_counter`` before the entry as ``used_cents``, and the balances of ``today_counter`` and
``balance_counter`` after it as ``today_cents`` and ``balance_cents``. Within a request, read-only
entries sort last. An entry without a request only sets a counter's opening balance.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from perkmill.cashback import step
from perkmill.functions.money import CENTS
from perkmill.operators.keyed import with_match_flag, having_key, union_all
from perkmill.plans.lineage import LoopState, materialize
from perkmill.plans.skew import assign_range_slices, skew_join

cloudpickle.register_pickle_by_value(step)

ENTRY_ORDER = (
    "request_ts",
    "request_id",
    f"coalesce({', '.join(step.WRITE_COUNTERS)}) IS NULL",
)


def explode_by_counter(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per ``counter`` that it writes to."""
    counters = F.expr(f"explode(array({', '.join(step.WRITE_COUNTERS)}))")
    return entries.withColumn("counter", counters).filter("counter IS NOT NULL")


def build_opening_entries(balances: DataFrame) -> DataFrame:
    """Build entries that seed each ``counter`` with its opening balance from ``cents``."""
    return balances.selectExpr(
        "* EXCEPT (counter, cents)",
        f"counter AS {step.WRITE_COUNTERS[0]}",
        f"CAST(cents AS {CENTS}) AS given_cents",
    )


def correct_guesses(entries: DataFrame, award: step.AwardFn) -> DataFrame:
    """Return the ``account``, ``origin_id`` and ``corrected`` cents of each misestimated posting.

    ``entries`` holds the potentially affected entries, which must be contiguous and sorted within
    each account. Each carries its estimated award in ``guess``, plus the ``cents`` and prior
    balances computed on the assumption that all estimates are correct.
    """
    schema = f"account string, origin_id long, corrected {CENTS}"
    estimates = entries.select(*step.ESTIMATE_COLUMNS).withColumn(
        "cents", F.col("cents").cast(CENTS)
    )
    return estimates.mapInArrow(partial(step.correct, award), schema)


def walk_accounts(
    entries: DataFrame, award: step.AwardFn, slices: int | None = None
) -> DataFrame:
    """Compute every entry's amount and balances in one sequential scan per account.

    If ``slices`` gives a slice count, each ``slice`` is scanned independently in its own task.
    """
    if slices is None:
        partitioned = entries.selectExpr("*", "account AS run").repartition("run")
    else:
        keyed = entries.selectExpr("*", "slice || '/' || account AS run")
        partitioned = keyed.repartitionById(slices, F.col("slice"))
    ordered = partitioned.sortWithinPartitions("run", *map(F.expr, ENTRY_ORDER))
    cents_type = ordered.schema["given_cents"].dataType
    result_fields = [StructField(name, cents_type) for name in step.RESULT_COLUMNS]
    schema = StructType([*ordered.schema, *result_fields]).add("filled", "integer")
    return ordered.mapInArrow(
        partial(step.walk, award, slices is not None), schema
    ).drop("run")


def scan_in_time_slices(
    entries: DataFrame,
    row_count: int,
    award: step.AwardFn,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Scan hot accounts that are too large for one task, with at most one time slice per task.

    ``opening`` holds the opening balance in ``cents`` for each ``account`` and ``counter``.

    This is a fixed-point iteration. Each pass scans all slices in parallel from estimates of their
    opening balances and origin amounts, and its output provides the next estimates. Once these
    converge they are exact, by induction over the slices. Each pass resolves at least one more
    slice. Convergence usually takes two to four passes, and more when refunds repeatedly free up
    budget for postings that are later refunded themselves.
    """
    derived = entries.filter("NOT priced")
    flagged = with_match_flag(
        entries.drop("referred"), derived, ["origin_id"], "referred"
    )
    sliced = assign_range_slices(
        flagged, ["account", "request_ts", "request_id"], row_count
    )
    spans = materialize(
        sliced.groupBy("account").agg(
            F.expr("min(slice) AS first_slice"), F.expr("max(slice) AS last_slice")
        )
    )
    slices = spans.agg(F.max("last_slice")).first()[0] + 1
    if opening is None:
        opening = spans.selectExpr("account", "0 AS counter", "0 AS cents").limit(0)
    initial_totals = materialize(
        having_key(opening, spans, ["account"]), "opening"
    ).selectExpr(
        "account",
        "counter",
        "-1 AS slice",
        "cents AS added",
        "cents AS level",
        "false AS filled",
    )

    def scan_from_estimates(estimates: DataFrame, df: DataFrame) -> DataFrame:
        balances = estimates.filter("counter IS NOT NULL").drop("origin_id")
        seeded = union_all(
            [_with_origin_amounts(df, estimates), build_opening_entries(balances)]
        )
        return walk_accounts(seeded, award, slices)

    contributing = sliced.filter(f"priced OR NOT ({ENTRY_ORDER[-1]})")
    scan_input = contributing.select(
        "account", "slice", "request_ts", "request_id", *step.INPUT_COLUMNS
    )
    output_columns = [
        "account",
        "slice",
        "request_id",
        "cents",
        "filled",
        *step.WRITE_COUNTERS,
    ]
    scan_state = LoopState("walked")
    estimate_states = [LoopState("guesses"), LoopState("guesses")]
    estimates = _compute_slice_opening_balances(initial_totals, spans).withColumn(
        "origin_id", F.lit(None).cast("long")
    )
    while True:
        scanned = scan_state.store(
            scan_from_estimates(estimates, scan_input)
            .selectExpr(
                *output_columns, "IF(priced AND referred, origin_id, NULL) AS origin_id"
            )
            .filter("NOT cents <=> 0")
        )
        balances = _compute_slice_opening_balances(
            initial_totals.unionByName(_aggregate_slice_totals(scanned)), spans
        )
        origin_amounts = scanned.filter("origin_id IS NOT NULL").select(
            "origin_id", "cents"
        )
        # Alternate between two states: the convergence check still needs the previous estimates.
        estimate_states.reverse()
        previous_estimates, estimates = estimates, estimate_states[0].store(
            union_all([balances, origin_amounts])
        )
        if (
            estimates.exceptAll(previous_estimates)
            .union(previous_estimates.exceptAll(estimates))
            .isEmpty()
        ):
            return (
                scan_from_estimates(estimates, sliced)
                .filter("request_id IS NOT NULL")
                .drop("slice")
            )


def _aggregate_slice_totals(scanned: DataFrame) -> DataFrame:
    """Aggregate the scan results by account, counter and slice.

    ``added`` is the net change, ``level`` the closing balance, and ``filled`` whether the budget
    was exhausted.
    """
    return (
        explode_by_counter(scanned)
        .groupBy("account", "counter", "slice")
        .agg(
            F.expr("sum(IF(request_id IS NULL, 0, cents)) AS added"),
            F.expr("sum(cents) AS level"),
            F.expr("bool_or(filled <=> counter) AS filled"),
        )
    )


def _compute_slice_opening_balances(totals: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute each counter's opening balance for every slice of its account, omitting zeros.

    A slice that exhausted a budget would also have done so from another opening balance, so its
    closing balance is used as is. Any other slice is assumed to add the same amount regardless of
    its opening balance.
    """
    slice_window = "OVER (PARTITION BY account, counter ORDER BY slice)"
    correction = f"last(IF(filled, level - running, NULL), true) {slice_window}"
    return (
        totals.join(spans, "account")
        .selectExpr("*", f"sum(added) {slice_window} AS running")
        .selectExpr(
            "account",
            "counter",
            f"running + coalesce({correction}, 0) AS cents",
            "greatest(slice + 1, first_slice) AS holds_from",
            f"coalesce(lead(slice) {slice_window}, last_slice) AS holds_to",
        )
        .filter("holds_from <= holds_to AND cents != 0")
        .selectExpr(
            "account",
            "counter",
            "cents",
            "explode(sequence(holds_from, holds_to)) AS slice",
        )
    )


def _with_origin_amounts(sliced: DataFrame, estimates: DataFrame) -> DataFrame:
    """Join derived entries to their origin's amount, in case it was priced in an earlier slice."""
    origin_amounts = estimates.dropna(subset="origin_id").selectExpr(
        "origin_id", "struct(cents) AS _known"
    )
    given_cents = F.expr(
        f"CAST(IF(priced OR _known IS NULL, given_cents, _known.cents) AS {CENTS})"
    )
    return (
        skew_join(sliced, origin_amounts, "origin_id")
        .withColumn("given_cents", given_cents)
        .drop("_known")
    )
