"""Skew-resistant window functions over the ordered rows of each key.

Non-skewed keys use a plain window. Hot keys are range-partitioned into slices; the window runs on
each slice independently and is then combined with one aggregate row per preceding slice. Key, order
and period columns must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.plans.sizing import partition_count_for_rows
from perkmill.plans.skew import assign_range_slices, skew_join, split_hot_keys


class RunningTotal(NamedTuple):
    """A SQL expression to sum, and an optional period column that resets the sum for each value."""

    value: str
    period: str | None = None


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, RunningTotal],
    nested_periods: Sequence[str] = (),
) -> DataFrame:
    """Add one column per total: its sum over the key's strictly preceding rows, or 0 if none.

    Rows tied on ``order_by`` are excluded from each other's totals. ``nested_periods`` lists nested
    period columns that increase with ``order_by``, coarsest first. Their totals share one sort.
    """
    cold_df, hot_df, hot_row_count = split_hot_keys(df, keys)
    by_key = cold_df.repartition(
        partition_count_for_rows(df.sparkSession, cold_df.count()), *keys
    )
    result = _totals_by_window(by_key, keys, order_by, totals, nested_periods)
    if hot_df is None:
        return result
    hot_totals = _totals_by_slices(
        hot_df, keys, order_by, totals, nested_periods, hot_row_count
    )
    return result.unionByName(skew_join(hot_df, hot_totals, [*keys, *order_by]))


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's previous row, null for the first.

    ``order_by`` must be unique within a key.
    """
    value = f"struct({', '.join(columns)})"
    cold_df, hot_df, hot_row_count = split_hot_keys(df, keys)
    result = cold_df.withColumn(
        "previous", F.expr(f"lag({value}) OVER ({_window_spec_sql(keys, order_by)})")
    )
    if hot_df is None:
        return result
    sliced = assign_range_slices(hot_df, [*keys, *order_by], hot_row_count)
    carryover = (
        sliced.groupBy(*keys, "slice")
        .agg(F.expr(f"max_by({value}, struct({', '.join(order_by)})) AS _last"))
        .selectExpr(
            *keys,
            "slice",
            f"lag(_last) OVER ({_window_spec_sql(keys, ['slice'])}) AS _carried",
        )
    )
    within_slice = f"lag({value}) OVER ({_window_spec_sql([*keys, 'slice'], order_by)})"
    return result.unionByName(
        sliced.join(carryover, [*keys, "slice"])
        .withColumn("previous", F.expr(f"coalesce({within_slice}, _carried)"))
        .drop("slice", "_carried")
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` over the key's preceding rows, or null if none.

    ``order_by`` must be unique within a key.
    """

    def preceding_max_sql(
        expr: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return (
            f"max({expr}) OVER ({_window_spec_sql(partition_cols, order_cols)} {frame})"
        )

    cold_df, hot_df, hot_row_count = split_hot_keys(df, keys)
    result = cold_df.withColumn(
        output_col, F.expr(preceding_max_sql(value, keys, order_by))
    )
    if hot_df is None:
        return result
    sliced = assign_range_slices(hot_df, [*keys, *order_by], hot_row_count)
    before_slice = preceding_max_sql(f"max({value})", keys, ["slice"])
    carryover = sliced.groupBy(*keys, "slice").agg(
        F.expr(f"{before_slice} AS _carried")
    )
    within_slice = preceding_max_sql(value, [*keys, "slice"], order_by)
    return result.unionByName(
        sliced.join(carryover, [*keys, "slice"])
        .withColumn(output_col, F.expr(f"greatest({within_slice}, _carried)"))
        .drop("slice", "_carried")
    )


def _totals_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, RunningTotal],
    nested_periods: Sequence[str] = (),
) -> DataFrame:
    columns = {}
    for name, (value, period) in totals.items():
        if period is None or period in nested_periods:
            depth = [None, *nested_periods].index(period)
            window = _window_spec_sql(
                [*keys, *nested_periods[:depth]], [*nested_periods[depth:], *order_by]
            )
        else:
            window = _window_spec_sql([*keys, period], order_by)
        inclusive_sum = f"sum({value}) OVER ({window} RANGE UNBOUNDED PRECEDING)"
        peer_sum = f"sum({value}) OVER ({window} RANGE CURRENT ROW)"
        columns[name] = F.expr(
            f"coalesce({inclusive_sum}, 0) - coalesce({peer_sum}, 0)"
        )
    return df.withColumns(columns)


def _totals_by_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, RunningTotal],
    nested_periods: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Compute preceding totals per distinct key and order value, pre-aggregating tied rows."""
    periods = list(dict.fromkeys(total.period for total in totals.values()))
    increments = df.groupBy(
        *keys, *order_by, *filter(None, dict.fromkeys([*nested_periods, *periods]))
    ).agg(
        *[
            F.expr(f"sum({total.value}) AS _step_{name}")
            for name, total in totals.items()
        ]
    )
    sliced = assign_range_slices(increments, [*keys, *order_by], row_count)
    local_totals = {
        name: RunningTotal(f"_step_{name}", total.period)
        for name, total in totals.items()
    }
    by_slice = sliced.repartitionById(
        partition_count_for_rows(df.sparkSession, row_count), F.col("slice")
    )
    result = _totals_by_window(
        by_slice, [*keys, "slice"], order_by, local_totals, nested_periods
    )
    for period in periods:
        partition_cols = _scope(keys, period)
        names = [name for name, total in totals.items() if total.period == period]
        slice_sums = sliced.groupBy(*partition_cols, "slice").agg(
            *[F.expr(f"sum(_step_{name}) AS {name}") for name in names]
        )
        offset_totals = {f"_offset_{name}": RunningTotal(name) for name in names}
        offsets = _totals_by_window(
            slice_sums, partition_cols, ["slice"], offset_totals
        ).drop(*names)
        result = result.join(offsets, [*partition_cols, "slice"])
    total_exprs = [f"{name} + _offset_{name} AS {name}" for name in totals]
    return result.selectExpr(*keys, *order_by, *total_exprs)


def _scope(keys: Sequence[str], period: str | None) -> list[str]:
    return list(keys) if period is None else [*keys, period]


def _window_spec_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
