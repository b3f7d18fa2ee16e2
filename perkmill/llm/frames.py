"""Joins and prefix sums shared by the corpus operators. All key comparisons are null-safe."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkmill.llm.runtime import store
from perkmill.plans.sizing import broadcast_if_small, fixed_partition_count

_VALUES_PER_BLOCK = 2**21


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def block_count_sql(count_sql: str, block_rows: int) -> str:
    """Return SQL for the number of blocks needed to hold ``count_sql`` vectors.

    Blocks hold fewer rows when the ``dimension`` column is large.
    """
    return f"ceil({count_sql} / least({block_rows}, ceil({_VALUES_PER_BLOCK} / greatest(dimension, 1))))"


def attach(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table that has one row per key.

    Non-key lookup columns replace columns of the same name. The lookup table is broadcast if its
    files are small. Otherwise both sides come directly from a shuffle, which lets AQE split the
    skewed keys of ``rows``.
    """
    aliases = {key: temp_column_name() for key in keys}
    aliased_df = broadcast_if_small(lookup_df).withColumnsRenamed(aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    value_cols = [name for name in lookup_df.columns if name not in keys]
    return (
        rows.drop(*value_cols)
        .join(aliased_df, join_conditions, how)
        .drop(*aliases.values())
    )


def with_exclusive_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **exprs: str
) -> DataFrame:
    """Add a column per SQL expression in ``exprs``, summed over preceding rows with the same key.

    Rows are range-partitioned by ``keys`` and ``order_by``, so a large key can span partitions.
    Each partition computes its own window sums and adds the key's totals from earlier partitions.
    Ties in ``order_by`` are broken arbitrarily.
    """
    partitioned_df = rows.repartitionByRange(
        fixed_partition_count(rows.sparkSession), *keys, *order_by
    )
    stored_df = store(
        partitioned_df.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    partition_keys = [*keys, "_slice"]
    offset_cols = {name: temp_column_name() for name in exprs}

    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        stored_df.groupBy(*partition_keys)
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items()])
        .select(
            *partition_keys,
            *[
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in exprs
            ],
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    local_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {
        name: F.zeroifnull(F.expr(f"sum({expr})").over(local_window))
        + F.zeroifnull(offset_cols[name])
        for name, expr in exprs.items()
    }
    joined_df = attach(stored_df, store(offsets_df, "carries"), partition_keys)
    return joined_df.withColumns(prefix_sums).drop("_slice", *offset_cols.values())
