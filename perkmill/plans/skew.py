"""Data skew handling that spreads hot keys across tasks.

Aggregations need no special handling, because Spark partially aggregates before the shuffle. Joins
use :func:`skew_join`. Operations that need a key's rows in order isolate the hot keys with
:func:`split_hot_keys` and range-partition their rows with :func:`assign_range_slices`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.plans.lineage import materialize
from perkmill.plans.sizing import fixed_partition_count, shuffle_partitions

HOT_KEY_ROWS_CONF = "spark.perkmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000


class HotKeySplit(NamedTuple):
    """Non-skewed rows, hot-key rows (``None`` if there are none) and the hot-key row count."""

    cold: DataFrame
    hot: DataFrame | None
    hot_rows: int


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split skewed partitions.

    Spark splits a skewed partition only when both sides of the join come directly from a shuffle.
    A side that was just aggregated by the join key is not shuffled again, which silently disables
    skew join optimization. Adding the key's hash to the join keys forces a shuffle on each side and
    gives the sort a cheap numeric prefix. A side that turns out to be small is still broadcast.

    Only ``left`` may contain hot keys, except in an inner join, where both sides may.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.expr(compatible_hash_sql(left, keys))
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def compatible_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL to hash ``keys`` cast to their types in ``df``, so hashes match across schemas."""
    dtypes = dict(df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> HotKeySplit:
    """Split ``df`` into non-skewed and hot-key rows using :func:`find_hot_keys`."""
    is_hot, hot_row_count = find_hot_keys(df, keys, max_rows)
    if not hot_row_count:
        return HotKeySplit(df, None, 0)
    return HotKeySplit(df.filter(~is_hot), df.filter(is_hot), hot_row_count)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> tuple[Column, int]:
    """Return a predicate matching the hot keys, and their total row count.

    Keys with more than ``spark.perkmill.hotKeyRows`` rows are candidates. A candidate is hot if it
    exceeds a quarter of the average candidate rows per shuffle partition, so there are fewer than
    four hot keys per partition. ``max_rows`` is an optional upper bound on the row count; counting
    is skipped if it is within the threshold.
    """
    spark = df.sparkSession
    if max_rows <= hot_key_threshold(spark):
        return F.lit(False), 0
    key_hash = F.xxhash64(*keys)
    candidates = (
        df.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(f"count > {hot_key_threshold(spark)}")
    )
    with_share = candidates.selectExpr("*", "count / sum(count) OVER () AS share")
    hot_keys = with_share.filter(
        f"share * {4 * shuffle_partitions(spark)} > 1"
    ).collect()
    return key_hash.isin([row["key_hash"] for row in hot_keys]), sum(
        row["count"] for row in hot_keys
    )


def assign_range_slices(
    df: DataFrame, order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition ``df`` evenly on ``order_by`` and add the partition ID as ``slice``.

    Range boundaries are sampled, so the result is materialized to keep slices stable across reads.
    """
    spark = df.sparkSession
    num_slices = max(
        fixed_partition_count(spark), math.ceil(row_count / hot_key_threshold(spark))
    )
    partitioned = df.repartitionByRange(num_slices, *order_by)
    return materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "slices"
    )


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task should process sequentially."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
