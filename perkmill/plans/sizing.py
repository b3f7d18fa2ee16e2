"""Partition counts and broadcast hints based on data size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.session import is_local

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

TASK_ROWS_CONF = "spark.perkmill.taskRows"
DEFAULT_TASK_ROWS = 250_000

_SMALL_TABLE_BYTES = 16 * 2**20
_MAX_BROADCAST_IDS = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df``. For a scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes one task reads from a splittable file."""
    return spark._jconf.filesMaxPartitionBytes()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its files are small."""
    return F.broadcast(df) if estimated_bytes(df) < _SMALL_TABLE_BYTES else df


def broadcast_if_few_ids(ids: DataFrame) -> DataFrame:
    """Count a materialized column of numeric IDs and add a broadcast hint if within the limit."""
    return F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Small files have too few row groups to use every core. Larger inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimated_bytes(df) < cores * _SMALL_TABLE_BYTES
        else df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot coalesce small partitions afterwards."""
    if is_local(spark):
        return min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return shuffle_partitions(spark)


def partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that caps each task's sort at about ``spark.perkmill.taskRows`` rows.

    AQE never splits the shuffle partitions of a window, and coalesces them by compressed size,
    which is a fraction of their in-memory size.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    return max(fixed_partition_count(spark), math.ceil(row_count / rows_per_task))
