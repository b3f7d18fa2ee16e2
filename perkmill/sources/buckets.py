"""Parquet files range-partitioned by key, so that key lookups can skip most files.

Range partitioning is used instead of hashing because most keys here increase over time. A batch
of new keys therefore overlaps no existing bucket, and a late-arriving key overlaps one. The bucket
count scales with the row count, so the amount of data read per lookup stays constant.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from operator import le, lt
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_ROWS_CONF = "spark.perkmill.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000

# Cap the buckets per load to bound the range metadata. Larger loads get larger buckets instead.
MAX_BUCKETS = 16_384

Key = str | int


class Bucket(NamedTuple):
    """A file or directory with keys in the inclusive range ``low`` to ``high``."""

    path: str
    low: Key
    high: Key


def compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of bucket files to use for ``row_count`` rows."""
    rows_per_bucket = int(spark.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS)))
    return min(max(1, math.ceil(row_count / rows_per_bucket)), MAX_BUCKETS)


def write_buckets(
    df: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> list[Bucket]:
    """Write about ``num_buckets`` evenly sized buckets, range-partitioned by ``key``.

    Return the buckets with paths relative to ``path``. The key must be a string or integer column.
    A hot key spans multiple buckets. Rows with a null key are written but never looked up.
    Buckets are always read in full, so their rows are left unsorted.
    """
    partitioned = df.withColumn("_row", F.monotonically_increasing_id())
    partitioned = partitioned.repartitionByRange(
        num_buckets, *partition_by, key, "_row"
    ).drop("_row")
    partitioned.write.partitionBy(*partition_by).parquet(path)
    file = (
        f"substring_index(_metadata.file_path, '/', -{len(partition_by) + 1}) AS _file"
    )
    written = (
        df.sparkSession.read.schema(df.schema).parquet(path).filter(F.isnotnull(key))
    )
    key_ranges = (
        written.selectExpr(file, key).groupBy("_file").agg(F.min(key), F.max(key))
    )
    return [
        Bucket(unquote(file), low, high) for file, low, high in key_ranges.collect()
    ]


def prune_buckets(buckets: Sequence[Bucket], df: DataFrame, key: str) -> list[Bucket]:
    """Return the buckets whose range contains at least one ``key`` value in ``df``.

    Each task maps its keys to positions among the sorted bucket bounds by binary search: 2n just
    before bound n, and 2n + 1 if equal to it. Only the distinct positions are collected to the
    driver, never the keys.
    """
    if not buckets:
        return []
    bounds = sorted({bound for bucket in buckets for bound in bucket[1:]})
    position = _count_preceding_bounds(bounds, lt, key) + _count_preceding_bounds(
        bounds, le, key
    )
    key_positions = sorted(
        row[0] for row in df.select(position.alias("place")).distinct().collect()
    )
    bound_positions = {bound: 2 * index + 1 for index, bound in enumerate(bounds)}
    return [
        bucket
        for bucket in buckets
        if bisect_left(key_positions, bound_positions[bucket.low])
        < bisect_right(key_positions, bound_positions[bucket.high])
    ]


def _count_preceding_bounds(bounds: list[Key], precedes: Callable, key: str) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` preceding ``key``."""
    # A JSON string is sent to the JVM in one call, whereas a list takes one call per element.
    element_type = "string" if isinstance(bounds[0], str) else "bigint"
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), f"array<{element_type}>")
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def search_step(count: Column, stride: Column) -> Column:
        can_advance = precedes(F.get(bounds_array, count + stride - 1), F.col(key))
        return F.when(can_advance, count + stride).otherwise(count)

    return F.aggregate(F.lit(strides), F.lit(0), search_step)
