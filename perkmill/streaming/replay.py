"""Replay a stored table through a streaming job for backfills or testing on historical data."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.times import epoch_micros
from perkmill.plans.sizing import estimated_bytes, fixed_partition_count
from perkmill.sources.files import JSON_LINES_OPTIONS
from perkmill.sources.folders import HadoopFolder
from perkmill.streaming.job import StreamJob

_DELIVERY_COLUMN = "replay_delivery"
_WRITER_FORMATS = {"parquet": "parquet", "jsonl": "json"}
_BYTES_PER_STATE_PARTITION = 2 * 2**20


def replay(
    job: StreamJob,
    df: DataFrame,
    order_expr: str | None = None,
    num_deliveries: int = 3,
) -> None:
    """Write ``df`` to the job's inbox in several deliveries, running the job after each.

    ``order_expr`` is a SQL expression for a timestamp or an increasing number. If given, deliveries
    cover consecutive ranges of it, with nulls first. Otherwise rows are distributed evenly by hash.
    The job stops after every delivery and resumes from its checkpoint for the next.
    """
    numbered_df = df.withColumn(
        _DELIVERY_COLUMN, _assign_delivery_number(df, order_expr, num_deliveries)
    )
    landing_dir = HadoopFolder(job.spark, f"{job.inbox}/replay-{uuid.uuid4().hex}")
    landing_dir.create()
    with HadoopFolder(job.spark, job.folder).temporary_child("_replay") as staging_path:
        writer = numbered_df.write.format(_WRITER_FORMATS[job.file_format]).options(
            **JSON_LINES_OPTIONS
        )
        writer.save(staging_path, mode="append", partitionBy=_DELIVERY_COLUMN)
        for index in range(num_deliveries):
            delivery_dir = HadoopFolder(
                job.spark, f"{staging_path}/{_DELIVERY_COLUMN}={index}"
            )
            if delivery_dir.names():
                delivery_dir.move_to(f"{landing_dir.path}/{index}")
                job.catch_up(_estimate_state_partitions(df))


def _estimate_state_partitions(df: DataFrame) -> int:
    """Choose fewer state partitions for small inputs, since each writes files in every batch."""
    num_partitions = 2 + estimated_bytes(df) // _BYTES_PER_STATE_PARTITION
    return min(num_partitions, fixed_partition_count(df.sparkSession))


def _assign_delivery_number(
    df: DataFrame, order_expr: str | None, num_deliveries: int
) -> Column:
    if order_expr is None:
        return F.expr(f"pmod(xxhash64(*), {num_deliveries})")
    is_bigint = df.selectExpr(order_expr).dtypes[0][1] == "bigint"
    sort_value = (F.expr(order_expr) if is_bigint else epoch_micros(order_expr)).cast(
        "double"
    )
    min_value, max_value = df.agg(F.min(sort_value), F.max(sort_value)).first()
    if min_value == max_value:
        return F.lit(0)
    normalized = F.zeroifnull((sort_value - min_value) / (max_value - min_value))
    return F.least(F.floor(normalized * num_deliveries), F.lit(num_deliveries - 1))
