"""Base class for streaming jobs that read landing files and write tables and a checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from perkmill.plans.sizing import SHUFFLE_PARTITIONS_CONF
from perkmill.session import changed_settings
from perkmill.sources.files import read_landing_files
from perkmill.sources.folders import HadoopFolder, scratch_scope

# By default Spark skips files over a week older than the newest, such as restored or moved files.
_NO_AGE_LIMIT = {"maxFileAge": "1000000d"}


class StreamJob(ABC):
    """Streaming job that reads files under ``inbox`` recursively as one input table.

    ``file_format`` must be supported by ``read_landing_files``. Files are ingested regardless of
    age, so the driver keeps every ingested file name in memory (about 300 bytes each).

    The checkpoint and the job's tables are stored in ``folder`` and must be kept together. After a
    failure, Spark passes the last batch to :meth:`store` again under the same name. Every job
    writes idempotently, so it can be stopped or killed at any point.
    """

    source_table: str
    file_format = "parquet"
    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    @classmethod
    def from_data(
        cls, spark: SparkSession, inbox: str, folder: str, data_dir: str, **options: Any
    ) -> StreamJob:
        """Create the job, loading any static tables it needs from ``data_dir``."""
        return cls(spark, inbox, folder, *cls.static_inputs(spark, data_dir), **options)

    @classmethod
    def static_inputs(cls, spark: SparkSession, data_dir: str) -> list:
        """Load the constructor arguments that follow ``folder`` from ``data_dir``."""
        return []

    def read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the landing files with a batch or streaming reader."""
        return read_landing_files(
            reader, self.inbox, self.source_table, self.file_format
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply streaming transformations, with state managed by Spark. No-op by default."""
        return df

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Process a micro-batch from Spark. By default, store the entire batch."""
        self.store(batch_df, batch_name)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        interval: str | None = None,
        state_partitions: int | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) or once if omitted.

        ``state_partitions`` is fixed permanently on the first start. It defaults to the session's
        shuffle partition setting, which is the only place Spark reads it from.
        ``files_per_batch`` splits a backlog into several batches without affecting the result.
        """
        HadoopFolder(self.spark, self.inbox).create()
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        source_df = self.read(
            self.spark.readStream.options(**_NO_AGE_LIMIT, **rate_limit)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(source_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        conf_overrides = (
            {SHUFFLE_PARTITIONS_CONF: state_partitions} if state_partitions else {}
        )
        with changed_settings(self.spark, conf_overrides):
            return writer.start()

    def catch_up(
        self, state_partitions: int | None = None, files_per_batch: int | None = None
    ) -> None:
        """Process all files that have landed since the last run, then stop."""
        self.start(None, state_partitions, files_per_batch).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, f"batch-{batch_id}")
