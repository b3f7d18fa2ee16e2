"""Streaming jobs that process rows in order, regardless of file ingestion order.

Spark batches files by modification time, which is arbitrary among the parts of a parallel write.
Before each batch is processed, the inbox is therefore compared with the files ingested so far. The
minimum sort key of the pending files acts as a barrier: only rows below it are released. The rest
are deferred, and their files are reread until all their rows have been released.

Each batch persists its release plan (a row range per file) before processing it, so a batch retried
after a crash gets the same rows even if more files have arrived since.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime, timedelta
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from perkmill.plans.sizing import broadcast_if_small
from perkmill.sources.files import FILE_PATH_EXPR
from perkmill.sources.folders import scratch_scope
from perkmill.sources.schemas import INPUT_SCHEMAS, conform_to_schema
from perkmill.sources.tables import AppendTable
from perkmill.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_RELEASE_SCHEMA = """
    file string, file_rows bigint, first_turn string, last_turn string, late_before string,
    is_new boolean, after string, through string"""

_FLUSH_PREFIX = "flush-"


class ReleaseRange(NamedTuple):
    """The rows of ``file`` that a batch releases: those with ``after < turn <= through``.

    ``turn`` is a string sort key that follows the job's ordering; the empty string sorts first.
    ``late_before`` is the job's high-water mark when the file was ingested. ``is_new`` is true only
    in the batch that ingested the file.
    """

    file: str
    file_rows: int
    first_turn: str
    last_turn: str
    late_before: str
    is_new: bool = True
    after: str = ""
    through: str = ""


class OrderedStreamJob(StreamJob):
    """Calls :meth:`store` with consecutive ranges of the timestamp or integer ``order`` columns.

    A row that arrives after later rows were processed cannot be reordered. It is processed as soon
    as possible and also recorded in ``late``. Files must remain until all their rows are released.

    To tolerate slightly out-of-order files, a time-ordered job can defer rows within ``hold_back``
    of the latest row. They are released when newer rows arrive or :meth:`flush` is called.
    """

    order: tuple[str, ...]
    hold_back: timedelta | None = None

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        late_schema = f"{INPUT_SCHEMAS[self.source_table]}, file string"
        self.late = AppendTable(spark, f"{folder}/late", late_schema)
        self.releases = AppendTable(
            spark, f"{folder}/files", _RELEASE_SCHEMA, bucket_by="through"
        )
        self._first_turns: dict[str, str | None] = {}
        self._listing: DataFrame | None = None

    def read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the landing files, adding the source path (``file``) and sort key (``turn``)."""
        df = super().read(reader)
        dtypes = dict(df.dtypes)
        if self.hold_back is not None and dtypes[self.order[0]] == "bigint":
            raise ValueError("only a job that is ordered by time can hold rows back")
        key_parts = [
            _sortable_int_sql(c) if dtypes[c] == "bigint" else c for c in self.order
        ]
        return df.selectExpr(
            "*",
            f"{FILE_PATH_EXPR} AS file",
            f"concat_ws(' ', '@', {', '.join(key_parts)}) AS turn",
        )

    def start(
        self,
        interval: str | None = None,
        state_partitions: int | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        # Spark retries failed batches but does not track flushes, so resume an interrupted one.
        if any(
            name.startswith(_FLUSH_PREFIX) for name in self.releases.load_names()[-1:]
        ):
            self._release_all(self.releases.load_names()[-1])
        return super().start(interval, state_partitions, files_per_batch)

    def flush(self) -> None:
        """Process all available files, then release deferred rows as if the input had ended."""
        self.catch_up()
        self._release_all(f"{_FLUSH_PREFIX}{len(self.releases.load_names())}")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self._listing = None
        if batch_name in self.releases.load_names():
            plan = self._stored_plan(batch_name)
        else:
            plan = self._new_plan(
                batch_df,
                None if batch_name.startswith(_FLUSH_PREFIX) else self.hold_back,
            )
            self._store_plan(plan, batch_name)
        self._taken.update(release.file for release in plan)
        ready = [release for release in plan if release.after < release.through]
        if any(release.first_turn < release.late_before for release in ready):
            logger.warning(
                "%s has rows that landed too late; see %s",
                batch_name,
                self.late.folder.path,
            )
            self.late.append(
                self._released(ready, batch_name).where("turn < late_before"),
                batch_name,
            )
        if ready:
            is_full_batch = all(r.is_new and r.through == r.last_turn for r in plan)
            released_df = (
                batch_df if is_full_batch else self._released(ready, batch_name)
            )
            self.store(
                conform_to_schema(released_df, INPUT_SCHEMAS[self.source_table]),
                batch_name,
            )

    def unprocessed_files(self) -> DataFrame:
        """Return each ``file`` not fully processed, with ``landed_rows`` and ``processed_rows``.

        Includes pending and partially processed files, and any whose row count or sort key range
        has changed since ingestion.
        """
        file_ranges = _compute_file_ranges(self.read(self.spark.read))
        range_expr = f"struct({', '.join(file_ranges.columns)})"
        completed = self.releases.read().where("through = last_turn")
        return (
            file_ranges.selectExpr("file", f"{range_expr} AS landed")
            .join(completed.selectExpr("file", f"{range_expr} AS done"), "file", "left")
            .where("landed IS DISTINCT FROM done")
            .selectExpr(
                "file",
                "landed.file_rows AS landed_rows",
                "nvl(done.file_rows, 0) processed_rows",
            )
        )

    def _release_all(self, batch_name: str) -> None:
        with scratch_scope(self.spark):
            self.process(self._rows_of([]), batch_name)
        self._store_plan(self._held(), f"after-{batch_name}")

    def _held(self) -> list[ReleaseRange]:
        """Return an empty release range for each file that the last plan left unfinished."""
        last_plan = [
            r
            for name in self.releases.load_names()[-1:]
            for r in self._stored_plan(name)
        ]
        return [
            r._replace(is_new=False, after=r.through)
            for r in last_plan
            if r.through < r.last_turn
        ]

    def _new_plan(
        self, batch_df: DataFrame, hold_back: timedelta | None
    ) -> list[ReleaseRange]:
        high_water_mark = self.releases.high_water_mark() or ""
        ranges = [
            ReleaseRange(*row, late_before=high_water_mark)
            for row in _compute_file_ranges(batch_df).collect()
        ]
        ranges += self._held()

        barriers = [self._first_turn_to_come({release.file for release in ranges})]
        if ranges and hold_back is not None:
            barriers.append(
                _subtract_from_sort_key(
                    hold_back, max(release.last_turn for release in ranges)
                )
            )
        barrier = min(filter(None, barriers), default=None)
        end_keys = {
            r.file: r.last_turn
            for r in ranges
            if barrier is None or r.last_turn < barrier
        }
        if partial_files := [
            r.file for r in ranges if r.file not in end_keys and r.first_turn < barrier
        ]:
            releasable_df = self._rows_of(partial_files).where(F.col("turn") < barrier)
            end_keys.update(releasable_df.groupBy("file").agg(F.max("turn")).collect())
        return [
            r._replace(through=max(r.after, end_keys.get(r.file, ""))) for r in ranges
        ]

    def _first_turn_to_come(self, current_files: set[str]) -> str | None:
        """Return the minimum sort key among files not yet ingested, scanning each only once."""
        landed_files = {
            path.replace(":///", ":/") for path in self._landed().inputFiles()
        }
        pending_files = landed_files - self._taken - current_files
        if unscanned_files := pending_files - self._first_turns.keys():
            min_keys = self._rows_of(unscanned_files).groupBy("file").agg(F.min("turn"))
            self._first_turns.update(min_keys.collect())
        self._first_turns = {
            file: self._first_turns.get(file) for file in pending_files
        }
        return min(filter(None, self._first_turns.values()), default=None)

    def _released(self, ranges: list[ReleaseRange], batch_name: str) -> DataFrame:
        bounds = broadcast_if_small(self.releases.read(batch_name))
        df = self._rows_of([release.file for release in ranges]).join(bounds, "file")
        return df.where("after < turn AND turn <= through")

    def _rows_of(self, files: Collection[str]) -> DataFrame:
        """Read the given files. Spark prunes its file listing, so no other files are opened."""
        return self._landed().where(F.col("file").isin(list(files)))

    def _landed(self) -> DataFrame:
        """Return all rows in the inbox, listing its files once per batch."""
        if self._listing is None:
            self._listing = self.read(self.spark.read)
        return self._listing

    def _store_plan(self, plan: list[ReleaseRange], batch_name: str) -> None:
        schema = to_arrow_schema(self.releases.schema)
        arrow_table = pa.Table.from_pylist(
            [release._asdict() for release in plan], schema
        )
        self.releases.append(
            self.spark.createDataFrame(arrow_table).coalesce(1), batch_name
        )

    def _stored_plan(self, batch_name: str) -> list[ReleaseRange]:
        return [ReleaseRange(*row) for row in self.releases.read(batch_name).collect()]

    @cached_property
    def _taken(self) -> set[str]:
        """Names of the files ingested so far, which Spark's file source also tracks."""
        return {
            row.file for row in self.releases.read().select("file").distinct().collect()
        }


def _compute_file_ranges(df: DataFrame) -> DataFrame:
    agg_exprs = (
        "count(*) AS file_rows",
        "min(turn) AS first_turn",
        "max(turn) AS last_turn",
    )
    return df.groupBy("file").agg(*map(F.expr, agg_exprs))


def _subtract_from_sort_key(delta: timedelta, sort_key: str) -> str | None:
    """Return the lowest key at ``delta`` before ``sort_key``, or None if it has no timestamp."""
    timestamp = sort_key.removeprefix("@").rpartition(" ")[0].strip()
    if not timestamp:
        return None
    cutoff = datetime.fromisoformat(timestamp) - delta
    # Spark formats timestamps without trailing zeros in the fractional seconds.
    return f"@ {cutoff.isoformat(' ', 'microseconds').rstrip('0').rstrip('.')}"


def _sortable_int_sql(column: str) -> str:
    """Return SQL that encodes a 64-bit integer as 16 hex digits, preserving sort order."""
    return f"lpad(hex({column} ^ shiftleft(1L, 63)), 16, '0')"
