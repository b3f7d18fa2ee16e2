"""Parquet tables with atomically committed loads.

A load is written to a hidden staging folder and then renamed to ``load=<number>.<name>``. Readers
never see a partial load, and a crashed run leaves the table unchanged. As with Structured Streaming
checkpoints, this requires atomic folder renames and a single writer per table at a time.

When there are too many folders, the newest are compacted into ``load=<last>.from.<first>``, which
retains their load names. Superseded folders are deleted if the current run wrote them. Those from
earlier runs are skipped on read and must be removed manually.
"""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from perkmill.sources.buckets import (
    Bucket,
    Key,
    compute_bucket_count,
    prune_buckets,
    write_buckets,
)
from perkmill.sources.folders import HadoopFolder, OwnedFolder

logger = logging.getLogger(__name__)

MAX_FOLDERS = 24

_LOAD_NAME_PATTERN = re.compile(r"[\w-]+")
_LOAD_FOLDER_PATTERN = re.compile(
    rf"load=(?P<last>\d+)\.(from\.(?P<first>\d+)|{_LOAD_NAME_PATTERN.pattern})"
)
_MANIFEST_FILE = "_load.json"

_written_in_this_run: dict[str, OwnedFolder] = {}


def generate_load_name(prefix: str) -> str:
    """Return a unique load name that starts with ``prefix``."""
    return f"{prefix}-{uuid.uuid4().hex}"


def list_superseded_folders(table_folder: HadoopFolder) -> list[str]:
    """Return the folders that were replaced by compaction and are safe to delete."""
    return [
        path
        for path, is_current in _list_load_folders(table_folder).items()
        if not is_current
    ]


class Load(NamedTuple):
    """Metadata for a load folder: its path, load names, row count and bucket key ranges."""

    path: str
    names: list[str]
    rows: int
    buckets: list[Bucket]


class LoadedTable(ABC):
    """Base class for tables stored as loads in at most ``compact_after`` active folders.

    A table can be partitioned into folders by ``partition_by`` and range-bucketed into files by
    ``bucket_by``, a string or integer column. A DataFrame read from the table must be consumed
    before the next load is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
        compact_after: int = MAX_FOLDERS,
    ):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.bucket_by = bucket_by
        self.compact_after = compact_after
        self._receipts: dict[str, Load] = {}

    def load_names(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [name for load in self._loads() for name in load.names]

    def high_water_mark(self) -> Key | None:
        """Return the maximum ``bucket_by`` value from the manifests, without scanning any data."""
        return max(
            (bucket.high for load in self._loads() for bucket in load.buckets),
            default=None,
        )

    def superseded(self) -> list[str]:
        """Return this table's superseded folders. See :func:`list_superseded_folders`."""
        return list_superseded_folders(self.folder)

    @abstractmethod
    def _merged(self, paths: Sequence[str]) -> DataFrame:
        """Return the rows of the compacted load that replaces the loads at ``paths``."""

    def _commit(
        self, df: DataFrame, name: str | None, row_count: int | None = None
    ) -> str:
        name = name or generate_load_name("load")
        if name not in self.load_names():
            with self._staged(df, name, row_count):
                pass
        return name

    @contextmanager
    def _staged(
        self, df: DataFrame, name: str, row_count: int | None = None
    ) -> Iterator[str]:
        """Write a load to a staging path, and commit it if the context exits without an error."""
        if not _LOAD_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a load name holds only letters, digits, '_' and '-': {name!r}"
            )
        conformed_df = df.selectExpr(*self.schema.names).to(self.schema)
        load_id = f"{len(self.load_names()):09d}.{name}"
        with self._publishing(conformed_df, load_id, [name], row_count) as path:
            yield path
        if len(loads := self._loads()) > self.compact_after:
            self._merge_newest(loads)

    @contextmanager
    def _publishing(
        self,
        df: DataFrame,
        load_id: str,
        names: list[str],
        row_count: int | None = None,
    ) -> Iterator[str]:
        with self.folder.temporary_child("_staging") as staging_dir:
            staged_folder, row_count, buckets = self._write(df, staging_dir, row_count)
            manifest = {"names": names, "rows": row_count, "buckets": buckets}
            staged_folder.create_file(_MANIFEST_FILE, json.dumps(manifest).encode())
            yield staged_folder.path
            staged_folder.move_to(f"{self.folder.path}/load={load_id}")
        _written_in_this_run[staged_folder.path] = staged_folder

    def _write(
        self, df: DataFrame, staging_dir: str, row_count: int | None
    ) -> tuple[OwnedFolder, int, list[Bucket]]:
        """Write ``df`` under ``staging_dir`` and return the output folder, row count and buckets.

        Without a ``row_count``, ``df`` is evaluated once and counted during the write. The output
        is then rewritten if it needs more than one bucket.
        """
        key = self.bucket_by
        if (
            key
            and row_count
            and (num_buckets := compute_bucket_count(self.spark, row_count)) > 1
        ):
            bucketed = OwnedFolder(self.spark, staging_dir, "buckets")
            return (
                bucketed,
                row_count,
                write_buckets(df, bucketed.path, key, num_buckets, self.partition_by),
            )
        output_folder = OwnedFolder(self.spark, staging_dir, "rows")
        observation = Observation()
        bounds = [F.min(key).alias("low"), F.max(key).alias("high")] if key else []
        observed_df = df.observe(observation, F.expr("count(*) AS rows"), *bounds)
        observed_df.write.parquet(
            output_folder.path, partitionBy=self.partition_by or None
        )
        row_count, min_key, max_key = map(observation.get.get, ("rows", "low", "high"))
        if min_key is None:
            return output_folder, row_count, []
        if compute_bucket_count(self.spark, row_count) == 1:
            return output_folder, row_count, [Bucket("", min_key, max_key)]
        staged_df = self.spark.read.schema(df.schema).parquet(output_folder.path)
        return self._write(staged_df, staging_dir, row_count)

    def _merge_newest(self, loads: list[Load]) -> None:
        """Compact the newest loads into one folder.

        An older load is included only if the loads after it total at least half its row count.
        """
        retained, to_compact = loads[:-2], loads[-2:]
        while retained and retained[-1].rows <= 2 * sum(
            load.rows for load in to_compact
        ):
            to_compact.insert(0, retained.pop())
        names = [name for load in to_compact for name in load.names]
        first_seq = sum(len(load.names) for load in retained)
        num_files = compute_bucket_count(
            self.spark, sum(load.rows for load in to_compact)
        )
        df = self._merged([load.path for load in to_compact]).coalesce(num_files)
        with self._publishing(
            df, f"{first_seq + len(names) - 1:09d}.from.{first_seq:09d}", names
        ):
            pass
        for load in to_compact:
            if owned_folder := _written_in_this_run.pop(load.path, None):
                owned_folder.remove()
        if superseded := self.superseded():
            logger.warning(
                "%d folders of %s are superseded", len(superseded), self.folder.path
            )

    def _paths(self, keys_df: DataFrame | None = None) -> list[str]:
        """Return the paths to scan, pruned by the ``bucket_by`` values in ``keys_df`` if given."""
        if keys_df is None or self.bucket_by not in keys_df.columns:
            return [load.path for load in self._loads()]
        buckets = [bucket for load in self._loads() for bucket in load.buckets]
        return [
            bucket.path for bucket in prune_buckets(buckets, keys_df, self.bucket_by)
        ]

    def _scan(self, paths: Sequence[str], *string_columns: str) -> DataFrame:
        extra_fields = [
            StructField(name, StringType()) for name in (*string_columns, "load")
        ]
        fields = [*self.schema, *extra_fields]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(StructType(fields)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths)

    def _loads(self) -> list[Load]:
        paths = [
            path
            for path, is_current in _list_load_folders(self.folder).items()
            if is_current
        ]
        self._receipts = {
            path: self._receipts.get(path) or self._receipt(path) for path in paths
        }
        return list(self._receipts.values())

    def _receipt(self, path: str) -> Load:
        manifest = json.loads(HadoopFolder(self.spark, path).read_file(_MANIFEST_FILE))
        buckets = [
            Bucket(f"{path}/{file}", low, high)
            for file, low, high in manifest["buckets"]
        ]
        return Load(path, manifest["names"], manifest["rows"], buckets)


def _list_load_folders(table_folder: HadoopFolder) -> dict[str, bool]:
    """Map each load folder's path, oldest first, to whether it is current (not superseded)."""
    matches = filter(None, map(_LOAD_FOLDER_PATTERN.fullmatch, table_folder.names()))
    load_ranges = [
        (int(m["last"]), int(m["first"] or m["last"]), m[0]) for m in matches
    ]
    is_current_by_path, min_covered_seq = {}, math.inf
    for last_seq, first_seq, name in sorted(load_ranges, key=lambda r: (-r[0], r[1])):
        is_current_by_path[f"{table_folder.path}/{name}"] = last_seq < min_covered_seq
        min_covered_seq = min(min_covered_seq, first_seq)
    return dict(reversed(is_current_by_path.items()))
