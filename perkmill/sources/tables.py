"""Append-only, snapshot and keyed (upsert) tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.operators.keyed import having_key, having_rare_key, last_per_key
from perkmill.sources.buckets import compute_bucket_count
from perkmill.sources.inputs import parquet_relation_sql
from perkmill.sources.loads import MAX_FOLDERS, LoadedTable, generate_load_name

INITIAL_LOAD_NAME = "opening"

MAX_SNAPSHOT_FOLDERS = 6

# Compacted rows store their load name in a column. For other rows, parse it from the folder name.
_LOAD_NAME_EXPR = "coalesce(load_name, substring_index(load, '.', -1))"


class AppendTable(LoadedTable):
    """An append-only table.

    As long as no folder is ``superseded``, it can also be read as a partitioned Parquet dataset.
    """

    def append(self, df: DataFrame, name: str | None = None) -> str:
        """Append ``df`` as one load and return its name. Reusing a load name is a no-op."""
        return self._commit(df, name)

    @contextmanager
    def appending(self, df: DataFrame, name: str | None = None) -> Iterator[DataFrame]:
        """Stage ``df``, yield the staged rows, and commit them only if the block succeeds.

        If the load ``name`` is already committed, yield its existing rows instead.
        """
        if name in self.load_names():
            yield self.read(name)
        else:
            with self._staged(df, name or generate_load_name("load")) as path:
                yield self.spark.read.schema(self.schema).parquet(path)

    def read(self, name: str | None = None) -> DataFrame:
        """Read all rows committed as of this call, or only those of the load ``name``."""
        if name is None:
            return self._scan(self._paths()).drop("load")
        [load] = [load for load in self._loads() if name in load.names]
        if len(load.names) == 1:
            return self._scan([load.path]).drop("load")
        compacted_df = self._scan([load.path], "load_name")
        return compacted_df.filter(F.col("load_name") == name).drop("load", "load_name")

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the buckets that may contain a ``bucket_by`` value from ``keys_df``."""
        return self._scan(self._paths(keys_df)).drop("load")

    def register(self, table_name: str) -> None:
        """Register the loads committed so far as the external SQL table ``table_name``."""
        if self.superseded():
            raise FileExistsError(
                f"first remove the superseded folders of {self.folder.path}"
            )
        sql_args = {"name": table_name}
        if not self.spark.catalog.tableExists(table_name):
            self.spark.sql(
                f"""CREATE TABLE IDENTIFIER(:name) ({self.schema.toDDL()}, load string)
                    USING parquet PARTITIONED BY ({", ".join(["load", *self.partition_by])})
                    LOCATION :location""",
                args={**sql_args, "location": self.folder.path},
            )
        self.spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args=sql_args)

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        df = self._scan(paths, "load_name")
        return df.selectExpr(*self.schema.names, f"{_LOAD_NAME_EXPR} AS load_name")


class SnapshotTable(AppendTable):
    """A table in which each load is a full snapshot and only the latest two are retained.

    The previous snapshot is needed to replay a batch after a crash. Older snapshots are dropped
    during compaction, but their load names still cannot be reused.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, compact_after=MAX_SNAPSHOT_FOLDERS)

    def read(self, name: str | None = None) -> DataFrame:
        """Read the snapshot ``name``, which must still be retained. Defaults to the latest."""
        retained = self._kept()
        if name is not None and name not in retained:
            raise LookupError(f"{self.folder.path} keeps no snapshot {name}")
        return super().read(name or next(reversed(retained), None))

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        retained = self._kept()
        return (
            super()
            ._merged(paths[-len(retained) :])
            .filter(F.col("load_name").isin(retained))
        )

    def _kept(self) -> list[str]:
        return self.load_names()[-2:]


class KeyedTable(LoadedTable):
    """A merge-on-read table with one row per key, where later loads override earlier ones.

    An upsert writes only the changed rows, and :meth:`read` returns the latest row per key. Keys
    must not be null. ``bucket_by`` is the key column used for lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: str | None = None,
        compact_after: int = MAX_FOLDERS,
    ):
        super().__init__(spark, path, schema, (), bucket_by, compact_after)
        self.keys = list(keys)

    def start_with(self, df: DataFrame) -> None:
        """Write ``df`` as the initial load, unless the table is already initialized."""
        if not self.load_names():
            self._commit(df, INITIAL_LOAD_NAME)

    def upsert(self, df: DataFrame, name: str | None = None) -> None:
        """Upsert ``df``, which must have unique keys. Reusing a load name is a no-op."""
        self._commit(df, name)

    def read(
        self, matching: DataFrame | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching`` on the key columns it has.

        Buckets that cannot contain a match are pruned. ``predicate`` is pushed down to the scan and
        must be monotonic: once true for a key, it must be true for all later rows of that key.
        """
        df = self._scan(self._paths(matching))
        if predicate is not None:
            df = df.filter(predicate)
        if matching is not None:
            is_large = (
                compute_bucket_count(
                    self.spark, sum(load.rows for load in self._loads())
                )
                > 1
            )
            semi_join = having_rare_key if is_large else having_key
            df = semi_join(
                df, matching, [key for key in self.keys if key in matching.columns]
            )
        return (
            self._latest(df)
            if len(self._loads()) > 1
            else df.select(*self.schema.names)
        )

    def as_sql(self) -> str:
        """Return a SQL query for the current rows of an initialized table.

        A view defined on this query also reflects later loads.
        """
        latest_expr = f"max_by(struct({', '.join(self.schema.names)}), load) AS latest"
        relation = parquet_relation_sql(self.spark, self.folder.path)
        keys = ", ".join(self.keys)
        return f"SELECT latest.* FROM (SELECT {latest_expr} FROM {relation} GROUP BY {keys})"

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        return self._latest(self._scan(paths))

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, ["load"]).selectExpr(*self.schema.names)
