"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import json
import math
import os
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perkmill.sources.inputs import input_path
from perkmill.sources.schemas import INPUT_SCHEMAS


class Crash(Exception):
    """Simulates a process crash in the middle of a job."""


def crash(*_args) -> None:
    raise Crash


def data_dir(name: str | None = None) -> str:
    """Return a dataset's path under ``TEST_DATA_DIR``, defaulting to ``TEST_DATA_SET``, then sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    dataset = name or os.environ.get("TEST_DATA_SET", "sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        if os.path.exists(input_path(input_dir, table_name)):
            connection.read_parquet(input_path(input_dir, table_name)).create_view(
                table_name
            )
    return connection


def records(input_dir: str, sql: str) -> list[dict]:
    return connect(input_dir).sql(sql).to_arrow_table().to_pylist()


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from rows, given an input table name or a DDL schema.

    Dates, timestamps and decimals may be passed as strings.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )

    def cast_value(value, field):
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_timestamp(field.type):
            return datetime.fromisoformat(value)
        if isinstance(value, str) and pa.types.is_date(field.type):
            return date.fromisoformat(value)
        return value

    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [
            {
                field.name: cast_value(row.get(field.name), field)
                for field in arrow_schema
            }
            for row in row_dicts
        ],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def write_landing_file(
    path: Path, table_name: str, rows: Iterable[Mapping | tuple], days_old: float = 0
) -> None:
    """Write input table rows as Parquet or JSON Lines and backdate the mtime by ``days_old`` days."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_table = create_arrow_table(table_name, rows)
    if path.suffix == ".jsonl":
        lines = [
            json.dumps(row, default=datetime.isoformat)
            for row in arrow_table.to_pylist()
        ]
        path.write_text("\n".join(lines))
    else:
        pq.write_table(arrow_table, path)
    os.utime(path, (time.time() - days_old * 86_400,) * 2)


def collect_tuples(rows: DataFrame | pa.Table | Iterable, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    elif columns:
        rows = ([row[name] for name in columns] for row in rows)
    normalized_rows = (
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    )
    return sorted(normalized_rows, key=_sort_key)


def diff_rows(actual, expected) -> list:
    """Return up to two mismatched row pairs, ignoring row order and floating-point error."""
    if isinstance(expected, pa.Table) and actual.column_names != expected.column_names:
        return [(actual.column_names, expected.column_names)]
    pairs = zip_longest(collect_tuples(actual), collect_tuples(expected))
    return [(a, b) for a, b in pairs if not (a and b and _rows_match(a, b))][:2]


def assert_rows_equal(actual, expected) -> None:
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    mismatches = diff_rows(table, expected)
    assert not mismatches, f"actual and expected rows differ: {mismatches}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield plans


@contextmanager
def rows_opened(path_fragment: str) -> Iterator[Callable[[], int]]:
    """Track the input files of Parquet writes and ``collect`` calls within the context.

    Yields a function that counts the rows in files whose path contains ``path_fragment``.
    """
    input_files = set()
    original_write = DataFrameWriter.parquet
    original_collect = ClassicDataFrame.collect

    def write_spy(writer, *args, **kwargs):
        input_files.update(writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    def collect_spy(df):
        input_files.update(df.inputFiles())
        return original_collect(df)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        with patch.object(ClassicDataFrame, "collect", collect_spy):
            yield lambda: sum(
                pq.read_metadata(path).num_rows
                for path in input_files
                if path_fragment in path
            )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count rows ``shuffled`` and ``written`` by jobs in the context. Counts are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected)
    )
