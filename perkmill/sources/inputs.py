"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.sources.folders import HadoopFolder
from perkmill.sources.schemas import INPUT_SCHEMAS


def input_path(data_dir: str, table: str) -> str:
    """Return the path of the Parquet file or folder for ``table`` in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def parquet_relation_sql(spark: SparkSession, path: str) -> str:
    """Return a ``FROM`` clause relation that reads the Parquet files in ``path`` at query time."""
    return f"parquet.`{HadoopFolder(spark, path).full_path().replace('`', '``')}`"


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files with an input table's declared schema to avoid schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return read_with_schema(spark, input_path(data_dir, table), table)


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_input(spark, data_dir, table) for table in tables]
