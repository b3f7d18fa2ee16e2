"""Readers and writers for CSV exports, raw feed pages and partitioned Parquet datasets."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import FractionalType, StructField, StructType

from perkmill.functions.times import instant_to_ntz
from perkmill.plans.barriers import with_column_once
from perkmill.plans.sizing import (
    estimated_bytes,
    fixed_partition_count,
    max_partition_bytes,
)
from perkmill.session import changed_settings
from perkmill.sources.folders import HadoopFolder
from perkmill.sources.schemas import INPUT_SCHEMAS

# RFC 4180: quotes are doubled, quoted fields may contain line breaks, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PARSE_ERROR_COLUMN = "_fault"

# Normalize local paths, which Spark formats differently during file pruning and during the scan.
FILE_PATH_EXPR = "replace(_metadata.file_path, ':///', ':/')"

# Matches a line with no unterminated quoted field. Whitespace-only lines are excluded because the
# single-line reader would skip them.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)'
_CSV_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\r?\z"
)

# Stricter than Spark's cast, which also accepts Java literals such as 48d and 0x1p3.
_FLOAT_PATTERN = r"(?i)\A *[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|inf|infinity|nan) *\z"

# Spark's default format only has millisecond precision.
JSON_LINES_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

LANDING_FORMATS = ("parquet", "jsonl", "json")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema_ddl: str | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a file, folder or glob of CSV files with a header row.

    Columns in ``schema_ddl`` are cast to their declared types and extra columns pass through as
    strings. Without a schema, all types are inferred in an extra pass. An empty field is null,
    while a quoted empty field is an empty string.

    A large file can be split across tasks only if no field contains line breaks. If a schema is
    given and ``line_breaks`` is None, :func:`find_splittable_files` detects this per file.

    A malformed record fails the job. Use :func:`read_csv_with_errors` to quarantine it instead.
    """
    if schema_ddl is None:
        reader = _build_csv_reader(spark, line_breaks is not False)
        return reader.csv(path, inferSchema=True, mode="FAILFAST")
    raise_error = F.raise_error(
        F.concat(F.lit("malformed CSV record: "), F.to_json(PARSE_ERROR_COLUMN))
    )
    parsed_df = read_csv_with_errors(spark, path, schema_ddl, line_breaks)
    return parsed_df.filter(
        F.when(F.isnull(PARSE_ERROR_COLUMN), True).otherwise(raise_error)
    ).drop(PARSE_ERROR_COLUMN)


def read_csv_with_errors(
    spark: SparkSession, path: str, schema_ddl: str, line_breaks: bool | None = None
) -> DataFrame:
    """Read CSV like :func:`read_csv`, reporting parse errors in the ``PARSE_ERROR_COLUMN`` struct.

    The struct is null for a valid record. Its ``verdict`` is ``bad_shape`` if the record's field
    count differs from the header's, in which case all data columns are null. Otherwise it is
    ``bad_<column>`` for the first declared column that fails to cast, or is empty despite being
    ``NOT NULL``. Invalid values become null. The struct also contains that field's ``bad_value``,
    the ``record`` as CSV text, and the source ``file``.
    """
    header_schema = _build_csv_reader(spark, line_breaks is not False).csv(path).schema
    schema = StructType.fromDDL(schema_ddl)
    if missing := sorted(set(schema.names) - set(header_schema.names)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    raw_cols = {name: F.col(f"`{name}`") for name in header_schema.names}
    raw_df = _read_raw_records(spark, path, header_schema, line_breaks)

    typed_cols = {
        **raw_cols,
        **{
            field.name: _try_cast_field(raw_cols[field.name], field) for field in schema
        },
    }
    first_error = F.when(
        F.isnotnull("_misshapen"), F.array(F.lit("bad_shape"), F.lit(None))
    )
    for field in schema:
        raw_value = F.nullif(raw_cols[field.name], F.lit(""))
        is_invalid = F.isnull(typed_cols[field.name]) & (
            F.isnotnull(raw_value) | F.lit(not field.nullable)
        )
        first_error = first_error.when(
            is_invalid, F.array(F.lit(f"bad_{field.name}"), raw_value)
        )
    record_csv = F.to_csv(F.struct(*raw_cols.values()), _CSV_OPTIONS)
    error_struct = F.struct(
        F.col(PARSE_ERROR_COLUMN)[0].alias("verdict"),
        F.col(PARSE_ERROR_COLUMN)[1].alias("bad_value"),
        F.coalesce(F.btrim("_misshapen", F.lit("\r\n")), record_csv).alias("record"),
        F.col("_file").alias("file"),
    )
    return with_column_once(raw_df, PARSE_ERROR_COLUMN, first_error).select(
        *[
            F.when(F.isnull("_misshapen"), value).alias(name)
            for name, value in typed_cols.items()
        ],
        F.when(F.isnotnull(PARSE_ERROR_COLUMN), error_struct).alias(PARSE_ERROR_COLUMN),
    )


def find_splittable_files(spark: SparkSession, path: str) -> list[str]:
    """Return the CSV files that exceed one partition and have exactly one record per line.

    Only the large files are scanned, in one parallel pass. Files with an ambiguous line or mixed
    line endings are excluded, so that splitting never changes how a record is parsed.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    if estimated_bytes(lines_df) <= max_partition_bytes(spark):
        return []
    is_record = F.col("value").rlike(_CSV_RECORD_PATTERN)
    ends_with_cr = F.col("value").endswith("\r")
    is_splittable = F.bool_and(is_record) & (F.min(ends_with_cr) == F.max(ends_with_cr))
    large_df = lines_df.filter(
        F.col("_metadata.file_size") > max_partition_bytes(spark)
    )
    files_df = large_df.groupBy(F.expr(f"{FILE_PATH_EXPR} AS file")).agg(
        is_splittable.alias("is_plain")
    )
    return [row.file for row in files_df.filter("is_plain").collect()]


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder in the format that :func:`read_csv` expects."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_landing_files(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    table: str,
    file_format: str,
) -> DataFrame:
    """Recursively read the files under ``folder`` as an input table, in batch or streaming mode.

    ``jsonl`` files contain one row per line. ``json`` is only supported for ``mark_pages``: each
    ``.json`` file is one raw feed response, with a hash of its path as ``page_id`` and its
    modification time as ``fetched_at``.
    """
    reader = reader.option("recursiveFileLookup", True)
    if file_format == "parquet":
        return reader.schema(INPUT_SCHEMAS[table]).parquet(folder)
    if file_format == "jsonl":
        json_reader = reader.schema(INPUT_SCHEMAS[table]).options(**JSON_LINES_OPTIONS)
        return json_reader.json(folder, mode="FAILFAST")
    if (file_format, table) != ("json", "mark_pages"):
        raise ValueError(f"{table} cannot be read from {file_format} files")
    files_df = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.json"
    )
    return files_df.select(
        F.xxhash64("path").alias("page_id"),
        instant_to_ntz("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )


def write_partitioned(
    df: DataFrame, path: str, column: str, save_mode: str = "errorifexists"
) -> None:
    """Write a Parquet dataset partitioned by ``column``.

    Rows are range-partitioned, so a rare value produces one file and a skewed value is spread
    across tasks. ``save_mode`` is a Spark save mode. ``"overwrite"`` replaces the entire dataset,
    including partitions absent from ``df``. A folder with unrelated content is rejected.
    """
    unexpected = [
        name
        for name in HadoopFolder(df.sparkSession, path).names()
        if not name.startswith((f"{column}=", "_SUCCESS", "_temporary"))
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not a dataset split by {column}: it holds {unexpected[0]}"
        )
    (
        df.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(fixed_partition_count(df.sparkSession), column, "_row")
        .drop("_row")
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode=save_mode, partitionBy=column)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by :func:`write_partitioned`, with columns in ``schema`` order."""
    # Limit partition discovery parallelism, or Spark would start one listing task per subfolder.
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": fixed_partition_count(
            spark
        )
    }
    with changed_settings(spark, conf):
        df = spark.read.schema(schema).parquet(path)
    return df.selectExpr(*[f"`{name}`" for name in schema.names])


def _read_raw_records(
    spark: SparkSession, path: str, header_schema: StructType, line_breaks: bool | None
) -> DataFrame:
    """Read fields as strings, adding the source ``_file`` and corrupt records in ``_misshapen``."""
    if line_breaks is None:
        multiline_df = _read_raw_records(spark, path, header_schema, line_breaks=True)
        if not (splittable_files := find_splittable_files(spark, path)):
            return multiline_df
        single_line_df = _read_raw_records(
            spark, path, header_schema, line_breaks=False
        )
        is_splittable = F.col("_file").isin(splittable_files)
        return multiline_df.filter(~is_splittable).union(
            single_line_df.filter(is_splittable)
        )
    # All fields are read as strings, so only a wrong field count marks a record as corrupt.
    schema = StructType(list(header_schema)).add("_misshapen", "string")
    reader = _build_csv_reader(spark, line_breaks)
    raw_df = reader.csv(
        path, schema, enforceSchema=False, columnNameOfCorruptRecord="_misshapen"
    )
    return raw_df.selectExpr("*", f"{FILE_PATH_EXPR} AS _file")


def _build_csv_reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    # Spark reads any field equal to nullValue as null, so use a sentinel that is not in the data.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=line_breaks, nullValue=uuid.uuid4().hex
    )


def _try_cast_field(raw_value: Column, field: StructField) -> Column:
    """Cast a string column to the type of ``field``, returning null for invalid values."""
    value = raw_value.try_cast(field.dataType)
    is_fractional = isinstance(field.dataType, FractionalType)
    return F.when(raw_value.rlike(_FLOAT_PATTERN), value) if is_fractional else value
