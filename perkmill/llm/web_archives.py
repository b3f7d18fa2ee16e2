"""Write web pages to ZIP-packaged WARC archives and read them by byte range without extraction.

The index and the records are read in separate steps, so callers can filter the index to fetch only
the records they need, and multiple tasks can read one large archive in parallel.

The output directory contains the archives and a Parquet ``manifest`` that lists them. Each task
attempt uses unique file names and Spark commits the manifest, so orphaned files from failed
attempts are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from perkmill.llm.frames import attach
from perkmill.llm.runtime import commit_manifest, create_output_dir, ship_package, store
from perkmill.llm.tasks import warc
from perkmill.llm.tasks.arrays import find_run_boundaries
from perkmill.llm.tasks.storage import create_file, open_file, unique_file_name
from perkmill.plans.sizing import fixed_partition_count
from perkmill.plans.skew import skew_join
from perkmill.sources.folders import HadoopFolder

_INDEX_ENTRY_SCHEMA = pa.schema(
    {"archive": "string", "url": "string", "offset": "int64", "length": "int64"}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "record_id": "string",
        "original_id": "string",
        "payload_digest": "string",
        "payload": "binary",
    }
)

# Records that start in the same aligned byte range of an archive are fetched in a single read.
_READ_RANGE_BYTES = 2**21


def write_archives(
    pages: DataFrame,
    path: str,
    captured: datetime,
    revisit_from_bytes: int = 0,
    archive_bytes: int = 2**28,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest id is
    written as a response, and the rest as revisit records without a payload. Rows tied for that id
    are all responses, and null ids sort lowest. Null html is treated as empty. A null url is
    written as ``about:blank``, and characters invalid in a header are percent-encoded. ``captured``
    is in UTC. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    ship_package(spark)
    output_dir = create_output_dir(spark, path)
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    duplicate_digests = (
        hashed_pages.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    records = attach(
        hashed_pages, store(duplicate_digests, "originals"), ["digest"]
    ).withColumn(
        "is_revisit",
        F.expr("original IS NOT NULL AND page_id IS DISTINCT FROM original"),
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iter = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_row in row_iter:
            file_name = unique_file_name(".wacz")
            with create_file(f"{output_dir}/{file_name}") as file:
                warc.write_package(
                    file, chain([first_row], row_iter), captured, archive_bytes
                )
            yield pa.record_batch({"file": [file_name]})

    commit_manifest(records.mapInArrow(write_partition, "file string"), path)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the URI of each ``archive`` that :func:`write_archives` committed under ``path``."""
    manifest = spark.read.schema("file string").parquet(f"{path}/manifest")
    base_uri = F.lit(HadoopFolder(spark, path).uri())
    return manifest.select(F.concat_ws("/", base_uri, "file").alias("archive"))


def read_index(archives: DataFrame) -> DataFrame:
    """Read the index entry for each record: ``archive``, ``url``, ``offset`` and ``length``.

    Only the ZIP directories and indexes are read. A corrupt archive fails the job.
    """
    ship_package(archives.sparkSession)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with open_file(archive) as file:
                entries = [
                    {"archive": archive, **entry}
                    for entry in warc.read_index_entries(file)
                ]
            yield pa.RecordBatch.from_pylist(entries, _INDEX_ENTRY_SCHEMA)

    repartitioned = archives.select("archive").repartition(
        fixed_partition_count(archives.sparkSession)
    )
    return repartitioned.mapInArrow(
        read_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch the record for each :func:`read_index` entry, verifying response digests.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``payload_digest`` (Base32 SHA-1)
    and ``payload``. A revisit has no payload; its ``original_id`` references the record that does.
    """
    spark = entries.sparkSession
    ship_package(spark)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            archives, offsets, lengths = (
                np.asarray(column) for column in batch.columns
            )
            bounds = find_run_boundaries(archives, offsets // _READ_RANGE_BYTES)
            for start, end in zip(bounds, bounds[1:]):
                yield _read_record_range(
                    archives[start], offsets[start:end], lengths[start:end]
                )

    return (
        entries.select("archive", "offset", "length")
        .repartition(
            fixed_partition_count(spark),
            "archive",
            F.expr(f"offset DIV {_READ_RANGE_BYTES}"),
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(
    records: DataFrame, inherited_column: str = "payload"
) -> DataFrame:
    """Copy ``inherited_column`` to each revisit from its original response.

    ``refers_to`` is set to that response's page id. Both are null if it is not in ``records``.
    """
    materialized = store(records.drop("refers_to"), "records")
    responses = materialized.where("record_type != 'revisit'")
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        inherited_column,
    ).dropDuplicates(["original_id"])
    revisits = materialized.where("record_type = 'revisit'").drop(inherited_column)
    resolved = skew_join(revisits, originals, "original_id")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _read_record_range(
    archive: str, offsets: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    relative_offsets = offsets - offsets[0]
    with open_file(archive) as file:
        buffer = file.read_at((relative_offsets + lengths).max(), offsets[0])
    records = [
        warc.parse_record(buffer[start : start + length])
        for start, length in zip(relative_offsets, lengths)
    ]
    return pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
