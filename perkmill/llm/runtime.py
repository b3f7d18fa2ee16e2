"""Cluster helpers for the corpus operators: code distribution and shared storage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import perkmill
from perkmill.llm.tasks.arrays import TEXT_BATCH_BYTES
from perkmill.plans.lineage import LoopState, materialize
from perkmill.session import changed_settings
from perkmill.sources.folders import HadoopFolder, get_run_folder, new_scratch_path

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # With full documents, default-sized Arrow batches use tens of megabytes of off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": TEXT_BATCH_BYTES,
}

_TEXT_READ_SETTINGS = {
    # The default batch of 4,096 rows can take gigabytes when documents are long.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Each vectored read thread retains an off-heap buffer the size of the column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in every Python worker, once per application.

    Imported code, unlike code pickled with a task, keeps its caches across tasks.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(perkmill.__file__).parent
    # If it is not a directory, the package is a --py-files archive that executors already have.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = HadoopFolder(spark, get_run_folder(spark))
        sc.addPyFile(folder.create_file("perkmill-tasks.zip", zip_buffer.getvalue()))
    _shipped_app_ids.add(sc.applicationId)


def text_read_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings for low-memory document scans, excluding any the user has already set."""
    return {
        key: value
        for key, value in _TEXT_READ_SETTINGS.items()
        if not (
            spark.conf.get(key, None) or spark.conf.get(f"spark.hadoop.{key}", None)
        )
    }


def tune_text_reads(spark: SparkSession) -> None:
    """Apply :func:`text_read_settings` session-wide so that lazily executed plans pick them up."""
    for key, value in text_read_settings(spark).items():
        spark.conf.set(key, value)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage, clean up their shuffle files and read the result back."""
    with changed_settings(rows.sparkSession, _WRITE_SETTINGS):
        return materialize(rows, label)


def store_next_state(rows: DataFrame, state: LoopState) -> DataFrame:
    """Materialize ``rows`` like :func:`store` and delete the previous table held by ``state``."""
    with changed_settings(rows.sparkSession, _WRITE_SETTINGS):
        return state.store(rows)


def store_in_batches(
    spark: SparkSession,
    build_batch: Callable[[int], DataFrame],
    n_batches: int,
    label: str,
) -> DataFrame:
    """Materialize a table like :func:`store`, computing it in one or more numbered batches.

    Batches run sequentially, so only one batch's shuffle files are on disk at a time.
    """
    path = new_scratch_path(spark, label)
    with changed_settings(spark, _WRITE_SETTINGS):
        for rows in map(build_batch, range(n_batches)):
            rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def commit_manifest(manifest: DataFrame, path: str) -> None:
    """Run the file-writing tasks and save a manifest of the files from successful attempts."""
    with changed_settings(manifest.sparkSession, _WRITE_SETTINGS):
        manifest.write.parquet(f"{path}/manifest")


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a task output directory and return its full URI. Raise if it is not empty."""
    folder = HadoopFolder(spark, path)
    if folder.names():
        raise FileExistsError(path)
    folder.create()
    return folder.uri()
