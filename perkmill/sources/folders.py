"""Folder utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from perkmill.session import is_local

_run_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


class HadoopFolder:
    """A minimal wrapper around the Hadoop FileSystem API for folder operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def full_path(self) -> str:
        """Return the qualified path, independent of working directory and default file system."""
        return self._files.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def create_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its URI. Fail if the file already exists."""
        stream = self._files.create(self._hadoop_path(f"{self.path}/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.uri()}/{name}"

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._hadoop_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self._create_child(prefix)
        self._files.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        path = self._create_child(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)

    def move_to(self, path: str) -> None:
        """Rename the folder to ``path``, which must not exist yet."""
        target = self._hadoop_path(path)
        if self._files.exists(target):
            raise FileExistsError(path)
        if not self._files.rename(self._location, target):
            raise OSError(f"could not move {self.path} to {path}")
        self.path, self._location = path, target

    def _create_child(self, prefix: str) -> str:
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._hadoop_path(path))
        return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors.

    Its contents are deleted when the enclosing :func:`scratch_scope` or the application exits.
    """
    return f"{_scope_folder.get() or get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


class OwnedFolder(HadoopFolder):
    """A uniquely named folder that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)


class ScratchFolder(OwnedFolder):
    """A new scratch folder that its creator can delete before automatic cleanup."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, _scope_folder.get() or get_run_folder(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch folders on exit. Results must be written out before then."""
    with HadoopFolder(spark, get_run_folder(spark)).temporary_child("scope") as path:
        token = _scope_folder.set(path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's folder under the shared checkpoint directory.

    Only a local session may leave the checkpoint directory unset.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    key = (spark.conf.get("spark.app.id"), root or f"file://{tempfile.gettempdir()}")
    if key not in _run_folders:
        _run_folders[key] = HadoopFolder(spark, key[1]).create_temporary_child(
            "perkmill"
        )
    return _run_folders[key]
