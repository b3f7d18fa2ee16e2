"""Files in a shared folder, as a task sees them."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def unique_file_name(suffix: str) -> str:
    """A file name of this attempt's own, so that retried tasks never write over each other."""
    return f"{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file to write from front to back."""
    files, path = _resolve_filesystem(uri)
    return files.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file to read ranges from."""
    files, path = _resolve_filesystem(uri)
    return files.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
