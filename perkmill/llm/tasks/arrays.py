"""Conversions between Arrow columns and flat NumPy arrays that avoid per-row copies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BATCH_BYTES = 4 * 2**20


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        _configure_memory_pool()
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in spans(sizes, target_bytes):
            yield batch.slice(start, end - start)


def spans(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges that exceed ``target_size`` by at most their last item."""
    return pairwise(
        find_run_boundaries(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def starts_run(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(starts_run(*columns)), len(columns[0]))


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element holding the raw bytes of each range of ``values``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binaries(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column built by :func:`to_binaries` into a single flat array."""
    return np.frombuffer(
        b"".join(byte_view(chunk)[0] for chunk in column.chunks), dtype
    )


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _configure_memory_pool() -> None:
    """Use one allocator for Arrow and NumPy to retain less memory; workers share an executor limit."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
