"""Reader and writer for token ID shard files. All numbers are little-endian.

blocks      concatenated token IDs of all documents, ``pfor``-encoded; the last block is padded
8 bytes     per block: its start offset; a final entry holds the last block's end offset
17 bytes    per document: its ID, an ID validity flag, and its cumulative token count
24 bytes    trailer: block count, document count, and magic bytes
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from perkmill.llm.tasks.arrays import spans, to_binaries
from perkmill.llm.tasks.pfor import BLOCK_SIZE, decode_blocks, encode_blocks

_MAGIC = b"PFORIDS1"
_TRAILER = struct.Struct("<QQ8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_IDS_PER_BATCH = 2**20


class ShardWriter:
    """Streams encoded blocks to a file, buffering the block and document indexes until the end."""

    def __init__(self, file: pa.NativeFile):
        self.n_tokens = 0
        self._file = file
        self._waiting = np.zeros(0, "<u4")
        self._block_offsets = [np.zeros(1, "<i8")]
        self._documents = [np.zeros(0, _DOCUMENT_DTYPE)]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token IDs and per-document offsets."""
        documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0)
        documents["has_id"] = doc_ids.is_valid()
        documents["end"] = self.n_tokens + offsets[1:]
        self._documents.append(documents)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Flush any partial block, then write the indexes and the trailer."""
        if len(self._waiting):
            pad_length = BLOCK_SIZE - len(self._waiting)
            self._write_blocks(np.pad(self._waiting, (0, pad_length), "minimum"))
        offsets = np.concatenate(self._block_offsets)
        documents = np.concatenate(self._documents)
        self._file.write(offsets.astype("<i8").tobytes() + documents.tobytes())
        self._file.write(_TRAILER.pack(len(offsets) - 1, len(documents), _MAGIC))

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), _IDS_PER_BATCH):
            encoded, offsets = encode_blocks(token_ids[start : start + _IDS_PER_BATCH])
            self._file.write(encoded)
            self._block_offsets.append(self._block_offsets[-1][-1] + offsets[1:])


class ShardReader:
    """Reads any range of token IDs by fetching only the blocks that contain it."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = max(0, file.size() - _TRAILER.size)
        trailer = file.read_at(_TRAILER.size, trailer_offset)
        if not trailer_offset or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        index_bytes = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_documents
        index = file.read_at(index_bytes, trailer_offset - index_bytes)
        self._block_offsets = np.frombuffer(index, "<i8", n_blocks + 1)
        self._documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, offset=self._block_offsets.nbytes
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in ``[start, end)``. Requires ``end > start``."""
        first_block, skip = divmod(start, BLOCK_SIZE)
        offsets = self._block_offsets[first_block : -(-end // BLOCK_SIZE) + 1]
        encoded = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(encoded, offsets - offsets[0])[skip : skip + end - start]

    def documents(self, shard_start: int) -> Iterator[pa.RecordBatch]:
        """Yield batches of documents and their token IDs, offsetting ``start`` by ``shard_start``."""
        bounds = np.append(0, self._documents["end"])
        for start, end in spans(np.diff(bounds), _IDS_PER_BATCH):
            entries = self._documents[start:end]
            offsets = bounds[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binaries(
                        self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )
