"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids (Zukowski et al., ICDE 2006).

A block holds 128 ids. All numbers are little-endian.

    4 bytes           the block's minimum, subtracted from every id to give its delta
    1 byte            width: the bit width that fits 90% of the deltas
    1 byte            the number of exceptions (deltas that need more bits)
    1 byte            the size in bytes of each exception's high bits
    16 * width bytes  the bit-packed low bits of all deltas
    per exception     its position in the block (1 byte) and its high bits
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from perkmill.llm.tasks.arrays import sizes_to_offsets

BLOCK_SIZE = 128
PACKED_FRACTION = 0.9

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("patches", "u1"), ("patch_bytes", "u1")]
)


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode full blocks of ids and return the encoded bytes and the block offsets."""
    blocks = ids.reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    headers["width"] = _bit_length(
        sorted_deltas[:, math.ceil(PACKED_FRACTION * BLOCK_SIZE) - 1]
    )
    headers["patch_bytes"] = (
        _bit_length(sorted_deltas[:, -1]) - headers["width"] + 7
    ) // 8
    masks = ((1 << headers["width"].astype(np.int64)) - 1).astype(np.uint32)[:, None]
    patch_blocks, patch_positions = np.divmod(
        np.flatnonzero(deltas > masks), BLOCK_SIZE
    )
    headers["patches"] = np.bincount(patch_blocks, minlength=len(blocks))

    offsets = sizes_to_offsets(_patch_offset(headers, headers["patches"]))
    data = np.zeros(offsets[-1], np.uint8)
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[offsets[:-1]] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width, block_indices in _group_by_bit_width(headers):
        packed = _pack_bits(deltas[block_indices] & masks[block_indices], width)
        _sliding_windows(data, packed.shape[1])[
            offsets[block_indices] + _HEADER_DTYPE.itemsize
        ] = packed

    high_bits = deltas[patch_blocks, patch_positions] >> headers["width"][patch_blocks]
    _, starts = _locate_patches(headers, offsets)
    data[starts] = patch_positions
    for byte in range(headers["patch_bytes"].max()):
        has_byte = headers["patch_bytes"][patch_blocks] > byte
        data[starts[has_byte] + 1 + byte] = (high_bits[has_byte] >> 8 * byte) & 0xFF
    return data, offsets


def decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``offsets`` in ``data`` into a flat array of ids."""
    headers = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[offsets[:-1]]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    blocks = np.zeros((len(headers), BLOCK_SIZE), "<u4")
    for width, block_indices in _group_by_bit_width(headers):
        packed = _sliding_windows(data, width * BLOCK_SIZE // 8)[
            offsets[block_indices] + _HEADER_DTYPE.itemsize
        ]
        blocks[block_indices] = _unpack_bits(packed, width)

    patch_blocks, starts = _locate_patches(headers, offsets)
    high_bits = np.zeros(len(patch_blocks), np.uint32)
    for byte in range(headers["patch_bytes"].max()):
        has_byte = headers["patch_bytes"][patch_blocks] > byte
        high_bits[has_byte] |= (
            data[starts[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[patch_blocks, data[starts]] |= high_bits << headers["width"][patch_blocks]
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _patch_offset(headers: np.ndarray, patch_indices: np.ndarray) -> np.ndarray:
    """Return the byte offset of each given exception within its block."""
    packed_bytes = headers["width"].astype(np.int64) * (BLOCK_SIZE // 8)
    return (
        _HEADER_DTYPE.itemsize
        + packed_bytes
        + patch_indices * (headers["patch_bytes"].astype(np.int64) + 1)
    )


def _locate_patches(
    headers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and absolute byte offset of every exception."""
    patch_blocks = np.repeat(np.arange(len(headers)), headers["patches"])
    patch_indices = (
        np.arange(len(patch_blocks))
        - sizes_to_offsets(headers["patches"])[patch_blocks]
    )
    return patch_blocks, offsets[patch_blocks] + _patch_offset(
        headers.take(patch_blocks), patch_indices
    )


def _group_by_bit_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    widths = headers["width"]
    distinct_widths = np.unique(widths[widths > 0]).tolist()
    return [(width, np.flatnonzero(widths == width)) for width in distinct_widths]


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack each group of 32 values into ``width`` 32-bit words."""
    values = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    words = np.zeros((width, values.shape[1]), "<u4")
    for position, column in enumerate(values):
        word, shift = divmod(position * width, 32)
        words[word] |= column << shift
        if shift + width > 32:
            words[word + 1] |= column >> 32 - shift
    return words.T.copy().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    values = np.empty((32, words.shape[1]), np.uint32)
    for position in range(32):
        word, shift = divmod(position * width, 32)
        values[position] = words[word] >> shift
        if shift + width > 32:
            values[position] |= words[word + 1] << 32 - shift
    values &= 2**width - 1
    return values.T.reshape(len(packed), BLOCK_SIZE)


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row i holds the ``length`` bytes starting at offset i."""
    return sliding_window_view(data, length, writeable=data.flags.writeable)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
