"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, as deltas from the block's minimum. The deltas are bit-packed at a width that
fits most of them, and the high bits of the rest are stored in an exception list. Block layout in bytes, little-endian:

==================  ============================================================================
4                   minimum value
1, 1, 1             bit width; exception count; number of high bytes per exception
16 * width          bit planes, lowest first: bit ``i`` of a plane belongs to value ``i``
1 + high bytes      for each exception: its index in the block, then its high bits
==================  ============================================================================

The last block is padded with its last value. Each block can be decoded independently given its start offset.
"""

from __future__ import annotations

import math

import numpy as np

from kerbside.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_VALUES = 128
_PLANE_BYTES = BLOCK_VALUES // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. Each block's bit width fits ``percentile`` per cent of its values."""
    blocks = np.pad(values, (0, -len(values) % BLOCK_VALUES), mode="edge").reshape(
        -1, BLOCK_VALUES
    )
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = minimum = sorted_blocks[:, 0]
    headers["width"] = width = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_VALUES * percentile / 100) - 1] - minimum
    )
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - minimum) - width + 7
    ) // 8
    deltas = (blocks - minimum[:, None]).astype("<u4", copy=False)
    block, position = np.nonzero(deltas > ((1 << width) - 1).astype(np.uint32)[:, None])
    headers["exceptions"] = np.bincount(block, minlength=len(blocks))

    offsets = lengths_to_offsets(
        _exceptions_offset(headers) + headers["exceptions"] * _exception_size(headers)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    _unaligned_record_view(data, _HEADER_DTYPE)[starts] = headers
    planes = _unaligned_record_view(data, np.dtype(f"V{_PLANE_BYTES}"))
    for bit in range(width.max(initial=0)):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        packed = np.packbits((byte & 1 << bit % 8).ravel(), bitorder="little").view(
            planes.dtype
        )
        planes[starts[width > bit] + _HEADER_DTYPE.itemsize + bit * _PLANE_BYTES] = (
            packed[width > bit]
        )

    _, entry_offsets = _locate_exception_entries(headers, starts)
    data[entry_offsets], high_bits = position, deltas[block, position] >> width[block]
    for byte in range(4):
        has_byte = headers["high_bytes"][block] > byte
        data[entry_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` and return their concatenated values."""
    headers = _unaligned_record_view(data, _HEADER_DTYPE)[starts]
    planes = _unaligned_record_view(data, np.dtype(f"V{_PLANE_BYTES}"))
    width = headers["width"]
    values = np.repeat(headers["minimum"], BLOCK_VALUES)
    for low_bit in range(0, width.max(initial=0), 8):
        byte = np.zeros(len(values), np.uint8)
        for bit in range(low_bit, low_bit + 8):
            packed = np.zeros(len(starts), planes.dtype)
            packed[width > bit] = planes[
                starts[width > bit] + _HEADER_DTYPE.itemsize + bit * _PLANE_BYTES
            ]
            byte |= np.unpackbits(packed.view(np.uint8), bitorder="little") * np.uint8(
                1 << bit % 8
            )
        values += byte.astype(np.uint32) << low_bit

    block, entry_offsets = _locate_exception_entries(headers, starts)
    high_bits = np.zeros(len(entry_offsets), np.uint32)
    for byte in range(4):
        has_byte = headers["high_bytes"][block] > byte
        high_bits[has_byte] |= (
            data[entry_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    values[block * BLOCK_VALUES + data[entry_offsets]] += high_bits << width[block]
    return values


def _locate_exception_entries(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    block = np.repeat(np.arange(len(headers)), headers["exceptions"])
    entry_index = concat_ranges(np.zeros(len(headers), np.int64), headers["exceptions"])
    return (
        block,
        (starts + _exceptions_offset(headers))[block]
        + entry_index * _exception_size(headers)[block],
    )


def _exceptions_offset(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + _PLANE_BYTES * headers["width"].astype(np.int64)


def _exception_size(headers: np.ndarray) -> np.ndarray:
    return 1 + headers["high_bytes"].astype(np.int64)


def _unaligned_record_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view whose item ``n`` is the record at byte offset ``n``."""
    return np.ndarray(max(0, len(data) - dtype.itemsize + 1), dtype, data, strides=(1,))


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.int64)
