"""Patched frame-of-reference (PFOR) blocks of 256 unsigned 32-bit integers (Zukowski et al., ICDE 2006).

A block consists of its header, the low `width` bits of each value's delta from `base` (least significant bit first),
one byte for each exception's position, and `high_bytes` bytes for each exception's remaining high bits.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rowferry.llm.arrays import sizes_to_offsets, segment_indices

BLOCK = 256
HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode full blocks, returning the bytes and block sizes. Bit widths fit `percentile` percent of each block."""
    blocks = values.astype("<u4", copy=False).reshape(-1, BLOCK)
    headers = np.zeros(len(blocks), HEADER)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    rank = int(np.ceil(BLOCK * percentile / 100)) - 1
    headers["width"] = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    sizes = _exception_offsets(headers) + headers["exceptions"] * (
        headers["high_bytes"].astype(np.int64) + 1
    )
    starts = sizes_to_offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)
    _sliding_windows(data, HEADER.itemsize)[starts] = headers.view(np.uint8).reshape(
        len(blocks), -1
    )
    for width, indices in _group_by_width(headers):
        bits = np.unpackbits(deltas[indices].view(np.uint8), bitorder="little").reshape(
            -1, 32
        )
        packed = np.packbits(bits[:, :width], bitorder="little").reshape(
            len(indices), -1
        )
        _sliding_windows(data, packed.shape[1])[
            starts[indices] + HEADER.itemsize
        ] = packed

    block, position = np.nonzero(high_bits)
    position_offsets, exception, byte, byte_offsets = _exception_layout(headers, starts)
    data[position_offsets] = position
    data[byte_offsets] = (high_bits[block, position][exception] >> 8 * byte) & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets `starts` into a flat array of values."""
    headers = _sliding_windows(data, HEADER.itemsize)[starts].view(HEADER).ravel()
    values = np.zeros((len(starts), BLOCK), np.uint32)
    for width, indices in _group_by_width(headers):
        packed = _sliding_windows(data, BLOCK * width // 8)[
            starts[indices] + HEADER.itemsize
        ]
        bits = np.zeros((len(indices) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        values[indices] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK)
        )

    block = np.repeat(np.arange(len(starts)), headers["exceptions"])
    position_offsets, exception, byte, byte_offsets = _exception_layout(headers, starts)
    high_bits = np.bincount(
        exception, data[byte_offsets] << 8 * byte, len(block)
    ).astype(np.uint32)
    values[block, data[position_offsets]] |= high_bits << headers["width"][block]
    return (values + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _group_by_width(headers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for width in np.setdiff1d(headers["width"], 0).tolist():
        yield width, np.flatnonzero(headers["width"] == width)


def _exception_offsets(headers: np.ndarray) -> np.ndarray:
    return HEADER.itemsize + headers["width"].astype(np.int64) * (BLOCK // 8)


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the offset of each position byte, then the exception index, significance and offset of each high byte."""
    counts = headers["exceptions"].astype(np.int64)
    block, ordinal = segment_indices(counts)
    offsets = (starts + _exception_offsets(headers))[block]
    high_bytes = headers["high_bytes"][block]
    exception, byte = segment_indices(high_bytes)
    return (
        offsets + ordinal,
        exception,
        byte,
        (offsets + counts[block] + ordinal * high_bytes)[exception] + byte,
    )
