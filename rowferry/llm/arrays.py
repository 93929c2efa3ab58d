"""NumPy views of Arrow batches, for vectorised text processing in bounded memory."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def releasing_memory(task: Callable) -> Callable:
    """Wrap a task to release freed memory to the OS on completion, since idle workers live on during later stages."""

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if trim_heap := getattr(ctypes.pythonapi, "malloc_trim", None):
            trim_heap(0)

    return wrapper


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into balanced (start, end) ranges, each with a total weight of at most `limit` plus one row."""
    if len(weights):
        cumulative = np.cumsum(weights)
        splits = np.linspace(0, cumulative[-1], cumulative[-1] // limit + 2)[1:-1]
        yield from pairwise(
            np.unique(
                [0, *np.searchsorted(cumulative, splits) + 1, len(weights)]
            ).tolist()
        )


def text_slices(
    batches: Iterable[pa.RecordBatch],
    limit: int = SLICE_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with up to roughly `limit` bytes in the given string columns."""
    for batch in batches:
        for start, end in slices_by_weight(
            sum(pc.binary_length(batch[name]).to_numpy() for name in columns), limit
        ):
            yield batch.slice(start, end - start)


def utf8_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null strings."""
    large_strings = strings.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    if not len(large_strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets, starting at 0 and ending at the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment sizes."""
    segment = np.repeat(np.arange(len(sizes)), sizes)
    return segment, np.arange(len(segment)) - sizes_to_offsets(sizes)[segment]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_with_tags(hashes: np.ndarray, tags: np.ndarray | int) -> np.ndarray:
    """Hash each value together with a small integer, such as its position or a seed."""
    return mix64(
        hashes
        + (np.atleast_1d(tags).astype(np.uint64) + np.uint64(1)) * GOLDEN_RATIO_64
    )


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum `values` over each [start, end) range. Ranges may be empty, and sums of hashes wrap on overflow."""
    prefix_sums = np.cumsum(values)
    prefix_sums = np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])
    return prefix_sums[ends] - prefix_sums[starts]


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading one 8-byte word at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = hash_with_tags(
        words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)], sizes
    )
    long_idx = np.flatnonzero(sizes > 8)
    tail_word_counts = (sizes[long_idx] - 1) // 8
    segment, word_idx = segment_indices(tail_word_counts)
    offset = 8 * word_idx + 8
    tail = (
        words[starts[long_idx][segment] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[long_idx][segment] - offset, 8)]
    )
    bounds = sizes_to_offsets(tail_word_counts)
    hashes[long_idx] = mix64(hashes[long_idx]) + range_sums(
        hash_with_tags(tail, word_idx), bounds[:-1], bounds[1:]
    )
    return hashes
