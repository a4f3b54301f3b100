"""Helpers for converting between Arrow batches and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totalling at most ``max_size``; an oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right"),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer key so that no key spans two output tables."""
    pending, pending_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            pending.append(batch[:last_group_start])
        if pending and keys[-1] != pending_key:
            yield _drain_to_table(pending)
        pending.append(batch[last_group_start:])
        pending_key = keys[-1]
    if pending:
        yield _drain_to_table(pending)


def _drain_to_table(batches: list[pa.RecordBatch]) -> pa.Table:
    """Build a table and clear ``batches``, so they are freed as soon as the table is released."""
    table = pa.Table.from_batches(batches)
    batches.clear()
    return table


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def mask_prefix_bytes(windows: np.ndarray, num_bytes: int) -> np.ndarray:
    """Keep the first ``num_bytes`` (at most eight) of each value from ``sliding_uint64_view``."""
    return windows if num_bytes >= 8 else windows & np.uint64(256**num_bytes - 1)


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one Arrow binary value."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def binary_to_matrix(values: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert fixed-width binary values to a byte matrix with one row per value."""
    return get_bytes_and_offsets(values.combine_chunks())[0].reshape(len(values), width)
