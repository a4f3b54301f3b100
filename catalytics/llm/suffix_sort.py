"""Executor-side routines for suffix-array deduplication: suffix selection and per-bucket sorting."""

import numpy as np

from catalytics.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mask_prefix_bytes,
    concat_ranges,
    hash_uint64,
)

_POSITION_MASK = np.uint64(2**32 - 1)


def find_anchor_runs(
    data: np.ndarray, window_size: int, prefix_length: int
) -> tuple[np.ndarray, ...]:
    """Assign an anchor to every window of ``window_size`` bytes and group the windows by anchor.

    A window's anchor is its minimizer: the leftmost ``prefix_length``-byte substring with the lowest
    hash. It depends only on the window's content, so equal windows have the same anchor offset.
    Returns each anchor's position, the starts of its first and last windows, and its prefix hash.
    """
    words = sliding_uint64_view(data)
    positions = np.arange(len(data) - prefix_length + 1, dtype=np.uint64)
    minimizers = (
        mask_prefix_bytes(words[: len(positions)], prefix_length) * GOLDEN_RATIO_64
        & ~_POSITION_MASK
        | positions
    )
    n_covered = 1
    n_candidates = window_size - prefix_length + 1
    while step := min(n_covered, n_candidates - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    last_starts = np.append(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]), len(minimizers) - 1
    )
    anchors = (minimizers[last_starts] & _POSITION_MASK).astype(np.int64)
    hashes = np.zeros(len(anchors), np.uint64)
    for offset in range(0, prefix_length, 8):
        hashes = hash_uint64(
            hashes ^ mask_prefix_bytes(words[anchors + offset], prefix_length - offset)
        )
    return (
        anchors,
        np.append(0, last_starts[:-1] + 1),
        last_starts,
        hashes.view(np.int64),
    )


def matches_earlier_range(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Return whether each byte range equals the range that starts ``shifts`` bytes earlier."""
    words = sliding_uint64_view(data)
    is_equal = np.ones(len(starts), bool)
    step = int((stops - starts).min(initial=8))
    for offset in range(0, (stops - starts).max(initial=0), step):
        positions = np.minimum(starts + offset, stops - step)
        is_equal &= (
            mask_prefix_bytes(words[positions] ^ words[positions - shifts], step) == 0
        )
    return is_equal


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each partition is split three ways on its next eight bytes, and only rows equal to the pivot
    advance to the following eight. All unfinished partitions are split in one vectorized step.
    """
    padded = np.ascontiguousarray(np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8))))
    keys = padded.view(">u8").astype(np.uint64)
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start, size, depth = np.array([[0], [len(keys)], [0]])
    while (unfinished := (size > 1) & (depth < keys.shape[1])).any():
        start = start[unfinished]
        size = size[unfinished]
        depth = depth[unfinished]
        partition = np.repeat(np.arange(len(size)), size)
        positions = concat_ranges(start, size)
        rows = order[positions]
        key = keys[rows, depth[partition]]
        pivot = keys[order[start + rng.integers(size)], depth][partition]
        subpartition = 3 * partition + (key >= pivot) + (key > pivot)
        order[positions] = rows[np.argsort(subpartition, kind="stable")]
        subpartition_sizes = np.bincount(subpartition, minlength=3 * len(size)).reshape(
            -1, 3
        )
        start = (
            start[:, None] + subpartition_sizes.cumsum(axis=1) - subpartition_sizes
        ).ravel()
        size = subpartition_sizes.ravel()
        depth = (depth[:, None] + [0, 1, 0]).ravel()
    return order


class SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for a set of equal-length strings."""

    def __init__(self, strings: np.ndarray):
        order = multikey_quicksort(strings)
        self._rank = np.empty_like(order)
        self._rank[order] = np.arange(len(order))
        sorted_strings = strings[order]
        differs = np.pad(
            sorted_strings[1:] != sorted_strings[:-1],
            ((1, 0), (0, 1)),
            constant_values=True,
        )
        self._shared = differs.argmax(axis=1)

    def classes(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return ids for ``rows`` that are equal iff their first ``prefix_length`` bytes match."""
        return np.cumsum(self._shared < prefix_length)[self._rank[rows]]
