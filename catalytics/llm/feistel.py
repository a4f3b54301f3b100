"""A keyed permutation of 0..size-1 that each task can evaluate independently for any index.

A Feistel network permutes the smallest even number of bits that can represent all indices.
Out-of-range values are permuted again until they are in range (cycle walking; Black and Rogaway,
2002). The result is suitable for shuffling, but is not cryptographically secure.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from catalytics.llm.arrays import hash_uint64

_NUM_ROUNDS = 6


def permute(
    index: np.ndarray, size: np.ndarray | int, key: np.ndarray | int
) -> np.ndarray:
    """Return the permuted position of each index. ``size`` and ``key`` may vary per index."""
    position, size, key = (
        arr.astype(np.uint64) for arr in np.broadcast_arrays(index, size, key)
    )
    if (position >= size).any():
        raise ValueError("an index lies outside the range that is permuted")
    half_bits = ((np.frexp(size - 1)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(position))
    while len(pending):
        position[pending] = _apply_feistel_network(
            position[pending], half_bits[pending], key[pending]
        )
        pending = pending[position[pending] >= size[pending]]
    return position.astype(np.int64)


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Apply ``permute`` to columns of type long."""

    @F.pandas_udf("long")
    def feistel(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return feistel.asNondeterministic()(index, size, key)


def _apply_feistel_network(
    value: np.ndarray, half_bits: np.ndarray, key: np.ndarray
) -> np.ndarray:
    mask = (np.uint64(1) << half_bits) - 1
    left, right = value >> half_bits, value & mask
    for _ in range(_NUM_ROUNDS):
        key = hash_uint64(key)
        left, right = right, left ^ (hash_uint64(right ^ key) & mask)
    return left << half_bits | right
