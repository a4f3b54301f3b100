"""Array-based decision trees with vectorised traversal over batches of rows.

Nodes are stored in level order. ``left`` is the left child's index, or 0 for a leaf, and the right
child is at ``left + 1``. Rows are encoded as one *cell* per feature: the byte ``2 * bin + is_hit``.

The top levels have few nodes, so their splits use bitmaps to process 64 rows per word. Deeper
levels use per-row node lookups.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32

# Range of level counts for which bitmaps pay off. Each extra level doubles the bitmap work.
MIN_BIT_LEVELS, MAX_BIT_LEVELS = 3, 7

NODE_DTYPE = np.dtype(
    [
        ("left", "<i4"),
        ("feature", "u1"),
        ("bin", "u1"),
        ("draws", "<i8"),
        ("hits", "<i8"),
    ]
)

# (splits per bitmap level, nodes reached after those levels, packed nodes, remaining levels).
# A plain tuple, so it can be broadcast without a class definition on the executors.
TraversalPlan = tuple[list[np.ndarray], np.ndarray, np.ndarray, int]


def bin_features(
    features: Sequence[pa.Array], bin_edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Encode features as cells with the hit bit unset. Edge k is bin k's inclusive upper bound."""
    values = (column.to_numpy(zero_copy_only=False) for column in features)
    return 2 * np.stack(list(map(np.searchsorted, bin_edges, values)), axis=1).astype(
        np.uint8
    )


def get_level_end_offsets(tree: np.ndarray) -> list[int]:
    """Return the cumulative node count at each depth."""
    offsets = [1]
    while offsets[-1] < len(tree):
        offsets.append(1 + 2 * np.count_nonzero(tree["left"][: offsets[-1]]))
    return offsets


def cut_back(tree: np.ndarray, depth: int) -> np.ndarray:
    """Return a copy of the tree pruned to ``depth``."""
    pruned = tree[: get_level_end_offsets(tree)[: depth + 1][-1]].copy()
    pruned[["left", "feature", "bin"]][pruned["left"] >= len(pruned)] = 0
    return pruned


def pack_nodes(tree: np.ndarray) -> np.ndarray:
    """Pack each node into one integer so that a traversal step needs a single node lookup.

    From high bits to low, the fields are the feature, the left child, and a byte that carries into
    the child index when a cell above the split threshold is added. A leaf points to itself.
    """
    left, feature, split_bin = (
        tree[name].astype(np.int64) for name in ("left", "feature", "bin")
    )
    packed_splits = feature << 40 | left << 8 | 254 - 2 * split_bin
    return np.where(left > 0, packed_splits, np.arange(len(tree)) << 8)


def build_split_bitmaps(cells: np.ndarray) -> np.ndarray:
    """Build one bitmap per feature and bin, marking the rows of ``cells`` above that bin."""
    columns = np.zeros((cells.shape[1], -(-len(cells) // 64) * 64), np.uint8)
    columns[:, : len(cells)] = cells.T
    bitmaps = np.zeros((len(columns), BINS, columns.shape[1] // 64), np.uint64)
    for size in (1 << bit for bit in range(BINS.bit_length() - 1)):
        # Bit-sliced comparison: the higher bit takes precedence, and lower bits break ties.
        bit_plane = np.packbits(columns & 2 * size, axis=1).view(np.uint64)[:, None]
        np.bitwise_and(bitmaps[:, :size], bit_plane, out=bitmaps[:, size : 2 * size])
        bitmaps[:, :size] |= bit_plane
    return bitmaps.reshape(len(columns) * BINS, -1)


def build_traversal_plan(packed_nodes: np.ndarray, depth: int) -> TraversalPlan:
    """Build a traversal plan for the first ``depth`` levels of a tree encoded by ``pack_nodes``."""
    bit_levels = min(depth, MAX_BIT_LEVELS) if depth >= MIN_BIT_LEVELS else 0
    top_splits, frontier = [], np.zeros(1, np.int64)
    for _ in range(bit_levels):
        nodes = packed_nodes[frontier]
        left = nodes >> 8 & 0xFFFFFFFF
        overflow = nodes & 0xFF
        # Leaves split on the last bin, so no row goes right.
        top_splits.append(
            (nodes >> 40) * BINS + np.minimum(127 - overflow // 2, BINS - 1)
        )
        frontier = np.concatenate([left, left + (overflow > 0)])
    return top_splits, frontier, packed_nodes, depth - bit_levels


def traverse_tree(
    plan: TraversalPlan,
    cells: np.ndarray,
    bitmaps: np.ndarray | None,
    row_indices: np.ndarray,
    row_offsets: np.ndarray,
) -> np.ndarray:
    """Return the node reached by each selected row, whose cells start at ``row_offsets``.

    Plans with at least ``MIN_BIT_LEVELS`` levels also require ``build_split_bitmaps(cells)``.
    """
    top_splits, frontier, packed_nodes, remaining_levels = plan
    if top_splits:
        nodes = frontier.take(
            _compute_path_bits(top_splits, bitmaps).take(row_indices, mode="wrap"),
            mode="wrap",
        )
    else:
        nodes = np.zeros(len(row_indices), np.int64)
    for _ in range(remaining_levels):
        nodes = packed_nodes.take(nodes, mode="wrap")
        cell_indices = nodes >> 40
        cell_indices += row_offsets
        nodes += cells.take(cell_indices, mode="wrap")
        nodes >>= 8
        nodes &= 0xFFFFFFFF
    return nodes


def _compute_path_bits(
    top_splits: Sequence[np.ndarray], bitmaps: np.ndarray
) -> np.ndarray:
    """Return one byte per row, with bit k set if the row goes right at depth k."""
    node_masks = np.empty((1 << len(top_splits), bitmaps.shape[1]), np.uint64)
    node_masks[0] = ~np.uint64(0)
    path_bits = np.zeros(64 * bitmaps.shape[1], np.uint8)
    for splits in top_splits:
        left = node_masks[: len(splits)]
        right = node_masks[len(splits) : 2 * len(splits)]
        bitmaps.take(splits, axis=0, out=right, mode="wrap")
        right &= left
        if splits is not top_splits[-1]:
            left ^= right
        path_bits |= np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8)) * len(
            splits
        )
    return path_bits


def compute_feature_importances(tree: np.ndarray, num_features: int) -> np.ndarray:
    """Return each feature's normalised Gini importance, or all zeros if the tree has no splits."""
    impurity = tree["hits"] * (1 - tree["hits"] / tree["draws"].clip(1))
    internal_nodes = np.flatnonzero(tree["left"])
    left = tree["left"][internal_nodes]
    decrease = impurity[internal_nodes] - impurity[left] - impurity[left + 1]
    return np.bincount(
        tree["feature"][internal_nodes], decrease.clip(0), num_features
    ) / (decrease.sum() or 1)
