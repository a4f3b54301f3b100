"""Level-wise tree training, with one aggregation over all training rows per level.

Rows are binned once and stored in blocks at one byte per value. At each level, every task builds
histograms of its blocks' samples by node, feature, bin and class. Spark groups the histograms by
tree and node range, and the executors merge them and select splits. Only the splits are collected.

No state is stored per row and tree: bootstrap weights are derived from the block id and the seed.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.models.trees import (
    BINS,
    MIN_BIT_LEVELS,
    NODE_DTYPE,
    traverse_tree,
    build_traversal_plan,
    pack_nodes,
    build_split_bitmaps,
    bin_features,
)
from catalytics.schema import MODEL_FEATURES
from catalytics.sources.scratch import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a block fits in the CPU cache.
ROWS_PER_BLOCK = 25_000

# Each task shuffles one histogram per tree node regardless of its row count, so avoid tiny tasks.
# Building the histograms takes 70 bytes of memory per row.
MIN_TASK_ROWS, MAX_TASK_ROWS = 125_000, 4_000_000

NODES_PER_GROUP = 1024

# Split selection is far cheaper than building histograms; each task costs a Python call per level.
COUNTERS_PER_CHOOSER = 4

# Random sample size for computing bin edges, as in MLlib. The histograms still cover all rows.
EDGE_ROWS = 10_000

_SPLIT = np.dtype(
    [("choice", "i1"), ("bin", "u1"), ("all", "<i8", 2), ("left", "<i8", 2)]
)

Batches = Iterator[pa.RecordBatch]


def compute_bin_edges(examples: DataFrame, seed: int) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin edges per feature, at midpoints between values."""
    sample_df = examples.orderBy(
        F.xxhash64("track_id", F.lit(seed)), *MODEL_FEATURES
    ).limit(EDGE_ROWS)
    edges = []
    for column in sample_df.select(*MODEL_FEATURES).toArrow().columns:
        values = column.to_numpy().astype(float)
        values, counts = np.unique(values[np.isfinite(values)], return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > BINS:
            quantile_indices = np.searchsorted(
                counts.cumsum(), np.arange(1, BINS) * counts.sum() / BINS
            )
            midpoints = np.unique(midpoints.take(quantile_indices, mode="clip"))
        edges.append(midpoints)
    return edges


def build_binned_blocks(
    examples: DataFrame, rows: int, edges: Sequence[np.ndarray], target_partitions: int
) -> DataFrame:
    """Materialise the binned examples (``cells``) by ``block``, in a deterministic order.

    The order depends only on the data and determines the bootstrap weights, so the same rows
    produce the same trees on any cluster.
    """
    num_blocks = math.ceil(rows / ROWS_PER_BLOCK)
    num_partitions = math.ceil(
        min(max(target_partitions, rows / MAX_TASK_ROWS), rows / MIN_TASK_ROWS)
    )

    @F.arrow_udf("binary")
    def encode_rows(is_hit: pa.Array, *features: pa.Array) -> pa.Array:
        binned = bin_features(features, edges) + (is_hit.to_numpy() == 1)[:, None]
        row_type = pa.binary(len(features))
        return pa.Array.from_buffers(
            row_type, len(binned), [None, pa.py_buffer(binned)]
        ).cast("binary")

    def pack_block(key: tuple, block_rows: pa.Table) -> pa.Table:
        block_bytes = b"".join(block_rows.sort_by("cells")["cells"].to_numpy())
        return pa.table({"block": [key[0]], "cells": [block_bytes]})

    block_id = F.pmod(F.hash("track_id"), F.lit(num_blocks)).alias("block")
    return materialise(
        examples.select(block_id, encode_rows("is_hit", *MODEL_FEATURES).alias("cells"))
        .groupBy("block")
        .applyInArrow(pack_block, "block int, cells binary")
        .repartitionById(num_partitions, "block")
    )


class TreeGroupEstimator(Estimator, HasSeed):
    """Fits trees in shared passes over ``build_binned_blocks`` output, with MLlib-style params."""

    numTrees = Param(Params._dummy(), "numTrees", "the trees of the grove")
    maxDepth = Param(Params._dummy(), "maxDepth", "the depth at which no node is split")
    minInstancesToSplit = Param(
        Params._dummy(), "minInstancesToSplit", "a parent's least draws"
    )
    minInstancesPerNode = Param(
        Params._dummy(), "minInstancesPerNode", "a child's least draws"
    )
    featureSubsetStrategy = Param(
        Params._dummy(), "featureSubsetStrategy", "features per node"
    )
    bootstrap = Param(
        Params._dummy(), "bootstrap", "whether each tree draws its own sample"
    )

    def __init__(self, **params):
        super().__init__()
        for name, value in params.items():
            self.set(self.getParam(name), value)

    def getNumTrees(self) -> int:
        return self.getOrDefault(self.numTrees)

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def getMinInstancesToSplit(self) -> int:
        return self.getOrDefault(self.minInstancesToSplit)

    def getMinInstancesPerNode(self) -> int:
        return self.getOrDefault(self.minInstancesPerNode)

    def getFeatureSubsetStrategy(self) -> str:
        return self.getOrDefault(self.featureSubsetStrategy)

    def getBootstrap(self) -> bool:
        return self.getOrDefault(self.bootstrap)

    def _fit(self, dataset: DataFrame) -> list[np.ndarray]:
        trees = [np.zeros(1, NODE_DTYPE) for _ in range(self.getNumTrees())]
        frontier = {tree_id: np.zeros(1, int) for tree_id in range(len(trees))}
        num_reducers = math.ceil(dataset.rdd.getNumPartitions() / COUNTERS_PER_CHOOSER)
        depth = 0
        while frontier:
            level = {
                tree_id: (
                    pack_nodes(trees[tree_id]),
                    nodes,
                    self._candidates(tree_id, depth, nodes),
                )
                for tree_id, nodes in frontier.items()
            }
            for tree_id, splits in self._splits(
                dataset, level, depth, num_reducers
            ).items():
                _, nodes, candidates = level[tree_id]
                child_offset = len(trees[tree_id])
                can_split = depth < self.getMaxDepth()
                tree = _apply_splits(
                    trees[tree_id], nodes, candidates, splits, can_split
                )
                trees[tree_id], frontier[tree_id] = (
                    tree,
                    child_offset + self._divisible(tree[child_offset:], depth + 1),
                )
            frontier = {
                tree_id: nodes for tree_id, nodes in frontier.items() if len(nodes)
            }
            depth += 1
        return trees

    def _divisible(self, nodes: np.ndarray, depth: int) -> np.ndarray:
        is_impure = (nodes["hits"] > 0) & (nodes["hits"] < nodes["draws"])
        has_min_samples = nodes["draws"] >= self.getMinInstancesToSplit()
        return np.flatnonzero(
            is_impure & has_min_samples & (depth < self.getMaxDepth())
        )

    def _candidates(self, tree: int, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Sample a random subset of candidate features for each node."""
        features = np.tile(
            np.arange(len(MODEL_FEATURES), dtype=np.uint8), (len(nodes), 1)
        )
        rng = np.random.default_rng([self.getSeed(), 1, tree, depth])
        return rng.permuted(features, axis=1)[:, : int(self.getFeatureSubsetStrategy())]

    def _splits(
        self, blocks: DataFrame, level: dict, depth: int, num_reducers: int
    ) -> dict[int, np.ndarray]:
        """Find the best split for every tree's frontier nodes in one pass over the blocks."""
        min_leaf_samples = max(self.getMinInstancesPerNode(), 1)
        num_candidates = int(self.getFeatureSubsetStrategy())

        def select_splits(key: tuple, histograms: pa.Table) -> pa.Table:
            counts = np.int64(0)
            for dtype, partial_counts in zip(histograms["kind"], histograms["counts"]):
                counts = counts + np.frombuffer(
                    partial_counts.as_buffer(), dtype.as_py()
                )
            splits = _find_best_splits(
                counts.reshape(-1, num_candidates, BINS, 2), min_leaf_samples
            )
            return pa.table(
                {"tree": [key[0]], "first": [key[1]], "splits": [splits.tobytes()]}
            )

        level_bc = blocks.sparkSession.sparkContext.broadcast(level)
        compute_histograms = partial(
            _compute_histograms, level_bc, depth, self.getSeed(), self.getBootstrap()
        )
        try:
            split_rows = (
                blocks.mapInArrow(
                    compute_histograms,
                    "tree long, first long, kind string, counts binary",
                )
                .repartition(num_reducers, "tree", "first")
                .groupBy("tree", "first")
                .applyInArrow(select_splits, "tree long, first long, splits binary")
                .collect()
            )
        finally:
            level_bc.destroy()
        splits_by_tree = {tree_id: [] for tree_id in level}
        for tree_id, _, splits in sorted(split_rows):
            splits_by_tree[tree_id].append(np.frombuffer(splits, _SPLIT))
        return {
            tree_id: np.concatenate(chunks)
            for tree_id, chunks in splits_by_tree.items()
        }


def _build_poisson_lookup() -> np.ndarray:
    """Build a lookup table from uniform 16-bit integers to Poisson(1) bootstrap weights."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _compute_histograms(
    level: Broadcast, depth: int, seed: int, bootstrap: bool, batches: Batches
) -> Batches:
    """Count a partition's samples by frontier node, candidate, bin and class, per node range."""
    num_features = len(MODEL_FEATURES)
    blocks = [
        (block_id.as_py(), np.frombuffer(block_bytes.as_buffer(), np.uint8))
        for batch in batches
        for block_id, block_bytes in zip(*batch.columns)
    ]
    use_bitmaps = depth >= MIN_BIT_LEVELS
    bitmaps = {
        block_id: build_split_bitmaps(binned.reshape(-1, num_features))
        for block_id, binned in blocks
        if use_bitmaps
    }
    weight_lookup = _build_poisson_lookup() if bootstrap else np.ones(1 << 16, np.uint8)
    zero_weight_cutoff = int(np.count_nonzero(weight_lookup == 0))
    for tree_id, (packed_nodes, nodes, candidates) in level.value.items():
        # Rows that have already reached a leaf go into a trailing histogram, which is discarded.
        counts = np.zeros((len(nodes) + 1, candidates.shape[1], 2 * BINS), np.uint32)
        node_offsets = np.full(len(packed_nodes), counts[:-1].size)
        node_offsets[nodes] = np.arange(len(nodes)) * counts[0].size
        features = np.zeros((candidates.shape[1], len(packed_nodes)), np.int64)
        features[:, nodes] = candidates.T
        plan = build_traversal_plan(packed_nodes, depth)
        for block_id, binned in blocks:
            row_count = len(binned) // num_features
            random_ints = (
                np.random.PCG64([seed, 0, tree_id, block_id])
                .random_raw(row_count // 4 + 1)
                .view("<u2")
            )
            sampled_rows = np.flatnonzero(random_ints[:row_count] >= zero_weight_cutoff)
            weights = weight_lookup.take(
                random_ints.take(sampled_rows, mode="wrap"), mode="wrap"
            ).astype(np.uint32)
            row_offsets = sampled_rows * num_features
            node_indices = traverse_tree(
                plan, binned, bitmaps.get(block_id), sampled_rows, row_offsets
            )
            histogram_offsets = node_offsets.take(node_indices, mode="wrap")
            indices = np.empty_like(node_indices)
            for candidate_index, feature_by_node in enumerate(features):
                feature_by_node.take(node_indices, out=indices, mode="wrap")
                indices += row_offsets
                np.add(
                    histogram_offsets, binned.take(indices, mode="wrap"), out=indices
                )
                np.add.at(
                    counts.ravel()[candidate_index * 2 * BINS :], indices, weights
                )
        chunk_starts = range(0, len(nodes), NODES_PER_GROUP)
        chunks = (
            counts[:-1][start : start + NODES_PER_GROUP] for start in chunk_starts
        )
        chunks = [chunk.astype(np.min_scalar_type(chunk.max())) for chunk in chunks]
        yield pa.record_batch(
            {
                "tree": [tree_id] * len(chunks),
                "first": list(chunk_starts),
                "kind": [chunk.dtype.str for chunk in chunks],
                "counts": [chunk.tobytes() for chunk in chunks],
            }
        )


def _find_best_splits(counts: np.ndarray, min_leaf_samples: int) -> np.ndarray:
    """Find each node's best split from counts by node, candidate feature, bin and class.

    ``choice`` is -1 if no valid split reduces impurity.
    """
    left_hits = counts[..., 1].cumsum(axis=2).reshape(len(counts), -1)
    left_samples = counts[..., 0].cumsum(axis=2).reshape(len(counts), -1) + left_hits
    right_hits = left_hits[:, -1:] - left_hits
    right_samples = left_samples[:, -1:] - left_samples
    rate_diff = left_hits / left_samples.clip(1) - right_hits / right_samples.clip(1)
    # Within a node, this is proportional to the decrease in Gini impurity.
    gain = (
        rate_diff
        * rate_diff
        * left_samples
        * right_samples
        * (np.minimum(left_samples, right_samples) >= min_leaf_samples)
    )
    best = np.arange(len(counts)), gain.argmax(axis=1)
    splits = np.zeros(len(counts), _SPLIT)
    splits["choice"], splits["bin"] = (
        np.where(gain[best] > 0, best[1] // BINS, -1),
        best[1] % BINS,
    )
    splits["all"], splits["left"] = (
        np.c_[left_samples[:, -1], left_hits[:, -1]],
        np.c_[left_samples[best], left_hits[best]],
    )
    return splits


def _apply_splits(
    tree: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    splits: np.ndarray,
    can_split: bool,
) -> np.ndarray:
    """Return the tree with frontier counts updated and, if ``can_split``, child nodes appended."""
    tree["draws"][nodes], tree["hits"][nodes] = splits["all"].T
    split_indices = np.flatnonzero((splits["choice"] >= 0) & can_split)
    parents = nodes[split_indices]
    splits = splits[split_indices]
    tree["left"][parents] = len(tree) + 2 * np.arange(len(split_indices))
    tree["feature"][parents] = candidates[split_indices, splits["choice"]]
    tree["bin"][parents] = splits["bin"]
    children = np.zeros(2 * len(split_indices), NODE_DTYPE)
    child_counts = np.c_[splits["left"], splits["all"] - splits["left"]]
    children["draws"], children["hits"] = child_counts.reshape(-1, 2).T
    return np.concatenate([tree, children])
