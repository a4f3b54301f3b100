"""Token counting under a unigram model (Kudo, 2018), using Viterbi segmentation over a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
the distinct pre-tokens of a block of texts into a trie, computes one forward score per node, and
stores each pre-token's count at its terminal node. Counting is map-only and requires no shuffle.

A pre-token is a word with its leading spaces, a run of trailing spaces, or a newline.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.functions.sql import to_aliased_columns
from catalytics.llm.arrays import get_bytes_and_offsets, chunk_by_size, concat_ranges

# Out-of-vocabulary characters fall back to bytes, each scored this far below the lowest piece.
FALLBACK_PENALTY = 10.0

_COUNT_FIELDS = {
    "n_pre_tokens": "long",
    "n_tokens": "long",
    "log_probability": "double",
}


class PieceVocabulary:
    """An automaton that matches pieces backwards from their last byte. State 0 is the start state."""

    def __init__(self, scores: Mapping[str, float]):
        fallback_score = min(scores.values()) - FALLBACK_PENALTY
        piece_scores = {bytes([byte]): fallback_score for byte in range(256)}
        piece_scores |= {piece.encode(): score for piece, score in scores.items()}
        suffixes = sorted(
            {piece[start:] for piece in piece_scores for start in range(len(piece))}
        )
        states = {suffix: state for state, suffix in enumerate([b"", *suffixes])}
        self._steps = pd.Index(
            [states[suffix[1:]] << 8 | suffix[0] for suffix in suffixes]
        )
        self.scores = np.array(
            [-math.inf, *(piece_scores.get(suffix, -math.inf) for suffix in suffixes)]
        )

    def step(self, states: np.ndarray, preceding_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning 0 where no piece has the resulting suffix."""
        return self._steps.get_indexer(states << 8 | preceding_bytes) + 1


class PrefixTrie:
    """A trie of distinct pre-tokens. Nodes are numbered in level order, with the root at 0."""

    def __init__(self, pre_tokens: pa.Array):
        # In sorted order, a pre-token only needs new nodes after its common prefix with the previous one.
        order = pc.sort_indices(pre_tokens).to_numpy()
        data, offsets = get_bytes_and_offsets(pre_tokens.take(order))
        lengths = np.diff(offsets)
        position = np.arange(len(data))
        depth = concat_ranges(np.zeros_like(lengths), lengths)
        previous_length = np.repeat(np.append(0, lengths[:-1]), lengths)
        differs = (depth >= previous_length) | (
            data != data[position - previous_length]
        )
        is_new = np.maximum.accumulate(position * differs) >= position - depth

        level_order = np.argsort(
            depth.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        node_ids = np.empty_like(position)
        node_ids[level_order] = np.cumsum(is_new[level_order])
        node_positions = level_order[is_new[level_order]]
        self.bytes = np.append(0, data[node_positions])
        self.parents = np.append(
            0, np.where(depth[node_positions], node_ids[node_positions - 1], 0)
        )
        self.levels = 1 + np.append(0, np.cumsum(np.bincount(depth[node_positions])))
        self.terminals = np.empty_like(lengths)
        self.terminals[order] = node_ids[offsets[1:] - 1]

    def forward(self, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of each pre-token's best segmentation."""
        end_nodes, ancestors, scores = map(
            np.concatenate, zip(*self._last_pieces(vocabulary))
        )
        order = np.argsort(end_nodes, kind="stable")
        edge_offsets = np.append(0, np.cumsum(np.bincount(end_nodes)))
        # NumPy orders complex numbers by real part (score), then imaginary part (negated count).
        ancestors = ancestors[order]
        edge_weights = scores[order] - 1j
        best = np.zeros(len(self.parents), complex)
        for start, stop in pairwise(self.levels):
            level_edges = slice(edge_offsets[start], edge_offsets[stop])
            candidates = best[ancestors[level_edges]] + edge_weights[level_edges]
            best[start:stop] = np.maximum.reduceat(
                candidates, edge_offsets[start:stop] - level_edges.start
            )
        return -best.imag[self.terminals].astype(np.int64), best.real[self.terminals]

    def _last_pieces(
        self, vocabulary: PieceVocabulary
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the end nodes, preceding ancestors and scores of matching pieces, per piece length."""
        end_nodes = ancestors = np.arange(1, len(self.parents))
        states = np.zeros_like(end_nodes)
        while len(end_nodes):
            states = vocabulary.step(states, self.bytes[ancestors])
            ancestors = self.parents[ancestors]
            match_idx = np.flatnonzero(np.isfinite(vocabulary.scores[states]))
            yield end_nodes[match_idx], ancestors[match_idx], vocabulary.scores[
                states[match_idx]
            ]
            active_idx = np.flatnonzero((states > 0) & (ancestors > 0))
            end_nodes = end_nodes[active_idx]
            ancestors = ancestors[active_idx]
            states = states[active_idx]


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], block_bytes: int = 6 << 20
) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each text's best segmentation.

    ``scores`` maps pieces to log-probabilities. A space is prepended to each non-empty text, and
    ties go to the segmentation with the fewest tokens. Null and empty texts get zeros. Rows are
    counted independently, regardless of id, and existing columns with these names are overwritten.
    ``block_bytes`` sets how much text shares one trie; it bounds memory and does not affect results.
    """
    vocabulary = PieceVocabulary(scores)

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _COUNT_FIELDS.items())
    )
    def compute_batch_stats(texts: pa.Array) -> pa.Array:
        blocks = chunk_by_size(pc.binary_length(texts).to_numpy(), block_bytes)
        return pa.concat_arrays(
            [compute_token_stats(texts[block], vocabulary) for block in blocks]
        )

    with_stats = docs.withColumn(
        "n_pre_tokens", compute_batch_stats(F.expr("if(text != '', ' ' || text, '')"))
    )
    return with_stats.withColumns(
        {name: F.col("n_pre_tokens")[name] for name in _COUNT_FIELDS}
    )


def aggregate_token_counts(
    token_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the document count, token count and bytes per token of each group."""
    return token_counts.groupBy(*group_cols).agg(
        *to_aliased_columns(
            n_documents="count(*)",
            n_tokens="sum(n_tokens)",
            bytes_per_token="try_divide(sum(octet_length(text)), sum(n_tokens))",
        )
    )


def compute_token_stats(texts: pa.Array, vocabulary: PieceVocabulary) -> pa.StructArray:
    """Compute each text's pre-token count, token count and log-probability using one shared trie."""
    data, offsets = get_bytes_and_offsets(texts)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_newline[1:] | is_newline[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    text_starts = np.searchsorted(boundaries, offsets)
    columns = [
        np.diff(text_starts),
        np.zeros(len(texts), np.int64),
        np.zeros(len(texts)),
    ]
    if len(non_empty_idx := np.flatnonzero(columns[0])):
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        for column, values in zip(
            columns[1:], PrefixTrie(pre_tokens.dictionary).forward(vocabulary)
        ):
            column[non_empty_idx] = np.add.reduceat(
                values[pre_tokens.indices.to_numpy()], text_starts[non_empty_idx]
            )
    return pa.StructArray.from_arrays(columns, list(_COUNT_FIELDS))
