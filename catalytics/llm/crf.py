"""A linear-chain conditional random field that labels words with languages (Lafferty et al., 2001).

Each word's features are its hashed prefixes, suffixes and byte n-grams, plus lexicon membership.
Transition weights use the neighbouring labels to resolve ambiguous words.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catalytics.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    sliding_uint64_view,
    mask_prefix_bytes,
    concat_ranges,
)

_FEATURE_BITS = 17
_NGRAM_BYTES = (2, 3, 4)
_AFFIX_BYTES = (1, 2, 3, 4, 5)
_GRAM, _PREFIX, _SUFFIX, _LEXICON = range(4)

_WORD_STEP, _TRANSITION_STEP = 0.1, 0.5
_MIN_POTENTIAL = 1e-12


@dataclass(frozen=True)
class WordTagger:
    """CRF language tagger with a lexicon, feature weights and transition weights per language."""

    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        languages: Sequence[str],
        lexicons: Sequence[pa.Array],
        batches: Iterable[tuple[pa.ListArray, np.ndarray]],
    ) -> "WordTagger":
        """Maximise conditional likelihood with AdaGrad on batches of sentences and word labels."""
        num_languages = len(languages)
        weights = np.zeros((num_languages, 1 << _FEATURE_BITS), np.float32)
        transitions = np.zeros((num_languages, num_languages), np.float32)
        tagger = cls(languages, lexicons, weights, transitions)
        param_groups = [
            (weights, np.ones_like(weights), _WORD_STEP),
            (transitions, np.ones_like(transitions), _TRANSITION_STEP),
        ]
        for batch in batches:
            for (params, grad_sq_sum, learning_rate), grad in zip(
                param_groups, tagger.gradient(*batch)
            ):
                grad_sq_sum += grad**2
                params += learning_rate * grad / np.sqrt(grad_sq_sum)
        return tagger

    def marginals(self, sentences: pa.ListArray) -> np.ndarray:
        """Return each word's marginal probability per language. Sentences must be non-empty."""
        words = sentences.flatten().dictionary_encode()
        scores = self._scores(self._features(words.dictionary), len(words.dictionary))
        lengths = sentences.value_lengths().to_numpy()
        return forward_backward(
            scores[words.indices.to_numpy()], lengths, self.transitions
        )[0]

    def gradient(
        self, sentences: pa.ListArray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the feature and transition gradients: observed minus expected counts."""
        words = sentences.flatten().dictionary_encode()
        token_ids = words.indices.to_numpy()
        lengths = sentences.value_lengths().to_numpy()
        word_ids, feature_ids = map(
            np.concatenate, zip(*self._features(words.dictionary))
        )
        scores = self._scores([(word_ids, feature_ids)], len(words.dictionary))
        expected, expected_transitions = forward_backward(
            scores[token_ids], lengths, self.transitions
        )

        observed = np.eye(len(self.languages), dtype=np.float32)[labels]
        weight_grads = [
            np.bincount(
                feature_ids,
                np.bincount(token_ids, residuals)[word_ids],
                1 << _FEATURE_BITS,
            )
            for residuals in (observed - expected).T
        ]
        next_positions = concat_ranges(np.cumsum(lengths) - lengths + 1, lengths - 1)
        observed_transitions = observed[next_positions - 1].T @ observed[next_positions]
        return (
            np.array(weight_grads, np.float32),
            observed_transitions - expected_transitions,
        )

    def _scores(
        self, features: Iterable[tuple[np.ndarray, np.ndarray]], num_words: int
    ) -> np.ndarray:
        scores = np.zeros((len(self.languages), num_words), np.float32)
        for word_ids, feature_ids in features:
            for language_scores, weights in zip(scores, self.weights):
                language_scores += np.bincount(
                    word_ids, weights[feature_ids], num_words
                )
        return np.ascontiguousarray((scores - scores.max(axis=0)).T)

    def _features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of word indices and hashed feature ids for each feature type."""
        data, offsets = get_bytes_and_offsets(words)
        windows = sliding_uint64_view(data)
        lengths = np.diff(offsets)
        for size in _NGRAM_BYTES:
            counts = np.maximum(lengths - size + 1, 0)
            ngrams = mask_prefix_bytes(
                windows[concat_ranges(offsets[:-1], counts)], size
            )
            yield np.repeat(np.arange(len(words)), counts), _hash_features(
                _GRAM, ngrams
            )
        for size in _AFFIX_BYTES:
            word_ids = np.flatnonzero(lengths >= size)
            yield word_ids, _hash_features(
                _PREFIX, mask_prefix_bytes(windows[offsets[word_ids]], size)
            )
            yield word_ids, _hash_features(
                _SUFFIX, mask_prefix_bytes(windows[offsets[word_ids + 1] - size], size)
            )
        for language_id, lexicon in enumerate(self.lexicons):
            word_ids = np.flatnonzero(pc.is_in(words, lexicon))
            yield word_ids, _hash_features(
                _LEXICON, np.full(len(word_ids), language_id, np.uint64)
            )


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word marginals and expected transition counts for concatenated sentences.

    ``scores`` has one row per word, each with a maximum of about 0. Words are packed by position
    in the sentence, longest sentence first, so each step is vectorised across all sentences.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    positions = np.arange(lengths.max())
    batch_sizes = np.searchsorted(-lengths[longest_first], -positions)
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    packed_indices = starts[
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + np.repeat(positions, batch_sizes)
    offsets = np.append(0, np.cumsum(batch_sizes)).tolist()

    def iter_step_slices(positions: np.ndarray) -> Iterator[tuple[slice, slice]]:
        for position in positions.tolist():
            prev_start, start, stop = offsets[position - 1 : position + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    transition_potentials = np.exp(transitions)
    ones = np.ones((len(transitions), 1), scores.dtype)
    potentials = np.maximum(np.exp(scores[packed_indices]), _MIN_POTENTIAL)
    forward = potentials / (potentials @ ones)
    for previous, current in iter_step_slices(positions[1:]):
        unscaled = forward[previous] @ transition_potentials * potentials[current]
        scale = unscaled @ ones
        forward[current] = unscaled / scale
        potentials[current] /= scale

    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(transition_potentials)
    for previous, current in iter_step_slices(positions[:0:-1]):
        message = potentials[current] * backward[current]
        backward[previous] = message @ transition_potentials.T
        pair_sums += forward[previous].T @ message

    marginals = np.empty_like(forward)
    marginals[packed_indices] = forward * backward
    return marginals, pair_sums * transition_potentials


def _hash_features(feature_type: int, values: np.ndarray) -> np.ndarray:
    return (
        (values << 2 | feature_type) * GOLDEN_RATIO_64 >> (64 - _FEATURE_BITS)
    ).view(np.int64)
