"""Tests that sharing forward scores through a prefix trie preserves the unigram segmentation."""

import math
import re
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalytics.llm.queries import PIECE_VOCABULARY, unigram_token_counts
from catalytics.llm.token_counts import (
    FALLBACK_PENALTY,
    PieceVocabulary,
    PrefixTrie,
    count_tokens,
    compute_token_stats,
    aggregate_token_counts,
)
from catalytics.llm.vocabularies import read_piece_scores, vocabulary_path
from tests.llm.support import EDGE_CASE_DOCS, collect_by_id, documents

PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")
SCORES = {
    " ": -3.1,
    "a": -2.03,
    "b": -2.57,
    " a": -2.711,
    "ab": -3.3,
    "bab": -4.19,
    "écb": -5.7,
}


def make_brute_force_measurer(scores):
    """Return a reference token stats function that tries every pre-token split, right to left."""
    byte_score = min(scores.values()) - FALLBACK_PENALTY

    @cache
    def score_best_segmentation(pre_token):
        best_suffix = {len(pre_token): (0.0, 0)}
        for start in reversed(range(len(pre_token))):
            ends = range(start + 1, min(start + 16, len(pre_token)) + 1)
            candidates = [
                (scores[pre_token[start:end]], 1, end)
                for end in ends
                if pre_token[start:end] in scores
            ]
            if pre_token[start] not in scores:
                n_bytes = len(pre_token[start].encode())
                candidates.append((n_bytes * byte_score, n_bytes, start + 1))
            best_suffix[start] = max(
                (score + best_suffix[end][0], n + best_suffix[end][1])
                for score, n, end in candidates
            )
        return best_suffix[0]

    def compute_stats(text):
        results = (
            [
                score_best_segmentation(pre_token)
                for pre_token in PRE_TOKEN.findall(" " + text)
            ]
            if text
            else []
        )
        return (
            len(results),
            sum(n for _, n in results),
            pytest.approx(sum(score for score, _ in results)),
        )

    return compute_stats


def measure_texts(*texts):
    prefixed_texts = pa.array([text and " " + text for text in texts], pa.string())
    return [
        tuple(row.values())
        for row in compute_token_stats(
            prefixed_texts, PieceVocabulary(SCORES)
        ).to_pylist()
    ]


def test_unigram_token_counts_match_brute_force_on_sample(spark, tiny, tiny_docs):
    scores = read_piece_scores(vocabulary_path(PIECE_VOCABULARY))
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    compute_expected = make_brute_force_measurer(scores)
    actual = collect_by_id(unigram_token_counts(spark, tiny))
    for row in tiny_docs:
        assert tuple(actual[row["doc_id"]].values())[1:] == compute_expected(
            row["text"]
        )


def test_token_stats_match_hand_computed_example():
    # Expected tokens: " a", "bab", one fallback byte for the newline and two for "é".
    byte_score = -5.7 - FALLBACK_PENALTY
    expected = (3, 5, pytest.approx(-2.711 - 4.19 + 3 * byte_score))
    assert measure_texts("abab\né") == [expected]


def test_shared_prefix_has_one_trie_node_per_byte():
    trie = PrefixTrie(pa.array([b"abab", b"b", b"abaa", b"ab"]))
    assert bytes(trie.bytes[1:].tolist()) == b"abbaab"
    assert (list(trie.parents[1:]), list(trie.terminals)) == (
        [0, 0, 1, 3, 4, 4],
        [6, 2, 5, 3],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aabbcé \n", max_size=60)))
def test_batched_stats_match_brute_force_and_unbatched_stats(texts):
    assert measure_texts(*texts) == list(map(make_brute_force_measurer(SCORES), texts))
    assert measure_texts(*texts) == [measure_texts(text)[0] for text in texts]


def test_counts_and_aggregates_tokens_for_edge_case_documents(spark):
    counts_df = count_tokens(documents(spark, EDGE_CASE_DOCS), SCORES, block_bytes=1000)
    rows = counts_df.collect()
    compute_expected = make_brute_force_measurer(SCORES)
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        assert (
            row.n_pre_tokens,
            row.n_tokens,
            row.log_probability,
        ) == compute_expected(row.text)
    totals = collect_by_id(aggregate_token_counts(counts_df, ["lang"]), "lang")
    assert sum(row["n_tokens"] for row in totals.values()) == sum(
        row.n_tokens for row in rows
    )
    assert totals["de"] == {
        "lang": "de",
        "n_documents": 1,
        "n_tokens": 0,
        "bytes_per_token": None,
    }
