"""Tests vector approximation file (VA-file) search against a brute-force all-pairs search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalytics.llm.queries import nearest_vectors
from catalytics.llm.vector_search import (
    ApproximationFile,
    quantize_embedding,
    search_top_k,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql_spec


def brute_force_top_k(vectors, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = sorted(scores)[:k]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(hits)


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def test_nearest_vectors_match_sql_spec(spark, sample):
    assert_matches_sql_spec(spark, nearest_vectors, sample)


def test_handles_ties_duplicates_and_edge_cases_across_files_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = {
        i: rng.integers(-3, 4, 4).tolist() if i % 3 else [2] * 4 for i in range(90)
    }
    vectors |= {
        -5: [],
        -6: [9],
        -7: [0, 0, 0, 0, 0, 8],
        -8: [2**31, -(2**31) + 1],
        -9: [2**31, 1],
    }
    invalid_rows = [
        (None, [1]),
        (100, None),
        (101, [1, None]),
        (102, [2**62]),
        (0, [3, 0, 0, 0]),
    ]
    vectors_df = table(spark, [*vectors.items(), (1, vectors[1]), *invalid_rows])
    hits_df = search_top_k(
        vectors_df, vectors_df, 5, components_per_file=60, components_per_block=200
    )
    assert sorted(map(tuple, hits_df.collect())) == brute_force_top_k(
        vectors, vectors, 5
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = table(spark, [(1, [1, 2]), (2, [-3, 1])])
    empty_df = table(spark, [])
    assert sorted(map(tuple, search_top_k(vectors_df, vectors_df).collect())) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert (
        search_top_k(empty_df, vectors_df).isEmpty()
        and search_top_k(vectors_df, empty_df).isEmpty()
    )


def test_quantization_floors_components_and_nulls_non_finite_values(spark):
    embedding = F.lit([0.5, -0.001, math.nan, math.inf, -math.inf, None])
    assert spark.range(1).select(quantize_embedding(embedding, 256)).first()[0] == [
        128,
        -1,
        *[None] * 4,
    ]


@pytest.mark.parametrize(
    "value, size",
    [(0, 1), (127, 1), (-128, 1), (128, 2), (-129, 2), (2**15, 4), (2**31, 8)],
)
def test_approximation_file_stores_vectors_in_narrowest_dtype(value, size):
    vectors = np.array([[value, 0], [0, 0]])
    stored_vectors = ApproximationFile.build(np.arange(2), vectors).vectors
    assert stored_vectors.itemsize == size and np.array_equal(stored_vectors, vectors)


def test_score_bounds_prune_most_exact_reads():
    vectors = np.random.default_rng(2).normal(0, 32, (5000, 64)).astype(np.int64)
    va_file = ApproximationFile.build(np.arange(5000), vectors)
    for query_id, (_, scores, n_reads) in enumerate(
        va_file.search(np.arange(50), vectors[:50], 5)
    ):
        assert (
            list(scores)
            == sorted(np.delete(vectors @ vectors[query_id], query_id))[:-6:-1]
        )
        assert n_reads < 250
