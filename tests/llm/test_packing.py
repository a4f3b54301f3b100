"""Tests that packing places each token exactly once, within capacity and with little padding."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalytics.llm.corpus import word_count
from catalytics.llm.packing import (
    attention_costs,
    pack_best_fit,
    fill_sequences,
    pack_documents,
    summarize_sequences,
)
from catalytics.llm.queries import SEQUENCE_LENGTHS, packed_sequences
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_sequences_match_docs,
    make_doc,
    documents,
    split_words,
)
from tests.support import collect_sorted_rows


def assert_packed(placements, doc_sizes, sequence_lengths):
    expected_pieces = [
        (doc_id, start, min(size - start, sequence_lengths[-1]))
        for doc_id, size in doc_sizes
        for start in range(0, size, sequence_lengths[-1])
    ]
    assert Counter(
        (row.doc_id, row.start, row.n_tokens) for row in placements
    ) == Counter(expected_pieces)
    used_tokens = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.position):
        assert row.position == used_tokens[row.sequence_id]
        used_tokens[row.sequence_id] += row.n_tokens
    for row in placements:
        assert row.capacity == min(
            n for n in sequence_lengths if n >= used_tokens[row.sequence_id]
        )


def test_packed_sequences_packs_sample_with_low_padding(
    spark, sample, sample_docs, tokenizer
):
    placements_df = packed_sequences(spark, sample)
    doc_sizes = [
        (row["doc_id"], len(tokenizer.encode(row["text"]))) for row in sample_docs
    ]
    assert_packed(placements_df.collect(), doc_sizes, SEQUENCE_LENGTHS)
    summary = summarize_sequences(placements_df).collect()
    assert len(summary) > 1
    assert sum(n for _, n in doc_sizes) > 0.98 * sum(
        row.capacity * row.n_sequences for row in summary
    )


def test_packs_edge_cases_across_groups_regardless_of_input_order(spark):
    def pack_rows(rows):
        costs = attention_costs([16, 100, 256])
        return pack_documents(
            documents(spark, rows), word_count(), costs, pieces_per_group=20
        )

    placements_df = pack_rows(EDGE_CASE_DOCS)
    doc_sizes = [
        (row["doc_id"], len(split_words(row["text"]))) for row in EDGE_CASE_DOCS
    ]
    assert_packed(placements_df.collect(), doc_sizes, [16, 100, 256])
    assert collect_sorted_rows(pack_rows(EDGE_CASE_DOCS[::-1])) == collect_sorted_rows(
        placements_df
    )


def test_pieces_with_duplicate_doc_ids_have_unique_keys(spark):
    doc_sizes = [(1, 40), (1, 20), (2, 7), *[(1, 3)] * 5000]
    sizes_df = spark.createDataFrame(doc_sizes, "doc_id long, length long")
    placements = pack_documents(
        sizes_df, F.col("length"), attention_costs([8, 16]), 500
    ).collect()
    assert_packed(placements, doc_sizes, [8, 16])
    assert len(
        {(row.doc_id, row.size, row.copy, row.start) for row in placements}
    ) == len(placements)


def test_fill_sequences_matches_planned_placements(spark, tokenizer, as_on_a_cluster):
    # Include distinct texts with the same ID and size, and a duplicate row that skews the corpus.
    rows = [
        *EDGE_CASE_DOCS,
        *[make_doc(None, "a cat"), make_doc(None, "a dog")] * 3,
        *[make_doc(13, "again")] * 5000,
    ]
    docs_df = documents(spark, rows)
    placements_df = pack_documents(
        docs_df, tokenizer.length(), attention_costs([16, 100, 256]), 500
    )
    sequences = fill_sequences(
        docs_df, tokenizer.ids(), placements_df, 256, tokenizer.end_of_text
    ).collect()
    assert_sequences_match_docs(sequences, rows, tokenizer, 256)
    assert {
        (row.sequence_id, row.capacity, position, doc_id)
        for row in sequences
        for position, doc_id in zip(row.positions, row.doc_ids)
    } == {
        (row.sequence_id, row.capacity, row.position, row.doc_id)
        for row in placements_df.collect()
    }


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([5, 5, 5], {8: 8, 16: 17}) == ([0, 0, 0], [0, 5, 10], [16])
    assert pack_best_fit([5, 5, 5], {8: 8, 16: 30}) == ([0, 1, 2], [0, 0, 0], [8, 8, 8])


def test_underfilled_bin_shrinks_to_fit():
    # The second bin opens with capacity 10 for 6 + 3, but the 3 fits the first bin better.
    assert pack_best_fit([7, 6, 3], {6: 7, 10: 10}) == ([0, 1, 0], [0, 0, 7], [10, 6])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_single_capacity_matches_best_fit_decreasing(sizes):
    sizes = sorted(sizes, reverse=True)
    free_space = []
    expected = []
    for size in sizes:
        if all(space < size for space in free_space):
            free_space.append(30)
        expected.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, {30: 1})[0] == expected
