"""Tests that suffix array deduplication removes the same bytes as a brute-force sliding window."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalytics.llm.queries import repeated_passages
from catalytics.llm.suffix_dedup import (
    SuffixSettings,
    cut_repeated_spans,
    deduplicate_substrings,
)
from catalytics.llm.suffix_sort import SortedStrings, multikey_quicksort
from tests.llm.brute_force import find_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_DOCS,
    collect_by_id,
    deduplicate_documents,
    make_doc,
    documents,
    random_text,
)


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return [
        {"start": start, "stop": stop}
        for start, stop in boundaries.reshape(-1, 2).tolist()
    ]


def assert_matches_brute_force(spark, rows, options):
    actual = collect_by_id(cut_repeated_spans(documents(spark, rows), options))
    expected = find_repeated_bytes(deduplicate_documents(rows), options.min_bytes)
    assert actual.keys() == expected.keys()
    for doc_id, (data, mask) in expected.items():
        assert actual[doc_id]["spans"] == mask_to_spans(mask), doc_id
        assert actual[doc_id]["kept"] == data[~mask].tobytes()
        assert actual[doc_id]["n_bytes"] == len(data)


def test_repeated_passages_match_brute_force_on_sample(spark, sample, sample_docs):
    expected = [
        (
            i,
            len(data),
            mask.sum(),
            len(mask_to_spans(mask)),
            hashlib.sha256(data[~mask]).hexdigest(),
        )
        for i, (data, mask) in find_repeated_bytes(sample_docs, 100).items()
    ]
    assert sorted(map(tuple, repeated_passages(spark, sample).collect())) == expected


def test_edge_case_documents_and_min_bytes_boundary(spark):
    text = random_text(9, 60)
    boundary_texts = [
        text[:100],
        f"<{text[:99]}>",
        f"<{text[:100]}>",
        text[200:260],
        text[260:],
        text[200:],
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *(make_doc(100 + i, doc_text) for i, doc_text in enumerate(boundary_texts)),
    ]
    assert_matches_brute_force(spark, rows, SuffixSettings())


def test_periodic_texts_match_brute_force(spark):
    patterns = [random_text(n, 40)[:n] for n in (1, 2, 3, 7, 33, 34, 67, 68, 69, 101)]
    texts = [
        f"{pattern * 150}!{pattern * (170 // len(pattern))}?{pattern * 90}"
        for pattern in patterns
    ]
    texts += [
        "ha " * 1_000_000,
        *patterns,
        *(pattern * (120 // len(pattern)) for pattern in patterns),
    ]
    assert_matches_brute_force(
        spark, [make_doc(-i, text) for i, text in enumerate(texts)], SuffixSettings()
    )


@pytest.mark.parametrize(
    "min_bytes, max_ranges", [(2, 999), (12, 999), (40, 999), (12, 2)]
)
def test_frequent_prefixes_are_compared_across_buckets(
    spark, as_on_a_cluster, configure, min_bytes, max_ranges
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    rng = random.Random(min_bytes)

    def make_noise():
        return "".join(rng.choices("ab\x00", [9, 3, 1], k=rng.randint(0, 30)))

    doc_ids = rng.sample(range(1000), 120)
    rows = [
        make_doc(i, make_noise() + "a line that all share" + make_noise())
        for i in doc_ids
    ]
    assert_matches_brute_force(
        spark, rows, SuffixSettings(min_bytes, 1200 // min_bytes, max_ranges)
    )


def test_few_ranges_are_split_into_many_buckets(spark, configure, tiny_docs):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    assert_matches_brute_force(
        spark, tiny_docs, SuffixSettings(bucket_suffixes=100, max_ranges=3)
    )


def test_deduplication_preserves_utf8_boundaries_and_columns(spark):
    shared_text = random_text(7, 30)
    input_texts = [f"é{shared_text}é", f"xũ{shared_text}èy", shared_text, None, ""]
    rows = [make_doc(doc_id, text) for doc_id, text in enumerate(input_texts, 1)]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    output_texts = {
        doc_id: row["text"] for doc_id, row in collect_by_id(deduplicated_df).items()
    }
    assert output_texts == {1: rows[0]["text"], 2: "xy", 4: None, 5: ""}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=11, max_size=11), min_size=1
    )
)
def test_multikey_quicksort_and_common_prefixes(rows):
    strings = np.array(rows, np.uint8)
    assert strings[multikey_quicksort(strings)].tolist() == sorted(rows)
    for depth in (0, 1, 9, 11):
        classes = SortedStrings(strings).classes(np.arange(len(rows)), depth).tolist()
        prefixes = [tuple(row[:depth]) for row in rows]
        assert (
            len(set(classes)) == len(set(prefixes)) == len(set(zip(classes, prefixes)))
        )
