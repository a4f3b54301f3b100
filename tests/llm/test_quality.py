"""Tests for text statistics, lossless quantile sketch merging and per-group outlier thresholds."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from catalytics.llm import quantile_sketch
from catalytics.llm.quality import evaluate_quality, compute_text_stats
from catalytics.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_DOCS,
    collect_by_id,
    make_doc,
    documents,
    random_text,
    uses_python_workers,
    split_words,
)
from tests.support import make_df, collect_sorted_rows


def counted_by_hand(row):
    text = row["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_quality_verdicts_match_reference_counts_and_labels(spark, sample, sample_docs):
    verdicts = quality_verdicts(spark, sample).collect()
    assert sorted(row[:7] for row in verdicts) == sorted(
        map(counted_by_hand, sample_docs)
    )
    assert not any(row.kept and row.base_failed for row in verdicts)
    label_rows = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    labels = {row["doc_id"]: row["quality"] for row in label_rows}
    outcomes = [
        (labels.get(row.doc_id), row.kept) for row in verdicts if not row.base_failed
    ]
    assert np.mean([kept for quality, kept in outcomes if quality == 1]) > 0.99
    assert np.mean([kept for quality, kept in outcomes if quality == 0]) < 0.1


def test_edge_case_documents_and_base_rule_boundaries(spark):
    repeated_text = random_text(1, 13)
    boundary_texts = [
        random_text(0, 49),
        random_text(0, 50),
        *(f"{repeated_text} {random_text(2, n)} {repeated_text}" for n in (25, 26)),
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *(make_doc(100 + i, text) for i, text in enumerate(boundary_texts)),
    ]
    verdicts = evaluate_quality(documents(spark, rows)).collect()
    assert Counter(row[:7] for row in verdicts) == Counter(map(counted_by_hand, rows))
    assert {row.doc_id for row in verdicts if row.kept} == {
        -(2**63),
        2**63 - 1,
        9,
        11,
        12,
        None,
        101,
    }


def test_outlier_thresholds_adapt_to_language_and_source(spark, without_broadcasts):
    def make_prose(seed):
        return random_text(seed, 60)

    def make_code(seed):
        return random_text(seed, 60, "abcdefgh<>&")

    def make_long_words(seed):
        return random_text(seed, 60, word_sizes=(10, 14))

    groups = [
        (make_prose, "en", "web", 90),
        (make_code, "en", "repos", 40),
        (make_long_words, "fi", None, 40),
    ]
    inliers = [
        (make_text(seed), lang, source)
        for make_text, lang, source, n in groups
        for seed in range(n)
    ]
    rows = [make_doc(i, *row) for i, row in enumerate(inliers)] + [
        make_doc(-1, make_code(99)),
        make_doc(-2, make_long_words(99)),
        make_doc(-3, make_prose(99), "fi", None),
        make_doc(-4, make_prose(99).upper(), "en", "too small to have its own fences"),
        make_doc(-5, "\n".join([make_prose(99), *["menu"] * 3])),
    ]
    verdicts_df = evaluate_quality(documents(spark, rows))
    assert {
        i: row["unusual"]
        for i, row in collect_by_id(verdicts_df).items()
        if not row["kept"]
    } == {
        -1: "symbols,non_letters",
        -2: "word_length",
        -3: "word_length",
        -4: "capitals",
        -5: "repeated_lines",
    }
    assert not uses_python_workers(verdicts_df) and not uses_python_workers(
        compute_text_stats(spark.createDataFrame(rows))
    )


def test_sketches_merge_losslessly_and_stay_within_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(6).lognormal(0, 2, 1700).tolist()
    rows = [(i % 7, value) for i, value in enumerate([*values, None])]
    rows = make_df(spark, rows, {"part": "int", "value": "double"})
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(rows, ["part"], "value"), []
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.build_sketches(rows, [], "value")
    )
    weight, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], a=0.1, b=0.5, c=0.99, d=1.0
    ).first()
    exact_quantiles = np.quantile(values, [0.1, 0.5, 0.99, 1.0], method="inverted_cdf")
    assert (weight, estimates) == (
        2000,
        pytest.approx(exact_quantiles, rel=quantile_sketch.RELATIVE_ERROR),
    )
