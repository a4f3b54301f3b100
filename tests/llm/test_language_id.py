"""Tests for language identification: CRF inference against brute force, and held-out accuracy."""

import zlib
from itertools import product

import numpy as np
import pytest

from catalytics.llm.crf import forward_backward
from catalytics.llm.language_id import (
    TrainingSettings,
    identify_languages,
    train_tagger,
)
from catalytics.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_DOCS,
    collect_by_id,
    make_doc,
    documents,
    random_text,
)

# Synthetic languages with partially overlapping alphabets.
LETTERS = {"aa": "abcdefgh", "bb": "fghijklm", "cy": "бвгдежз"}
LABELS = ["aa"] * 30 + ["bb", "cy"]
LABELLED_DOCS = [
    *(
        make_doc(i, random_text(i, 80, LETTERS[lang]), lang)
        for i, lang in enumerate(LABELS)
    ),
    make_doc(40, random_text(40, 80), None),
    make_doc(41, "1 2 3", "digits"),
    make_doc(None, None, "void"),
]
CAPPED_SETTINGS = TrainingSettings(max_documents=6, max_words=420)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(documents(spark, LABELLED_DOCS), CAPPED_SETTINGS)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(5)
    lengths = np.array([2, 5, 1, 3])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sentence in np.split(scores, lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(sentence))))
        emission_scores = sentence[np.arange(len(sentence)), paths].sum(1)
        weights = np.exp(
            emission_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        weights /= weights.sum()
        marginals.append(np.einsum("p,pwl->wl", weights, np.eye(3)[paths]))
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), weights[:, None])
    actual = forward_backward(scores, lengths, transitions)
    np.testing.assert_allclose(actual[0], np.vstack(marginals))
    np.testing.assert_allclose(actual[1], transition_counts)


def test_held_out_accuracy_on_sample_data(spark, sample, sample_docs):
    actual = collect_by_id(document_languages(spark, sample))
    held_out = [
        row for row in sample_docs if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    ]
    assert {i for i, row in actual.items() if row["held_out"]} == {
        r["doc_id"] for r in held_out
    }
    assert len(actual) == len(sample_docs) and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )
    assert (
        np.mean([actual[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out])
        > 0.97
    )


def test_capped_training_sample_covers_all_languages_and_is_deterministic(
    spark, tagger
):
    assert tagger.languages == ["aa", "bb", "cy"]
    assert (tagger.transitions.argmax(axis=1) == [0, 1, 2]).all()
    retrained = train_tagger(documents(spark, LABELLED_DOCS[::-1]), CAPPED_SETTINGS)
    np.testing.assert_array_equal(retrained.weights, tagger.weights)


def test_mixed_language_text_is_split_into_spans(spark, tagger):
    segments = [("aa", 20), ("cy", 4), ("bb", 46), ("aa", 10)]
    text = " -- ".join(
        random_text(100 + n, n, LETTERS[lang], (6, 8)).title() for lang, n in segments
    )
    actual = identify_languages(
        documents(spark, [make_doc(1, text, "cy")]), tagger
    ).first()
    assert (actual.lang_pred, actual.score) == ("bb", pytest.approx(46 / 80, abs=0.02))
    assert actual.spans == [
        ("aa", 0, 20),
        ("cy", 20, 4),
        ("bb", 24, 46),
        ("aa", 70, 10),
    ]


def test_handles_edge_case_documents(spark, tagger):
    actual = identify_languages(documents(spark, EDGE_CASE_DOCS), tagger).collect()
    assert len(actual) == len(EDGE_CASE_DOCS)
    undetermined = [row for row in actual if row.lang_pred not in tagger.languages]
    assert {row.doc_id for row in undetermined} == {1, 2, 3, 10, None}
    assert [row[1:] for row in undetermined] == [("und", 0, [])] * 5


def test_predicts_undetermined_without_usable_labels(spark):
    docs = documents(spark, LABELLED_DOCS[-3:])
    actual = identify_languages(docs, train_tagger(docs)).collect()
    assert {row.lang_pred for row in actual} == {"und"}
