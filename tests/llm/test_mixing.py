"""Tests for source mixing targets, quotas and sampled words against block-by-block apportionment."""

import math
from collections import Counter, defaultdict

import pytest

from catalytics.llm.mixing import MixSettings, plan_mix, round_robin_weights
from catalytics.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_DOCS,
    collect_by_id,
    deduplicate_documents,
    make_doc,
    documents,
    random_text,
    split_words,
)
from tests.support import collect_sorted_rows

SETTINGS = MixSettings(share=1.5, block_words=20, min_blocks=1, blocks_per_shard=50)
DOCS = [
    *(row for row in EDGE_CASE_DOCS if row["doc_id"] != 9),
    make_doc(99, "two words", source="tiny"),
    *(
        make_doc(100 + i, random_text(i, 10 + i), source="abcdaaa"[i % 7])
        for i in range(70)
    ),
]


def in_order(sources):
    return sorted(sources, key=lambda source: (source is None, source))


def reference_capped_allocation(docs):
    sizes = Counter()
    for row in docs:
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(in_order(sizes))
    }
    capped_targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if weights[source] * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return sizes, capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, DOCS), round_robin_weights(3, 1, 2), SETTINGS)


def test_source_mix_matches_reference_on_sample_data(spark, sample, sample_docs):
    actual = collect_by_id(source_mix(spark, sample))
    sampled_words = Counter()
    sizes, targets = reference_capped_allocation(sample_docs)
    assert len(actual) == len(sample_docs)
    for doc in sample_docs:
        row, source = actual[doc["doc_id"]], doc["source"]
        assert (row["size"], row["source_size"]) == (
            len(split_words(doc["text"])),
            sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[source] += row["taken"]
    assert sampled_words == pytest.approx(targets, rel=0.001)


def test_quotas_match_sainte_lague_apportionment(mix):
    sizes, expected_targets = reference_capped_allocation(deduplicate_documents(DOCS))
    targets = {row.source: row.target for row in mix.sources.collect()}
    assert targets == pytest.approx(expected_targets)
    max_blocks = {source: math.ceil(2 * size / 20) for source, size in sizes.items()}
    weights = {
        s: 20 * max_blocks[s] if targets[s] == 2 * sizes[s] else targets[s]
        for s in sizes
    }
    allocated, expected = Counter(), Counter()
    for block_index in range(round(sum(weights.values()) / 20)):
        eligible = [
            source
            for source in in_order(sizes)
            if allocated[source] < max_blocks[source]
        ]
        selected = max(
            eligible, key=lambda source: weights[source] / (2 * allocated[source] + 1)
        )
        allocated[selected] += 1
        expected[block_index // 50, selected] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == expected


def test_blocks_are_full_unless_source_is_exhausted(mix):
    block_sizes, sampled_words = Counter(), Counter()
    for piece in mix.pieces.collect():
        block_sizes[piece.seat, piece.source] += piece.stop - piece.start
        sampled_words[piece.source] += piece.stop - piece.start
    assert sorted(block_index for block_index, _ in block_sizes) == list(
        range(len(block_sizes))
    )
    underfilled = [source for (_, source), size in block_sizes.items() if size != 20]
    exhausted = {
        row.source
        for row in mix.sources.collect()
        if sampled_words[row.source] == 2 * row[1]
    }
    assert (
        len(underfilled) == len(set(underfilled))
        and "tiny" in underfilled
        and exhausted.issuperset(underfilled)
    )


def test_documents_match_sampled_words_with_at_most_one_truncated_per_source(mix):
    docs_by_id = {row["doc_id"]: row for row in deduplicate_documents(DOCS)}
    copy_lengths = defaultdict(list)
    assert mix.documents().columns == mix.docs.columns
    for row in mix.documents().collect():
        assert docs_by_id[row.doc_id]["text"].startswith(row.text)
        copy_lengths[row.doc_id].append(len(split_words(row.text)))
    sampled = collect_by_id(mix.taken())
    assert {i: row["taken"] for i, row in sampled.items()} == {
        i: sum(copy_lengths[i]) for i in docs_by_id
    }
    truncated_sources = [
        row["source"]
        for row in sampled.values()
        if row["size"] and row["taken"] % row["size"]
    ]
    assert len(truncated_sources) == len(set(truncated_sources)) > 0


def test_mix_is_independent_of_row_order_and_join_strategy(
    spark, mix, without_broadcasts
):
    reordered_mix = plan_mix(
        documents(spark, DOCS[::-1]), round_robin_weights(3, 1, 2), SETTINGS
    )
    assert collect_sorted_rows(reordered_mix.pieces) == collect_sorted_rows(mix.pieces)
