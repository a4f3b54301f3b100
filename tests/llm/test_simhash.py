"""Tests SimHash fingerprints, edges and connected components against an all-pairs reference."""

import random

import pytest

from catalytics.llm.components import EDGE_SCHEMA, find_component_roots
from catalytics.llm.queries import simhash_components
from catalytics.llm.simhash import (
    SimHashSettings,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    collect_by_id,
    deduplicate_documents,
    make_doc,
    documents,
    random_text,
)
from tests.support import make_df


def test_simhash_components_match_brute_force_on_sample(spark, sample, sample_docs):
    fingerprints = {
        row["doc_id"]: brute_force.reference_simhash(row["text"]) for row in sample_docs
    }
    components = brute_force.near_duplicate_components(fingerprints)
    assert len(set(components.values())) < len(fingerprints)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )
    assert sorted(map(tuple, simhash_components(spark, sample).collect())) == expected


def test_edge_case_documents_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCS,
        *(
            make_doc(100 + n, f"{random_text(8, 900)} {random_text(n, 5)}")
            for n in range(9)
        ),
    ]
    actual = collect_by_id(find_near_duplicates(documents(spark, rows)))
    fingerprints = {
        doc["doc_id"]: brute_force.reference_simhash(doc["text"])
        for doc in deduplicate_documents(rows)
    }
    assert (
        len({fingerprints[i] for i in actual if actual[i]["component_id"] == 100}) > 1
    )
    assert {i: row["fingerprint"] % 2**64 for i, row in actual.items()} == fingerprints
    assert {
        i: row["component_id"] for i, row in actual.items()
    } == brute_force.near_duplicate_components(fingerprints)
    assert [actual[i]["component_id"] for i in (1, 2, 3)] == [1, 1, 1]


@pytest.mark.parametrize("max_distance, segments", [(3, 2), (5, 4)])
def test_clusters_chains_and_skewed_buckets_with_tiling(
    spark, without_broadcasts, max_distance, segments
):
    rng = random.Random(3)

    def flip_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    values = [rng.getrandbits(64)]
    for _ in range(300):
        values.append(flip_bits(values[-1], rng.randint(0, max_distance + 1)))
    values += [
        flip_bits(2**64 - 1, rng.randint(2, 7), bit_width=36) for _ in range(300)
    ]
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = make_df(
        spark, signed_rows, {"doc_id": "bigint", "fingerprint": "bigint"}
    )
    settings = SimHashSettings(
        max_distance=max_distance, segments=segments, tile_entries=8
    )
    actual = {
        i: row["component_id"]
        for i, row in collect_by_id(
            cluster_fingerprints(fingerprints_df, settings)
        ).items()
    }
    assert actual == brute_force.near_duplicate_components(fingerprints, max_distance)


def test_finds_components_spanning_multiple_tasks(spark):
    nodes = random.Random(4).sample(range(-500, 500), 150)
    edges = [
        *zip(nodes[:70], nodes[1:71]),
        *((nodes[71], node) for node in nodes[71:120]),
    ]
    edges += [*zip(nodes[120::2], nodes[121::2]), *edges[:5]]
    actual = find_component_roots(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=30
    ).collect()
    expected = brute_force.connected_components(nodes, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_segment_count_must_divide_fingerprint_width():
    with pytest.raises(ValueError, match="segments"):
        SimHashSettings(segments=3)
