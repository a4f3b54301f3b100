"""End-to-end tests for the corpus pipeline stages, including edge-case and empty inputs."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from catalytics.llm import queries
from catalytics.llm.__main__ import main
from catalytics.llm.corpus import TABLE_SCHEMAS
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_sequences_match_docs,
    documents,
    split_words,
)
from tests.support import make_arrow_table, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(spark, sample, tmp_path_factory):
    path = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, sample, str(path))
    return path


@pytest.fixture(scope="module")
def results(folder):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    return [
        pq.read_table(folder / name / "attempt-0").to_pylist() for name in stage_names
    ]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    path = tmp_path_factory.mktemp("empty_corpus")
    for name, fields in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table([], fields), path / f"{name}.parquet")
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pq.write_table(embeddings_schema.empty_table(), path / "embeddings.parquet")
    return str(path)


def test_filters_keep_expected_documents_unchanged(spark, sample, sample_docs, results):
    filtered, deduplicated = (
        {row["doc_id"]: row for row in rows} for rows in results[:2]
    )
    passing_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, sample).filter("kept").collect()
    }
    assert filtered == {
        row["doc_id"]: row for row in sample_docs if row["doc_id"] in passing_ids
    }
    fingerprints = {
        doc_id: brute_force.reference_simhash(row["text"])
        for doc_id, row in filtered.items()
    }
    assert deduplicated == {
        i: filtered[i]
        for i in brute_force.near_duplicate_components(fingerprints).values()
    }
    assert len(results[1]) == len(deduplicated) < len(filtered) < len(sample_docs)


def test_removes_repeated_substrings_from_filtered_documents(results):
    masked_docs = brute_force.find_repeated_bytes(results[1], 100).items()
    remaining_texts = {
        i: data[~mask].tobytes().decode(errors="ignore")
        for i, (data, mask) in masked_docs
    }
    actual = {row["doc_id"]: row["text"] for row in results[2]}
    assert actual == {doc_id: text for doc_id, text in remaining_texts.items() if text}


def test_mix_is_upsampled_by_50_percent_and_fully_packed(results, tokenizer):
    deduplicated, mixed, packed = results[2:]
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.001)
    assert all(
        list(row) == list(TABLE_SCHEMAS["documents"]) for row in deduplicated + mixed
    )
    assert all(row["n_chars"] == len(row["text"]) for row in deduplicated + mixed)
    remaining_tokens = Counter()
    for row in mixed:
        remaining_tokens[row["doc_id"]] += len(tokenizer.encode(row["text"]))
    for row in packed:
        remaining_tokens[row["doc_id"]] -= row["n_tokens"]
    assert set(remaining_tokens.values()) == {0}


def test_write_sequences_matches_mix_and_is_idempotent(
    spark, sample, folder, results, tokenizer
):
    path = corpus_pipeline.write_sequences(spark, sample, str(folder))
    max_length = max(queries.SEQUENCE_LENGTHS)
    assert_sequences_match_docs(
        pq.read_table(path).to_pylist(), results[3], tokenizer, max_length
    )
    assert corpus_pipeline.write_sequences(spark, sample, str(folder)) == path


def test_empty_corpus_produces_no_sequences(spark):
    docs_df = documents(spark, [])
    assert (
        queries.build_training_sequences(
            docs_df, queries.plan_training_packing(docs_df)
        ).collect()
        == []
    )


def test_interrupted_run_resumes_from_incomplete_stage(spark, sample, folder, results):
    (folder / "best_fit_packing" / "attempt-0" / "_SUCCESS").unlink()
    resumed_df = corpus_pipeline.run(spark, sample, str(folder))
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        pa.Table.from_pylist(results[-1])
    )
    assert [path.parent.name for path in folder.glob("*/attempt-1")] == [
        "best_fit_packing"
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_documents(spark, tiny, name, stage):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    result_df = stage(spark, docs_df, tiny)
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert id_counts[9] and id_counts[11]
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes
        assert not id_counts[None] and max(id_counts.values()) == (
            2 if name == "mix_sources" else 1
        )


@pytest.mark.parametrize("query", [*queries.QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_cli_writes_all_result_rows(spark, tiny, tiny_docs, tmp_path):
    main(["unigram_token_counts", tiny, str(tmp_path / "counts")], spark)
    assert len(pq.read_table(tmp_path / "counts")) == len(tiny_docs)
