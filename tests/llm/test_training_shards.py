"""Tests that the Feistel permutation is bijective and that shards decode to the input texts."""

import shutil
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from catalytics.llm.feistel import permute
from catalytics.llm.queries import shuffled_shards
from catalytics.llm.training_shards import (
    ShardSettings,
    assign_streams,
    read_sequences,
    write_shards,
)
from tests.llm.support import EDGE_CASE_DOCS, make_doc, documents, random_text

SMALL_SHARD_SETTINGS = ShardSettings(
    sequence_length=64, sequences_per_shard=400, documents_per_stream=4, waves=2
)


def assert_round_trip(index, shard_dir, tokenizer, docs):
    index, sequences = index.orderBy("sequence_id").collect(), list(
        read_sequences(str(shard_dir))
    )
    assert sorted(row.slot for row in index) == list(range(len(sequences)))
    assert [row.sequence_id for row in index] == list(range(len(sequences)))
    assert all(row.crc32 == zlib.crc32(sequences[row.slot]) for row in index)
    token_ids = np.concatenate([sequences[row.slot][: row.n_tokens] for row in index])
    doc_ends = np.flatnonzero(token_ids == tokenizer.end_of_text) + 1
    texts = [
        tokenizer.encoding.decode(doc_tokens[:-1].tolist())
        for doc_tokens in np.split(token_ids, doc_ends)[:-1]
    ]
    assert Counter(texts) == Counter(row["text"] for row in docs if row["text"])
    indexed_doc_ids = {doc_id for row in index for doc_id in row.doc_ids}
    assert indexed_doc_ids == {row["doc_id"] for row in docs if row["text"]}


def shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory, tokenizer):
    shard_dir = tmp_path_factory.mktemp("shards") / "with a blank"
    return shard_dir, write_shards(
        documents(spark, EDGE_CASE_DOCS),
        tokenizer,
        str(shard_dir),
        SMALL_SHARD_SETTINGS,
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, -7)) == list(range(size))


def test_permute_is_uncorrelated_across_keys_and_rejects_out_of_range_indices():
    indices = np.arange(5000)
    correlations = np.corrcoef(
        [indices, permute(indices, 5000, 1), permute(indices, 5000, 2)]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.05
    with pytest.raises(ValueError):
        permute(indices, 4999, 1)


@pytest.mark.parametrize("unit", ["\n", " ", "a", "漢字", "7", "-"])
def test_tokenizer_round_trips_million_character_runs(tokenizer, unit):
    text = unit * 1_100_000 + "x"
    assert tokenizer.encoding.decode(tokenizer.encode(text)[:-1].tolist()) == text


def test_shuffled_shards_round_trip_on_sample(
    spark, tiny, tiny_docs, tokenizer, tmp_path
):
    assert_round_trip(
        shuffled_shards(spark, tiny, str(tmp_path)), tmp_path, tokenizer, tiny_docs
    )


def test_edge_case_documents_round_trip(written, tokenizer):
    assert_round_trip(written[1], written[0], tokenizer, EDGE_CASE_DOCS)


def test_stride_is_fixed_and_reader_resumes_from_any_slot(written):
    shard_dir, index_df = written
    shards = shard_bytes(shard_dir)
    assert len(shards) > 2 and {len(shard) for shard in shards[:-1]} == {400 * 64 * 2}
    for row in index_df.filter("slot IN (0, 399, 400, 1001)").collect():
        remaining_bytes = b"".join(map(bytes, read_sequences(str(shard_dir), row.slot)))
        assert remaining_bytes == b"".join(shards[row.shard :])[row.byte_offset :]


def test_strided_reads_preserve_order_from_any_slot(written):
    shard_dir = str(written[0])
    all_sequences = list(map(bytes, read_sequences(shard_dir)))
    for start_slot in (398, 399, 400, len(all_sequences)):
        assert (
            list(map(bytes, read_sequences(shard_dir, start_slot, step=3)))
            == all_sequences[start_slot::3]
        )
    with pytest.raises(ValueError):
        next(read_sequences(shard_dir, -1))


def test_reader_rejects_truncated_shard(written, tmp_path):
    # Simulate corruption by dropping the last sequence of a copied shard.
    shard_dir = shutil.copytree(written[0], tmp_path / "copy")
    shard_path = min(shard_dir.glob("shard-*"))
    shard_path.write_bytes(shard_path.read_bytes()[: -64 * 2])
    with pytest.raises(OSError, match=shard_path.name):
        next(read_sequences(str(shard_dir)))


def test_shards_are_independent_of_input_order_and_execution_settings(
    spark, written, tokenizer, without_broadcasts, tmp_path
):
    docs_df = documents(spark, EDGE_CASE_DOCS[::-1])
    write_shards(
        docs_df, tokenizer, str(tmp_path), replace(SMALL_SHARD_SETTINGS, waves=1)
    )
    assert shard_bytes(tmp_path) == shard_bytes(written[0])


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_distributed_across_streams(
    spark, tokenizer, tmp_path, doc_id
):
    rows = [make_doc(i, random_text(i, 5)) for i in range(800)] + [
        make_doc(doc_id, "the same again")
    ] * 400
    docs_df = documents(spark, rows)
    settings = replace(SMALL_SHARD_SETTINGS, documents_per_stream=50)
    docs_per_stream = Counter(
        row.stream for row in assign_streams(docs_df, settings).collect()
    )
    assert docs_per_stream.total() == len(rows) and max(docs_per_stream.values()) < 100
    index_df = write_shards(docs_df, tokenizer, str(tmp_path), settings)
    assert_round_trip(index_df, tmp_path, tokenizer, rows)


def test_long_documents_increase_stream_count(spark):
    docs_df = documents(spark, [make_doc(i, random_text(i, 200)) for i in range(400)])
    stream_sizes = Counter()
    for row in assign_streams(
        docs_df, ShardSettings(bytes_per_stream=50_000)
    ).collect():
        stream_sizes[row.stream] += len(row.text)
    assert max(stream_sizes.values()) < 100_000 < stream_sizes.total() / 4


def test_writer_rejects_directory_with_existing_shards(spark, written, tokenizer):
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), tokenizer, str(written[0]))
