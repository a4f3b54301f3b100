"""Write a tokenized corpus to shards in training order.

Documents are hash-partitioned into streams, tokenized, concatenated with end-of-text tokens and
packed into fixed-length sequences. A keyed Feistel permutation assigns each sequence a global slot.
Each slot range is one fixed-stride file, so a trainer can read sequentially and resume from any
slot with one seek. The same rows and key produce byte-identical shards on any cluster.

The output folder contains ``shard-*.bin``, a Parquet ``index`` and the manifest, written last.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.llm.arrays import get_bytes_and_offsets, concat_ranges, rows_as_binary
from catalytics.llm.feistel import permuted
from catalytics.llm.frames import (
    has_duplicate_keys,
    join_lookup,
    releasing_shuffles,
    replicate_rows,
    stored,
)
from catalytics.llm.vocabularies import ByteTokenizer
from catalytics.operators.ordered import running_totals
from catalytics.sources import files

MANIFEST_FILENAME = "manifest.json"

# Number of duplicate rows assigned to one stream before moving on to the next.
_DUPLICATES_PER_CHUNK = 4

_SEQUENCE_SCHEMA = (
    "stream long, number long, n_tokens long, doc_ids array<long>, tokens binary"
)
_INDEX_FIELDS = {
    "slot": "long",
    "shard": "long",
    "byte_offset": "long",
    "sequence_id": "long",
    "n_tokens": "long",
    "doc_ids": "array<long>",
    "crc32": "long",
}
_INDEX_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _INDEX_FIELDS.items()
)


@dataclass(frozen=True)
class ShardSettings:
    """Output layout and permutation key.

    A task holds one stream at a time. The per-stream limits apply on average, and only the last
    sequence of a stream is padded. Shards are written in ``waves`` sequential passes, so only one
    pass's fraction of the tokens is on executor disk at a time.
    """

    sequence_length: int = 2048
    sequences_per_shard: int = 8192
    key: int = 42
    documents_per_stream: int = 1024
    bytes_per_stream: int = 16 << 20
    waves: int = 3


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a folder of shards."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    key: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partially filled."""
        return math.ceil(self.n_sequences / self.sequences_per_shard)

    def shard_bytes(self, shard: int) -> int:
        """Return the expected size of a shard file in bytes."""
        remaining = self.n_sequences - shard * self.sequences_per_shard
        return min(remaining, self.sequences_per_shard) * self.stride


def shard_name(shard: int) -> str:
    """Return the filename of a shard."""
    return f"shard-{shard:08d}.bin"


def write_shards(
    docs_df: DataFrame,
    tokenizer: ByteTokenizer,
    folder: str,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Write shards to an empty folder accessible to all executors and return their index.

    The index has one row per sequence: ``slot``, ``shard``, ``byte_offset``, ``sequence_id``
    (before shuffling), ``n_tokens`` (excluding padding), ``doc_ids`` and a ``crc32`` checksum.
    Null and empty texts are skipped. All other rows are written, including duplicates and rows with
    a null id. Extra columns are ignored. Empty input produces a manifest with zero sequences.
    """
    spark = docs_df.sparkSession
    if files.list_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    fs, output_path = files.locate(spark, folder)
    fs.mkdirs(output_path)
    uri = fs.makeQualified(output_path).toUri().toString()

    dtype = "<u2" if tokenizer.end_of_text < 2**16 else "<u4"
    sequences_df = stored(_build_sequences(docs_df, tokenizer, dtype, settings))
    manifest = Manifest(
        sequences_df.count(),
        settings.sequence_length,
        settings.sequences_per_shard,
        dtype,
        tokenizer.end_of_text,
        settings.key,
    )
    slotted_df = _with_slots(sequences_df, manifest)
    index_path = files.join(folder, "index")
    shards_per_wave = math.ceil(manifest.n_shards / settings.waves) or 1
    for first_shard in range(0, manifest.n_shards or 1, shards_per_wave):
        wave_index_df = (
            slotted_df.filter(
                F.col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            .repartitionById(
                shards_per_wave, (F.col("shard") - first_shard).cast("int")
            )
            .sortWithinPartitions("slot")
            .withColumn("crc32", F.crc32("tokens"))
            .mapInArrow(partial(_write_shard, uri), _INDEX_SCHEMA)
        )
        with releasing_shuffles(spark):
            wave_index_df.write.parquet(index_path, mode="append")
    files.write_text(
        spark,
        files.join(folder, MANIFEST_FILENAME),
        json.dumps(asdict(manifest), indent=2),
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path)


def read_sequences(
    folder: str, first_slot: int = 0, step: int = 1
) -> Iterator[np.ndarray]:
    """Yield sequences from a completed shard folder, starting at ``first_slot``, without Spark.

    To split the data across n readers, offset reader r by r slots and use a ``step`` of n. A shard
    whose size does not match the manifest raises ``OSError`` before any of its data is yielded.
    """
    if first_slot < 0 or step < 1:
        raise ValueError("first_slot must not be negative, and step must be positive")
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(files.join(root, MANIFEST_FILENAME)) as file:
        manifest = Manifest(**json.loads(file.read()))
    requested_slots = range(first_slot, manifest.n_sequences, step)
    for shard, slots in groupby(
        requested_slots, lambda slot: slot // manifest.sequences_per_shard
    ):
        path = files.join(root, shard_name(shard))
        with fs.open_input_file(path) as file:
            if file.size() != manifest.shard_bytes(shard):
                raise OSError(
                    f"{path} has {file.size()} bytes, not {manifest.shard_bytes(shard)}"
                )
            for slot in slots:
                file.seek(slot % manifest.sequences_per_shard * manifest.stride)
                yield np.frombuffer(file.read(manifest.stride), manifest.dtype)


def assign_streams(docs_df: DataFrame, settings: ShardSettings) -> DataFrame:
    """Return ``doc_id``, ``text`` and the assigned ``stream`` for each row with non-empty text.

    Duplicate rows hash to the same stream, so they are numbered and distributed round-robin in
    small chunks. This is skipped when no id occurs more often than the chunk size, as it would
    have no effect.
    """
    typed_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    texts_df = typed_df.filter("text != ''")
    n_docs, n_bytes = texts_df.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    min_streams = max(
        n_docs / settings.documents_per_stream,
        (n_bytes or 0) / settings.bytes_per_stream,
    )
    n_streams = math.ceil(min_streams) or 1
    stream_expr = f"pmod(xxhash64(doc_id, text), {n_streams})"
    if has_duplicate_keys(typed_df, "doc_id", _DUPLICATES_PER_CHUNK):
        texts_df = replicate_rows(
            texts_df.groupBy("doc_id", "text").count(), "count", "copy"
        )
        stream_expr = (
            f"({stream_expr} + copy div {_DUPLICATES_PER_CHUNK}) % {n_streams}"
        )
    return texts_df.select("doc_id", "text", *to_aliased_columns(stream=stream_expr))


def _build_sequences(
    docs_df: DataFrame, tokenizer: ByteTokenizer, dtype: str, settings: ShardSettings
) -> DataFrame:
    seq_len = settings.sequence_length

    def tokenize_and_pack(stream: pa.Table) -> pa.Table:
        stream = stream.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoded = [
            tokenizer.encode(text.as_py()).astype(dtype) for text in stream["text"]
        ]
        doc_ends = np.cumsum([len(ids) for ids in encoded])
        padding = np.full(-doc_ends[-1] % seq_len, tokenizer.end_of_text, dtype)
        seq_starts = np.arange(0, doc_ends[-1], seq_len)
        seq_ends = np.minimum(seq_starts + seq_len, doc_ends[-1])
        first_doc = np.searchsorted(doc_ends, seq_starts, "right")
        n_docs = np.searchsorted(doc_ends, seq_ends) - first_doc + 1
        doc_ids = (
            stream["doc_id"].combine_chunks().take(concat_ranges(first_doc, n_docs))
        )
        return pa.table(
            {
                "stream": pa.repeat(stream["stream"][0], len(seq_starts)),
                "number": seq_starts // seq_len,
                "n_tokens": seq_ends - seq_starts,
                "doc_ids": pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(n_docs)), doc_ids
                ),
                "tokens": rows_as_binary(
                    np.concatenate([*encoded, padding]).reshape(-1, seq_len)
                ),
            }
        )

    return (
        assign_streams(docs_df, settings)
        .groupBy("stream")
        .applyInArrow(tokenize_and_pack, _SEQUENCE_SCHEMA)
    )


def _with_slots(sequences_df: DataFrame, manifest: Manifest) -> DataFrame:
    stream_sizes_df = sequences_df.groupBy("stream").agg(
        *to_aliased_columns(size="count(*)")
    )
    stream_offsets_df = running_totals(
        stream_sizes_df, [], ["stream"], ["size"]
    ).selectExpr("stream", "running_size - size AS first_id")
    n_sequences, key = (
        F.lit(value).cast("long") for value in (manifest.n_sequences, manifest.key)
    )
    return (
        join_lookup(sequences_df, stream_offsets_df, ["stream"], "number")
        .selectExpr("first_id + number AS sequence_id", "n_tokens", "doc_ids", "tokens")
        .withColumn("slot", permuted(F.col("sequence_id"), n_sequences, key))
        .withColumns(
            to_column_map(
                shard=f"slot div {manifest.sequences_per_shard}",
                byte_offset=f"slot % {manifest.sequences_per_shard} * {manifest.stride}",
            )
        )
    )


def _write_shard(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's shard to a unique temporary file, then rename it. Retries are idempotent."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        for batch in chain([first_batch], batches):
            file.write(get_bytes_and_offsets(batch["tokens"])[0])
            yield batch.select(list(_INDEX_FIELDS))
    fs.move(temp_path, f"{root}/{shard_name(first_batch['shard'][0].as_py())}")
