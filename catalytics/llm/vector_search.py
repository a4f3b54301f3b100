"""Exact top-k inner product search using vector-approximation files (Weber et al., 1998).

Vectors are hash-partitioned into files of bounded size. Each file quantizes every dimension into
equal-frequency cells and stores each component's cell index in one byte. A query scans these bytes
to get lower and upper score bounds, then reads exact vectors by descending upper bound until no
remaining candidate can enter its top k. Queries are batched into blocks, and each (file, block)
pair yields up to k rows per query. Files and blocks are each shuffled as a single row, with vectors
downcast to the smallest integer type that fits.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalytics.llm.arrays import chunk_by_size
from catalytics.llm.frames import deduplicate_by_id

_FILE_SCHEMA = "file long, vec_ids binary, marks binary, cells binary, vectors binary"
_BLOCK_SCHEMA = "block long, vec_ids binary, vectors binary"
_HIT_SCHEMA = "query_id long, vec_id long, score long"

_NUM_CELLS = 64
_BOUNDS_PER_CHUNK = 1 << 20
# Bounds are summed as doubles. Widen them by this fraction of the largest score to cover rounding.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file: vectors, cell boundaries (``marks``) and the cell index of each component."""

    vec_ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(cls, vec_ids: np.ndarray, vectors: np.ndarray) -> "ApproximationFile":
        """Build a VA-file using each dimension's quantiles as cell boundaries."""
        marks = np.sort(vectors, axis=0)[
            np.linspace(0, len(vectors) - 1, _NUM_CELLS + 1).astype(int)
        ]
        cells = [
            np.searchsorted(edges, values)
            for edges, values in zip(marks[1:-1].T, vectors.T)
        ]
        return cls(
            vec_ids,
            marks,
            np.stack(cells, axis=1).astype(np.uint8),
            _downcast_matrix(vectors),
        )

    @classmethod
    def unpack(cls, table: pa.Table) -> "ApproximationFile":
        """Deserialize the binary columns of a single-row table as zero-copy array views."""
        buffers = {
            name: table[name][0].as_buffer() for name in cls.__dataclass_fields__
        }
        vec_ids = np.frombuffer(buffers["vec_ids"], np.int64)
        marks = np.frombuffer(buffers["marks"], np.int64).reshape(_NUM_CELLS + 1, -1)
        cells = np.frombuffer(buffers["cells"], np.uint8).reshape(len(vec_ids), -1)
        return cls(
            vec_ids, marks, cells, _matrix_from_bytes(buffers["vectors"], cells.shape)
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        """Yield each query's top-k ids and scores, and the number of exact vectors read."""
        marks = self.marks.astype(float)
        centres = np.take_along_axis((marks[1:] + marks[:-1]) / 2, self.cells, axis=0)
        radii = np.take_along_axis(np.diff(marks, axis=0) / 2, self.cells, axis=0)
        radii += _ROUNDING_TOLERANCE * np.abs(marks).max(axis=0)
        for chunk in chunk_by_size(
            np.full(len(queries), len(centres)), _BOUNDS_PER_CHUNK
        ):
            estimate = queries[chunk] @ centres.T
            margin = np.abs(queries[chunk]) @ radii.T
            for args in zip(
                query_ids[chunk], queries[chunk], estimate - margin, estimate + margin
            ):
                yield self._refine(*args, k)

    def _refine(
        self,
        query_id: int,
        query: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ):
        candidates = np.flatnonzero(self.vec_ids != query_id)
        if len(candidates) > k:
            candidates = candidates[
                upper[candidates] >= np.partition(lower[candidates], -k)[-k]
            ]
        candidates = candidates[np.argsort(-upper[candidates])]
        ids = scores = np.empty(0, np.int64)
        n_reads = 0
        # Also read candidates whose upper bound equals the kth score; they may win the tie-break.
        while len(candidates) and (
            len(ids) < k or float(upper[candidates[0]]) >= int(scores[-1])
        ):
            batch, candidates = np.split(candidates, [max(k, n_reads)])
            n_reads += len(batch)
            ids = np.append(ids, self.vec_ids[batch])
            scores = np.append(scores, self.vectors[batch] @ query)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores, n_reads


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); null and non-finite components become null."""
    return F.transform(
        embedding.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def search_top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    *,
    components_per_file: int = 1 << 20,
    components_per_block: int = 1 << 20,
) -> DataFrame:
    """Return each query's top-k inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored.
    Self-matches by id are excluded, and ties are broken by ascending id. If there are fewer than k
    candidates, all are returned. Shorter vectors are zero-padded.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm
    overflows 64 bits. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors_df = _get_valid_vectors(vectors_df)
    queries_df = _get_valid_vectors(queries_df)
    n_vectors, n_dims = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_dims = n_dims or 1
    n_files = math.ceil(n_vectors * n_dims / components_per_file) or 1
    n_blocks = math.ceil(queries_df.count() * n_dims / components_per_block) or 1

    def build_file(table: pa.Table) -> pa.Table:
        va_file = ApproximationFile.build(
            table["vec_id"].to_numpy(), _vectors_to_matrix(table, n_dims)
        )
        columns = {name: [array.tobytes()] for name, array in vars(va_file).items()}
        return pa.table({"file": table["file"][:1], **columns})

    def build_block(table: pa.Table) -> pa.Table:
        arrays = {
            "vec_ids": table["vec_id"].to_numpy(),
            "vectors": _downcast_matrix(_vectors_to_matrix(table, n_dims)),
        }
        columns = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table({"block": table["block"][:1], **columns})

    def search_file(file: pa.Table, block: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(file) and len(block):
            query_ids = np.frombuffer(block["vec_ids"][0].as_buffer(), np.int64)
            queries = _matrix_from_bytes(
                block["vectors"][0].as_buffer(), (len(query_ids), n_dims)
            )
            results = ApproximationFile.unpack(file).search(
                query_ids, queries.astype(np.int64), k
            )
            for query_id, (ids, scores, _) in zip(query_ids, results):
                hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

    files_df = (
        _assign_hash_partitions(vectors_df, "file", n_files)
        .groupBy("file")
        .applyInArrow(build_file, _FILE_SCHEMA)
    )
    blocks_df = (
        _assign_hash_partitions(queries_df, "block", n_blocks)
        .groupBy("block")
        .applyInArrow(build_block, _BLOCK_SCHEMA)
    )
    cogrouped = _replicate_and_group(files_df, "block", n_blocks).cogroup(
        _replicate_and_group(blocks_df, "file", n_files)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(search_file, _HIT_SCHEMA)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return deduplicate_by_id(
        typed_df.filter(squared_norm < 2.0**63), "vec_id", "vector"
    )


def _assign_hash_partitions(
    df: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    return df.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))
    )


def _replicate_and_group(df: DataFrame, partition_col: str, n_partitions: int):
    """Replicate rows to every partition of the other cogroup side and group by file and block."""
    partition_id = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_partitions - 1)))
    return df.withColumn(partition_col, partition_id).groupBy("file", "block")


def _downcast_matrix(matrix: np.ndarray) -> np.ndarray:
    """Downcast a matrix to the smallest signed integer type that fits its values."""
    return matrix.astype(np.min_scalar_type(min(matrix.min(), -matrix.max() - 1)))


def _matrix_from_bytes(data: pa.Buffer, shape: tuple[int, int]) -> np.ndarray:
    """Deserialize a downcast matrix, inferring its dtype from the buffer size."""
    return np.frombuffer(data, f"i{len(data) // math.prod(shape)}").reshape(shape)


def _vectors_to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    """Stack vectors, padded or truncated to ``n_dims``; all candidates are zero beyond that."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(n_dims, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]
