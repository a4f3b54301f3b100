"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi et al., 2012).

Two fingerprints that differ in at most d bits differ in at most d // m bits on one of their m
segments. Each fingerprint is therefore indexed in one table per segment and probes those tables at
every value in that small Hamming ball. Candidates are then verified by full Hamming distance.

Fingerprints are deduplicated first, skewed buckets are split into tiles, and each task emits only
enough edges to connect its verified pairs. This avoids emitting all pairs of a duplicate group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catalytics.llm.arrays import chunk_by_size, concat_ranges, rebatch_by_key
from catalytics.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    edges_to_batch,
    find_component_roots,
)
from catalytics.llm.corpus import text_or_empty
from catalytics.llm.frames import (
    join_lookup,
    deduplicate_by_id,
    stored,
    exclude_documents,
)

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 65_535
_PAIRS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity and indexing settings for near-duplicate detection.

    ``segments`` and ``tile_entries`` do not affect results. Two segments keep random collisions
    rare for up to a few billion distinct fingerprints.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    tile_entries: int = 2048

    def __post_init__(self):
        if self.segments < 2 or _FINGERPRINT_BITS % self.segments:
            raise ValueError(
                f"segments must be at least 2 and divide {_FINGERPRINT_BITS}"
            )

    @property
    def ball(self) -> list[int]:
        """XOR masks that enumerate the Hamming ball to probe around a segment's value."""
        bits = [1 << bit for bit in range(_FINGERPRINT_BITS // self.segments)]
        radii = range(self.max_distance // self.segments + 1)
        return [
            sum(flipped) for radius in radii for flipped in combinations(bits, radius)
        ]


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each document.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word
    shingles, after ASCII lowercasing. A text shorter than a shingle counts as one shingle. Null and
    blank texts have fingerprint 0 and are matched like any other. ``component_id`` is the smallest
    ``doc_id`` reachable through edges with a Hamming distance of at most ``max_distance``.

    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    fingerprints = stored(compute_fingerprints(docs, settings.shingle_words))
    return cluster_fingerprints(fingerprints, settings)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_near_duplicates(docs, settings).filter("doc_id != component_id")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of each document."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    return docs.select(
        "doc_id", simhash(text_or_empty().cast("binary")).alias("fingerprint")
    )


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("size")
        )
    )
    edges = (
        _assign_tiles(nodes, settings)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_verify_candidate_pairs, settings.max_distance), EDGE_SCHEMA
        )
    )
    duplicate_roots = (
        nodes.join(find_component_roots(edges), "node", "left")
        .filter("size > 1 OR root IS NOT NULL")
        .select("fingerprint", F.coalesce("root", "node").alias("root"))
    )
    return join_lookup(fingerprints, duplicate_roots, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def _assign_tiles(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build index entries and probes, keyed by the ``tile`` in which they are compared.

    A bucket is a single tile unless it is skewed or is probed by a skewed bucket. It then becomes a
    grid of tiles: each entry is replicated across one row, and each probe across one column.
    """
    segment_bits = _FINGERPRINT_BITS // settings.segments
    home_buckets = [
        F.shiftrightunsigned("fingerprint", segment * segment_bits).bitwiseAND(
            2**segment_bits - 1
        )
        + (segment << segment_bits)
        for segment in range(settings.segments)
    ]
    entries = nodes.select(
        "node", "fingerprint", F.explode(F.array(home_buckets)).alias("home")
    )
    skewed_buckets = (
        entries.groupBy("home")
        .agg(F.ceil(F.count("*") / settings.tile_entries).alias("parts"))
        .filter("parts > 1")
    )
    grids = (
        _expand_probe_buckets(skewed_buckets, settings)
        .groupBy("bucket")
        .agg(
            F.expr("max(if(bucket = home, parts, 1)) AS height"),
            F.max("parts").alias("width"),
        )
    )
    entries_and_probes = entries.selectExpr(
        "node", "fingerprint", "home AS bucket", "true AS is_entry"
    ).union(
        _expand_probe_buckets(entries, settings).selectExpr(
            "node", "fingerprint", "bucket", "false"
        )
    )
    return join_lookup(entries_and_probes, grids, ["bucket"], "node").select(
        "node", "fingerprint", "is_entry", F.explode(_tile_ids_expr()).alias("tile")
    )


def _expand_probe_buckets(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Explode each row into one per ``bucket`` in the Hamming ball around its ``home`` bucket.

    Only ``bucket <= home`` is kept, since each pair needs to be compared in just one direction.
    """
    flip_masks = F.explode(
        F.array([F.lit(mask).cast("long") for mask in settings.ball])
    )
    probes = df.withColumn("flip", flip_masks).withColumn(
        "bucket", F.expr("home ^ flip")
    )
    return probes.filter("bucket <= home")


def _tile_ids_expr() -> Column:
    def build_tiles_sql(dimension: str, row: str, column: str) -> str:
        return f"transform(sequence(0L, {dimension} - 1), i -> xxhash64(bucket, {row}, {column}))"

    entry_tiles = build_tiles_sql("width", "pmod(xxhash64(node), height)", "i")
    probe_tiles = build_tiles_sql("height", "i", "pmod(xxhash64(node), width)")
    return F.expr(
        f"if(width IS NULL, array(bucket), if(is_entry, {entry_tiles}, {probe_tiles}))"
    )


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "tile"):
        nodes, fingerprints, is_entry, tiles = (
            column.to_numpy() for column in table.columns
        )
        entries = np.flatnonzero(is_entry)
        probes = np.flatnonzero(~is_entry)
        match_starts = np.searchsorted(tiles[entries], tiles[probes])
        match_counts = (
            np.searchsorted(tiles[entries], tiles[probes], "right") - match_starts
        )
        edges = np.empty((2, 0), np.int64)
        for chunk in chunk_by_size(match_counts, _PAIRS_PER_CHUNK):
            probe_idx = np.repeat(probes[chunk], match_counts[chunk])
            entry_idx = entries[concat_ranges(match_starts[chunk], match_counts[chunk])]
            differing_bits = (fingerprints[probe_idx] ^ fingerprints[entry_idx]).view(
                np.uint64
            )
            is_near = np.bitwise_count(differing_bits) <= max_distance
            edges = contract_to_stars(
                np.hstack([edges, nodes[[probe_idx[is_near], entry_idx[is_near]]]])
            )
        yield edges_to_batch(edges)
