"""Exact substring deduplication with a distributed, sparse suffix array.

A window is a substring of ``min_bytes`` bytes within one document. Every byte of a window that also
occurs earlier in the corpus is removed (following Lee et al., 2022).

1. Each window gets a content-defined anchor (a minimizer), shared by about 35 adjacent windows.
   The suffix at an anchor, with its preceding bytes, represents all those windows. Periodic text
   such as "ha ha ha" would have an anchor per period, so one anchor represents the rest of its run.
2. A suffix with a unique prefix (its ``lead``) cannot repeat. Such suffixes are filtered out by
   hash before any text is shuffled; hashes are never used to confirm a duplicate.
3. The remaining suffixes are range-partitioned by prefix using sampled boundaries. Each bucket is
   sorted with multikey quicksort, and common prefixes of adjacent suffixes identify equal windows.
4. Prefixes too frequent for one bucket are salted across several. The first occurrence of each
   window in each of those buckets is then compared across buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.llm.arrays import (
    binary_to_matrix,
    get_bytes_and_offsets,
    sliding_uint64_view,
    chunk_by_size,
    rows_as_binary,
    rebatch_by_key,
)
from catalytics.llm.corpus import text_or_empty
from catalytics.llm.frames import get_cluster_parallelism, deduplicate_by_id, stored
from catalytics.llm.suffix_sort import (
    SortedStrings,
    find_anchor_runs,
    matches_earlier_range,
)

_ANCHOR_SCHEMA = "doc_id long, place long, lead_hash long, run_stop long, turn long, seen_twice boolean"
_SUFFIX_SCHEMA = (
    "doc_id long, place long, part long, before binary, lead binary, after binary"
)
_MATCH_SCHEMA = "doc_id long, start long, stop long, undecided binary"

# Packs into one long an anchor's position and its offsets within its last and first windows.
_POSITION_DTYPE = np.dtype([("nearest", "<u2"), ("farthest", "<u2"), ("anchor", "<i4")])

_WINDOWS_PER_CHUNK = 1 << 16
_BYTES_PER_CHUNK = 8 << 20
_SUFFIXES_PER_CHUNK = 1 << 15

# Smaller buckets do not justify the task overhead or the extra cross-bucket comparisons.
_MIN_BUCKET_SIZE = 512


@dataclass(frozen=True)
class SuffixSettings:
    """The minimum repeat length, plus two sort limits that do not affect results.

    A task holds one bucket of about ``bucket_suffixes`` suffixes at a time. Spark samples at most a
    million keys, too few to balance more than ``max_ranges`` range partitions, so each partition is
    split into several buckets when more are needed.
    """

    min_bytes: int = 100
    bucket_suffixes: int = 100_000
    max_ranges: int = 10_000

    def __post_init__(self):
        if not 2 <= self.min_bytes <= 65_535:
            raise ValueError("min_bytes must be between 2 and 65535")

    @property
    def lead(self) -> int:
        """Length in bytes of the prefix at an anchor, which all of the anchor's windows contain."""
        return max(self.min_bytes // 3, 1)

    @property
    def reach(self) -> int:
        """Maximum number of bytes a window can extend on either side of the prefix."""
        return self.min_bytes - self.lead


def find_repeated_spans(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Return the ``doc_id`` and ``spans`` of each document that contains repeated text.

    Spans are the maximal UTF-8 byte ranges [start, stop) covered by windows that also occur in a
    document with a smaller id, or earlier in the same one. Occurrences may overlap. Null texts and
    texts shorter than a window have no repeats. ``doc_id`` must be unique and non-null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), _text_bytes().alias("bytes"))
    anchors = stored(
        _filter_shared_prefixes(
            texts.mapInArrow(partial(_extract_anchors, settings), _ANCHOR_SCHEMA)
        )
    )
    n_suffixes = anchors.count()
    suffixes_per_task = max(
        n_suffixes / get_cluster_parallelism(docs.sparkSession), _MIN_BUCKET_SIZE
    )
    bucket_size = min(math.ceil(suffixes_per_task), settings.bucket_suffixes)
    n_buckets = math.ceil(n_suffixes / bucket_size) or 1
    suffixes = (
        _salt_skewed_prefixes(anchors, bucket_size / 2)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "part")).alias("anchors"))
        .join(texts, "doc_id")
        .mapInArrow(partial(_extract_suffixes, settings), _SUFFIX_SCHEMA)
    )
    bucketed = _range_partition_suffixes(suffixes, n_buckets, settings.max_ranges)
    matches = stored(
        bucketed.mapInArrow(partial(_find_partition_repeats, settings), _MATCH_SCHEMA)
    )
    local_spans = matches.where("undecided IS NULL").select("doc_id", "start", "stop")
    cross_bucket_spans = _find_cross_bucket_repeats(
        matches.where("undecided IS NOT NULL")
    )
    periodic_spans = anchors.where("run_stop > 0").selectExpr(
        "doc_id", "shiftright(place, 32)", "run_stop"
    )
    return _merge_spans(local_spans.union(cross_bucket_spans).union(periodic_spans))


def cut_repeated_spans(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    Null text is treated as empty. Rows with a null id are dropped, the rest are deduplicated by id,
    and other columns are ignored. A span may split a character; see ``deduplicate_substrings``.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return docs.join(find_repeated_spans(docs, settings), "doc_id", "left").select(
        "doc_id",
        F.length(_text_bytes()).cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(_text_outside_spans(F.col("spans"), b"".join), _text_bytes()).alias(
            "kept"
        ),
    )


def deduplicate_substrings(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all other columns.

    Characters split by a span are removed entirely, as are documents left with no text. Texts that
    were already null or empty are unchanged. Ids are handled as in ``cut_repeated_spans``.
    """
    docs = deduplicate_by_id(docs)
    repeated_spans = find_repeated_spans(docs, settings).alias("found")
    joined = docs.alias("docs").join(
        repeated_spans, F.expr("docs.doc_id = found.doc_id"), "left"
    )
    remaining_text = _text_outside_spans(F.col("found.spans"), _join_valid_utf8).cast(
        "string"
    )
    return (
        joined.select(F.struct("docs.*").alias("doc"), remaining_text.alias("rest"))
        .where("rest IS NULL OR rest != ''")
        .select(
            F.col("doc").withField("text", F.coalesce("rest", "doc.text")).alias("doc")
        )
        .select("doc.*")
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _extract_anchors(
    settings: SuffixSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in chunk_by_size(
            np.diff(get_bytes_and_offsets(batch["bytes"])[1]), _BYTES_PER_CHUNK
        ):
            data, offsets = get_bytes_and_offsets(batch["bytes"][block])
            if len(data) >= settings.min_bytes:
                yield _extract_block_anchors(
                    settings, batch["doc_id"][block], data, offsets
                )


def _extract_block_anchors(
    settings: SuffixSettings, doc_ids: pa.Array, data: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Extract the anchors of a block of documents. ``turn`` is the row index per prefix hash."""
    overlap = settings.min_bytes - 1
    chunk_anchors = [
        _extract_chunk_anchors(
            settings, data[start:][: _WINDOWS_PER_CHUNK + overlap], offsets - start
        )
        for start in range(0, len(data) - overlap, _WINDOWS_PER_CHUNK)
    ]
    doc_idx, positions, hashes, run_stop = np.hstack(chunk_anchors)
    prefix_hashes = pd.Series(hashes)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "place": positions,
            "lead_hash": prefix_hashes,
            "run_stop": run_stop,
            "turn": prefix_hashes.groupby(prefix_hashes, sort=False).cumcount(),
            "seen_twice": prefix_hashes.duplicated(keep=False),
        }
    )


def _extract_chunk_anchors(
    settings: SuffixSettings, data: np.ndarray, offsets: np.ndarray
):
    """Return a 4 x n_anchors array: document index, packed position, prefix hash, run end or 0."""
    window_size = settings.min_bytes
    anchor, first_start, last_start, hashes = find_anchor_runs(
        data, window_size, settings.lead
    )
    doc_idx = np.searchsorted(offsets, anchor, "right") - 1
    start = np.maximum(first_start, offsets[doc_idx])
    stop = np.minimum(last_start + window_size, offsets[doc_idx + 1])
    has_window = stop - start >= window_size
    doc_idx, anchor, start, stop, hashes = np.stack(
        [doc_idx, anchor, start, stop, hashes]
    )[:, has_window]
    position_fields = [
        anchor + window_size - stop,
        anchor - start,
        anchor - offsets[doc_idx],
    ]
    positions = np.asarray(np.rec.fromarrays(position_fields, _POSITION_DTYPE)).view(
        np.int64
    )

    period = anchor - np.roll(anchor, 1)
    is_periodic = (hashes == np.roll(hashes, 1)) & (period > 0)
    is_periodic &= start - period >= np.maximum(offsets[doc_idx], 0)
    is_periodic[is_periodic.copy()] = matches_earlier_range(
        data, start[is_periodic], stop[is_periodic], period[is_periodic]
    )
    begins_run = is_periodic & ~np.roll(is_periodic, 1)
    ends_run = is_periodic & ~np.roll(is_periodic, -1)
    run_stop = np.zeros_like(stop)
    run_stop[begins_run] = (stop - offsets[doc_idx])[ends_run]
    return np.stack([doc_idx, positions, hashes, run_stop])[
        :, begins_run | ~is_periodic
    ]


def _filter_shared_prefixes(anchors: DataFrame) -> DataFrame:
    """Keep the anchors whose prefix hash occurs more than once.

    ``turn`` salts frequent prefixes, limiting each window partition to one row per block.
    """
    in_other_blocks = F.count("*").over(Window.partitionBy("lead_hash", "turn")) > 1
    candidates = anchors.withColumn("others", in_other_blocks).where(
        "seen_twice OR others"
    )
    return candidates.drop("seen_twice", "others")


def _salt_skewed_prefixes(anchors: DataFrame, skew_threshold: float) -> DataFrame:
    """Add the salt column ``part``: 1 or more for prefixes too frequent for one bucket, else 0."""
    skewed_prefixes = stored(
        anchors.groupBy("lead_hash", "turn")
        .count()
        .withColumn(
            "parts",
            F.ceil(
                F.sum("count").over(Window.partitionBy("lead_hash")) / skew_threshold
            ),
        )
        .where("parts > 1")
    )
    return anchors.join(skewed_prefixes, ["lead_hash", "turn"], "left").withColumns(
        to_column_map(part="coalesce(1 + pmod(xxhash64(doc_id, place), parts), 0)")
    )


def _extract_suffixes(
    settings: SuffixSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes around each anchor, zeroing those outside its windows.

    Equal prefixes are emitted together so that frequent passages compress well in the shuffle.
    """
    prefix_length = settings.lead
    max_offset = settings.reach
    width = prefix_length + 2 * max_offset
    # Row n is the mask that keeps the first n bytes.
    masks = sliding_window_view(np.repeat(np.uint8([255, 0]), width), width)[::-1]
    for batch in filter(len, batches):
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        doc_idx = pc.list_parent_indices(batch["anchors"]).to_numpy()
        positions, salts = (
            field.to_numpy() for field in batch["anchors"].flatten().flatten()
        )
        anchor_idx = offsets[doc_idx] + positions.view(_POSITION_DTYPE)["anchor"]
        order = np.argsort(sliding_uint64_view(data)[anchor_idx])
        context_view = sliding_window_view(np.pad(data, max_offset), width)
        for chunk in np.array_split(order, math.ceil(len(order) / _SUFFIXES_PER_CHUNK)):
            unpacked = positions[chunk].view(_POSITION_DTYPE)
            window_mask = (
                masks[width - unpacked["nearest"].astype(int)]
                & ~masks[max_offset - unpacked["farthest"]]
            )
            context = context_view[anchor_idx[chunk]] & window_mask
            pieces = map(
                rows_as_binary,
                np.hsplit(context, [max_offset, max_offset + prefix_length]),
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_idx[chunk]),
                    positions[chunk],
                    salts[chunk],
                    *pieces,
                ],
                ["doc_id", "place", "part", "before", "lead", "after"],
            )


def _range_partition_suffixes(
    suffixes: DataFrame, n_buckets: int, max_ranges: int
) -> DataFrame:
    """Range-partition by prefix and sort each partition by ``bucket``, spreading salts round-robin."""
    buckets_per_range = math.ceil(n_buckets / max_ranges)
    partitioned = suffixes.repartitionByRange(
        math.ceil(n_buckets / buckets_per_range), "lead", "part"
    )
    if buckets_per_range == 1:
        return partitioned.withColumn("bucket", F.lit(0))
    bucket = F.pmod(F.hash("lead") + F.col("part"), F.lit(buckets_per_range))
    return partitioned.withColumn("bucket", bucket).sortWithinPartitions("bucket")


def _find_partition_repeats(
    settings: SuffixSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "bucket"):
        table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        yield from _find_bucket_repeats(settings, table)


def _find_bucket_repeats(
    settings: SuffixSettings, table: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated within a bucket and the windows that need a cross-bucket check.

    Rows must be in corpus order so that the first occurrence of each window is the one kept.
    """
    window_size = settings.min_bytes
    max_offset = settings.reach
    doc_ids = table["doc_id"].to_numpy()
    positions = table["place"].to_numpy().view(_POSITION_DTYPE)
    anchor = positions["anchor"].astype(np.int64)
    is_salted = table["part"].to_numpy() > 0
    widths = {"before": max_offset, "lead": settings.lead, "after": max_offset}
    context = np.hstack(
        [binary_to_matrix(table[name], width) for name, width in widths.items()]
    )
    forward = SortedStrings(context[:, max_offset:])
    backward = SortedStrings(context[:, max_offset - 1 :: -1])

    # All windows of an anchor overlap, so its repeated windows form a single span.
    start, stop = anchor.copy(), anchor.copy()
    for offset in range(max_offset + 1):
        row_idx = np.flatnonzero(
            (positions["nearest"] <= offset) & (offset <= positions["farthest"])
        )
        window_keys = forward.classes(
            row_idx, window_size - offset
        ) << 32 | backward.classes(row_idx, offset)
        is_repeat = pd.Series(window_keys).duplicated().to_numpy()
        repeat_idx = row_idx[is_repeat]
        start[repeat_idx] = anchor[repeat_idx] - offset
        stop[repeat_idx] = np.maximum(stop[repeat_idx], start[repeat_idx] + window_size)
        if len(first_idx := row_idx[~is_repeat & is_salted[row_idx]]):
            windows = rows_as_binary(
                context[first_idx, max_offset - offset :][:, :window_size]
            )
            window_starts = anchor[first_idx] - offset
            yield _build_match_batch(
                doc_ids[first_idx], window_starts, window_starts + window_size, windows
            )
    span_idx = np.flatnonzero(stop > start)
    yield _build_match_batch(
        doc_ids[span_idx],
        start[span_idx],
        stop[span_idx],
        pa.nulls(len(span_idx), pa.binary()),
    )


def _build_match_batch(*columns) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["doc_id", "start", "stop", "undecided"])


def _find_cross_bucket_repeats(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window. Each bucket contributes at most one."""
    row_number = F.row_number().over(
        Window.partitionBy("undecided").orderBy("doc_id", "start")
    )
    return (
        windows.withColumn("turn", row_number)
        .where("turn > 1")
        .select("doc_id", "start", "stop")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    With starts and stops sorted separately, a gap occurs wherever a stop precedes the next start.
    """
    endpoints = spans.groupBy("doc_id").agg(
        *to_aliased_columns(
            starts="sort_array(collect_list(start))",
            stops="sort_array(collect_list(stop))",
        )
    )
    merged = endpoints.withColumns(
        to_column_map(
            start="filter(starts, (at, i) -> i = 0 OR at > get(stops, i - 1))",
            stop="filter(stops, (at, i) -> coalesce(at < get(starts, i + 1), true))",
        )
    )
    return merged.select("doc_id", F.arrays_zip("start", "stop").alias("spans"))


def _text_outside_spans(spans: Column, join_pieces) -> Column:
    """Concatenate the text outside ``spans``. Null spans give null without sending text to the UDF."""

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        def get_remaining_text(text, starts, stops):
            return text and join_pieces(
                text[a:b] for a, b in zip([0, *stops], [*starts, None])
            )

        rows = zip(
            (text.as_py() for text in texts), starts.to_pylist(), stops.to_pylist()
        )
        return pa.array(
            (get_remaining_text(*row) for row in rows), pa.binary(), size=len(texts)
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    remove_spans_udf = remove_spans.asNondeterministic()
    return remove_spans_udf(
        F.when(spans.isNotNull(), _text_bytes()), spans["start"], spans["stop"]
    )


def _join_valid_utf8(pieces: Iterator[bytes]) -> bytes:
    return "".join(piece.decode(errors="ignore") for piece in pieces).encode()
