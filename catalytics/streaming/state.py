"""Stateful operators that emit a changelog for each micro-batch without rescanning earlier ones.

State is kept in Spark's state store and read only for the keys in the current batch. The overhead
of one Python call per key far exceeds the work per track, so tracks are hashed into shards and each
shard is one state key. Each task first reduces its own rows to limit skew from tracks with very
many rows. The number of shards must not change once a stream has state.

Both operators emit rows with ``sign`` 1 for an insertion and -1 for a retraction.
"""

import json
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.schema import HIT_POPULARITY, to_ddl

# Pickle this module by value, so executors need pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Frames = Iterator[pd.DataFrame]

NUM_SHARDS = 4096

# A time bucket holds only a small fraction of all readings, so it needs fewer shards.
SHARDS_PER_BUCKET = 16

_STATE_SCHEMA = "entries string"
_READINGS_SCHEMA = pa.schema(
    {
        "track_id": pa.string(),
        "micros": pa.int64(),
        "feed_id": pa.int64(),
        "popularity": pa.int32(),
    }
)
_CROSSING_FIELDS = {
    "track_id": "string",
    "sign": "int",
    "previous_popularity": "int",
    "micros": "bigint",
    "feed_id": "bigint",
    "popularity": "int",
}

# Sentinel outside the 32-bit range of popularity values.
_NO_CROSSING = 1 << 32


def first_row_changelog(
    stream: DataFrame,
    key: str,
    order_by: Sequence[str],
    state_columns: Iterable[str],
    num_shards: int = NUM_SHARDS,
) -> DataFrame:
    """Emit each row that becomes the first for its key in sort order, retracting the previous one.

    ``order_by`` holds non-null integer or string expressions; ties go to the earlier arrival. Only
    ``state_columns`` are kept in state, so only those columns are populated in a retracted row.
    """
    sort_columns = {
        f"rank_{index}": expression for index, expression in enumerate(order_by)
    }
    serialised = stream.select(
        F.to_json(F.array(key)).alias("key"),
        *to_aliased_columns(**sort_columns),
        F.to_json(F.struct(*state_columns)).alias("recalled"),
        F.to_json(F.struct("*")).alias("row"),
    )

    def deduplicate_locally(frames: Frames) -> Frames:
        for pdf in frames:
            yield pdf.sort_values(list(sort_columns)).drop_duplicates("key")

    def update_state(_: tuple, frames: Frames, state: GroupState) -> Frames:
        first_rows = _load_state(state)
        candidates = {}
        changes = []
        for row_key, *entry in _iter_tuples(
            frames, ["key", *sort_columns, "recalled", "row"]
        ):
            candidates[row_key] = min(entry, candidates.get(row_key, entry))
        for row_key, (*sort_key, state_json, row_json) in candidates.items():
            if row_key in first_rows:
                *stored_sort_key, stored_json = first_rows[row_key]
                if stored_sort_key <= sort_key:
                    continue
                changes.append((-1, stored_json))
            changes.append((1, row_json))
            first_rows[row_key] = [*sort_key, state_json]
        if changes:
            _save_state(state, first_rows)
            yield pd.DataFrame(changes, columns=["sign", "row"])

    return (
        serialised.mapInPandas(deduplicate_locally, serialised.schema)
        .withColumns(to_column_map(shard=f"pmod(xxhash64(key), {num_shards})"))
        .groupBy("shard")
        .applyInPandasWithState(
            update_state,
            "sign int, row string",
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select("sign", F.from_json("row", stream.schema).alias("row"))
        .select("sign", "row.*")
    )


def hit_crossing_changelog(
    readings: DataFrame,
    bucket_seconds: int = 3600,
    num_shards: int = NUM_SHARDS,
    shards_per_bucket: int = SHARDS_PER_BUCKET,
) -> DataFrame:
    """Emit a changelog of readings whose hit status differs from the track's previous reading.

    Each track's history is split into time buckets. One shard per bucket stores the track's
    readings in that bucket and checks all but the first for crossings. A separate shard stores only
    the track's first and last reading of every bucket and detects crossings between buckets.
    Redelivered readings are deduplicated.
    """
    bucket_micros = bucket_seconds * 1_000_000

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            histories = _TrackHistories(batch, bucket_micros)
            indices = histories.in_order(np.arange(len(batch)))
            for between, selected in (
                (False, indices),
                (True, histories.ends_of_buckets(indices)),
            ):
                bucket = pa.array(
                    histories.bucket[selected], mask=np.full(len(selected), between)
                )
                yield batch.take(selected).append_column("bucket", bucket)

    def update_state(key: tuple, frames: Frames, state: GroupState) -> Frames:
        old_state = state.get[0] if state.exists else None
        new_state, changes = merge_readings(
            old_state, frames, bucket_micros, between=key[0] % 2 == 1
        )
        state.update((new_state,))
        if len(changes["sign"]):
            yield pd.DataFrame(changes)

    projected = readings.selectExpr(
        "track_id", "unix_micros(observed_at) AS micros", "feed_id", "popularity"
    )
    # Spark converts every column separately for each key, so encode the key as a single integer:
    # even for within-bucket shards, odd for between-bucket shards.
    bucket_shard_expr = (
        f"bucket * {shards_per_bucket} + pmod(xxhash64(track_id), {shards_per_bucket})"
    )
    shard_expr = f"coalesce(2 * ({bucket_shard_expr}), 2 * pmod(xxhash64(track_id), {num_shards}) + 1)"
    return (
        projected.mapInArrow(
            assign_buckets, f"{projected.schema.toDDL()}, bucket bigint"
        )
        .withColumns(to_column_map(shard=shard_expr))
        .drop("bucket")
        .groupBy("shard")
        .applyInPandasWithState(
            update_state,
            to_ddl(_CROSSING_FIELDS),
            "readings binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "*",
            *to_aliased_columns(
                observed_at="timestamp_micros(micros)",
                direction=f"if(popularity >= {HIT_POPULARITY}, 'up', 'down')",
            ),
        )
    )


def merge_readings(
    old_state: bytes | None, frames: Frames, bucket_micros: int, between: bool
) -> tuple[bytes, dict[str, np.ndarray]]:
    """Merge new readings into a shard and return its new state and the changed crossings.

    The state is a serialised Arrow batch, which avoids converting stored readings to Python
    objects. Only tracks with new readings are sorted and checked. Crossings are detected between
    buckets if ``between`` is true, and within buckets otherwise.
    """
    stored = (
        [pa.ipc.read_record_batch(pa.py_buffer(old_state), _READINGS_SCHEMA)]
        if old_state
        else []
    )
    incoming = (
        pa.record_batch(
            [pdf[name].to_numpy() for name in _READINGS_SCHEMA.names], _READINGS_SCHEMA
        )
        for pdf in frames
    )
    readings = pa.concat_batches([*stored, *incoming])
    num_stored = sum(map(len, stored))
    histories = _TrackHistories(readings, bucket_micros)
    is_affected = np.isin(histories.track, histories.track[num_stored:])
    indices = histories.in_order(np.flatnonzero(is_affected))
    old = histories.crossed_from(indices[indices < num_stored], between)
    if between:
        indices = histories.ends_of_buckets(indices)
    new = histories.crossed_from(indices, between)
    retracted, added = (
        np.flatnonzero((old != new) & (values != _NO_CROSSING)) for values in (old, new)
    )
    changed = readings.take(np.concatenate([retracted, added]))
    changes = {
        **{
            name: changed[name].to_numpy(zero_copy_only=False)
            for name in _READINGS_SCHEMA.names
        },
        "sign": np.repeat([-1, 1], [len(retracted), len(added)]),
        "previous_popularity": np.concatenate([old[retracted], new[added]]),
    }
    retained = readings.take(np.concatenate([np.flatnonzero(~is_affected), indices]))
    return retained.serialize().to_pybytes(), {
        name: changes[name] for name in _CROSSING_FIELDS
    }


class _TrackHistories:
    """Readings of multiple tracks as NumPy arrays. ``indices`` are row positions in the arrays."""

    def __init__(self, readings: pa.RecordBatch, bucket_micros: int):
        track_ids, *numeric_columns = readings.columns
        self.track = track_ids.dictionary_encode().indices.to_numpy(
            zero_copy_only=False
        )
        self.micros, self.feed_id, self.popularity = (
            column.to_numpy() for column in numeric_columns
        )
        self.bucket = self.micros // bucket_micros

    def in_order(self, indices: np.ndarray) -> np.ndarray:
        """Sort ``indices`` by track and event time, keeping the first of any duplicate readings."""
        columns = self.popularity, self.feed_id, self.micros, self.track
        indices = indices[np.lexsort([column[indices] for column in columns])]
        return indices[_is_run_start(indices, *columns)]

    def ends_of_buckets(self, indices: np.ndarray) -> np.ndarray:
        """Return the first and last index per track and bucket. ``indices`` must be sorted."""
        is_first = _is_run_start(indices, self.track, self.bucket)
        return indices[is_first | np.roll(is_first, -1)]

    def crossed_from(self, indices: np.ndarray, between: bool) -> np.ndarray:
        """Return the previous popularity for each crossing among the sorted ``indices``.

        All other readings get ``_NO_CROSSING``.
        """
        positions = np.flatnonzero(
            ~_is_run_start(indices, self.track)
            & _is_run_start(indices, self.popularity >= HIT_POPULARITY)
            & (_is_run_start(indices, self.bucket) == between)
        )
        previous_popularity = np.full(len(self.track), _NO_CROSSING)
        previous_popularity[indices[positions]] = self.popularity[
            indices[positions - 1]
        ]
        return previous_popularity


def _is_run_start(indices: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Flag the first selected row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(indices), bool)
    is_start[:1] = True
    for column in columns:
        values = column[indices]
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def _load_state(state: GroupState) -> dict[str, list]:
    """Deserialise a shard's per-track state entries."""
    return json.loads(state.get[0]) if state.exists else {}


def _save_state(state: GroupState, entries: dict[str, list]) -> None:
    state.update((json.dumps(entries, separators=(",", ":")),))


def _iter_tuples(frames: Frames, columns: Sequence[str]) -> Iterator[tuple]:
    for pdf in frames:
        yield from zip(*(pdf[name].tolist() for name in columns))
