"""End-of-day genre summaries for each day on which feed records were received.

The catalogue is never rebuilt per day. Each reading that changes a track is applied as a delta that
subtracts the old values from the totals and adds the new ones, so one pass covers many days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from catalytics.cleaning.rules import latest_first_order, get_valid_readings
from catalytics.functions.sql import (
    inline_rows,
    to_column_map,
    literal,
    to_aliased_columns,
)
from catalytics.functions.times import utc_date
from catalytics.operators.ranking import first_per_group
from catalytics.sources.keyed import KeyedTable

HISTORY_FIELDS = {
    "as_of": "date",
    "track_genre": "string",
    "total_tracks": "bigint",
    "avg_popularity": "double",
    "hit_rate": "double",
}

_STATE = "struct(track_genre, popularity, is_hit)"


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table, partitioned by date. Rewriting a day replaces its rows."""
    return KeyedTable(spark, path, HISTORY_FIELDS, key="as_of", partition_by=["as_of"])


def update_history(
    tracks: DataFrame,
    feed: DataFrame,
    path: str,
    until: date = date.max,
    redo: Sequence[date] = (),
    days_per_pass: int = 31,
) -> DataFrame:
    """Backfill missing days through ``until`` in the history at ``path`` and return the full table.

    ``tracks`` is the catalogue before any feed updates. Each pass is written on completion, so an
    interrupted run can resume. The latest stored day may have been written before all its records
    arrived, so it is never treated as complete. Days in ``redo`` are also recomputed.
    """
    history = history_table(tracks.sparkSession, path)
    completed_days = set(
        sorted(_collect_distinct_days(history.read(), "as_of"))[:-1]
    ) - set(redo)
    pending_days = sorted(
        day
        for day in _collect_distinct_days(feed, utc_date("received_at"))
        - completed_days
        if day <= until
    )
    for start in range(0, len(pending_days), days_per_pass):
        history.upsert(
            summarise_days(tracks, feed, pending_days[start : start + days_per_pass])
        )
    return history.read()


def summarise_days(
    tracks: DataFrame, feed: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute track count, mean popularity and hit rate per genre at the end of each given UTC day."""
    baseline_df = tracks.filter("track_id IS NOT NULL").selectExpr(
        f"{literal(min(days))} AS day", "1 AS sign", f"{_STATE} AS state"
    )
    measures = {
        "total_tracks": "1",
        "points": "state.popularity",
        "hits": "state.is_hit",
    }
    genre_window = "OVER (PARTITION BY track_genre ORDER BY day)"
    effective_days = (
        f"filter({literal(days)}, d -> d >= day AND (next_day IS NULL OR d < next_day))"
    )
    return (
        baseline_df.union(_compute_state_changes(tracks, feed, min(days), max(days)))
        .groupBy("state.track_genre", "day")
        .agg(
            *to_aliased_columns(
                **{name: f"sum(sign * {value})" for name, value in measures.items()}
            )
        )
        .withColumns(
            to_column_map(
                **{name: f"sum({name}) {genre_window}" for name in measures},
                next_day=f"lead(day) {genre_window}",
            )
        )
        .filter("total_tracks > 0")
        .selectExpr(
            f"explode({effective_days}) AS as_of",
            "track_genre",
            "total_tracks",
            "bround(points / total_tracks, 3) AS avg_popularity",
            "bround(hits / total_tracks, 3) AS hit_rate",
        )
    )


def _compute_state_changes(
    tracks: DataFrame, feed: DataFrame, first: date, last: date
) -> DataFrame:
    """Return deltas per ``day``, with ``sign`` 1 for a track's new ``state`` and -1 for its old one.

    Readings are deduplicated to one per track and day, which bounds the per-track window size.
    Readings received before ``first`` are assigned to that day.
    """
    readings_df = (
        get_valid_readings(feed)
        .withColumns(
            to_column_map(day=f"greatest({utc_date('received_at')}, {literal(first)})")
        )
        .filter(f"day <= {literal(last)}")
    )
    track_window = "OVER (PARTITION BY track_id ORDER BY day)"
    deltas = [
        {"sign": 1, "state": _STATE},
        {"sign": -1, "state": "coalesce(earlier, stored)"},
    ]
    return (
        first_per_group(readings_df, ["track_id", "day"], latest_first_order())
        .withColumns(
            to_column_map(newest=f"max(struct(observed_at, feed_id)) {track_window}")
        )
        .filter("newest.feed_id = feed_id")
        .withColumns(to_column_map(earlier=f"lag({_STATE}) {track_window}"))
        .join(tracks.selectExpr("track_id", f"{_STATE} AS stored"), "track_id", "left")
        .selectExpr("day", inline_rows(deltas))
        .filter("state IS NOT NULL")
    )


def _collect_distinct_days(rows: DataFrame, day: str) -> set[date]:
    return {value for (value,) in rows.selectExpr(day).distinct().collect()}
