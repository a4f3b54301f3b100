"""Streaming monitors for the feed: genre summary, hourly data quality and hit threshold crossings."""

from pyspark.sql import DataFrame, SparkSession

from catalytics.analytics.summaries import GENRE_METRICS
from catalytics.cleaning import rules
from catalytics.functions.sql import literal, to_aliased_columns
from catalytics.functions.times import utc_hour
from catalytics.sources.keyed import KeyedTable
from catalytics.sources.tables import Table
from catalytics.streaming.job import StreamJob
from catalytics.streaming.state import hit_crossing_changelog, first_row_changelog
from catalytics.streaming.updates import RunningTotals, deduplicate_messages

# A message is late if it arrives more than this long after its event time (observed_at).
LATE_AFTER_SECONDS = 3600

PASSED = "passed"

CROSSING_FIELDS = {
    "feed_id": "bigint",
    "track_id": "string",
    "observed_at": "timestamp",
    "previous_popularity": "int",
    "popularity": "int",
    "direction": "string",
}


class LiveGenreSummary(StreamJob):
    """Maintains the genre summary over each track's latest valid reading.

    The latest reading is kept in Spark's state store, so earlier batches are never rescanned. A
    newer reading retracts the previous one from its genre's sums. The sums are decimals so that
    retractions are exact and leave no floating-point error.
    """

    _AVERAGED = ("popularity", "danceability", "energy", "is_hit")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        fields = {
            "track_genre": "string",
            "total_tracks": "bigint",
            **dict.fromkeys(GENRE_METRICS, "double"),
            **{f"n_{name}": "bigint" for name in self._AVERAGED},
            **{f"sum_{name}": "decimal(38, 18)" for name in self._AVERAGED},
        }
        table = Table(spark, self.path("genre_summary"), fields)
        self.summary = RunningTotals(
            table, key="track_genre", size="total_tracks", derived=GENRE_METRICS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        summary_columns = ["track_genre", *self._AVERAGED]
        columns = ["track_id", "observed_at", "feed_id", *summary_columns]
        readings = rules.get_valid_readings(stream).select(columns)
        latest_first_order = ["~unix_micros(observed_at)", "~feed_id"]
        return first_row_changelog(
            readings, "track_id", latest_first_order, summary_columns
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deltas = to_aliased_columns(
            total_tracks="sign",
            **{f"n_{name}": f"nvl2({name}, sign, 0)" for name in self._AVERAGED},
            **{
                f"sum_{name}": f"CAST(sign * {name} AS decimal(38, 18))"
                for name in self._AVERAGED
            },
        )
        self.summary.add(batch.select("track_genre", *deltas), batch_id)

    def result(self) -> DataFrame:
        return self.summary.read().select("track_genre", "total_tracks", *GENRE_METRICS)


class HourlyQuality(StreamJob):
    """Counts messages, redeliveries, late arrivals and rejections per UTC hour of event time."""

    _OUTCOMES = (*rules.REJECTION_CONDITIONS, PASSED)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        count_fields = dict.fromkeys(
            ["messages", "resent", "late", *self._OUTCOMES], "bigint"
        )
        table = Table(
            spark, self.path("hours"), {"hour_start": "timestamp", **count_fields}
        )
        self.hours = RunningTotals(table, key="hour_start", size="messages")

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_micros = "unix_micros(received_at) - unix_micros(observed_at)"
        deliveries = stream.select(
            "feed_id",
            *to_aliased_columns(
                hour_start=utc_hour("observed_at"),
                late=f"int({delay_micros} > {LATE_AFTER_SECONDS * 1_000_000})",
                outcome=f"coalesce({rules.REJECTION_REASON}, {literal(PASSED)})",
            ),
        )
        # Compute resent as deliveries minus distinct messages: +1 per delivery, -1 per message.
        outcome_flags = {
            name: f"int(outcome = {literal(name)})" for name in self._OUTCOMES
        }
        message_deltas = deduplicate_messages(deliveries).select(
            "hour_start",
            "late",
            *to_aliased_columns(messages="1", resent="-1", **outcome_flags),
        )
        delivery_deltas = deliveries.selectExpr("hour_start", "1 AS resent")
        return message_deltas.unionByName(delivery_deltas, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class HitCrossings(StreamJob):
    """Maintains the readings at which a track becomes a hit ('up') or stops being one ('down').

    Each track's history is kept in Spark's state store, and late readings are inserted in
    event-time order. This can add crossings and retract others; only the changes are written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.crossings = KeyedTable(
            spark, self.path("crossings"), CROSSING_FIELDS, "feed_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return hit_crossing_changelog(rules.get_valid_readings(stream))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.crossings.upsert(batch, batch_id, present="sign > 0")

    def result(self) -> DataFrame:
        return self.crossings.read()
