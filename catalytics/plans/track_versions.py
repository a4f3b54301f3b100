"""Track version history (SCD Type 2) and point-in-time catalogue queries.

Only tracks that appear in the feed are shuffled. Their states are partitioned by track and sorted
once. Skewed tracks with very many readings are range-partitioned across tasks instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalytics.cleaning.rules import get_valid_readings
from catalytics.functions.sql import to_column_map
from catalytics.operators.grids import union_by_name
from catalytics.operators.joins import split_by_match
from catalytics.operators.ordered import running_totals, with_previous
from catalytics.operators.ranking import first_per_group
from catalytics.schema import CATALOGUE_FIELDS, TRACK_FIELDS
from catalytics.sources.scratch import materialise
from catalytics.sources.tables import Table

VERSION_FIELDS = CATALOGUE_FIELDS | {
    "version": "bigint",
    "feed_id": "bigint",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}

# Skew threshold: the maximum number of readings per track to sort in a single task.
LONG_HISTORY = 50_000


def store_versions(tracks: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the history built from a catalogue and its full feed.

    A track's states are its stored row followed by its valid readings, with timestamp ties resolved
    by the highest ``feed_id``. A change in any track field starts a new ``version``. Each version is
    valid over ``[valid_from, valid_to)``; a stored row has a null (unbounded) ``valid_from``. Rows
    with a null id are ignored, and the result is independent of arrival order.
    """
    stored = tracks.filter("track_id IS NOT NULL")
    readings = get_valid_readings(feed).selectExpr(
        *CATALOGUE_FIELDS, "feed_id", "observed_at AS valid_from"
    )
    reading_counts = materialise(readings.groupBy("track_id").count())
    is_skewed = F.col("count") > LONG_HISTORY
    n_keys, has_skew = reading_counts.agg(
        F.count("*"), F.count_if(is_skewed) > 0
    ).first()
    # Skewed tracks are processed by separate Spark jobs, which also need the matched rows.
    matched, unmatched = split_by_match(
        stored, reading_counts, "track_id", n_keys, reuse=has_skew
    )
    states = union_by_name([matched, readings])
    version_dfs = [unmatched.withColumns(to_column_map(version="1L"))]
    if has_skew:
        skewed_keys = F.broadcast(reading_counts.filter(is_skewed))
        version_dfs.append(
            _versions_by_range(states.join(skewed_keys, "track_id", "semi"))
        )
        states = states.join(skewed_keys, "track_id", "anti")
    versions = union_by_name([_versions_by_track(states), *version_dfs]).withColumns(
        to_column_map(is_current="valid_to IS NULL")
    )
    return Table(tracks.sparkSession, path).replace(versions.select(*VERSION_FIELDS))


def catalogue_as_of(spark: SparkSession, path: str, moment: datetime) -> DataFrame:
    """Return the catalogue snapshot as of ``moment`` from the version history at ``path``."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= moment)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > moment)
    versions = Table(spark, path, VERSION_FIELDS).read()
    return versions.filter(has_started & not_expired).select(*CATALOGUE_FIELDS)


def _versions_by_track(states: DataFrame) -> DataFrame:
    """Build versions using a single window spec, so all windows share one shuffle and sort."""
    over_clause = "OVER (PARTITION BY track_id ORDER BY valid_from, feed_id)"
    fields = f"struct({', '.join(TRACK_FIELDS)})"
    next_has_same_timestamp = (
        f"lead(struct(valid_from)) {over_clause} <=> struct(valid_from)"
    )
    version_columns = to_column_map(
        version=f"bigint(row_number() {over_clause})",
        valid_to=f"lead(valid_from) {over_clause}",
    )
    return (
        states.withColumns(
            to_column_map(
                overruled=f"feed_id IS NOT NULL AND {next_has_same_timestamp}"
            )
        )
        .filter("NOT overruled")
        .withColumns(to_column_map(repeats=f"lag({fields}) {over_clause} <=> {fields}"))
        .filter("NOT repeats")
        .withColumns(version_columns)
    )


def _versions_by_range(states: DataFrame) -> DataFrame:
    partition_by = ["track_id"]
    order_by = ["valid_from"]
    dedup_keys = [*partition_by, *order_by, F.isnull("feed_id")]
    states = materialise(first_per_group(states, dedup_keys, [F.desc("feed_id")]))
    states_with_struct = states.withColumn("fields", F.struct(*TRACK_FIELDS))
    changes = (
        with_previous(states_with_struct, partition_by, order_by, ["fields"])
        .filter("NOT fields <=> previous_fields")
        .selectExpr(*states.columns, "1L AS changes")
    )
    versions = running_totals(
        changes, partition_by, order_by, ["changes"]
    ).withColumnRenamed("running_changes", "version")
    end_times = versions.selectExpr(
        "track_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["track_id", "version"], "left")
