"""Incremental catalogue updates, and a diff that previews a full reload.

Both sides of every join are unique on ``track_id``, so there is no key skew. Rows with a null id
cannot be matched: incoming ones are ignored, and a stored one is retained but omitted from results.
"""

from pyspark.sql import DataFrame

from catalytics.cleaning import rules
from catalytics.functions.sql import (
    all_matching_keys,
    to_column_map,
    first_matching_key,
    to_aliased_columns,
)
from catalytics.operators.ranking import first_per_group
from catalytics.schema import TRACK_FIELDS
from catalytics.sources.catalogue import Catalogue

_HAS_ID = "track_id IS NOT NULL"


def get_or_create_catalogue(tracks: DataFrame, path: str) -> Catalogue:
    """Return the catalogue at ``path``, initialising it from ``tracks`` if it does not exist."""
    catalogue = Catalogue(tracks.sparkSession, path)
    if not catalogue.live():
        catalogue.replace(tracks)
    return catalogue


def find_new_tracks(tracks: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the export's cleaned tracks that are not yet in the catalogue."""
    cleaned = rules.clean_listings(listings.filter(_HAS_ID))
    return cleaned.join(tracks.select("track_id"), "track_id", "left_anti")


def append_new_tracks(catalogue: Catalogue, listings: DataFrame) -> DataFrame:
    """Idempotently append an export's new tracks without rewriting existing rows.

    Returns the updated catalogue with an ``origin`` column: 'added' for tracks appended since the
    last full overwrite, and 'stored' for the rest.
    """
    catalogue.append(find_new_tracks(catalogue.read(), listings))
    base_commit, *incremental_commits = catalogue.current()
    stored = catalogue.read([base_commit]).withColumns(to_column_map(origin="'stored'"))
    added = catalogue.read(incremental_commits).withColumns(
        to_column_map(origin="'added'")
    )
    return stored.union(added).filter(_HAS_ID)


def upsert_feed(catalogue: Catalogue, feed: DataFrame) -> DataFrame:
    """Upsert each track's latest valid reading into the catalogue.

    Only the upserted rows are written. Returns the updated catalogue with an ``action`` column
    giving each row's merge outcome: 'updated', 'inserted' or 'kept'.
    """
    existing = catalogue.read().filter(_HAS_ID)
    latest = first_per_group(
        rules.get_valid_readings(feed), ["track_id"], rules.latest_first_order()
    )
    upserted = catalogue.upsert(latest)
    changed = upserted.join(
        existing.selectExpr("track_id", "'updated' AS action"), "track_id", "left"
    )
    unchanged = existing.join(upserted.select("track_id"), "track_id", "left_anti")
    return changed.fillna({"action": "inserted"}).union(
        unchanged.withColumns(to_column_map(action="'kept'"))
    )


def reload_diff(tracks: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the tracks that a full reload from the export would add, remove or change."""
    compared_fields = [name for name in TRACK_FIELDS if name != "track_id"]

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        fields = (f"{name} AS {prefix}_{name}" for name in compared_fields)
        return df.filter(_HAS_ID).selectExpr(
            "track_id", f"true AS in_{prefix}", *fields
        )

    changed_columns = all_matching_keys(
        {name: f"NOT old_{name} <=> new_{name}" for name in compared_fields}
    )
    change_type = first_matching_key(
        {
            "added": "in_old IS NULL",
            "removed": "in_new IS NULL",
            "changed": "size(differing) > 0",
        }
    )
    return (
        prefix_columns(tracks, "old")
        .join(prefix_columns(rules.clean_listings(listings), "new"), "track_id", "full")
        .withColumns(
            to_column_map(
                differing=f"if(in_old AND in_new, {changed_columns}, array())"
            )
        )
        .select(
            "track_id",
            *to_aliased_columns(change=change_type, changed_columns="differing"),
            "old_popularity",
            "new_popularity",
        )
        .filter("change IS NOT NULL")
    )
