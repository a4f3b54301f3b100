"""Cleaning rules shared by loads, merges and streaming jobs.

Rule order matters. Deduplication runs first, so a track whose first listing is invalid is dropped
even if a later listing is valid; ``audit.repeated_track_conflicts`` reports those tracks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalytics.functions.genres import standard_genre
from catalytics.functions.numbers import clip, minutes, nan_to_null
from catalytics.functions.sql import any_of, to_column_map, first_matching_key
from catalytics.operators.ranking import first_per_group
from catalytics.schema import (
    CATALOGUE_FIELDS,
    CRITICAL_FIELDS,
    HIT_POPULARITY,
    TRACK_FIELDS,
    UNIT_FEATURES,
)

# Maximum plausible track duration: 15 minutes.
MAX_DURATION_MS = 900_000

# The (min, max) range each column is clipped to.
CLIP_RANGES = {"popularity": (0, 100), **dict.fromkeys(UNIT_FEATURES, (0, 1))}

# Row-level rejection conditions, in evaluation order.
REJECTION_CONDITIONS = {
    "null_critical": any_of(f"{name} IS NULL" for name in CRITICAL_FIELDS),
    "zero_duration": "duration_ms IS NULL OR duration_ms <= 0",
    "too_long": f"duration_ms > {MAX_DURATION_MS}",
}
REJECTION_REASON = first_matching_key(REJECTION_CONDITIONS)
IS_VALID = f"(NOT {any_of(REJECTION_CONDITIONS.values())})"

# All rejection reasons, in the order the rules are applied.
DUPLICATE_REASON = "duplicate_id"
RULES = (DUPLICATE_REASON, *REJECTION_CONDITIONS)

_NAN_TO_NULL_EXPRS = {
    name: nan_to_null(name)
    for name, data_type in TRACK_FIELDS.items()
    if data_type == "double"
}


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the listing with the lowest ``row_no`` per track id, and convert NaN to null.

    Null ids form a single group. Partial aggregation keeps one candidate per id in each task, so
    even a skewed id with billions of duplicates shuffles at most one row per task.
    """
    return first_per_group(listings, ["track_id"], ["row_no"]).withColumns(
        to_column_map(**_NAN_TO_NULL_EXPRS)
    )


def get_valid_listings(listings: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate the listings and return the valid ones, without standardising their values.

    In ``strict`` mode the job fails if any of them has a null ``explicit`` flag.
    """
    predicate = "_sound"
    if strict:
        error_expr = "raise_error(concat('explicit is missing in row ', row_no))"
        predicate = f"if(_sound AND explicit IS NULL, {error_expr}, _sound)"
    # Validate before the shuffle so long titles aren't shuffled just for a null check.
    return (
        deduplicate_listings(listings.withColumns(to_column_map(_sound=IS_VALID)))
        .filter(predicate)
        .drop("_sound")
    )


def standardise(rows: DataFrame) -> DataFrame:
    """Convert the track columns to the catalogue format, and add ``duration_min`` and ``is_hit``."""
    clip_exprs = {
        name: clip(_NAN_TO_NULL_EXPRS.get(name, name), *CLIP_RANGES[name])
        for name in CLIP_RANGES
    }
    return rows.withColumns(
        to_column_map(
            **_NAN_TO_NULL_EXPRS | clip_exprs,
            explicit="int(explicit)",
            track_genre=standard_genre("track_genre"),
            duration_min=minutes("duration_ms"),
            is_hit=f"int(popularity >= {HIT_POPULARITY})",
        )
    )


def clean_listings(listings: DataFrame, strict: bool = False) -> DataFrame:
    """Build the catalogue from an export's listings: one standardised row per valid track."""
    return standardise(get_valid_listings(listings, strict)).selectExpr(
        *CATALOGUE_FIELDS
    )


def get_valid_readings(feed: DataFrame) -> DataFrame:
    """Filter the feed to valid rows with a non-null track id, and standardise them."""
    return standardise(feed.filter(f"track_id IS NOT NULL AND {IS_VALID}"))


def latest_first_order() -> list[Column]:
    """Return sort columns that order readings latest first by event time, not arrival time."""
    return [F.desc("observed_at"), F.desc("feed_id")]
