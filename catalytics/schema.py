"""Field definitions, column groups and table schemas for the catalogue."""

from collections.abc import Mapping

# Track fields and their export types, in CSV header order.
TRACK_FIELDS = {
    "track_id": "string",
    "artists": "string",
    "album_name": "string",
    "track_name": "string",
    "popularity": "int",
    "duration_ms": "bigint",
    "explicit": "boolean",
    "danceability": "double",
    "energy": "double",
    "key": "int",
    "loudness": "double",
    "mode": "int",
    "speechiness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "liveness": "double",
    "valence": "double",
    "tempo": "double",
    "time_signature": "int",
    "track_genre": "string",
}

# Critical fields must be non-null; required fields must be present in an export to clean it.
CRITICAL_FIELDS = ("track_name", "artists", "track_genre", "popularity")
REQUIRED_FIELDS = ("track_id", *CRITICAL_FIELDS, "duration_ms")

# A listing is one row of an export; row_no increases in source order.
LISTING_FIELDS = {"row_no": "bigint", **TRACK_FIELDS}

# Schema of a cleaned track in the catalogue table.
CATALOGUE_FIELDS = {
    **TRACK_FIELDS,
    "explicit": "int",
    "duration_min": "double",
    "is_hit": "int",
}

# Each feed message is a reading: a later, uncleaned observation of a track.
FEED_FIELDS = {
    "feed_id": "bigint",
    "observed_at": "timestamp",
    "received_at": "timestamp",
    **TRACK_FIELDS,
}

# Schema of an archived export, with one row of raw text per CSV record.
RECORD_FIELDS = {"record_no": "bigint", "file_name": "string", "record": "string"}

# A model's predicted probability for a track, with the ground-truth label.
SCORE_FIELDS = {
    "track_id": "string",
    "model_name": "string",
    "track_genre": "string",
    "is_hit": "int",
    "probability": "double",
}

# Audio features on a 0 to 1 scale, in chart display order.
UNIT_FEATURES = (
    "danceability",
    "energy",
    "valence",
    "acousticness",
    "speechiness",
    "instrumentalness",
    "liveness",
)

# Input features for the hit models, in feature vector order.
MODEL_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_min",
    "explicit",
    "key",
    "mode",
    "time_signature",
)

# Minimum popularity for a track to be labelled a hit.
HIT_POPULARITY = 70


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
