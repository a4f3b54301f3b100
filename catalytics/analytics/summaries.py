"""Genre and artist directories, and the summary tables stored alongside the catalogue.

Artists are keyed by the full credit string, exactly as stored; multi-artist credits are not split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalytics.analytics.tallies import HIT_RATE, means_half_even, tally
from catalytics.functions.numbers import page_number
from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.operators.ordered import number_rows

PAGE_SIZE = 15

# Genre summary metrics, in addition to the track count.
GENRE_METRICS = {
    **means_half_even(3, "popularity", "danceability", "energy"),
    "hit_rate": HIT_RATE,
}


def artist_ranking_order() -> list[Column]:
    """Return the sort order shared by artist rankings: track count descending, then name."""
    return [F.desc("total_tracks"), F.asc("artists")]


def genre_summary(tracks: DataFrame) -> DataFrame:
    """Return each genre's track count, hit rate, and mean popularity, danceability and energy."""
    genre_stats = tally(tracks, "track_genre")
    return genre_stats.select(
        "track_genre", *to_aliased_columns(total_tracks="n_ids", **GENRE_METRICS)
    )


def genre_list(tracks: DataFrame) -> DataFrame:
    """Return the distinct genres, numbered in code point order."""
    genres = tracks.select("track_genre").distinct()
    return genres.selectExpr(
        "row_number() OVER (ORDER BY track_genre) AS position", "track_genre"
    )


def summarize_artists(tracks: DataFrame) -> DataFrame:
    """Return the track count and mean popularity for each artist."""
    metric_cols = to_aliased_columns(
        total_tracks="n_ids", **means_half_even(2, "popularity")
    )
    return tally(tracks, "artists").select("artists", *metric_cols)


def artist_summary(tracks: DataFrame, limit: int = 500) -> DataFrame:
    """Return the top ``limit`` artists by track count."""
    return summarize_artists(tracks).orderBy(*artist_ranking_order()).limit(limit)


def artist_directory(tracks: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return all artists with their overall rank and page number."""
    ranked = number_rows(summarize_artists(tracks), artist_ranking_order())
    return ranked.withColumns(to_column_map(page=page_number("position", page_size)))
