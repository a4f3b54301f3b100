"""Comparison of South Asian genres with the most popular global genres."""

from pyspark.sql import DataFrame

from catalytics.functions.genres import SOUTH_ASIAN, region_of
from catalytics.functions.sql import to_column_map, literal

# Minimum sample size for a genre's means to be comparable.
MIN_GENRE_TRACKS = 50

COMPARED_METRICS = ("avg_popularity", "avg_danceability", "avg_energy", "avg_valence")


def compare_regions(
    genre_stats: DataFrame, global_limit: int, min_tracks: int = MIN_GENRE_TRACKS
) -> DataFrame:
    """Return all South Asian genres and the ``global_limit`` most popular global genres.

    Genres with fewer than ``min_tracks`` tracks are excluded before ranking. ``genre_stats`` must
    have one row per genre, with ``total_tracks`` and the ``COMPARED_METRICS`` columns.
    """
    rank_expr = "row_number() OVER (PARTITION BY region ORDER BY avg_popularity DESC, track_genre)"
    return (
        genre_stats.filter(f"total_tracks >= {min_tracks}")
        .withColumns(to_column_map(region=region_of("track_genre")))
        .withColumns(to_column_map(place=rank_expr))
        .filter(f"region = {literal(SOUTH_ASIAN)} OR place <= {global_limit}")
        .select("track_genre", "region", *COMPARED_METRICS, "total_tracks")
    )
