"""Datasets for the dashboard header and tabs, excluding the box plots.

Views that group by genre or hit flag also accept ``tally`` output keyed by that column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.analytics.regions import (
    COMPARED_METRICS,
    MIN_GENRE_TRACKS,
    compare_regions,
)
from catalytics.analytics.summaries import PAGE_SIZE, artist_ranking_order
from catalytics.analytics.tallies import HIT_RATE, mean, means_half_even, tally
from catalytics.functions.numbers import page_number
from catalytics.functions.sql import (
    inline_rows,
    to_column_map,
    code_to_label,
    literal,
    to_aliased_columns,
)
from catalytics.operators.correlation import correlation_matrix
from catalytics.operators.grids import (
    create_local_df,
    combine_single_rows,
    union_by_name,
)
from catalytics.operators.ranking import get_page, top_n
from catalytics.schema import HIT_POPULARITY, UNIT_FEATURES

# Heatmap columns, and class labels for the radar and pie charts.
CORRELATION_COLUMNS = (*UNIT_FEATURES, "popularity", "tempo", "loudness")
RADAR_SERIES = {1: "Hit Songs", 0: "Non-Hit Songs"}
PIE_LABELS = {0: "Not a Hit", 1: f"Hit (≥{HIT_POPULARITY})"}


def kpis(tracks: DataFrame, artists: DataFrame | None = None) -> DataFrame:
    """Return the six dashboard KPIs as numeric values and formatted strings.

    Genres and artists are counted in separate branches, each reading only the columns it needs. Two
    distinct counts in one aggregate would make Spark expand every row into three. Pass ``artists``
    to reuse an existing DataFrame with one row per artist credit.
    """
    if artists is None:
        artists = tracks.select("artists").distinct()
    totals = tally(tracks, "track_genre").agg(
        *to_aliased_columns(
            total_songs="coalesce(sum(n_rows), 0)",
            genres="count(*)",
            avg_popularity="sum(sum_popularity) / sum(n_rows)",
            hit_songs="coalesce(sum(sum_is_hit), 0)",
            hit_rate_pct="100 * sum(sum_is_hit) / sum(n_rows)",
        )
    )
    return combine_single_rows(
        [totals, artists.selectExpr("count(artists) AS artists")]
    ).selectExpr(
        "total_songs",
        "genres",
        "artists",
        "avg_popularity",
        "hit_songs",
        "hit_rate_pct",
        "format_number(total_songs, 0) AS total_songs_text",
        "format_number(genres, 0) AS genres_text",
        "format_number(artists, 0) AS artists_text",
        "format_number(bround(avg_popularity, 1), 1) || '/100' AS avg_popularity_text",
        "format_number(hit_songs, 0) AS hit_songs_text",
        "format_number(bround(hit_rate_pct, 1), 1) || '%' AS hit_rate_text",
    )


def genre_explorer(tracks: DataFrame, min_tracks: int = MIN_GENRE_TRACKS) -> DataFrame:
    """Rank genres meeting ``min_tracks`` by popularity, with seven metrics and a top-20 flag."""
    mean_exprs = means_half_even(
        3, "popularity", "danceability", "energy", "valence", "acousticness"
    )
    rank_expr = "row_number() OVER (ORDER BY avg_popularity DESC, track_genre)"
    return (
        tally(tracks, "track_genre")
        .filter(f"n_ids >= {min_tracks}")
        .select(
            "track_genre",
            *to_aliased_columns(**mean_exprs, total_tracks="n_ids", hit_rate=HIT_RATE),
        )
        .selectExpr(f"{rank_expr} AS position", "*")
        .withColumns(to_column_map(in_top_20="position <= 20"))
    )


def feature_correlations(tracks: DataFrame) -> DataFrame:
    """Return the heatmap's correlation matrix of audio features and popularity in long format."""
    return correlation_matrix(tracks, CORRELATION_COLUMNS).withColumns(
        to_column_map(r="bround(r, 2)")
    )


def hit_radar(tracks: DataFrame) -> DataFrame:
    """Return the mean unit features of hits and non-hits as closed radar chart series.

    Each series ends by repeating its first point. A class with no tracks gets null scores.
    """
    classes = create_local_df(
        tracks.sparkSession, [[c] for c in RADAR_SERIES], {"is_hit": "int"}
    )
    points_expr = inline_rows(
        {"point": index, "feature": literal(feature), "score": mean(feature)}
        for index, feature in enumerate([*UNIT_FEATURES, UNIT_FEATURES[0]])
    )
    class_stats = tally(union_by_name([tally(tracks, "is_hit"), classes]), "is_hit")
    return class_stats.selectExpr(
        f"{code_to_label('is_hit', RADAR_SERIES)} AS series", points_expr
    )


def artist_leaderboard(
    artists: DataFrame, limit: int = 25, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Rank and paginate the top artists, both by track count and by popularity.

    ``artists`` is the output of ``summarize_artists``; the top ``limit`` by track count are kept.
    """
    popularity_rank_expr = "row_number() OVER (ORDER BY avg_popularity DESC, artists)"
    return (
        top_n(artists, artist_ranking_order(), limit)
        .withColumns(to_column_map(popularity_position=popularity_rank_expr))
        .selectExpr(
            "artists",
            "total_tracks",
            "avg_popularity",
            "position",
            f"int({page_number('position', page_size)}) AS page",
            "popularity_position",
            f"int({page_number('popularity_position', page_size)}) AS popularity_page",
        )
    )


def get_artist_page(
    artists: DataFrame,
    sort_by: str,
    descending: bool,
    number: int,
    page_size: int = PAGE_SIZE,
) -> list[dict]:
    """Collect one page of artists in the requested sort order, as dicts for a dashboard widget."""
    sort_cols = [F.desc(sort_by) if descending else F.asc(sort_by), "artists"]
    return [
        row.asDict()
        for row in get_page(artists, sort_cols, number, page_size).collect()
    ]


def region_bubbles(tracks: DataFrame, global_limit: int = 15) -> DataFrame:
    """Compare South Asian genres that have enough tracks with the most popular global genres."""
    return compare_regions(genre_explorer(tracks), global_limit)


def region_metric_means(region_comparison: DataFrame) -> DataFrame:
    """Return the unweighted mean of each metric over each region's genres in the comparison."""
    return (
        region_comparison.unpivot(
            "region", list(COMPARED_METRICS), "metric", "value"
        ).groupBy("region", "metric")
        # Values have three decimal places. Average as DECIMAL so ties round deterministically.
        .agg(
            *to_aliased_columns(
                score="double(bround(avg(CAST(value AS DECIMAL(20, 10))), 3))"
            )
        )
    )


def hit_share(tracks: DataFrame) -> DataFrame:
    """Return each class's track count and share for the pie chart, ranked by descending count."""
    return tally(tracks, "is_hit").selectExpr(
        "is_hit",
        f"{code_to_label('is_hit', PIE_LABELS)} AS label",
        "n_rows AS total_tracks",
        "n_rows / sum(n_rows) OVER () AS share",
        "row_number() OVER (ORDER BY n_rows DESC, is_hit) AS position",
    )
