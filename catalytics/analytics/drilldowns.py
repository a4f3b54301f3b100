"""Drill-downs of the business questions by genre or audio feature."""

from pyspark.sql import DataFrame

from catalytics.analytics.regions import MIN_GENRE_TRACKS
from catalytics.analytics.summaries import artist_ranking_order
from catalytics.analytics.tallies import mean, means_half_up, tally
from catalytics.functions.numbers import unit_bin
from catalytics.functions.sql import to_column_map, literal, to_aliased_columns
from catalytics.operators.correlation import correlation_expr
from catalytics.operators.grids import fill_missing_bins
from catalytics.operators.ranking import top_n_per_group
from catalytics.schema import UNIT_FEATURES

# Continuous audio features, which can be correlated with popularity.
CONTINUOUS_FEATURES = (*UNIT_FEATURES, "tempo", "loudness")


def explicit_gap_by_genre(
    tracks: DataFrame, min_tracks: int = MIN_GENRE_TRACKS
) -> DataFrame:
    """Compare explicit and clean tracks within each genre to control for genre mix."""

    def pivot_expr(explicit_flag: int, metric_expr: str) -> str:
        return f"max(if(explicit = {explicit_flag}, {metric_expr}, NULL))"

    agg_cols = to_aliased_columns(
        total_tracks="sum(n_rows)",
        explicit_tracks=f"coalesce({pivot_expr(1, 'n_rows')}, 0)",
        clean_tracks=f"coalesce({pivot_expr(0, 'n_rows')}, 0)",
        explicit_popularity=pivot_expr(1, mean("popularity")),
        clean_popularity=pivot_expr(0, mean("popularity")),
        explicit_hit_rate=pivot_expr(1, mean("is_hit")),
        clean_hit_rate=pivot_expr(0, mean("is_hit")),
    )
    return (
        tally(tracks, "track_genre", "explicit")
        .groupBy("track_genre")
        .agg(*agg_cols)
        .filter(f"total_tracks >= {min_tracks}")
        .withColumns(
            to_column_map(popularity_gap="explicit_popularity - clean_popularity")
        )
    )


def popularity_correlations(
    tracks: DataFrame, min_tracks: int = MIN_GENRE_TRACKS
) -> DataFrame:
    """Rank features by absolute correlation with popularity in each genre meeting ``min_tracks``."""
    rank_expr = (
        "row_number() OVER (PARTITION BY track_genre ORDER BY abs(r) DESC, feature)"
    )
    return (
        tracks.unpivot(
            ["track_genre", "popularity"], list(CONTINUOUS_FEATURES), "feature", "value"
        )
        .withColumns(to_column_map(paired="nvl2(value, double(popularity), NULL)"))
        .groupBy("track_genre", "feature")
        .agg(
            *to_aliased_columns(
                size="count(*)",
                pair_rows="count(value)",
                r=correlation_expr("value", "paired"),
            )
        )
        .filter(f"size >= {min_tracks}")
        .selectExpr(
            "track_genre", "feature", "pair_rows", "r", f"{rank_expr} AS position"
        )
    )


def top_artists_per_genre(tracks: DataFrame, limit: int = 15) -> DataFrame:
    """Return each genre's top artists by track count, with hits, popularity and genre share.

    Genre totals are aggregated separately. A window sum would shuffle all of a genre's artists to
    one task, whereas the ranking alone shuffles only the top rows.
    """
    metric_cols = to_aliased_columns(
        total_tracks="n_rows", hits="sum_is_hit", **means_half_up(1, "popularity")
    )
    artist_stats = tally(tracks, "track_genre", "artists").select(
        "track_genre", "artists", *metric_cols
    )
    return (
        top_n_per_group(artist_stats, ["track_genre"], artist_ranking_order(), limit)
        .join(
            tracks.groupBy("track_genre").agg(
                *to_aliased_columns(genre_tracks="count(*)")
            ),
            "track_genre",
        )
        .selectExpr(
            "track_genre",
            "position",
            "artists",
            "total_tracks",
            "hits",
            "avg_popularity",
            "total_tracks / genre_tracks AS genre_share",
        )
    )


def hit_rate_by_feature_bin(tracks: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the hit rate per bin of each unit feature, with lift over the feature's overall rate."""
    # Offset the bin IDs by feature so the aggregation hot path groups by a single integer key.
    bin_exprs = (
        f"{index * num_bins} + {unit_bin(feature, num_bins)}"
        for index, feature in enumerate(UNIT_FEATURES)
    )
    bin_stats = (
        tracks.selectExpr("is_hit", f"explode(array({', '.join(bin_exprs)})) AS bin")
        .filter("bin IS NOT NULL")
        .groupBy("bin")
        .agg(
            *to_aliased_columns(
                total_tracks="count(*)",
                hits="sum(is_hit)",
                hit_rate="sum(is_hit) / count(*)",
            )
        )
    )
    feature_window = "OVER (PARTITION BY feature)"
    overall_rate = (
        f"try_divide(sum(hits) {feature_window}, sum(total_tracks) {feature_window})"
    )
    return (
        fill_missing_bins(
            bin_stats, [], num_bins * len(UNIT_FEATURES), ["total_tracks", "hits"]
        )
        .selectExpr(
            f"{literal(UNIT_FEATURES)}[int(bin DIV {num_bins})] AS feature", "*"
        )
        .withColumns(
            to_column_map(
                bin=f"bin % {num_bins}", lift=f"try_divide(hit_rate, {overall_rate})"
            )
        )
    )
