"""Chart datasets for the six business questions.

Each query accepts either tracks or ``tally`` output whose keys include the query's grouping column.
Rankings use the rounded display values and break ties by name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.analytics.regions import compare_regions
from catalytics.analytics.summaries import artist_ranking_order
from catalytics.analytics.tallies import mean, means_half_up, tally
from catalytics.functions.sql import (
    inline_rows,
    to_column_map,
    code_to_label,
    literal,
    to_aliased_columns,
)
from catalytics.operators.grids import fill_missing_bins
from catalytics.operators.ranking import top_n, top_n_per_group
from catalytics.schema import HIT_POPULARITY, UNIT_FEATURES

# Chart labels for each group, and popularity ranges with inclusive bounds.
EXPLICIT_LABELS = {0: "Clean", 1: "Explicit"}
HIT_LABELS = {
    0: f"Non-Hit (popularity < {HIT_POPULARITY})",
    1: f"Hit (popularity ≥ {HIT_POPULARITY})",
}
POPULARITY_RANGES = ((0, 20), (21, 40), (41, 60), (61, 70), (71, 80), (81, 100))

# Upper axis limit as a multiple of the chart's tallest bar.
AXIS_HEADROOM = 1.2


def top_genres(tracks: DataFrame, limit: int = 15, min_tracks: int = 100) -> DataFrame:
    """Return the top genres by mean popularity among those meeting ``min_tracks`` (question 1)."""
    genre_stats = (
        tally(tracks, "track_genre")
        .filter(f"n_rows >= {min_tracks}")
        .select(
            "track_genre",
            *to_aliased_columns(
                **means_half_up(2, "popularity"), total_tracks="n_rows"
            ),
        )
    )
    return top_n(genre_stats, [F.desc("avg_popularity"), "track_genre"], limit)


def explicit_vs_clean(tracks: DataFrame) -> DataFrame:
    """Compare explicit and clean tracks (question 2). Tracks with a null flag form a third group."""
    mean_exprs = means_half_up(2, "popularity") | means_half_up(
        3, "danceability", "energy"
    )
    axis_limits = {
        name.replace("avg", "axis"): f"{AXIS_HEADROOM} * max({name}) OVER ()"
        for name in mean_exprs
    }
    label_expr = code_to_label("explicit", EXPLICIT_LABELS)
    return (
        tally(tracks, "explicit")
        .select(
            "explicit",
            *to_aliased_columns(label=label_expr, total_tracks="n_rows", **mean_exprs),
        )
        .withColumns(to_column_map(**axis_limits))
    )


def hit_feature_profile(tracks: DataFrame) -> DataFrame:
    """Return the mean audio features of hits and non-hits in long format (question 3)."""
    scores_expr = inline_rows(
        {"feature": literal(feature), "score": f"round({mean(feature)}, 3)"}
        for feature in UNIT_FEATURES
    )
    label_expr = code_to_label("is_hit", HIT_LABELS)
    return tally(tracks, "is_hit").selectExpr(
        "is_hit", f"{label_expr} AS label", scores_expr
    )


def top_artists(tracks: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top artists by track count, with their mean popularity (question 4)."""
    metric_cols = to_aliased_columns(
        total_tracks="n_rows", **means_half_up(1, "popularity")
    )
    return top_n(
        tally(tracks, "artists").select("artists", *metric_cols),
        artist_ranking_order(),
        limit,
    )


def south_asian_vs_global(tracks: DataFrame, global_limit: int = 10) -> DataFrame:
    """Compare South Asian genres with the most popular global genres (question 5)."""
    mean_exprs = means_half_up(2, "popularity") | means_half_up(
        3, "danceability", "energy", "valence"
    )
    genre_stats = tally(tracks, "track_genre").withColumns(
        to_column_map(total_tracks="n_rows", **mean_exprs)
    )
    return compare_regions(genre_stats, global_limit)


def region_panels(region_comparison: DataFrame, limit: int = 20) -> DataFrame:
    """Rank the genres from question 5 by popularity and by danceability, with nulls first."""
    unpivoted = region_comparison.unpivot(
        ["track_genre", "region"],
        ["avg_popularity", "avg_danceability"],
        "metric",
        "value",
    )
    ranked = top_n_per_group(
        unpivoted, ["metric"], [F.desc_nulls_first("value"), "track_genre"], limit
    )
    return ranked.select("metric", "position", "track_genre", "region", "value")


def popularity_histogram(tracks: DataFrame, num_bins: int = 50) -> DataFrame:
    """Return an equal-width histogram over the observed popularity range (question 6).

    The last bin includes its upper bound. Popularity has at most 101 distinct values, so a single
    count by value provides both the range and the bin counts.
    """
    padding_expr = "if(lowest = highest, 0.5D, 0)"
    bin_counts = (
        tally(tracks, "popularity")
        .withColumns(
            to_column_map(
                lowest="min(popularity) OVER ()", highest="max(popularity) OVER ()"
            )
        )
        .withColumns(
            to_column_map(
                low=f"lowest - {padding_expr}",
                span=f"highest - lowest + 2 * {padding_expr}",
            )
        )
        .withColumns(
            to_column_map(
                bin=f"least(int((popularity - low) * {num_bins} / span), {num_bins - 1})"
            )
        )
        .groupBy("low", "span", "bin")
        .agg(*to_aliased_columns(total_tracks="sum(n_rows)"))
    )
    return fill_missing_bins(
        bin_counts, ["low", "span"], num_bins, ["total_tracks"]
    ).selectExpr(
        "bin",
        f"low + bin * span / {num_bins} AS bin_start",
        f"low + (bin + 1) * span / {num_bins} AS bin_end",
        "total_tracks",
    )


def popularity_buckets(tracks: DataFrame) -> DataFrame:
    """Count the tracks in each labelled popularity range, including empty ranges (question 6)."""

    def count_in_range(low: int, high: int) -> str:
        return f"coalesce(sum(if(popularity >= {low} AND popularity <= {high}, n_rows, 0)), 0)"

    buckets_expr = inline_rows(
        {
            "bucket_no": bucket_no,
            "bucket": literal(f"{low}-{high}"),
            "total_tracks": count_in_range(low, high),
        }
        for bucket_no, (low, high) in enumerate(POPULARITY_RANGES, 1)
    )
    return tally(tracks, "popularity").selectExpr(buckets_expr)
