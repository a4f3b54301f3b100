"""Entry points for analytics queries over the catalogue in a data directory.

Queries that persist results write to a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from catalytics.analytics import drilldowns, questions, sketches, summaries, views
from catalytics.analytics.boxes import BoxPlots
from catalytics.analytics.collaborations import summarize_collaborations
from catalytics.sources.datasets import read_tracks
from catalytics.sources.scratch import new_scratch_path
from catalytics.sources.tables import Table


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the genre summary table and return the written data."""
    summary = summaries.genre_summary(read_tracks(spark, data_dir))
    return Table(spark, new_scratch_path(spark, "genre_summary")).replace(summary)


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary of the top 500 artists by track count and return the written data."""
    summary = summaries.artist_summary(read_tracks(spark, data_dir))
    return Table(spark, new_scratch_path(spark, "artist_summary")).replace(summary)


def genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all genres in sorted order, for dropdowns and filters."""
    return summaries.genre_list(read_tracks(spark, data_dir))


def artist_directory_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full artist ranking, paginated at 15 rows per page."""
    return summaries.artist_directory(read_tracks(spark, data_dir))


def top_genres_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most popular genres with at least 100 tracks."""
    return questions.top_genres(read_tracks(spark, data_dir))


def explicit_vs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the popularity, danceability and energy of explicit and clean tracks."""
    return questions.explicit_vs_clean(read_tracks(spark, data_dir))


def hit_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean audio features of hits and non-hits."""
    return questions.hit_feature_profile(read_tracks(spark, data_dir))


def top_artists_by_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 artists by track count."""
    return questions.top_artists(read_tracks(spark, data_dir))


def south_asian_vs_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare South Asian genres with the ten most popular global genres."""
    return questions.south_asian_vs_global(read_tracks(spark, data_dir))


def region_metric_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 genres in the regional comparison by popularity and by danceability."""
    return questions.region_panels(south_asian_vs_global(spark, data_dir))


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a popularity histogram with 50 equal-width bins."""
    return questions.popularity_histogram(read_tracks(spark, data_dir))


def popularity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks in each of six popularity ranges."""
    return questions.popularity_buckets(read_tracks(spark, data_dir))


def catalogue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six dashboard KPIs."""
    return views.kpis(read_tracks(spark, data_dir))


def genre_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven metrics for each genre with enough tracks, ranked by popularity."""
    return views.genre_explorer(read_tracks(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the audio features and popularity."""
    return views.feature_correlations(read_tracks(spark, data_dir))


def hit_radar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean audio features of hits and non-hits as closed radar chart series."""
    return views.hit_radar(read_tracks(spark, data_dir))


def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 artists with the most tracks, paginated by track count and by popularity."""
    return views.artist_leaderboard(
        summaries.summarize_artists(read_tracks(spark, data_dir))
    )


def region_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare South Asian genres with the 15 most popular global genres."""
    return views.region_bubbles(read_tracks(spark, data_dir))


def region_metric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average four metrics over each region's genres in the regional comparison."""
    return views.region_metric_means(region_bubbles(spark, data_dir))


def hit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of hits and non-hits."""
    return views.hit_share(read_tracks(spark, data_dir))


def hit_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, whiskers and outlier counts for five features by class."""
    return BoxPlots(read_tracks(spark, data_dir)).summary()


def hit_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks with values outside the box plot fences for their class."""
    return BoxPlots(read_tracks(spark, data_dir)).outliers()


def explicit_gap_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare explicit and clean tracks within each genre with enough tracks."""
    return drilldowns.explicit_gap_by_genre(read_tracks(spark, data_dir))


def popularity_drivers_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate audio features with popularity within each genre with enough tracks."""
    return drilldowns.popularity_correlations(read_tracks(spark, data_dir))


def top_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 artists by track count in each genre."""
    return drilldowns.top_artists_per_genre(read_tracks(spark, data_dir))


def hit_rate_by_feature_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit rate per bin of each audio feature."""
    return drilldowns.hit_rate_by_feature_bin(read_tracks(spark, data_dir))


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct artist count per genre and overall."""
    return sketches.distinct_artists(read_tracks(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box plot quartiles by class, with a rank error of at most 0.1%."""
    return sketches.feature_quartiles(read_tracks(spark, data_dir))


def approx_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate track counts for artists with more than about 0.15% of the catalogue."""
    return sketches.approx_frequent_artists(read_tracks(spark, data_dir))


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joint and solo track metrics for each pair of collaborating artists."""
    return summarize_collaborations(read_tracks(spark, data_dir))
