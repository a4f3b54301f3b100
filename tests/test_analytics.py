"""Tests for report rounding, thresholds and edge cases, and for approximation error bounds."""

import numpy as np
import pandas as pd
import pytest

from catalytics.analytics import queries, questions, sketches, summaries, views
from catalytics.analytics.boxes import BOX_PLOT_FEATURES, QUARTILES, BoxPlots
from catalytics.analytics.tallies import tally
from catalytics.schema import CATALOGUE_FIELDS
from catalytics.sources.datasets import read_tracks
from tests.support import assert_results_equal, make_df, collect_sorted_rows, track


def make_tracks_with_popularity(spark, *values):
    rows = [track(str(n), popularity=value) for n, value in enumerate(values)]
    return make_df(spark, rows, CATALOGUE_FIELDS)


def test_questions_round_half_up_and_summaries_round_half_even(spark):
    tracks_df = make_tracks_with_popularity(spark, 1, *[0] * 7)
    assert questions.top_genres(tracks_df, min_tracks=1).first().avg_popularity == 0.13
    assert summaries.artist_summary(tracks_df).first().avg_popularity == 0.12


def test_size_thresholds_are_inclusive(spark, odd):
    def collect_genres(query):
        return {row.track_genre for row in query(spark, odd).collect()}

    assert collect_genres(queries.top_genres_by_popularity) == {"d100", "e100"}
    assert collect_genres(queries.south_asian_vs_global) & {"a49", "b50"} == {"b50"}
    # The dashboard counts non-null track IDs, and one of the 50 tracks has a null ID.
    assert "b50" not in collect_genres(queries.genre_explorer)


def test_constant_popularity_falls_in_middle_bin(spark):
    bins = questions.popularity_histogram(
        make_tracks_with_popularity(spark, 40, 40)
    ).collect()
    assert [(row.bin, row.total_tracks) for row in bins if row.total_tracks] == [
        (25, 2)
    ]
    assert (bins[0].bin_start, bins[-1].bin_end) == (39.5, 40.5)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    box_plots = BoxPlots(
        make_tracks_with_popularity(spark, 4, 5, 20, 20, 20, 25, 25, 30, 30, 30, 45, 46)
    )
    stats = box_plots.summary().where("feature = 'popularity'").first()
    assert stats[2:] == ("Popularity", 12, 20, 25, 30, 5, 45, 2)
    assert collect_sorted_rows(box_plots.outliers().select("value", "side")) == [
        (4, "low"),
        (46, "high"),
    ]


def test_hit_radar_includes_empty_class(spark):
    scores_df = (
        views.hit_radar(make_tracks_with_popularity(spark, 10))
        .groupBy("series", "score")
        .count()
    )
    assert collect_sorted_rows(scores_df) == [
        ("Hit Songs", None, 8),
        ("Non-Hit Songs", 0.5, 8),
    ]


def test_kpi_display_formatting(spark):
    kpis = views.kpis(
        make_tracks_with_popularity(spark, *[100] * 167, *[0] * 1833)
    ).first()
    assert kpis[6:] == ("2,000", "1", "1", "8.4/100", "167", "8.4%")


@pytest.mark.parametrize(
    "view", [views.genre_explorer, views.hit_radar, views.hit_share]
)
def test_preaggregated_input_gives_same_result_as_tracks(spark, odd, view):
    tracks_df = read_tracks(spark, odd)
    assert_results_equal(
        view(tally(tracks_df, "track_genre", "is_hit")), view(tracks_df)
    )


def test_artist_pagination_follows_sort_order(spark, sample):
    leaderboard_df = queries.artist_leaderboard(spark, sample)
    records = views.get_artist_page(
        leaderboard_df, "avg_popularity", descending=True, number=2
    )
    assert [record["popularity_position"] for record in records] == list(range(16, 26))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tracks(data_dir):
    return pd.read_parquet(f"{data_dir}/tracks.parquet")


def test_approx_distinct_artists_is_within_five_percent(spark, data_dir, tracks):
    groups = {None: tracks, **dict(list(tracks.groupby("track_genre")))}
    estimates = queries.approx_distinct_artists(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.track_genre]
        assert row.total_tracks == len(group)
        assert row.approx_artists == pytest.approx(group.artists.nunique(), rel=0.05)


def test_approx_quartiles_are_within_rank_error(spark, data_dir, tracks):
    estimates = queries.approx_feature_quartiles(spark, data_dir).collect()
    assert len(estimates) == 2 * len(BOX_PLOT_FEATURES)
    for row in estimates:
        values = tracks.loc[tracks.is_hit == row.is_hit, row.feature].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in QUARTILES.items():
            assert np.sum(values < row[name]) <= (quantile + 0.001) * row.n + 1
            assert np.sum(values <= row[name]) >= (quantile - 0.001) * row.n - 1


def test_approx_quartiles_stay_within_rank_error_beyond_sketch_capacity(spark):
    num_rows = 2_000_000
    ranks_df = spark.range(0, num_rows, 1, 16).selectExpr(
        "0 AS is_hit", *(f"id AS {c}" for c in BOX_PLOT_FEATURES)
    )
    for row in sketches.feature_quartiles(ranks_df).collect():
        actual = [row[name] / num_rows for name in QUARTILES]
        assert actual == pytest.approx(list(QUARTILES.values()), abs=0.001)


def assert_frequent_artist_counts(estimates, artists):
    counts = artists.value_counts()
    max_error = len(artists) / 1000
    assert set(counts.index[counts > 2 * max_error]) <= {
        row.artists for row in estimates
    }
    for row in estimates:
        assert row.catalogue_tracks == len(artists)
        assert (
            abs(row.approx_tracks - counts[row.artists])
            <= max_error
            <= counts[row.artists]
        )


def test_frequent_artists_are_found(spark, data_dir, tracks):
    assert_frequent_artist_counts(
        queries.approx_top_artists(spark, data_dir).collect(), tracks.artists
    )


def test_frequent_artists_are_found_in_long_tail_data(spark):
    artist_expr = (
        "CASE id DIV 30000 WHEN 0 THEN id DIV 601 WHEN 1 THEN id DIV 299 ELSE id END"
    )
    long_tail_df = spark.range(0, 300_000, numPartitions=3).selectExpr(
        f"string({artist_expr}) AS artists"
    )
    estimates = sketches.approx_frequent_artists(long_tail_df).collect()
    assert_frequent_artist_counts(estimates, long_tail_df.toArrow().to_pandas().artists)
