"""Dashboard job: publish and read the tables for the header and the five tabs."""

from pyspark.sql import DataFrame, SparkSession

from catalytics.analytics import views
from catalytics.analytics.boxes import BoxPlots
from catalytics.analytics.summaries import summarize_artists
from catalytics.analytics.tallies import tally
from catalytics.functions.sql import literal, to_aliased_columns
from catalytics.operators.grids import union_by_name
from catalytics.session import run_concurrently
from catalytics.sources.datasets import open_catalogue
from catalytics.sources.scratch import materialise
from catalytics.sources.tables import TableSet

KPIS = "catalogue_kpis"

TABS = {
    "header": (KPIS,),
    "genres": ("genre_explorer",),
    "audio": ("feature_correlation_matrix", "hit_radar_profile"),
    "artists": ("artist_leaderboard",),
    "india": ("region_bubbles", "region_metric_means"),
    "hits": ("hit_share", "hit_box_summary", "hit_box_outliers"),
}


def build_views(tracks: DataFrame) -> dict[str, DataFrame]:
    """Build all ten tables, keyed by name, in five scans. Seven reuse two shared aggregates."""
    genre_stats_df, artists_df, box_plots, correlations_df = run_concurrently(
        tracks.sparkSession,
        [
            lambda: materialise(tally(tracks, "track_genre", "is_hit")),
            lambda: materialise(summarize_artists(tracks)),
            lambda: BoxPlots(tracks),
            lambda: views.feature_correlations(tracks),
        ],
    )
    region_bubbles_df = views.region_bubbles(genre_stats_df)
    return {
        KPIS: views.kpis(genre_stats_df, artists_df),
        "genre_explorer": views.genre_explorer(genre_stats_df),
        "feature_correlation_matrix": correlations_df,
        "hit_radar_profile": views.hit_radar(genre_stats_df),
        "artist_leaderboard": views.artist_leaderboard(artists_df),
        "region_bubbles": region_bubbles_df,
        "region_metric_means": views.region_metric_means(region_bubbles_df),
        "hit_share": views.hit_share(genre_stats_df),
        "hit_box_summary": box_plots.summary(),
        "hit_box_outliers": box_plots.outliers(),
    }


def refresh_dashboard(spark: SparkSession, tracks_path: str, output: str) -> DataFrame:
    """Atomically replace all tables at ``output`` and return each table's tab and row count.

    All tables use the same catalogue snapshot, so a concurrent load affects none of them.
    """
    view_dfs = build_views(open_catalogue(spark, tracks_path))
    tab_views = [(tab, view) for tab, names in TABS.items() for view in names]
    written_tables = TableSet(spark, output).replace(
        {f"{t}/{view}": view_dfs[view] for t, view in tab_views}
    )
    source_rows = written_tables[f"header/{KPIS}"].first().total_songs
    return union_by_name(
        written_tables[f"{tab}/{view}"].select(
            *to_aliased_columns(
                tab=literal(tab),
                view_name=literal(view),
                row_count="count(*)",
                source_rows=f"bigint({source_rows})",
            )
        )
        for tab, view in tab_views
    )


def read_tab(spark: SparkSession, output: str, tab: str) -> dict[str, DataFrame]:
    """Read a tab's tables from the latest refresh, keyed by name."""
    if tab not in TABS:
        raise ValueError(f"there is no tab {tab!r}; choose one of {', '.join(TABS)}")
    tables = TableSet(spark, output).read(f"{tab}/{view}" for view in TABS[tab])
    return dict(zip(TABS[tab], tables.values()))
