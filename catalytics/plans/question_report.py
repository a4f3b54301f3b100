"""Analytics job that answers the six business questions and writes the result tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from catalytics.analytics import questions
from catalytics.analytics.tallies import tally
from catalytics.functions.sql import to_column_map, literal, to_aliased_columns
from catalytics.operators.grids import union_by_name
from catalytics.sources.datasets import open_catalogue
from catalytics.sources.scratch import materialise
from catalytics.sources.tables import TableSet

TOP_GENRES = "q1_top_genres"

# SQL expression that identifies a row in each wide-format result table.
_ITEM_EXPRS = {
    TOP_GENRES: "track_genre",
    "q2_explicit_vs_clean": "coalesce(label, 'Unknown')",
    "q4_top_artists": "artists",
    "q5_south_asian_vs_global": "track_genre",
    "q6_popularity_buckets": "bucket",
}


def answer_questions(spark: SparkSession, tracks_path: str, output: str) -> DataFrame:
    """Overwrite the results at ``output`` and return one value per question, item and measure.

    The catalogue is scanned twice: once to group by artist, and once to build a small
    pre-aggregate shared by all other questions.
    """
    tracks = open_catalogue(spark, tracks_path)
    group_keys = ("track_genre", "explicit", "is_hit", "popularity")
    aggregates = materialise(tally(tracks, *group_keys).drop("n_ids"))
    region_comparison = questions.south_asian_vs_global(aggregates)
    results = {
        TOP_GENRES: questions.top_genres(aggregates),
        "q2_explicit_vs_clean": questions.explicit_vs_clean(aggregates),
        "q3_hit_feature_profile": questions.hit_feature_profile(aggregates),
        "q4_top_artists": questions.top_artists(tracks),
        "q5_south_asian_vs_global": region_comparison,
        "q5_region_panels": questions.region_panels(region_comparison),
        "q6_popularity_buckets": questions.popularity_buckets(aggregates),
        "q6_popularity_histogram": questions.popularity_histogram(aggregates),
    }
    return _build_overview(TableSet(spark, output).replace(results))


def _build_overview(results: Mapping[str, DataFrame]) -> DataFrame:
    def unpivot_result(name: str) -> DataFrame:
        avg_columns = [
            column for column in results[name].columns if column.startswith("avg_")
        ]
        return (
            results[name]
            .withColumns(
                to_column_map(
                    question=literal(name.partition("_")[0]), item=_ITEM_EXPRS[name]
                )
            )
            .unpivot(
                ["question", "item"], [*avg_columns, "total_tracks"], "measure", "value"
            )
        )

    profile = results["q3_hit_feature_profile"].select(
        *to_aliased_columns(
            question="'q3'",
            item="string(is_hit)",
            measure="'avg_' || feature",
            value="score",
        )
    )
    return union_by_name([*map(unpivot_result, _ITEM_EXPRS), profile])
