"""Tests for the physical plan properties that performance at scale depends on."""

import re
from unittest.mock import patch

import pytest

from catalytics.cli import QUERIES
from catalytics.models.features import modelling_rows
from catalytics.models.forest import Forest, ForestSettings
from catalytics.operators.joins import join_null_safe
from catalytics.operators.quantiles import cumulative_value_counts, exact_quantiles
from catalytics.plans.dashboard import build_views
from catalytics.sources.datasets import read_tracks

SINGLE_SCAN_QUERIES = [
    "approx_feature_quartiles",
    "approx_roc_auc",
    "approx_top_artists",
    "classification_report",
    "clean_tracks",
    "cleaning_funnel",
    "clipped_value_audit",
    "csv_inferred_types",
    "csv_typed_records",
    "explicit_gap_by_genre",
    "feature_correlation_matrix",
    "genre_summary_all_listings",
    "hit_radar_profile",
    "hit_rate_by_feature_bin",
    "model_scoreboard",
    "popularity_drivers_by_genre",
    "popularity_histogram",
    "region_metric_panels",
    "repeated_track_conflicts",
    "threshold_sweep",
]


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, tiny, explain, as_on_a_cluster, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: explain(QUERIES[name](spark, tiny))


def columns_read(plan_text):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return [name for schema in schemas for name in re.findall(r"(\w+):", schema)]


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_single_scan_without_joins_or_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python", plan_text)


def test_unused_columns_are_pruned(plan):
    assert columns_read(plan("top_genres_by_popularity")) == [
        "popularity",
        "track_genre",
    ]
    assert columns_read(plan("popularity_histogram")) == ["popularity"]
    assert len(columns_read(plan("raw_column_profile"))) == 20


def test_filters_are_pushed_down_to_scan(plan):
    assert "PushedFilters: [IsNotNull(is_hit), IsNotNull(probability)]" in plan(
        "confusion_matrix"
    )


@pytest.mark.parametrize(
    "name", ["clean_tracks", "reload_diff", "top_artists_per_genre"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan(name)
    )


@pytest.mark.parametrize("name", ["top_artists_by_tracks", "artist_leaderboard"])
def test_top_artist_queries_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and plan_text.count("Exchange") == 1


@pytest.mark.parametrize("name", ["csv_typed_records", "logistic_holdout_predictions"])
def test_row_wise_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_csv_records_are_parsed_once(plan):
    assert plan("csv_typed_records").count("zip_with") == 1


def assert_sorted_only_within_slices(plan_text, column):
    sorts = re.findall(rf"Sort \[.*{column}#.*", plan_text)
    assert sorts and all("_slice" in sort for sort in sorts)


@pytest.mark.parametrize(
    "name", ["roc_curve", "model_scoreboard", "model_quality_by_genre"]
)
def test_model_scores_are_sorted_only_within_slices(plan, name):
    assert_sorted_only_within_slices(plan(name), "probability")


def test_quantile_inputs_are_sorted_only_within_slices(spark, explain):
    counts = cumulative_value_counts(
        spark.range(100).selectExpr("id % 2 AS box", "id AS value"), ["box"]
    )
    assert_sorted_only_within_slices(
        explain(exact_quantiles(counts, ["box"], {"q": 0.5})), "value"
    )


@pytest.mark.parametrize("name", ["reload_diff", "top_artists_per_genre"])
def test_unbounded_inputs_have_no_forced_broadcast(plan, name):
    assert "Broadcast" not in plan(name)


def test_join_to_aggregate_uses_skew_join_for_hot_key(spark, explain, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "if(id % 9 = 0, id, 0) AS key"
    )
    joined_df = join_null_safe(skewed_df, skewed_df.groupBy("key").min("id"), ["key"])
    assert len(joined_df.toArrow()) == 50_000
    assert "skew=true" in explain(joined_df)


@pytest.mark.parametrize("name", ["approx_distinct_artists", "approx_roc_auc"])
def test_sketch_aggregation_preserves_scan_parallelism(plan, name):
    plan_text = plan(name)
    assert "Coalesce" not in plan_text and "_merge_group" in plan_text


def test_forest_scores_in_single_map_stage(spark, odd, explain):
    df = modelling_rows(read_tracks(spark, odd))
    plan_text = explain(Forest.fit(df, ForestSettings(trees=3, max_depth=2)).score(df))
    assert plan_text.count("FileScan") == 1 and not re.search(
        "Union|Aggregate|Join", plan_text
    )


def test_dashboard_scans_five_times_and_shuffles_by_artist_once(spark, tiny, explain):
    tracks = read_tracks(spark, tiny)
    original = type(tracks).checkpoint
    with patch.object(
        type(tracks), "checkpoint", autospec=True, side_effect=original
    ) as mock_checkpoint:
        views = build_views(tracks)
    dfs = [*(call.args[0] for call in mock_checkpoint.call_args_list), *views.values()]
    plan_text = "".join(explain(df.select("*")) for df in dfs)
    assert plan_text.count("FileScan") == 5
    assert plan_text.count("Exchange hashpartitioning(artists") == 1
