"""Tests for empty input: fixed-shape reports keep their rows and all other results are empty."""

import pytest

from catalytics.cli import QUERIES
from tests.support import write_data_dir

FIXED_ROW_COUNTS = {
    "approx_distinct_artists": 1,
    "business_questions_report": 6,
    "catalogue_full_run": 1,
    "catalogue_kpis": 1,
    "catalogue_quality_report": 1,
    "cleaning_funnel": 4,
    "clipped_value_audit": 8,
    "csv_inferred_types": 21,
    "dashboard_refresh": 10,
    "export_drift_report": 15,
    "feature_correlation_matrix": 100,
    "forest_depth_search": 3,
    "forest_feature_importance": 14,
    "hit_model_comparison": 2,
    "hit_radar_profile": 16,
    "hit_rate_by_feature_bin": 70,
    "logistic_cross_validation": 5,
    "popularity_buckets": 6,
    "raw_column_profile": 20,
    "roc_curve": 2,
    "roc_curve_corners": 2,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_row_count_on_empty_input(spark, empty, name):
    assert len(QUERIES[name](spark, empty).collect()) == FIXED_ROW_COUNTS.get(name, 0)


def test_counts_are_zero_and_means_are_null(spark, empty):
    kpis = QUERIES["catalogue_kpis"](spark, empty).first()
    assert kpis == (0, 0, 0, None, 0, None, "0", "0", "0", None, "0", None)
    assert QUERIES["approx_distinct_artists"](spark, empty).first() == (
        "all",
        None,
        0,
        0,
    )
