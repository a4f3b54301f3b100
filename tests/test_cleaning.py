"""Tests for the cleaning rules against hand-computed expected results."""

import pytest
from pyspark.errors import PySparkException

from catalytics.cleaning import audit, rules
from catalytics.schema import LISTING_FIELDS
from tests import odd_rows
from tests.support import (
    assert_results_equal,
    make_df,
    make_listing,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def listings(spark):
    return make_df(spark, odd_rows.LISTINGS, LISTING_FIELDS)


@pytest.fixture(scope="module")
def kept(listings):
    return {row.track_id: row for row in rules.clean_listings(listings).collect()}


def test_deduplication_keeps_first_listing_regardless_of_quality(kept):
    assert kept["twice"].album_name is None
    assert "bad first" not in kept


def test_deduplication_key_is_case_sensitive_and_null_safe(kept):
    assert {"plain", "PLAIN"} <= set(kept)
    assert kept[None].popularity == 50


def test_duration_bounds(kept):
    assert set(kept) & {"zero", "negative", "no length", "longest", "too long"} == {
        "longest"
    }


def test_values_are_clipped_and_missing_values_are_preserved(kept):
    clipped_row = kept["clipped"]
    nan_row = kept["nan"]
    assert (clipped_row.popularity, clipped_row.energy, clipped_row.valence) == (
        100,
        1,
        0,
    )
    assert (
        clipped_row.liveness,
        nan_row.danceability,
        nan_row.tempo,
        nan_row.explicit,
    ) == (None,) * 4
    assert [
        kept[track_id].is_hit for track_id in ("clipped", "nan", "hit", "near hit")
    ] == [1, 0, 1, 0]


def test_every_listing_is_kept_or_has_rejection_reason(listings, kept):
    reason_counts = dict(
        collect_sorted_rows(audit.rejected_listings(listings).groupBy("reason").count())
    )
    assert reason_counts == {
        "duplicate_id": 43,
        "null_critical": 3,
        "zero_duration": 3,
        "too_long": 1,
    }
    assert len(kept) + sum(reason_counts.values()) == len(odd_rows.LISTINGS)
    assert {
        step.rule: step.rows_removed
        for step in audit.build_cleaning_funnel(listings).collect()
    } == reason_counts


def test_cleaning_is_idempotent_and_order_independent(listings):
    cleaned_df = rules.clean_listings(listings)
    assert_results_equal(
        rules.clean_listings(cleaned_df.selectExpr("*", "0 AS row_no")), cleaned_df
    )
    assert_results_equal(
        rules.clean_listings(
            listings.orderBy("row_no", ascending=False).repartition(7)
        ),
        cleaned_df,
    )


def test_strict_mode_validates_only_retained_rows(spark, listings):
    with pytest.raises(PySparkException, match="explicit is missing in row 14"):
        rules.clean_listings(listings, strict=True).count()
    rejected_rows = [
        make_listing(2, "a", explicit=None),
        make_listing(3, "b", explicit=None, duration_ms=0),
    ]
    assert (
        rules.clean_listings(
            make_df(spark, [make_listing(1, "a"), *rejected_rows], LISTING_FIELDS), True
        ).count()
        == 1
    )
