"""Tests that paired model comparison ranks minimal rows and columns and handles ties exactly."""

from unittest.mock import patch

import pytest

from catalytics.models import model_pairs, queries
from catalytics.operators.ordered import SLICE_COL, running_totals, slice_by_range
from catalytics.schema import SCORE_FIELDS
from tests.support import (
    assert_matches_sql_spec,
    write_data_dir,
    make_df,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_score_log(model, score_fn, track_indices=range(240)):
    return [
        (f"t{n}", model, "pop", int(n % 3 == 0), score_fn(n)) for n in track_indices
    ]


def capture_ranking_calls(spark, log):
    with patch.object(
        model_pairs, "running_totals", wraps=running_totals
    ) as mock_running_totals:
        model_pairs.compare_pairs(make_df(spark, log, SCORE_FIELDS))
    return [call.args for call in mock_running_totals.call_args_list]


def test_ranks_each_track_once_per_model_without_id_column(spark):
    log = make_score_log("rising", lambda n: n / 240) + make_score_log(
        "falling", lambda n: 1 - n / 240
    )
    ranking_inputs = [df for df, *_ in capture_ranking_calls(spark, log)]
    assert sum(df.count() for df in ranking_inputs) == 2 * 240
    assert not any("track_id" in df.columns for df in ranking_inputs)


def test_constant_scores_do_not_skew_range_slices(spark):
    log = make_score_log("low", lambda n: 0.1) + make_score_log("high", lambda n: 0.9)
    for df, group_cols, order_cols, _ in capture_ranking_calls(spark, log):
        slice_sizes = (
            slice_by_range(df, [*group_cols, *order_cols])
            .groupBy(SLICE_COL)
            .count()
            .collect()
        )
        assert max(size for _, size in slice_sizes) < df.count() / 3


def test_matches_sql_spec_with_ties_duplicates_and_missing_values(spark, tmp_path):
    log = [
        *make_score_log("distinct", lambda n: n * 37 % 241 / 241),
        *make_score_log("coarse", lambda n: n % 5 / 4) * 2,
        *make_score_log("coarse", lambda n: 0.5, range(0, 240, 7)),
        *make_score_log("constant", lambda n: 0.5, range(50, 200)),
        *make_score_log("perfect", lambda n: float(n % 3 == 0)),
        *make_score_log("zeros", lambda n: [0.0, -0.0, None, 1.0][n % 4]),
        *make_score_log("hits only", lambda n: 0.5, range(0, 30, 3)),
        *make_score_log("one hit", lambda n: 0.5, range(3)),
        *((None, model, "pop", 1, 0.5) for model in ("coarse", "constant")),
        *(("t60", model, "pop", None, 0.5) for model in ("coarse", "constant")),
    ]
    assert_matches_sql_spec(
        spark, queries.paired_model_test, write_data_dir(tmp_path, holdout_scores=log)
    )


def test_null_model_name_is_included_in_comparison(spark):
    log = make_score_log(None, lambda n: 0.5) + make_score_log(
        "perfect", lambda n: float(n % 3 == 0)
    )
    pairs = model_pairs.compare_pairs(make_df(spark, log, SCORE_FIELDS))
    assert collect_sorted_rows(pairs) == [
        (None, "perfect", 80, 160, 0.5, 1.0, 0.0, "perfect")
    ]


@pytest.mark.parametrize("log", [[], make_score_log("alone", lambda n: 0.5)])
def test_returns_no_pairs_for_fewer_than_two_models(spark, log):
    assert model_pairs.compare_pairs(make_df(spark, log, SCORE_FIELDS)).isEmpty()
