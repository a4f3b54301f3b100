"""Tests that validate the models against exact reference solutions and on holdout data."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from catalytics.models import experiments, queries
from catalytics.models.features import modelling_rows, with_fold
from catalytics.models.forest import Forest, ForestSettings, select_training_examples
from catalytics.models.logistic import LogisticModel
from catalytics.schema import CATALOGUE_FIELDS
from catalytics.sources.datasets import read_tracks
from tests import brute_force
from tests.brute_force import FEATURES, auc
from tests.support import (
    assert_results_equal,
    write_data_dir,
    make_df,
    collect_sorted_rows,
    track,
)

SMALL_FOREST = ForestSettings(trees=7, max_depth=4, groves=2)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def join_track_features(result_df, data_dir):
    """Join a result to the track features, asserting it has one row per modelling row."""
    result_pdf = result_df.toPandas().set_index("track_id").drop(columns="is_hit")
    rows = brute_force.modelling_rows(data_dir)
    assert sorted(result_pdf.index) == sorted(rows.index)
    return rows.join(result_pdf)


def test_stratified_split_holds_out_unbiased_20_percent_per_class(spark, data_dir):
    rows = join_track_features(queries.stratified_split(spark, data_dir), data_dir)
    for _, class_rows in rows.groupby("is_hit"):
        test = class_rows.loc[class_rows.split == "test", FEATURES]
        assert len(test) == round(len(class_rows) / 5)
        standard_error = class_rows[FEATURES].std() / np.sqrt(len(test))
        assert (
            abs(test.mean() - class_rows[FEATURES].mean()) <= 5 * standard_error + 1e-9
        ).all()


def test_scaler_is_fitted_on_training_rows_only(spark, data_dir):
    rows = join_track_features(queries.standardised_features(spark, data_dir), data_dir)
    expected = brute_force.standardise(rows, rows[rows.split == "train"])
    np.testing.assert_allclose(np.stack(rows.scaled), expected, atol=1e-9)


def test_logistic_coefficients_match_reference(spark, data_dir):
    rows = brute_force.modelling_rows(data_dir)
    terms = queries.logistic_coefficients(spark, data_dir).toPandas()
    assert list(terms.term) == [*FEATURES, "intercept"]
    np.testing.assert_allclose(
        terms.coefficient, brute_force.fit_reference_logistic(rows), atol=1e-4
    )
    np.testing.assert_allclose(terms.odds_ratio, np.exp(terms.coefficient))
    np.testing.assert_allclose(
        terms.sd, [*rows[FEATURES].std(ddof=0), np.nan], atol=1e-9
    )


def test_logistic_predictions_match_reference(spark, data_dir):
    rows = join_track_features(
        queries.logistic_holdout_predictions(spark, data_dir), data_dir
    )
    expected = brute_force.predict_logistic_probabilities(
        rows, rows[rows.split == "train"]
    )
    np.testing.assert_allclose(rows.probability, expected, atol=1e-4)
    assert (rows.predicted == (rows.probability > 0.5)).all()


@pytest.mark.parametrize(("popularity", "chance"), [(10, 0.0), (90, 1.0)])
def test_single_class_yields_constant_probability_and_no_coefficients(
    spark, tmp_path, popularity, chance
):
    tracks = [track(str(n), popularity=popularity, energy=n / 20) for n in range(20)]
    input_dir = write_data_dir(tmp_path, tracks=tracks)
    assert queries.logistic_coefficients(spark, input_dir).isEmpty()
    scores = queries.logistic_holdout_predictions(spark, input_dir)
    assert collect_sorted_rows(scores.select("probability").distinct()) == [(chance,)]
    forest = Forest.fit(modelling_rows(read_tracks(spark, input_dir)), SMALL_FOREST)
    assert {row.importance for row in forest.importances(spark).collect()} == {0}


def test_folds_are_stratified_and_mean_auc_matches_full_fit(spark, sample):
    rows = brute_force.modelling_rows(sample)
    folds = queries.logistic_cross_validation(spark, sample).toPandas()
    assert sorted(folds.fold) == [1, 2, 3, 4, 5]
    assert set(folds.modelling_rows) == {folds.test_rows.sum()} == {len(rows)}
    assert folds.test_hits.sum() == rows.is_hit.sum()
    assert (abs(folds.test_hits - rows.is_hit.sum() / 5) <= 1).all()
    full_fit_auc = auc(
        rows.is_hit, brute_force.predict_logistic_probabilities(rows, rows)
    )
    assert folds.auc.mean() == pytest.approx(full_fit_auc, abs=0.02)


def test_fold_metrics_match_reference_trained_on_other_folds(spark, odd):
    fold_assignments = with_fold(modelling_rows(read_tracks(spark, odd)), 5)
    rows = join_track_features(
        fold_assignments.select("track_id", "is_hit", "fold"), odd
    )
    for metrics in queries.logistic_cross_validation(spark, odd).collect():
        holdout = rows[rows.fold == metrics.fold]
        probabilities = brute_force.predict_logistic_probabilities(
            holdout, rows[rows.fold != metrics.fold]
        )
        assert metrics.accuracy == pytest.approx(
            np.mean((probabilities > 0.5) == holdout.is_hit)
        )
        assert metrics.auc == pytest.approx(auc(holdout.is_hit, probabilities))


def test_default_forest_hyperparameters():
    estimators = ForestSettings().estimators()
    assert sum(estimator.getNumTrees() for estimator in estimators) == 200
    assert len({estimator.getSeed() for estimator in estimators}) == len(estimators)
    for estimator in estimators:
        assert (estimator.getMaxDepth(), estimator.getMinInstancesPerNode()) == (15, 5)
        assert (estimator.getBootstrap(), estimator.getFeatureSubsetStrategy()) == (
            True,
            "3",
        )


def test_node_table_satisfies_split_constraints_and_supports_scoring(spark, sample):
    nodes = (
        queries.forest_node_table(spark, sample).toPandas().set_index(["tree", "node"])
    )
    rows = brute_force.modelling_rows(sample)
    internal_nodes = nodes[nodes.feature.notna()]
    roots = nodes.xs(1, level="node")
    train_size = 0.8 * len(rows)
    assert sorted(roots.index) == list(range(1, 201)) and len(nodes) == 200 + 2 * len(
        internal_nodes
    )
    assert (
        abs(roots.draws - train_size) < 6 * np.sqrt(train_size)
    ).all() and nodes.draws.min() == 1
    assert (
        nodes.depth == np.log2(nodes.index.get_level_values("node")).astype(int)
    ).all()
    assert internal_nodes.eval("depth < 15 and draws >= 10 and 0 < hits < draws").all()
    children = nodes[nodes.depth > 0].reset_index().eval("node = node // 2")
    assert (
        children.groupby(["tree", "node"])[["draws", "hits"]]
        .sum()
        .equals(internal_nodes[["draws", "hits"]].sort_index())
    )

    values = rows[FEATURES].to_numpy(float)
    probabilities = np.zeros(len(rows))
    for tree_id in roots.index:
        tree = nodes.loc[tree_id].reindex(range(2**16))
        node_ids = np.ones(len(rows), int)
        feature_idx = pd.Index(FEATURES).get_indexer(tree.feature)
        thresholds = tree.threshold.to_numpy()
        while (active := feature_idx[node_ids] >= 0).any():
            parents = node_ids[active]
            node_ids[active] = 2 * parents + (
                values[active, feature_idx[parents]] > thresholds[parents]
            )
        probabilities += (tree.hits / tree.draws).to_numpy()[node_ids] / 200
    assert auc(rows.is_hit, probabilities) > brute_force.best_single_auc(rows)
    assert probabilities.mean() == pytest.approx(rows.is_hit.mean(), abs=0.03)


def test_popularity_regression_matches_closed_form_ridge_solution(spark, data_dir):
    rows = brute_force.modelling_rows(data_dir)
    genre_dummies = pd.get_dummies(rows.track_genre, dtype=float)
    popularity = rows.popularity
    design_matrix = np.c_[brute_force.standardise(rows, rows), genre_dummies]
    penalty = np.diag(np.arange(design_matrix.shape[1]) < len(FEATURES))
    weights = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty, design_matrix.T @ popularity
    )
    predictions = {
        "overall_mean": popularity.mean(),
        "genre_mean": popularity.groupby(rows.track_genre).transform("mean"),
        "model": design_matrix @ weights,
    }
    terms = [("feature", name, len(rows)) for name in FEATURES]
    terms += [("genre", name, size) for name, size in genre_dummies.sum().items()]
    expected = dict(zip(terms, weights))
    for name, predicted in predictions.items():
        expected["rmse", name, len(rows)] = np.sqrt(
            np.mean((popularity - predicted) ** 2)
        )
    actual = queries.popularity_regression(spark, data_dir).collect()
    assert {row[:3]: row.value for row in actual} == pytest.approx(expected, abs=1e-6)


def test_diagnostics_and_roc_corners_match_hand_computed_values(spark, tmp_path):
    tracks = [
        track("a", popularity=80, energy=0.9, valence=0.1),
        track("b", popularity=80, energy=0.4, valence=0.2),
        track("c", energy=0.4, valence=0.3),
        track("d", energy=0.1, valence=0.4),
        track("e", popularity=80, tempo=None),
        track(None, tempo=None),
    ]
    labelled_scores = [
        (1, 0.9),
        (1, 0.8),
        (1, 0.5),
        (0, 0.5),
        (1, 0.4),
        (0, 0.4),
        (0, 0.2),
        (0, 0.1),
    ]
    scores = [("t", "m", None, *pair) for pair in labelled_scores]
    input_dir = write_data_dir(tmp_path, tracks=tracks, holdout_scores=scores)
    audit = collect_sorted_rows(queries.incomplete_track_audit(spark, input_dir))
    assert audit == [("tempo", 2, 1, 0.5), ("track_id", 1, 0, 0.0)]
    predictive_features = collect_sorted_rows(
        queries.single_feature_auc(spark, input_dir).where("auc != 0.5")
    )
    assert predictive_features == [
        ("energy", 0.875, "higher"),
        ("valence", 1.0, "lower"),
    ]
    corners = queries.roc_curve_corners(spark, input_dir).where("NOT is_chance")
    assert collect_sorted_rows(corners.select("fpr", "tpr")) == [
        (0, 0),
        (0, 0.5),
        (0.5, 1),
        (1, 1),
    ]


def test_forest_beats_single_feature_baseline_on_holdout(spark, sample):
    rows = join_track_features(
        queries.forest_holdout_predictions(spark, sample), sample
    )
    test = rows[rows.split == "test"]
    assert auc(test.is_hit, test.probability) >= brute_force.best_single_auc(rows)
    assert test.probability.mean() == pytest.approx(test.is_hit.mean(), abs=0.03)
    assert rows.probability.between(0, 1).all()


def test_downsampled_training_preserves_class_ratio_and_scores_all_rows(spark, sample):
    settings = ForestSettings(60, max_depth=8, groves=3, max_training_rows=3000)
    df = modelling_rows(read_tracks(spark, sample))
    scores = experiments.holdout_predictions(df, partial(Forest.fit, settings=settings))
    rows = join_track_features(scores, sample)
    sample_counts = (
        select_training_examples(df, settings)
        .selectExpr("count(*)", "sum(is_hit)")
        .first()
    )
    assert tuple(sample_counts) == (3000, round(3000 * rows.is_hit.mean()))
    assert rows.probability.notna().all()
    test = rows[rows.split == "test"]
    assert auc(test.is_hit, test.probability) >= brute_force.best_single_auc(rows)


def test_best_single_feature_ranks_in_top_5_by_importance(spark, sample):
    rows = brute_force.modelling_rows(sample)
    best_feature = max(
        FEATURES, key=lambda name: abs(auc(rows.is_hit, rows[name]) - 0.5)
    )
    ranking = (
        queries.forest_feature_importance(spark, sample)
        .toPandas()
        .sort_values("position")
    )
    assert best_feature in set(ranking.feature[ranking.in_top_5])
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)


def test_training_auc_increases_with_forest_depth(spark, sample):
    results = (
        queries.forest_depth_search(spark, sample).toPandas().sort_values("max_depth")
    )
    assert (
        list(results.max_depth) == [5, 10, 15]
        and results.train_auc.is_monotonic_increasing
    )
    assert list(results.test_auc[results.is_best]) == [results.test_auc.max()]
    assert results.test_auc.max() >= brute_force.best_single_auc(
        brute_force.modelling_rows(sample)
    )


def test_forest_learns_nonlinear_decision_boundary(spark):
    rng = np.random.default_rng(2)
    tracks = []
    for n, energy in enumerate(rng.random(600).tolist()):
        noise = dict(zip(["valence", "liveness"], rng.random(2).tolist()))
        signal = dict.fromkeys(
            ["energy", "danceability", "acousticness", "loudness"], energy
        )
        tracks.append(
            track(
                str(n), popularity=80 if 0.4 < energy < 0.6 else 20, **signal, **noise
            )
        )
    df = modelling_rows(make_df(spark, tracks, CATALOGUE_FIELDS))
    results = experiments.search_forest_depth(df, (1, 4), SMALL_FOREST)
    shallow, deep = sorted(results.collect())
    assert (deep.modelling_rows, deep.test_rows) == (600, 120)
    assert (shallow.is_best, deep.is_best) == (False, True)
    assert deep.test_auc > 0.98 and deep.train_auc > shallow.train_auc


def test_forest_is_independent_of_input_partitioning(spark, odd):
    df = modelling_rows(read_tracks(spark, odd))
    first, second = (
        Forest.fit(train_df, SMALL_FOREST) for train_df in (df, df.repartition(5))
    )
    assert_results_equal(first.score(df), second.score(df))
    assert first.importances(spark).where("feature = 'mode'").first().importance == 0


@pytest.mark.parametrize(
    "fit",
    [LogisticModel.fit, partial(Forest.fit, settings=SMALL_FOREST)],
    ids=["logistic", "forest"],
)
def test_save_load_round_trip_preserves_scores(spark, odd, tmp_path, fit):
    tracks = read_tracks(spark, odd)
    fit(modelling_rows(tracks.limit(0))).save(spark, str(tmp_path))
    model = fit(modelling_rows(tracks))
    model.save(spark, str(tmp_path))
    scores = type(model).load(spark, str(tmp_path)).score(tracks)
    assert_results_equal(scores, model.score(tracks))
    assert scores.where("energy IS NULL AND probability IS NOT NULL").isEmpty()


def assert_auc_is_close(spark, data_dir):
    scores = pd.read_parquet(f"{data_dir}/holdout_scores.parquet")
    scores_by_model = scores.dropna(subset=["is_hit", "probability"]).groupby(
        "model_name"
    )
    estimates = queries.approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == len(scores_by_model)
    for row in estimates:
        model_scores = scores_by_model.get_group(row.model_name)
        assert (row.hits, row.non_hits) == (
            sum(model_scores.is_hit == 1),
            sum(model_scores.is_hit == 0),
        )
        exact_auc = (
            auc(model_scores.is_hit, model_scores.probability)
            if row.hits and row.non_hits
            else None
        )
        assert row.approx_auc == pytest.approx(exact_auc, abs=0.001)


def test_approx_auc_is_within_tolerance(spark, data_dir):
    assert_auc_is_close(spark, data_dir)


def test_approx_auc_is_within_tolerance_for_tightly_clustered_scores(spark, tmp_path):
    rng = np.random.default_rng(4)
    labels = (rng.random(60_000) < 0.02).astype(int)
    probabilities = np.where(
        rng.random(60_000) < 0.3, 0.5, 0.5 + 1e-9 * rng.normal(labels)
    )
    scores = [
        ("t", "m", None, *pair) for pair in zip(labels.tolist(), probabilities.tolist())
    ]
    assert_auc_is_close(spark, write_data_dir(tmp_path, holdout_scores=scores))
