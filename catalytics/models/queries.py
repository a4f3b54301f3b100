"""Queries that fit hit prediction models on a data directory's catalogue and evaluate its score log."""

from pyspark.sql import DataFrame, SparkSession

from catalytics.cleaning.rules import clean_listings
from catalytics.models import diagnostics, evaluation, experiments, features
from catalytics.models.drift import drift_report
from catalytics.models.features import (
    FEATURE_ARRAY,
    IS_COMPLETE,
    IS_TRAIN,
    Scaler,
    with_split,
)
from catalytics.models.forest import Forest
from catalytics.models.forest_nodes import publish_nodes
from catalytics.models.logistic import LogisticModel
from catalytics.models.model_pairs import compare_pairs
from catalytics.models.regression import fit_popularity_regression
from catalytics.sources.datasets import read_listings, read_scores, read_tracks
from catalytics.sources.scratch import new_scratch_path


def _read_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.modelling_rows(read_tracks(spark, data_dir))


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix and label for hit prediction."""
    return _read_modelling_rows(spark, data_dir).selectExpr(
        "track_id", f"{FEATURE_ARRAY} AS features", "is_hit"
    )


def incomplete_track_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and hit rate of tracks excluded from modelling, per missing input."""
    return diagnostics.summarize_missing_inputs(read_tracks(spark, data_dir))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC as a baseline for the models."""
    return diagnostics.single_feature_auc(_read_modelling_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 80/20 train/test split, stratified by label."""
    return with_split(_read_modelling_rows(spark, data_dir)).select(
        "track_id", "is_hit", "split"
    )


def standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the train and test features using the training set statistics."""
    split_df = with_split(_read_modelling_rows(spark, data_dir))
    scaled_expr = Scaler.fit(split_df.filter(IS_TRAIN)).scaled_array()
    return split_df.selectExpr(
        "track_id", "is_hit", "split", f"{scaled_expr} AS scaled"
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic coefficients and odds ratios; empty unless both classes are present."""
    model = LogisticModel.fit(_read_modelling_rows(spark, data_dir))
    terms_df = model.terms(spark)
    return terms_df if model.saw_both_classes else terms_df.limit(0)


def logistic_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's hit probability with a logistic model fitted on 80% of the tracks."""
    return experiments.holdout_predictions(
        _read_modelling_rows(spark, data_dir), LogisticModel.fit
    )


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model's stability with five-fold cross-validation."""
    return experiments.cross_validate_logistic(_read_modelling_rows(spark, data_dir))


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's hit probability with a random forest fitted on 80% of the tracks."""
    return experiments.holdout_predictions(
        _read_modelling_rows(spark, data_dir), Forest.fit
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by importance in a forest fitted on 80% of the tracks."""
    return Forest.fit(
        with_split(_read_modelling_rows(spark, data_dir)).filter(IS_TRAIN)
    ).importances(spark)


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forests of depth 5, 10 and 15 on the same holdout set."""
    return experiments.search_forest_depth(_read_modelling_rows(spark, data_dir))


def forest_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the nodes of a forest with no minimum leaf size, fitted on 80% of tracks."""
    train_df = with_split(_read_modelling_rows(spark, data_dir)).filter(IS_TRAIN)
    return publish_nodes(train_df, new_scratch_path(spark, "forest_nodes"))


def popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress popularity on genre and audio features, and compare with a genre-only baseline."""
    return fit_popularity_regression(read_tracks(spark, data_dir).filter(IS_COMPLETE))


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure popularity and feature drift between the catalogue and the typed export."""
    return drift_report(
        read_tracks(spark, data_dir), clean_listings(read_listings(spark, data_dir))
    )


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of logged models for a significant AUC difference on their shared tracks."""
    return compare_pairs(read_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full 2x2 confusion matrix for each logged model."""
    return evaluation.confusion_matrix(read_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's precision, recall, F1 and support, by class and averaged."""
    return evaluation.classification_report(read_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's exact ROC curve, plus the diagonal of a random classifier."""
    return evaluation.roc_curves(read_scores(spark, data_dir))


def roc_curve_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curves without intermediate collinear points, which plots do not need."""
    return evaluation.roc_curves(read_scores(spark, data_dir), corners_only=True)


def model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged models by accuracy, exact AUC, precision, recall and F1."""
    return evaluation.compare_model_metrics(read_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's hit precision and recall at 21 thresholds."""
    return evaluation.threshold_sweep(read_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged probabilities with the observed hit rates."""
    return evaluation.calibration(read_scores(spark, data_dir))


def model_quality_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, hit recall and exact AUC per logged model and genre."""
    return evaluation.compute_metrics_by_genre(read_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each logged model's AUC to within 0.001, without ranking the score log."""
    return evaluation.approximate_auc(read_scores(spark, data_dir))
