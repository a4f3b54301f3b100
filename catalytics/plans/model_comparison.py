"""Train a logistic regression baseline and a random forest, and compare them on a holdout set."""

from pyspark.sql import DataFrame, Row, SparkSession

from catalytics.functions.sql import literal
from catalytics.models import evaluation
from catalytics.models.features import (
    IS_TEST,
    IS_TRAIN,
    class_balance,
    modelling_rows,
    with_split,
)
from catalytics.models.forest import Forest, ForestSettings
from catalytics.models.logistic import LogisticModel
from catalytics.operators.grids import create_local_df, union_by_name
from catalytics.session import run_concurrently
from catalytics.sources.datasets import open_catalogue
from catalytics.sources.scratch import materialise
from catalytics.sources.tables import TableSet

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"

METRICS = "metrics"
CLASS_REPORTS = "classification_reports"


def compare_models(
    spark: SparkSession,
    tracks_path: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Overwrite the evaluation tables at ``output`` and return each model's metrics."""
    scores, forest, class_stats = _score_holdout(
        open_catalogue(spark, tracks_path), settings
    )
    tables = {
        METRICS: _compute_metrics(scores, class_stats),
        "confusion_matrices": evaluation.confusion_matrix(scores),
        CLASS_REPORTS: _build_class_report(scores, class_stats),
        "roc_curves": evaluation.roc_curves(scores),
        "feature_importances": forest.importances(spark),
    }
    return TableSet(spark, output).replace(tables)[METRICS]


def build_classification_reports(
    tracks: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return both models' per-class holdout precision, recall and F1, with averages and AUC."""
    scores, _, class_stats = _score_holdout(tracks, settings)
    return _build_class_report(scores, class_stats)


def _score_holdout(
    tracks: DataFrame, settings: ForestSettings
) -> tuple[DataFrame, Forest, Row]:
    dataset = with_split(modelling_rows(tracks))
    train = dataset.filter(IS_TRAIN)
    test = dataset.filter(IS_TEST)
    logistic, forest, class_stats = run_concurrently(
        tracks.sparkSession,
        [
            lambda: LogisticModel.fit(train),
            lambda: Forest.fit(train, settings),
            class_balance(dataset).first,
        ],
    )
    scores = materialise(
        union_by_name(
            model.score(test).selectExpr(
                f"{literal(name)} AS model_name", "is_hit", "probability"
            )
            for name, model in {LOGISTIC: logistic, FOREST: forest}.items()
        )
    )
    return scores, forest, class_stats


def _build_class_report(scores: DataFrame, class_stats: Row) -> DataFrame:
    count_columns = ["modelling_rows", "support", "predicted_rows", "correct_rows"]
    report = evaluation.build_report_rows(
        _compute_metrics(scores, class_stats).filter("modelling_rows > 0")
    )
    return report.select(
        "model_name", "line", *count_columns, "precision", "recall", "f1", "auc"
    )


def _compute_metrics(scores: DataFrame, class_stats: Row) -> DataFrame:
    """Return one row of metrics per model, even if the holdout set is empty."""
    models = create_local_df(
        scores.sparkSession,
        [(name, *class_stats) for name in (LOGISTIC, FOREST)],
        {"model_name": "string", "modelling_rows": "bigint", "hit_rate": "double"},
    )
    weighted_metrics = ["precision", "recall", "f1"]
    return (
        models.join(
            evaluation.compute_metrics(scores, ["model_name"]), "model_name", "left"
        )
        .withColumnRenamed("scored_rows", "test_rows")
        .select(
            *models.columns,
            "test_rows",
            *evaluation.CONFUSION_CELLS,
            "accuracy",
            "auc",
            *weighted_metrics,
        )
        .fillna(0, ["test_rows", *evaluation.CONFUSION_CELLS, *weighted_metrics])
    )
