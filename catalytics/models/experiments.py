"""Holdout evaluation, cross-validation and hyperparameter search."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.models.evaluation import compute_metrics
from catalytics.models.features import IS_TEST, IS_TRAIN, with_fold, with_split
from catalytics.models.forest import Forest, ForestSettings, select_training_examples
from catalytics.models.logistic import LogisticModel, hit_probability_expr
from catalytics.operators.grids import fill_missing_bins, create_local_df, union_by_name
from catalytics.schema import MODEL_FEATURES
from catalytics.session import run_concurrently
from catalytics.sources.scratch import materialise


def holdout_predictions(
    df: DataFrame, fit: Callable[[DataFrame], LogisticModel | Forest]
) -> DataFrame:
    """Split into train and test sets, fit a model on the training set only, and score both."""
    df = with_split(df)
    scored_df = fit(df.filter(IS_TRAIN)).score(df)
    return scored_df.select("track_id", "is_hit", "split", "probability", "predicted")


def cross_validate_logistic(df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Cross-validate a logistic model on stratified folds, returning accuracy and AUC per fold."""
    spark = df.sparkSession
    df = with_fold(df, n_folds).withColumns(to_column_map(bin="fold - 1"))
    fit_jobs = (
        partial(LogisticModel.fit, df.filter(f"bin != {fold}"))
        for fold in range(n_folds)
    )
    weight_schema = {
        f"weight_{term}": "double" for term in ("intercept", *MODEL_FEATURES)
    }
    fold_weights = [
        (fold, *model.weights())
        for fold, model in enumerate(run_concurrently(spark, fit_jobs))
    ]
    # Broadcast one row of weights per fold and join on the fold, so one scan scores every track.
    weights_df = F.broadcast(
        create_local_df(spark, fold_weights, {"bin": "int", **weight_schema})
    )
    scores_df = df.join(weights_df, "bin").withColumns(
        to_column_map(probability=hit_probability_expr(weight_schema))
    )
    metrics_df = compute_metrics(scores_df, ["bin"]).select(
        "bin",
        *to_aliased_columns(test_rows="scored_rows", test_hits="hits"),
        "accuracy",
        "auc",
    )
    return (
        fill_missing_bins(metrics_df, [], n_folds, ["test_rows", "test_hits"])
        .selectExpr("bin + 1 AS fold", "sum(test_rows) OVER () AS modelling_rows", "*")
        .drop("bin")
    )


def search_forest_depth(
    df: DataFrame,
    depths: Sequence[int] = (5, 10, 15),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare forest AUC across maximum depths on the same split and flag the best test AUC.

    Ties go to the smallest depth. The forests share their upper levels, so only the deepest is
    trained and then pruned to each depth.
    """
    spark, df = df.sparkSession, with_split(df)
    examples = select_training_examples(df.filter(IS_TRAIN), settings)
    deepest_forest = Forest.grow(examples, replace(settings, max_depth=max(depths)))

    def score_at_depth(depth: int) -> DataFrame:
        scored_df = (
            deepest_forest.cut_back(depth)
            .score(df)
            .withColumns(to_column_map(max_depth=str(depth)))
        )
        return materialise(
            scored_df.select("max_depth", "split", "is_hit", "probability")
        )

    metrics_df = compute_metrics(
        union_by_name(map(score_at_depth, depths)), ["max_depth", "split"]
    )
    depths_df = create_local_df(
        spark, [[depth] for depth in depths], {"max_depth": "int"}
    )
    aggregations = to_aliased_columns(
        modelling_rows="coalesce(sum(scored_rows), 0)",
        test_rows=f"sum(if({IS_TEST}, scored_rows, 0))",
        train_auc=f"max(if({IS_TRAIN}, auc, NULL))",
        test_auc=f"max(if({IS_TEST}, auc, NULL))",
    )
    return (
        union_by_name([metrics_df, depths_df])
        .groupBy("max_depth")
        .agg(*aggregations)
        .withColumns(
            to_column_map(
                is_best="row_number() OVER (ORDER BY test_auc DESC, max_depth) = 1"
            )
        )
    )
