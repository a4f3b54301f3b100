"""Diagnostics for model inputs: missing values and single-feature predictive power."""

from pyspark.sql import DataFrame

from catalytics.functions.sql import (
    all_matching_keys,
    to_column_map,
    first_matching_key,
    literal,
    to_aliased_columns,
)
from catalytics.models import roc
from catalytics.models.features import FEATURE_ARRAY
from catalytics.schema import MODEL_FEATURES


def summarize_missing_inputs(tracks_df: DataFrame) -> DataFrame:
    """Summarize missing values for each input column that contains nulls.

    Reports the number of tracks missing the column, their hit rate, and how many are missing only
    that column. These tracks are excluded from modelling, so a hit rate far from the catalogue's
    indicates selection bias in the training data.
    """
    null_columns_expr = all_matching_keys(
        {name: f"{name} IS NULL" for name in ("track_id", *MODEL_FEATURES)}
    )
    aggregations = to_aliased_columns(
        missing="count(*)", only_missing="count_if(alone)", hit_rate="avg(is_hit)"
    )
    return (
        tracks_df.withColumns(to_column_map(lacking=null_columns_expr))
        .selectExpr(
            "explode(lacking) AS column_name", "size(lacking) = 1 AS alone", "is_hit"
        )
        .groupBy("column_name")
        .agg(*aggregations)
    )


def single_feature_auc(df: DataFrame) -> DataFrame:
    """Compute the exact AUC of each feature used as a score, in whichever direction is better.

    ``hits_are`` says whether hits tend to have 'higher' or 'lower' values; it is null if neither.
    """
    scores_df = df.selectExpr(
        "is_hit", f"posexplode({FEATURE_ARRAY}) AS (place, probability)"
    )
    return roc.compute_auc(scores_df, ["place"]).select(
        *to_aliased_columns(
            feature=f"{literal(MODEL_FEATURES)}[place]",
            auc="greatest(auc, 1 - auc)",
            hits_are=first_matching_key({"higher": "auc > 0.5", "lower": "auc < 0.5"}),
        )
    )
