"""Ridge regression of popularity on audio features, with genre fixed effects.

Genre intercepts are unpenalised, so the coefficients depend only on within-genre variation. Fitting
needs one table of per-genre sums and one system of 14 equations, regardless of the number of genres.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from catalytics.functions.sql import to_column_map, literal, to_aliased_columns
from catalytics.models.features import Scaler
from catalytics.operators.grids import create_local_df
from catalytics.schema import MODEL_FEATURES
from catalytics.sources.scratch import materialise

TERM_FIELDS = {
    "kind": "string",
    "term": "string",
    "total_tracks": "bigint",
    "value": "double",
}

# Indices of the standardised features, followed by popularity.
_VARIABLE_INDICES = range(len(MODEL_FEATURES) + 1)


def fit_popularity_regression(tracks: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit on tracks with complete features and return the model terms. Empty input gives no rows.

    Rows of kind 'feature' hold the standardised features' coefficients, and 'genre' rows hold the
    genre intercepts. These minimise the squared errors plus ``penalty`` times the squared
    coefficients. The 'rmse' rows hold the errors of the overall mean, the genre mean and the model.
    """
    spark = tracks.sparkSession
    scaler = Scaler.fit(tracks)
    if not scaler.rows:
        return create_local_df(spark, [], TERM_FIELDS)
    moments_df = materialise(_moments_by_genre(tracks, scaler))
    within_scatter, between_ss = _compute_scatter(moments_df)
    xtx = within_scatter[:-1, :-1]
    xty = within_scatter[:-1, -1]
    within_ss = within_scatter[-1, -1]
    coefs = np.linalg.solve(xtx + penalty * np.eye(len(xtx)), xty)
    squared_errors = {
        "overall_mean": within_ss + between_ss,
        "genre_mean": within_ss,
        "model": within_ss - 2 * coefs @ xty + coefs @ xtx @ coefs,
    }
    terms = [
        ("feature", name, scaler.rows, coef)
        for name, coef in zip(MODEL_FEATURES, coefs.tolist())
    ]
    for name, sse in squared_errors.items():
        terms.append(("rmse", name, scaler.rows, math.sqrt(max(sse, 0) / scaler.rows)))
    feature_effect_expr = " + ".join(
        f"{literal(coef)} * sums[{i}]" for i, coef in enumerate(coefs.tolist())
    )
    intercept_expr = f"(sums[{_VARIABLE_INDICES[-1]}] - ({feature_effect_expr})) / size"
    intercepts_df = moments_df.selectExpr(
        "'genre'", "track_genre", "size", intercept_expr
    )
    return create_local_df(spark, terms, TERM_FIELDS).union(intercepts_df)


def _moments_by_genre(tracks: DataFrame, scaler: Scaler) -> DataFrame:
    scaled_df = tracks.withColumns(
        to_column_map(x=f"{scaler.scaled_array()} || array(double(popularity))")
    )
    product_exprs = (
        f"sum(x{min(i, j)} * x{max(i, j)})"
        for i in _VARIABLE_INDICES
        for j in _VARIABLE_INDICES
    )
    aggregations = to_aliased_columns(
        size="count(*)",
        sums=f"array({', '.join(f'sum(x{i})' for i in _VARIABLE_INDICES)})",
        products=f"array({', '.join(product_exprs)})",
    )
    flattened_df = scaled_df.selectExpr(
        "track_genre", *(f"x[{i}] AS x{i}" for i in _VARIABLE_INDICES)
    )
    return flattened_df.groupBy("track_genre").agg(*aggregations)


def _compute_scatter(moments_df: DataFrame) -> tuple[np.ndarray, float]:
    """Return the within-genre scatter matrix and the between-genre sum of squares of popularity."""
    num_variables = len(_VARIABLE_INDICES)
    scatter_df = (
        moments_df.selectExpr("size", "sums", "posexplode(products) AS (cell, product)")
        .withColumns(
            to_column_map(
                a=f"sums[int(cell DIV {num_variables})]",
                b=f"sums[cell % {num_variables}]",
            )
        )
        .groupBy("cell")
        .agg(
            *to_aliased_columns(
                within="sum(product - a * b / size)",
                between="sum(a * b / size) - sum(a) * sum(b) / sum(size)",
            )
        )
    )
    _, within_scatter, between_scatter = zip(*sorted(scatter_df.collect()))
    return (
        np.reshape(within_scatter, (num_variables, num_variables)),
        between_scatter[-1],
    )
