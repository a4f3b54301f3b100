"""Pearson correlations over pairwise complete observations.

Spark's ``corr`` raises on a constant column in ANSI mode, and rounding error can give such a column
a tiny variance. Here the correlation is null unless both columns have multiple distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from catalytics.functions.numbers import clip
from catalytics.functions.sql import to_column_map, literal, to_aliased_columns
from catalytics.operators.grids import fill_missing_bins


def _pearson_expr(
    covariance: str, variance_a: str, variance_b: str, both_vary: str
) -> str:
    ratio = f"try_divide({covariance}, sqrt({variance_a} * {variance_b}))"
    return f"if({both_vary}, {clip(ratio, -1, 1)}, NULL)"


def correlation_expr(a: str, b: str) -> str:
    """Build a correlation aggregate for two non-null columns; null if either is constant."""
    both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
    return _pearson_expr(
        f"covar_pop({a}, {b})", f"var_pop({a})", f"var_pop({b})", both_vary
    )


def _moments_by_null_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and arrays of min, max, sum and sum of products per null pattern.

    Values are shifted by those of one complete row to avoid catastrophic cancellation.
    """
    offsets = df.select(*columns).dropna().first() or [0] * len(columns)
    indices = range(len(columns))
    shifted_df = df.selectExpr(
        *(
            f"{name} - {literal(float(offsets[i]))} AS x{i}"
            for i, name in enumerate(columns)
        )
    )
    pattern = " | ".join(f"nvl2(x{i}, {1 << i}L, 0L)" for i in indices)
    moments = {
        "lows": [f"min(x{i})" for i in indices],
        "highs": [f"max(x{i})" for i in indices],
        "sums": [f"sum(x{i})" for i in indices],
        "products": [
            f"sum(x{min(i, j)} * x{max(i, j)})" for i in indices for j in indices
        ],
    }
    arrays = {name: f"array({', '.join(terms)})" for name, terms in moments.items()}
    return shifted_df.groupBy(*to_aliased_columns(pattern=pattern)).agg(
        *to_aliased_columns(size="count(*)", **arrays)
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_rows`` and ``r`` per ordered pair (``column_a``, ``column_b``) in one pass.

    Counts and sums are aggregated by null pattern and shared across pairs, so each row costs one
    multiplication per pair. Each pair then sums the patterns in which both columns are non-null.
    """
    num_cols, names = len(columns), literal(columns)
    index_a = f"int(bin DIV {num_cols})"
    index_b = f"bin % {num_cols}"

    def comoment(i: str, j: str) -> str:
        return f"(sum(products[{i} * {num_cols} + {j}]) - sum(sums[{i}]) * sum(sums[{j}]) / sum(size))"

    both_vary = " AND ".join(
        f"min(lows[{i}]) < max(highs[{i}]) AND {comoment(i, i)} > 0" for i in ("a", "b")
    )
    r = _pearson_expr(
        comoment("a", "b"), comoment("a", "a"), comoment("b", "b"), both_vary
    )
    correlations_df = (
        _moments_by_null_pattern(df, columns)
        .selectExpr("*", f"explode(sequence(0, {num_cols * num_cols - 1})) AS bin")
        .withColumns(to_column_map(a=index_a, b=index_b))
        .filter("sums[a] IS NOT NULL AND sums[b] IS NOT NULL")
        .groupBy("bin")
        .agg(*to_aliased_columns(pair_rows="sum(size)", r=r))
    )
    return fill_missing_bins(
        correlations_df, [], num_cols * num_cols, ["pair_rows"]
    ).select(
        *to_aliased_columns(
            column_a=f"{names}[{index_a}]", column_b=f"{names}[{index_b}]"
        ),
        "pair_rows",
        "r",
    )
