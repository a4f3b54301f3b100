"""Exact quantiles for groups too large to fit in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from catalytics.functions.sql import literal, to_aliased_columns
from catalytics.operators.ordered import running_totals

# 1-based position of the p-quantile among n sorted values. Fractional positions are interpolated.
POSITION_FORMULAS = {"hazen": "{n} * {p} + 0.5", "linear": "({n} - 1) * {p} + 1"}


def cumulative_value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each distinct non-null ``value`` per group as ``copies``, with running and group totals."""
    counts_df = (
        df.filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(*to_aliased_columns(copies="count(*)"))
    )
    return running_totals(counts_df, by, ["value"], ["copies"])


def exact_quantiles(
    counts_df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    method: str = "hazen",
) -> DataFrame:
    """Compute each group's size ``n`` and named quantiles from ``cumulative_value_counts`` output.

    ``method`` is a key of ``POSITION_FORMULAS``. Spark's built-in ``percentile`` uses the linear
    method, but collects all distinct values of a group in one buffer.
    """

    def value_at(rank: str) -> str:
        return f"min(if(running_copies >= {rank}, value, NULL))"

    def quantile_expr(probability: float) -> str:
        position = POSITION_FORMULAS[method].format(
            n="total_copies", p=literal(probability)
        )
        clamped_position = f"least(greatest({position}, 1), total_copies)"
        lower = value_at(f"floor({clamped_position})")
        upper = value_at(f"ceil({clamped_position})")
        return f"{lower} + ({upper} - {lower}) * max({clamped_position} % 1)"

    measures = {
        name: quantile_expr(probability) for name, probability in quantiles.items()
    }
    return counts_df.groupBy(*by).agg(
        *to_aliased_columns(n="max(total_copies)", **measures)
    )
