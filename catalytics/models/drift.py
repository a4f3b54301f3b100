"""Measure drift in the hit models' inputs between two sets of tracks."""

from pyspark.sql import DataFrame

from catalytics.functions.sql import literal, to_aliased_columns
from catalytics.operators.grids import fill_missing_bins, union_by_name
from catalytics.operators.ordered import running_totals
from catalytics.schema import MODEL_FEATURES

DRIFT_COLUMNS = ("popularity", *MODEL_FEATURES)

_SIDES = ("old", "new")


def drift_report(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Report each column's non-null count, null count and mean per dataset, and its exact drift.

    ``distance`` is the Kolmogorov-Smirnov statistic: the maximum difference between the two
    empirical CDFs. ``at_value`` is the lowest value where it occurs, found with integer arithmetic
    to avoid rounding error. Both are null if either dataset has no non-null values.

    Each dataset is scanned once, and each column's distinct values are ranked across many tasks.
    """
    unpivot_expr = (
        f"posexplode(array({', '.join(f'double({name})' for name in DRIFT_COLUMNS)}))"
    )
    values_df = union_by_name(
        df.selectExpr(f"'{side}' AS side", f"{unpivot_expr} AS (bin, value)")
        for side, df in zip(_SIDES, (old_df, new_df))
    )
    frequency_exprs = {}
    count_exprs = {}
    mean_exprs = {}
    for side in _SIDES:
        frequency_exprs[side] = f"count_if(side = '{side}' AND value IS NOT NULL)"
        frequency_exprs[f"{side}_nulls"] = (
            f"count_if(side = '{side}' AND value IS NULL)"
        )
        count_exprs[f"{side}_values"] = f"sum({side})"
        mean_exprs[f"{side}_mean"] = f"try_divide(sum(value * {side}), sum({side}))"
    count_exprs |= {f"{side}_missing": f"sum({side}_nulls)" for side in _SIDES}

    def decimal_product(a: str, b: str) -> str:
        return f"CAST({a} AS decimal(18)) * CAST({b} AS decimal(18))"

    scaled_cdf_diff = f"abs({decimal_product('running_old', 'total_new')} - {decimal_product('running_new', 'total_old')})"
    valid_filter = (
        "FILTER (WHERE value IS NOT NULL AND total_old > 0 AND total_new > 0)"
    )
    ks_exprs = {
        "distance": f"max(try_divide(double({scaled_cdf_diff}), double(total_old) * total_new)) {valid_filter}",
        "at_value": f"min_by(value, struct(-{scaled_cdf_diff}, value)) {valid_filter}",
    }
    frequencies_df = values_df.groupBy("bin", "value").agg(
        *to_aliased_columns(**frequency_exprs)
    )
    metrics_df = (
        running_totals(frequencies_df, ["bin"], ["value"], _SIDES)
        .groupBy("bin")
        .agg(*to_aliased_columns(**count_exprs, **mean_exprs, **ks_exprs))
    )
    return fill_missing_bins(
        metrics_df, [], len(DRIFT_COLUMNS), list(count_exprs)
    ).selectExpr(
        f"{literal(DRIFT_COLUMNS)}[bin] AS column_name",
        *count_exprs,
        *mean_exprs,
        *ks_exprs,
    )
