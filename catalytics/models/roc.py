"""ROC curve and AUC for evaluating how well scores rank hits above non-hits.

All functions take rows with non-null ``is_hit`` and ``probability``, plus the grouping columns
``by``. No group is ever sorted in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.operators.ordered import (
    SLICE_COL,
    rows_before,
    running_totals,
    slice_by_range,
)
from catalytics.operators.sketching import aggregate_in_two_stages

_CLASS_SIZES = {"hits": "count_if(is_hit = 1)", "non_hits": "count_if(is_hit = 0)"}


def _aggregate_by_score(
    scores: DataFrame, by: Sequence[str], **counts: str
) -> DataFrame:
    return scores.groupBy(*by, "probability").agg(
        *to_aliased_columns(**_CLASS_SIZES, **counts)
    )


def _steps(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC segment per distinct score, starting at ``tail`` and ending at ``head``."""
    end_point = (
        "struct(running_points AS point, probability AS threshold,"
        " running_non_hits / total_non_hits AS fpr, running_hits / total_hits AS tpr)"
    )
    start_point = (
        "struct(running_points - 1 AS point, double(NULL) AS threshold,"
        " (running_non_hits - non_hits) / total_non_hits AS fpr,"
        " (running_hits - hits) / total_hits AS tpr)"
    )
    counts = _aggregate_by_score(scores, by).withColumns(to_column_map(points="1L"))
    return (
        running_totals(counts, by, [F.desc("probability")], ["points", *_CLASS_SIZES])
        .filter("total_hits > 0 AND total_non_hits > 0")
        .select(
            *by,
            *to_aliased_columns(
                tail=start_point, head=end_point, steepness="hits / (hits + non_hits)"
            ),
        )
    )


def curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC curve: ``point`` 0 at the origin, then one per distinct score, descending.

    Groups with only one class produce no rows.
    """
    points = "if(tail.point = 0, array(tail, head), array(head))"
    return _steps(scores, by).selectExpr(*by, f"inline({points})")


def corners(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC ``curve`` without collinear intermediate points, preserving its shape."""
    return (
        _steps(scores, by)
        .selectExpr(*by, "steepness", "inline(array(tail, head))")
        .groupBy(*by, "point", "fpr", "tpr")
        .agg(
            *to_aliased_columns(
                threshold="max(threshold)",
                is_straight="count(*) = 2 AND min(steepness) = max(steepness)",
            )
        )
        .filter("NOT is_straight")
        .select(*by, "point", "threshold", "fpr", "tpr")
    )


def _merge_ranges(ranges_df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Merge each group's disjoint score ranges into one.

    ``wins`` counts the concordant pairs in a range, where the hit scores above the non-hit. Merging
    also adds a concordant pair for each hit with each non-hit in a lower range.
    """
    sum_cols = [name for name in ranges_df.columns if name not in (*by, order_col)]
    totals = {name: f"sum({name})" for name in sum_cols}
    return (
        ranges_df.withColumn(
            "beaten", F.sum("non_hits").over(rows_before(by, [order_col]))
        )
        .groupBy(*by)
        .agg(
            *to_aliased_columns(
                **totals | {"wins": "sum(wins + double(hits) * coalesce(beaten, 0))"}
            )
        )
    )


def _with_tie_credit(score_counts_df: DataFrame) -> DataFrame:
    return score_counts_df.withColumns(
        to_column_map(wins="double(hits) * non_hits / 2")
    )


def _with_auc(merged_df: DataFrame) -> DataFrame:
    return merged_df.withColumns(
        to_column_map(auc="try_divide(wins, double(hits) * non_hits)")
    ).drop("wins")


def compute_auc(scores: DataFrame, by: Sequence[str], **counts: str) -> DataFrame:
    """Compute ``hits``, ``non_hits``, the exact ``auc`` and any additional ``counts`` per group.

    AUC is the fraction of (hit, non-hit) pairs ranked correctly, with ties counting as half. It is
    null if either class is missing.
    """
    sliced_df = slice_by_range(
        _with_tie_credit(_aggregate_by_score(scores, by, **counts)),
        [*by, "probability"],
    )
    return _with_auc(
        _merge_ranges(
            _merge_ranges(sliced_df, [*by, SLICE_COL], "probability"), by, SLICE_COL
        )
    )


def compute_approx_auc(
    scores: DataFrame, by: Sequence[str], max_error: float = 0.001
) -> DataFrame:
    """Compute exact class sizes and ``approx_auc`` per group in one scan, without ranking rows.

    Each class is approximated by evenly spaced quantiles from a KLL sketch. For any score
    distribution, the rank error is at most half the quantile spacing plus the sketch error, and
    each of the two classes contributes at most that much to the AUC error.
    """
    # This sketch size keeps the KLL rank error below a quarter of max_error.
    num_quantiles = math.ceil(2 / max_error)
    sketch_size = math.ceil(16 / max_error)
    ranks = ", ".join(f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles))
    measures = {
        "size": ("count(*)", "sum"),
        "sketch": (
            f"kll_sketch_agg_double(probability, {sketch_size})",
            "kll_merge_agg_double",
        ),
    }
    quantiles_expr = f"kll_sketch_get_quantile_double(sketch, array({ranks}))"
    quantiles_df = aggregate_in_two_stages(
        scores, [*by, "is_hit"], measures
    ).selectExpr(
        *by, "is_hit", "size", f"posexplode({quantiles_expr}) AS (step, probability)"
    )
    class_sizes = {
        f"class_{c}": f"sum(if(step = 0 AND is_hit = {c}, size, 0))" for c in (0, 1)
    }
    merged_df = _merge_ranges(
        _with_tie_credit(_aggregate_by_score(quantiles_df, by, **class_sizes)),
        by,
        "probability",
    )
    measures = to_aliased_columns(hits="class_1", non_hits="class_0", approx_auc="auc")
    return _with_auc(merged_df).select(*by, *measures)
