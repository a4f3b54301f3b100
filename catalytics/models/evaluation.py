"""Evaluation reports for a score log with ``model_name``, ``is_hit`` and ``probability`` columns.

Rows with a null label or probability are skipped. Results are not rounded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from catalytics.functions.numbers import divide_or_zero, unit_bin
from catalytics.functions.sql import (
    inline_rows,
    to_column_map,
    literal,
    to_aliased_columns,
)
from catalytics.models import roc
from catalytics.operators.grids import fill_missing_bins, create_local_df

# A hit is predicted only when the probability is strictly greater than this threshold.
THRESHOLD = 0.5
PREDICTION_EXPR = f"int(probability > {THRESHOLD})"

RANDOM_BASELINE_NAME = "Random Classifier"

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_CONFUSION_COUNT_EXPRS = {
    cell: f"count_if(is_hit = {actual} AND {PREDICTION_EXPR} = {predicted})"
    for cell, (actual, predicted) in CONFUSION_CELLS.items()
}
_TOTAL_COUNT_EXPR = "(tn + fp + fn + tp)"


def _class_metric_exprs(correct: str, claimed: str, missed: str) -> dict[str, str]:
    return {
        "precision": divide_or_zero(correct, f"{correct} + {claimed}"),
        "recall": divide_or_zero(correct, f"{correct} + {missed}"),
        "f1": divide_or_zero(f"2 * {correct}", f"2 * {correct} + {claimed} + {missed}"),
    }


_NON_HIT_METRICS = _class_metric_exprs("tn", claimed="fn", missed="fp")
_HIT_METRICS = _class_metric_exprs("tp", claimed="fp", missed="fn")


def _average_metric_exprs(non_hit_weight: str, hit_weight: str) -> dict[str, str]:
    return {
        name: divide_or_zero(
            f"{_NON_HIT_METRICS[name]} * {non_hit_weight} + {hit_metric} * {hit_weight}",
            f"{non_hit_weight} + {hit_weight}",
        )
        for name, hit_metric in _HIT_METRICS.items()
    }


_WEIGHTED_METRICS = _average_metric_exprs("(tn + fp)", "(tp + fn)")


def with_prediction(df: DataFrame, probability_expr: str) -> DataFrame:
    """Add the model's hit ``probability`` and the resulting ``predicted`` class."""
    return df.withColumns(to_column_map(probability=probability_expr)).withColumns(
        to_column_map(predicted=PREDICTION_EXPR)
    )


def _filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.filter("is_hit IS NOT NULL AND probability IS NOT NULL")


def _compute_confusion_counts(scores_df: DataFrame) -> DataFrame:
    return (
        _filter_valid_scores(scores_df)
        .groupBy("model_name")
        .agg(*to_aliased_columns(**_CONFUSION_COUNT_EXPRS))
    )


def compute_metrics(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, exact AUC and hit recall per group in a single pass.

    ``precision``, ``recall`` and ``f1`` are averaged over both classes, weighted by support.
    """
    return roc.compute_auc(
        _filter_valid_scores(scores_df), group_cols, **_CONFUSION_COUNT_EXPRS
    ).withColumns(
        to_column_map(
            scored_rows=_TOTAL_COUNT_EXPR,
            accuracy=f"(tn + tp) / {_TOTAL_COUNT_EXPR}",
            hit_recall="try_divide(tp, hits)",
            **_WEIGHTED_METRICS,
        )
    )


def compare_model_metrics(scores_df: DataFrame) -> DataFrame:
    """Return one row of summary metrics per model."""
    return compute_metrics(scores_df, ["model_name"]).select(
        "model_name", "scored_rows", "hits", "accuracy", "auc", *_WEIGHTED_METRICS
    )


def compute_metrics_by_genre(scores_df: DataFrame) -> DataFrame:
    """Compute metrics per model and genre. Rows with a null genre form their own group."""
    group_cols = ["model_name", "track_genre"]
    return compute_metrics(scores_df, group_cols).select(
        *group_cols, "scored_rows", "hits", "accuracy", "hit_recall", "auc"
    )


def approximate_auc(scores_df: DataFrame, max_error: float = 0.001) -> DataFrame:
    """Estimate each model's ROC AUC to within ``max_error``, for logs too large to rank."""
    return roc.compute_approx_auc(
        _filter_valid_scores(scores_df), ["model_name"], max_error
    )


def confusion_matrix(scores_df: DataFrame) -> DataFrame:
    """Return all four confusion matrix cells per model, including those with a zero count."""
    cells_expr = inline_rows(
        {"actual": actual, "predicted": predicted, "total_rows": cell}
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return _compute_confusion_counts(scores_df).selectExpr("model_name", cells_expr)


def classification_report(scores_df: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, with macro and weighted averages."""
    return build_report_rows(_compute_confusion_counts(scores_df)).select(
        "model_name", "line", *_HIT_METRICS, "support"
    )


def build_report_rows(confusion_df: DataFrame) -> DataFrame:
    """Expand each row of confusion counts into four rows of metrics and their underlying counts."""
    count_cols = ("support", "predicted_rows", "correct_rows")
    overall_counts = (_TOTAL_COUNT_EXPR, _TOTAL_COUNT_EXPR, "tn + tp")
    report_rows_expr = inline_rows(
        {"line": literal(label), **metric_exprs, **dict(zip(count_cols, count_exprs))}
        for label, metric_exprs, count_exprs in (
            ("0", _NON_HIT_METRICS, ("tn + fp", "tn + fn", "tn")),
            ("1", _HIT_METRICS, ("tp + fn", "tp + fp", "tp")),
            ("macro avg", _average_metric_exprs("1", "1"), overall_counts),
            ("weighted avg", _WEIGHTED_METRICS, overall_counts),
        )
    )
    return confusion_df.drop(*_HIT_METRICS).selectExpr("*", report_rows_expr)


def roc_curves(scores_df: DataFrame, corners_only: bool = False) -> DataFrame:
    """Return each model's exact ROC curve, or only its corners, plus the random baseline."""
    curve_fn = roc.corners if corners_only else roc.curve
    curves_df = curve_fn(_filter_valid_scores(scores_df), ["model_name"]).selectExpr(
        "model_name", "false AS is_chance", "point", "threshold", "fpr", "tpr"
    )
    baseline_rows = [
        (RANDOM_BASELINE_NAME, True, point, None, point, point) for point in (0, 1)
    ]
    return curves_df.union(
        create_local_df(scores_df.sparkSession, baseline_rows, dict(curves_df.dtypes))
    )


def threshold_sweep(scores_df: DataFrame, n_steps: int = 20) -> DataFrame:
    """Compute hit precision, recall and F1 at evenly spaced thresholds and flag the best F1.

    Each row is counted once, in the bin of the lowest threshold at or above its probability.
    """
    nearest_step = f"rint(probability * {n_steps})"
    bin_expr = f"int({nearest_step}) + int(probability > {nearest_step} / {n_steps})"
    binned_df = (
        _filter_valid_scores(scores_df)
        .groupBy("model_name", *to_aliased_columns(bin=bin_expr))
        .agg(
            *to_aliased_columns(
                hits="count_if(is_hit = 1)", non_hits="count_if(is_hit = 0)"
            )
        )
    )
    model_window = "PARTITION BY model_name"
    return (
        fill_missing_bins(binned_df, ["model_name"], n_steps + 1, ["hits", "non_hits"])
        .withColumns(
            to_column_map(
                fn=f"sum(hits) OVER ({model_window} ORDER BY bin)",
                tn=f"sum(non_hits) OVER ({model_window} ORDER BY bin)",
            )
        )
        .selectExpr(
            "model_name",
            "bin AS step",
            f"bin / {n_steps} AS threshold",
            f"sum(hits) OVER ({model_window}) - fn AS tp",
            f"sum(non_hits) OVER ({model_window}) - tn AS fp",
            "fn",
            "tn",
        )
        .withColumns(to_column_map(**_HIT_METRICS))
        .withColumns(
            to_column_map(
                is_best=f"row_number() OVER ({model_window} ORDER BY f1 DESC, step) = 1"
            )
        )
    )


def calibration(scores_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed hit rate in equal-width bins."""
    aggregations = to_aliased_columns(
        total_rows="count(*)",
        hits="sum(is_hit)",
        mean_probability="avg(probability)",
        hit_rate="avg(is_hit)",
    )
    grouped = _filter_valid_scores(scores_df).groupBy(
        "model_name", *to_aliased_columns(bin=unit_bin("probability", n_bins))
    )
    return fill_missing_bins(
        grouped.agg(*aggregations), ["model_name"], n_bins, ["total_rows", "hits"]
    )
