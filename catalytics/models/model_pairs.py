"""Paired significance test for the difference between two models' AUCs (DeLong et al., 1988).

Each pair is evaluated on the cases both models scored, so shared sampling noise cancels out. No
model's scores are sorted in a single partition, and ties are handled without joining on the score.
"""

from pyspark.sql import DataFrame

from catalytics.functions.sql import inline_rows, to_column_map, to_aliased_columns
from catalytics.operators.grids import union_by_name
from catalytics.operators.ordered import running_totals
from catalytics.session import shuffle_partitions
from catalytics.sources.scratch import materialise

# Two-sided critical z-value at the 5% significance level.
CRITICAL_VALUE = 1.96

_PAIR = ["model_a", "model_b"]


def compare_pairs(scores: DataFrame) -> DataFrame:
    """Return both AUCs, ``gap_se`` and the ``winner`` for each pair of models with a shared case.

    A case is a labelled track; duplicate scores from one model are reduced to their maximum. The
    AUCs are null if a class is missing, and the standard error is null if a class has fewer than
    two cases. The winner is null unless the difference is significant.
    """
    aggregations = {
        "hits": "count_if(is_hit = 1)",
        "non_hits": "count_if(is_hit = 0)",
        **{
            f"auc_{side}": f"try_divide(sum(double(is_hit * right_{side})), sum(is_hit * rivals))"
            for side in "ab"
        },
        **{
            f"variance_{label}": f"var_samp(if(is_hit = {label}, difference, NULL))"
            for label in (0, 1)
        },
    }
    margin = f"{CRITICAL_VALUE}D * gap_se"
    return (
        _compute_placements(_join_shared_cases(scores))
        .withColumns(to_column_map(difference="try_divide(right_a - right_b, rivals)"))
        .groupBy(*_PAIR)
        .agg(*to_aliased_columns(**aggregations))
        .withColumns(
            to_column_map(gap_se="sqrt(variance_1 / hits + variance_0 / non_hits)")
        )
        .drop("variance_0", "variance_1")
        .withColumns(
            to_column_map(
                winner=f"CASE WHEN auc_a - auc_b > {margin} THEN model_a"
                f" WHEN auc_b - auc_a > {margin} THEN model_b END"
            )
        )
    )


def _join_shared_cases(scores: DataFrame) -> DataFrame:
    """Return one row per case and model pair that scored it, keeping each model's highest score."""
    return (
        scores.dropna(subset=["track_id", "is_hit", "probability"])
        .groupBy("track_id", "is_hit", "model_name")
        .agg(*to_aliased_columns(score="max(probability)"))
        .groupBy("track_id", "is_hit")
        .agg(
            *to_aliased_columns(
                models="sort_array(collect_list(struct(model_name, score)))"
            )
        )
        .selectExpr("*", "posexplode(models) AS (place, a)")
        .selectExpr("*", "explode(slice(models, place + 2, size(models))) AS b")
        .withColumns(to_column_map(model_a="a.model_name", model_b="b.model_name"))
    )


def _compute_placements(cases: DataFrame) -> DataFrame:
    """Compute each case's DeLong placement counts under both models.

    ``rivals`` counts the cases of the opposite class, and ``right_<side>`` those that form a
    concordant pair with this case. Both are doubled so that a tie can count as half. The first
    ranking's result is carried through the second, so no join key is needed to combine them.
    """
    # Use the partition id as a tiebreaker to spread large groups of equal scores and avoid skew.
    sort_columns = to_aliased_columns(
        score_a="a.score", score_b="b.score", task="spark_partition_id()"
    )
    cases = materialise(cases.select(*_PAIR, "is_hit", *sort_columns))
    ties = materialise(_count_ties(cases))
    return _rank_cases(
        materialise(_rank_cases(cases, ties, "a").drop("rivals")), ties, "b"
    )


def _count_ties(cases: DataFrame) -> DataFrame:
    """Count hits and non-hits by model pair, side and score, for scores tied across classes."""
    unpivot_expr = inline_rows(
        {"side": f"'{side}'", "score": f"score_{side}"} for side in "ab"
    )
    return (
        cases.selectExpr(*_PAIR, "is_hit", unpivot_expr)
        .groupBy(*_PAIR, "side", "score")
        .agg(
            *to_aliased_columns(
                hits="count_if(is_hit = 1)", non_hits="count_if(is_hit = 0)"
            )
        )
        .filter("hits > 0 AND non_hits > 0")
    )


def _rank_cases(cases: DataFrame, ties: DataFrame, side: str) -> DataFrame:
    """Replace one side's score column with the ``right_<side>`` and ``rivals`` counts.

    Non-hits sort first within a tie, which would count every tied pair as concordant. A correction
    row before the tie subtracts half of that count, and another after it restores the running totals.
    """
    correction_expr = inline_rows(
        [
            {"place": -1, "hits": "hits", "non_hits": "-non_hits"},
            {"place": 2, "hits": "-hits", "non_hits": "non_hits"},
        ]
    )
    corrections_df = ties.filter(f"side = '{side}'").selectExpr(
        *_PAIR, "score", correction_expr
    )
    weighted_df = cases.withColumnRenamed(f"score_{side}", "score").withColumns(
        to_column_map(place="is_hit", hits="2 * is_hit", non_hits="2 * (1 - is_hit)")
    )
    ranked_df = running_totals(
        union_by_name([weighted_df, corrections_df]),
        _PAIR,
        ["score", "place", "task"],
        ["hits", "non_hits"],
        tasks=shuffle_partitions(cases.sparkSession),
    )
    return ranked_df.filter("is_hit IS NOT NULL").selectExpr(
        *cases.drop(f"score_{side}").columns,
        f"if(is_hit = 1, running_non_hits, total_hits - running_hits) AS right_{side}",
        "double(if(is_hit = 1, total_non_hits, total_hits)) AS rivals",
    )
