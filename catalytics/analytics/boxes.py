"""Exact box plot statistics for hits and non-hits.

The statistics are computed in Spark, so the charting library receives only ten box summaries and
their outliers instead of every value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.functions.sql import (
    any_of,
    to_column_map,
    first_matching_key,
    literal,
    to_aliased_columns,
)
from catalytics.operators.grids import create_local_df
from catalytics.operators.quantiles import cumulative_value_counts, exact_quantiles

# Features plotted for each class, and the distance from the quartiles to the fences in IQRs.
BOX_PLOT_FEATURES = ("popularity", "danceability", "energy", "valence", "loudness")
IQR_MULTIPLIER = 1.5

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Boxes are keyed by class and index in BOX_PLOT_FEATURES: integers are much cheaper to group by.
_GROUP_KEYS = ["is_hit", "place"]
_FEATURE_NAME_EXPR = f"{literal(BOX_PLOT_FEATURES)}[place]"


class BoxPlots:
    """Box plot summary and outlier tables that share one precomputed value distribution.

    ``method`` selects the quantile interpolation method; see ``exact_quantiles``.
    """

    def __init__(self, tracks: DataFrame, method: str = "hazen"):
        self._tracks = tracks
        self._distribution = cumulative_value_counts(
            _unpivot_features(tracks), _GROUP_KEYS
        )
        fence_offset = f"{IQR_MULTIPLIER} * (q3 - q1)"
        box_stats = exact_quantiles(
            self._distribution, _GROUP_KEYS, QUARTILES, method
        ).withColumns(
            to_column_map(low=f"q1 - {fence_offset}", high=f"q3 + {fence_offset}")
        )
        # Safe to collect: two classes and five features give at most ten rows.
        self._boxes = box_stats.collect()
        self._box_fields = dict(box_stats.dtypes)

    def summary(self) -> DataFrame:
        """Return the count, quartiles, whiskers and outlier count per class and feature."""
        agg_exprs = {
            "whisker_low": "min(if(side IS NULL, value, NULL))",
            "whisker_high": "max(if(side IS NULL, value, NULL))",
            "outliers": "sum(if(side IS NULL, 0, copies))",
        }
        label_cols = to_aliased_columns(
            feature=_FEATURE_NAME_EXPR, title=f"initcap({_FEATURE_NAME_EXPR})"
        )
        return (
            self._with_side(self._distribution)
            .groupBy(*_GROUP_KEYS, "n", *QUARTILES)
            .agg(*to_aliased_columns(**agg_exprs))
            .select("is_hit", *label_cols, "n", *QUARTILES, *agg_exprs)
        )

    def outliers(self) -> DataFrame:
        """Return each outlier with its track ID. Values exactly on a fence are not outliers."""
        outlier_conditions = [
            f"is_hit = {box.is_hit} AND {BOX_PLOT_FEATURES[box.place]} {comparison} {literal(fence)}"
            for box in self._boxes
            for comparison, fence in (("<", box.low), (">", box.high))
        ]
        # Filter before unpivoting, since few tracks have any outliers.
        outlier_tracks = self._tracks.filter(
            f"track_id IS NOT NULL AND {any_of(outlier_conditions)}"
        )
        return (
            self._with_side(_unpivot_features(outlier_tracks))
            .filter("side IS NOT NULL")
            .selectExpr(
                "track_id",
                f"{_FEATURE_NAME_EXPR} AS feature",
                "is_hit",
                "value",
                "side",
            )
        )

    def _with_side(self, df: DataFrame) -> DataFrame:
        box_stats = create_local_df(df.sparkSession, self._boxes, self._box_fields)
        side_expr = first_matching_key({"low": "value < low", "high": "value > high"})
        return df.join(F.broadcast(box_stats), _GROUP_KEYS).withColumns(
            to_column_map(side=side_expr)
        )


def _unpivot_features(tracks: DataFrame) -> DataFrame:
    explode_expr = (
        f"posexplode(array({', '.join(BOX_PLOT_FEATURES)})) AS (place, value)"
    )
    return tracks.selectExpr("track_id", "is_hit", explode_expr)
