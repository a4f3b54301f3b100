"""Additive track aggregates (counts and sums). Means are derived from these and rounded last.

The output of ``tally`` can be rolled up to fewer keys. A job that needs several groupings can scan
the catalogue once, pre-aggregate by all their keys, and use that small result in place of tracks.
"""

from pyspark.sql import DataFrame

from catalytics.functions.sql import to_aliased_columns
from catalytics.schema import UNIT_FEATURES

_METRIC_COLUMNS = ("popularity", "is_hit", *UNIT_FEATURES)

# Spark prunes unused aggregates and their input columns.
_AGG_EXPRS = {
    "n_rows": "count(*)",
    "n_ids": "count(track_id)",
    **{f"n_{name}": f"count({name})" for name in _METRIC_COLUMNS},
    **{f"sum_{name}": f"sum({name})" for name in _METRIC_COLUMNS},
}


def tally(tracks: DataFrame, *keys: str) -> DataFrame:
    """Aggregate tracks by ``keys``, or roll up a finer-grained ``tally`` result.

    ``n_rows`` counts all tracks and ``n_ids`` those with a non-null ID. Popularity, the hit flag and
    each unit feature get a non-null count, ``n_<column>``, and a sum, ``sum_<column>``.
    """
    columns = tracks.columns
    rollup_exprs = {name: f"sum({name})" for name in _AGG_EXPRS if name in columns}
    return tracks.groupBy(*keys).agg(*to_aliased_columns(**rollup_exprs or _AGG_EXPRS))


def mean(column: str) -> str:
    """Build the SQL for a column's mean from ``tally`` output; null if all its values are null."""
    return f"try_divide(double(sum_{column}), n_{column})"


def means_half_up(scale: int, *columns: str) -> dict[str, str]:
    """Build ``avg_<column>`` expressions rounded half-up, as used by the business questions."""
    return {f"avg_{column}": f"round({mean(column)}, {scale})" for column in columns}


def means_half_even(scale: int, *columns: str) -> dict[str, str]:
    """Build ``avg_<column>`` expressions rounded half-even, as used by summaries and the dashboard."""
    return {f"avg_{column}": f"bround({mean(column)}, {scale})" for column in columns}


HIT_RATE = f"bround({mean('is_hit')}, 3)"
