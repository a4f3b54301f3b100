"""Two-stage aggregation that keeps sketch merges small on large inputs.

Each task emits one sketch per group, and a plain aggregate merges a group's sketches in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from catalytics.functions.sql import to_column_map, to_aliased_columns

_MERGE_GROUPS = 256


def aggregate_in_two_stages(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate within groups of partitions, then merge the partial results.

    Each measure pairs an aggregate expression with the name of its merge function.
    """
    return (
        df.withColumns(
            to_column_map(_merge_group=f"spark_partition_id() % {_MERGE_GROUPS}")
        )
        .groupBy(*by, "_merge_group")
        .agg(
            *to_aliased_columns(
                **{name: agg_expr for name, (agg_expr, _) in measures.items()}
            )
        )
        # Some merge functions fail on empty input. A constant key makes it produce no groups.
        .groupBy(*by, *to_aliased_columns(_all="true"))
        .agg(
            *to_aliased_columns(
                **{
                    name: f"{merge_func}({name})"
                    for name, (_, merge_func) in measures.items()
                }
            )
        )
        .drop("_all")
    )
