"""Helpers for fixed-shape DataFrames: literal rows, dense bins and single-row summaries."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from catalytics.functions.sql import literal_list, to_aliased_columns


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small local relation, which has size statistics and needs no Python worker."""
    values = ", ".join(
        f"({literal_list(row)})" for row in rows or [[None] * len(schema)]
    )
    casts = ", ".join(
        f"CAST(col{i} AS {data_type}) AS `{name}`"
        for i, (name, data_type) in enumerate(schema.items(), 1)
    )
    return spark.sql(f"SELECT {casts} FROM VALUES {values} LIMIT {len(rows)}")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into a single row."""
    union_df = union_by_name(dfs)
    return union_df.agg(
        *to_aliased_columns(**{name: f"max({name})" for name in union_df.columns})
    )


def fill_missing_bins(
    binned_df: DataFrame, by: Sequence[str], num_bins: int, count_cols: Sequence[str]
) -> DataFrame:
    """Given one row per group and ``bin``, add any missing bins from 0 to ``num_bins - 1``.

    Added rows have 0 in ``count_cols`` and null elsewhere. If ``by`` is empty, all bins are
    returned even for empty input.
    """
    value_cols = [name for name in binned_df.columns if name not in (*by, "bin")]
    bin_map_expr = (
        f"map_from_entries(collect_list(struct(bin, struct({', '.join(value_cols)}))))"
    )
    fill_exprs = (
        f"coalesce(try_element_at(found, bin).{name}, {0 if name in count_cols else 'NULL'}) AS {name}"
        for name in value_cols
    )
    return (
        binned_df.groupBy(*by)
        .agg(*to_aliased_columns(found=bin_map_expr))
        .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin")
        .selectExpr(*by, "bin", *fill_exprs)
    )
