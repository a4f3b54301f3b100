"""Row numbers, running totals and lagged values over groups of any size.

A plain window sends each group to one task. These operators instead range-partition the rows into
evenly sized slices, compute within each slice, and exchange only summary rows between slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.operators.ranking import Keys
from catalytics.sources.scratch import materialise

SLICE_COL = "_slice"
_CARRY_COL = "_carried"


def slice_by_range(
    frame: DataFrame, order: Keys, tasks: int | None = None
) -> DataFrame:
    """Range-partition a DataFrame into evenly sized slices, numbered in order by ``SLICE_COL``.

    Spark resamples the partition bounds each time it runs the plan. Materialise the result if
    more than one branch of a plan reads it.
    """
    partitioned_df = (
        frame.repartitionByRange(tasks, *order)
        if tasks
        else frame.repartitionByRange(*order)
    )
    return partitioned_df.withColumn(SLICE_COL, F.spark_partition_id())


def rows_before(by: Keys, order: Keys) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _slice_window(by: Keys, order: Keys) -> WindowSpec:
    return Window.partitionBy(*by, SLICE_COL).orderBy(
        F.desc_nulls_last(_CARRY_COL), *order
    )


def _apply_window_with_carry(
    sliced_df: DataFrame,
    carry_df: DataFrame,
    columns: Mapping[str, Column],
    tasks: int | None = None,
) -> DataFrame:
    """Prepend a carry row to each slice, compute the window columns, then drop the carry rows."""
    combined_df = sliced_df.unionByName(
        carry_df.withColumn(_CARRY_COL, F.lit(True)), allowMissingColumns=True
    )
    if tasks:
        combined_df = combined_df.repartition(tasks, SLICE_COL)
    return (
        combined_df.withColumns(dict(columns))
        .filter(f"{_CARRY_COL} IS NULL")
        .drop(_CARRY_COL, SLICE_COL)
    )


def number_rows(frame: DataFrame, order: Keys) -> DataFrame:
    """Add a 1-based row number, ``position``, under a total order. The rows are shuffled once."""
    id_cols = to_column_map(
        _task="spark_partition_id()", _counter="monotonically_increasing_id()"
    )
    indexed_df = materialise(frame.orderBy(*order).withColumns(id_cols))
    # One row per shuffle partition, regardless of input size.
    offsets_df = (
        indexed_df.groupBy("_task")
        .agg(*to_aliased_columns(size="count(*)", highest="max(_counter)"))
        .selectExpr("_task", "sum(size) OVER (ORDER BY _task) - highest AS _shift")
    )
    return indexed_df.join(F.broadcast(offsets_df), "_task").selectExpr(
        *frame.columns, "_counter + _shift AS position"
    )


def running_totals(
    frame: DataFrame,
    by: Sequence[str],
    order: Keys,
    amounts: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<amount>`` and the group sum ``total_<amount>``.

    Spark sizes partitions by compressed bytes. Set ``tasks`` explicitly for highly compressible
    data, which would otherwise leave each task with too many rows to sort.
    """
    sliced_df = materialise(slice_by_range(frame, [*by, *order], tasks))
    preceding_window = rows_before(by, [SLICE_COL])
    group_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        sliced_df.groupBy(*by, SLICE_COL)
        .agg(*to_aliased_columns(**{amount: f"sum({amount})" for amount in amounts}))
        .withColumns(
            {f"total_{amount}": F.sum(amount).over(group_window) for amount in amounts}
            | {amount: F.sum(amount).over(preceding_window) for amount in amounts}
        )
    )
    running_window = _slice_window(by, order).rowsBetween(Window.unboundedPreceding, 0)
    running_cols = {
        f"running_{amount}": F.sum(amount).over(running_window) for amount in amounts
    }
    total_cols = {
        f"total_{amount}": F.first(f"total_{amount}").over(running_window)
        for amount in amounts
    }
    return _apply_window_with_carry(
        sliced_df, carry_df, running_cols | total_cols, tasks
    )


def with_previous(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``, lagged by one row within each group; null for the first row."""
    sliced_df = materialise(slice_by_range(frame, [*by, *order]))
    # Only a slice's last group can continue into the next, so one carry row per slice is enough.
    carry_df = (
        sliced_df.groupBy(SLICE_COL)
        .agg(F.max(F.struct(*dict.fromkeys([*by, *order, *columns]))).alias("ending"))
        .selectExpr(
            f"lead({SLICE_COL}) OVER (ORDER BY {SLICE_COL}) AS {SLICE_COL}", "ending.*"
        )
    )
    window = _slice_window(by, order)
    lag_cols = {f"previous_{column}": F.lag(column).over(window) for column in columns}
    return _apply_window_with_carry(sliced_df, carry_df, lag_cols)
