"""Helpers for applying micro-batches incrementally, without rescanning earlier rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.operators.grids import union_by_name
from catalytics.sources.tables import Table


def deduplicate_messages(stream: DataFrame) -> DataFrame:
    """Deduplicate messages by ``feed_id``, emitting each in the first batch that contains it.

    Streaming ``dropDuplicates`` shuffles all duplicates of a message to one task. To limit skew,
    deduplicate per input partition first and then globally.
    """
    with_partition_id = stream.withColumns(to_column_map(_task="spark_partition_id()"))
    return (
        with_partition_id.dropDuplicates(["feed_id", "_task"])
        .drop("_task")
        .dropDuplicates(["feed_id"])
    )


@dataclass(frozen=True)
class RunningTotals:
    """A small persisted table of sums by ``key``, updated with each batch's deltas.

    A group is dropped when its ``size`` column returns to 0. ``derived`` columns are computed from
    the sums and stored with them; all other columns of the table are summed.
    """

    table: Table
    key: str
    size: str
    derived: Mapping[str, str] = field(default_factory=dict)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas`` to the totals, idempotently per ``batch_id``. Missing values count as 0."""
        sums = {
            name: f"CAST(coalesce(sum({name}), 0) AS {data_type})"
            for name, data_type in self.table.fields.items()
            if name not in (self.key, *self.derived)
        }
        totals = (
            union_by_name([self.table.read(self.table.live(before=batch_id)), deltas])
            .groupBy(self.key)
            .agg(*to_aliased_columns(**sums))
            .filter(f"{self.size} > 0")
            .withColumns(to_column_map(**self.derived))
        )
        self.table.replace(totals, batch_id)

    def read(self) -> DataFrame:
        """Return the current totals, which are empty before the first batch."""
        return self.table.read(self.table.live())
