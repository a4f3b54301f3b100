"""A keyed table whose upsert cost scales with the size of the change, not of the table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from catalytics.functions.sql import to_column_map
from catalytics.operators.joins import join_null_safe
from catalytics.sources import files
from catalytics.sources.tables import Table
from catalytics.sources.versions import Commit

# Number of updates between compaction checks. Updates are compacted only once they are at least as
# large as the last snapshot, so the amortised cost of compaction is bounded by that of the writes.
COMPACT_AFTER = 32


class KeyedTable:
    """A merge-on-read table: updates are appended, and reads return each key's latest rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str],
        key: str,
        partition_by: Sequence[str] = (),
    ):
        self.columns = list(fields)
        self.key = key
        log_fields = {**fields, "_update": "bigint", "_present": "boolean"}
        self.log = Table(spark, path, log_fields, partition_by)

    def upsert(
        self, rows: DataFrame, number: int | None = None, present: str = "true"
    ) -> DataFrame:
        """Upsert ``rows`` by key. Idempotent per commit ``number``.

        A row that fails the ``present`` condition is a tombstone that deletes its key's earlier
        rows. Returns the update as written, with ``sign`` -1 for tombstones and 1 otherwise.
        """
        if number is None:
            number = self.log.next_number()
        if number % COMPACT_AFTER == 0:
            self._compact(self.log.live(before=number))
        update_df = rows.selectExpr(
            *self.columns, f"{number}L AS _update", f"{present} AS _present"
        )
        written_df = self.log.append(update_df, number)
        return written_df.selectExpr(*self.columns, "if(_present, 1, -1) AS sign")

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first update."""
        return self._state(self.log.live()).select(self.columns)

    def _compact(self, commits: Sequence[Commit]) -> None:
        sizes = [files.count_bytes(self.log.spark, commit.folder) for commit in commits]
        if len(sizes) > 1 and sum(sizes[1:]) >= sizes[0]:
            self.log.replace(self._state(commits), commits[-1].number)

    def _newest(self, log_df: DataFrame) -> DataFrame:
        recency_rank = to_column_map(
            _age=f"rank() OVER (PARTITION BY {self.key} ORDER BY _update DESC)"
        )
        return (
            log_df.withColumns(recency_rank)
            .filter("_age = 1 AND _present")
            .drop("_age")
        )

    def _state(self, commits: Sequence[Commit]) -> DataFrame:
        """Merge the commits. Only updates are ranked; the snapshot is anti-joined on their keys."""
        if not commits or not commits[0].replaces:
            return self._newest(self.log.read(commits))
        snapshot_df = self.log.read(commits[:1])
        updates_df = self.log.read(commits[1:])
        unchanged_df = join_null_safe(
            snapshot_df, updates_df.select(self.key), [self.key], "left_anti"
        )
        return unchanged_df.unionByName(self._newest(updates_df))
