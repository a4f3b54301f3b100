"""Parquet tables stored in versioned folders, so readers never see a partial write."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catalytics.operators.grids import create_local_df, union_by_name
from catalytics.schema import to_ddl
from catalytics.session import run_concurrently
from catalytics.sources import files
from catalytics.sources.versions import Commit, VersionedFolder


class Table(VersionedFolder):
    """A versioned Parquet table. Pass ``fields`` to skip schema inference."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.fields = fields
        self.partition_by = list(partition_by)

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot, or only the rows of the given commits."""
        if commits is None:
            commits = self.current()
        if not commits:
            return create_local_df(self.spark, [], self.fields)
        return self._scan(commits, self.fields and to_ddl(self.fields))

    def replace(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Overwrite the table and return the written rows. Idempotent per commit ``number``."""
        return self._write(df, True, number)

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append to the table and return the written rows. Idempotent per commit ``number``."""
        return self._write(df, False, number)

    def _write(self, df: DataFrame, replaces: bool, number: int | None) -> DataFrame:
        write_fn = partial(df.write.parquet, partitionBy=self.partition_by or None)
        return self._scan([self.commit(write_fn, replaces, number)], df.schema)

    def _scan(
        self, commits: Sequence[Commit], schema: StructType | str | None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        folders = [commit.folder for commit in commits]
        if self.partition_by:
            # Spark's partition discovery supports only one root path per read.
            return union_by_name(map(reader.parquet, folders))
        return reader.parquet(*folders)


class TableSet(VersionedFolder):
    """Named tables overwritten in one atomic commit, so they always come from the same run."""

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables concurrently and return the written DataFrames by name."""

        def write_tables(folder: str) -> None:
            run_concurrently(
                self.spark,
                (
                    partial(tables[name].write.parquet, files.join(folder, name))
                    for name in tables
                ),
            )

        folder = self.commit(write_tables).folder
        return {
            name: self.spark.read.schema(df.schema).parquet(files.join(folder, name))
            for name, df in tables.items()
        }

    def read(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables from the latest commit, defaulting to all its top-level tables."""
        folder = self.current()[-1].folder
        names = names or files.list_children(self.spark, folder)
        return {
            name: self.spark.read.parquet(files.join(folder, name)) for name in names
        }
