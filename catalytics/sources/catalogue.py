"""Merge-on-read table of cleaned tracks, where write cost scales with the rows changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalytics.operators.grids import union_by_name
from catalytics.operators.ranking import first_per_group
from catalytics.schema import CATALOGUE_FIELDS
from catalytics.sources import files
from catalytics.sources.tables import Table
from catalytics.sources.versions import Commit

# Compaction thresholds: number of incremental commits, and their bytes as a fraction of the base.
MAX_CHANGES = 16
MAX_CHANGED_SHARE = 0.25

_REPLACES_TRACKS = "_replaces_tracks"


class Catalogue(Table):
    """Table with one row per track. If several commits contain a track, the latest is used."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CATALOGUE_FIELDS)

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot or the given commits. Without upserts, this is a plain scan."""
        scan = super().read
        commits = self.current() if commits is None else commits
        base_commits = commits[:1]
        incremental_commits = commits[1:]
        if not any(
            files.exists(self.spark, files.join(c.folder, _REPLACES_TRACKS))
            for c in incremental_commits
        ):
            return scan(commits)
        versions = union_by_name(
            scan([c]).withColumn("written", F.lit(c.number))
            for c in incremental_commits
        )
        latest = first_per_group(versions, ["track_id"], [F.desc("written")]).drop(
            "written"
        )
        # The anti join needs only ids. If Spark can broadcast them, the base is not shuffled.
        return (
            scan(base_commits)
            .join(scan(incremental_commits).select("track_id"), "track_id", "anti")
            .union(latest)
        )

    def upsert(self, tracks: DataFrame) -> DataFrame:
        """Upsert tracks by ``track_id`` in an incremental commit and return the written rows."""

        def write(folder: str) -> None:
            tracks.select(*self.fields).write.parquet(folder)
            files.write_text(self.spark, files.join(folder, _REPLACES_TRACKS))

        base_size, *incremental_sizes = (
            files.count_bytes(self.spark, c.folder) for c in self.current()
        )
        if (
            len(incremental_sizes) >= MAX_CHANGES
            or sum(incremental_sizes) > MAX_CHANGED_SHARE * base_size
        ):
            self.replace(self.read())
        return self.read([self.commit(write, False)])
