"""Input sources for streaming jobs: watched folders and replays of historical data.

A replay stages its input once, as files in the job's folder. The files are retained because the
job's checkpoint refers to them, so repeating the same call resumes an interrupted replay.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from catalytics.schema import FEED_FIELDS, to_ddl
from catalytics.sources import files
from catalytics.sources.datasets import read_parquet
from catalytics.sources.export import read_export_lines
from catalytics.sources.versions import VersionedFolder
from catalytics.streaming.job import StreamJob

REPLAY_BATCHES = 3


def watch_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from existing and new Parquet files in a folder."""
    reader = files.file_stream_reader(spark, files_per_batch).schema(
        to_ddl(FEED_FIELDS)
    )
    return reader.parquet(files.require_path(spark, folder, "feed folder"))


def watch_export(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from existing and new CSV files in a folder."""
    reader = files.file_stream_reader(spark, files_per_batch)
    return read_export_lines(reader, files.require_path(spark, folder, "CSV folder"))


def replay_feed(
    job: StreamJob, path: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored feed in about ``num_batches`` micro-batches and return the job's result."""
    feed_df = read_parquet(job.spark, path, FEED_FIELDS)

    def write_batch_files(staging_path: str) -> None:
        feed_df.write.option(
            "maxRecordsPerFile", math.ceil(feed_df.count() / num_batches)
        ).parquet(staging_path)

    staging_path = stage_replay_input(job.spark, job.folder, write_batch_files)
    return job.catch_up(
        watch_feed(
            job.spark,
            staging_path,
            files_per_batch(job.spark, staging_path, num_batches),
        )
    )


def stage_replay_input(
    spark: SparkSession, job_folder: str, write_fn: Callable[[str], object]
) -> str:
    """Stage replay input with ``write_fn``, unless already committed, and return its folder."""
    return (
        VersionedFolder(spark, files.join(job_folder, "inbox"))
        .commit(write_fn, True, 0)
        .folder
    )


def files_per_batch(
    spark: SparkSession, folder: str, num_batches: int = REPLAY_BATCHES
) -> int:
    """Return the files per trigger needed to read a folder in about ``num_batches`` batches."""
    return max(math.ceil(files.count_files(spark, folder) / num_batches), 1)
