"""Entry points that run the streaming jobs to completion on a data folder's feed or CSV export.

Each run stores its input, tables and checkpoints in ``folder``, which defaults to a new folder in
the shared scratch space. Rerunning with the same folder resumes the run, or is a no-op if it has
already finished.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catalytics.sources.archive import restore
from catalytics.sources.datasets import dataset_path, read_records, read_tracks
from catalytics.sources.scratch import new_scratch_path
from catalytics.streaming.ingest import FeedIngest, FolderLoad
from catalytics.streaming.inputs import (
    files_per_batch,
    replay_feed,
    stage_replay_input,
    watch_export,
)
from catalytics.streaming.job import StreamJob
from catalytics.streaming.monitors import HitCrossings, HourlyQuality, LiveGenreSummary
from catalytics.streaming.scoring import HitScoring


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_feed(job, dataset_path(data_dir, "track_feed"))


def stream_csv_folder_load(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Load the CSV export files as they arrive and return the per-file record ledger."""
    folder = folder or new_scratch_path(spark, "folder_load")
    input_dir = stage_replay_input(
        spark, folder, partial(restore, read_records(spark, data_dir))
    )
    lines = watch_export(spark, input_dir, files_per_batch(spark, input_dir))
    return FolderLoad(spark, folder, input_dir).catch_up(lines)


def stream_catalogue_ingest(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Ingest the feed and return the cleaned first message for each track."""
    return _replay(
        FeedIngest(spark, folder or new_scratch_path(spark, "ingest")), data_dir
    )


def stream_genre_summary(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the genre summary over each track's latest reading in the feed."""
    return _replay(
        LiveGenreSummary(spark, folder or new_scratch_path(spark, "live_genres")),
        data_dir,
    )


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return hourly counts of feed messages, redeliveries, late arrivals and rejections."""
    return _replay(
        HourlyQuality(spark, folder or new_scratch_path(spark, "hourly_quality")),
        data_dir,
    )


def stream_hit_crossings(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the feed readings at which a track crosses the hit threshold in either direction."""
    return _replay(
        HitCrossings(spark, folder or new_scratch_path(spark, "crossings")), data_dir
    )


def stream_hit_scoring(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Predict each feed message's hit probability with a logistic model fitted on the catalogue."""
    job = HitScoring(spark, folder or new_scratch_path(spark, "scoring"))
    job.train(read_tracks(spark, data_dir))
    return _replay(job, data_dir)
