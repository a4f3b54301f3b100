"""Readers for the Parquet datasets in a data directory, each with an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from catalytics import schema
from catalytics.sources import files
from catalytics.sources.catalogue import Catalogue


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def open_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned tracks from a catalogue table or plain Parquet dataset at ``path``.

    The DataFrame is pinned to the files listed at read time, so every use sees the same snapshot.
    """
    table = Catalogue(spark, files.require_path(spark, path, "tracks table"))
    return (
        table.read() if table.was_begun() else read_parquet(spark, path, table.fields)
    )


def read_parquet(
    spark: SparkSession, path: str, fields: Mapping[str, str]
) -> DataFrame:
    """Read the given fields from the Parquet file or directory at ``path``, which must exist."""
    return spark.read.schema(schema.to_ddl(fields)).parquet(
        files.require_path(spark, path, "table")
    )


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``tracks``: the catalogue, with one cleaned row per track."""
    return open_catalogue(spark, dataset_path(data_dir, "tracks"))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_tracks``: a typed but uncleaned export."""
    return read_parquet(
        spark, dataset_path(data_dir, "raw_tracks"), schema.LISTING_FIELDS
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``track_csv``: an export as raw text, with one row per CSV record."""
    return read_parquet(
        spark, dataset_path(data_dir, "track_csv"), schema.RECORD_FIELDS
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``track_feed``: subsequent track readings, with one row per delivered message."""
    return read_parquet(spark, dataset_path(data_dir, "track_feed"), schema.FEED_FIELDS)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``holdout_scores``: a log of the hit models' predictions."""
    return read_parquet(
        spark, dataset_path(data_dir, "holdout_scores"), schema.SCORE_FIELDS
    )
