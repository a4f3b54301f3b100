"""Entry points that run end-to-end jobs on the tables in a data directory.

Each run writes to a new directory in the shared scratch space. To update the same output across
runs, call the underlying job with an explicit path.
"""

from pyspark.sql import DataFrame, SparkSession

from catalytics.plans import merges, scoring
from catalytics.plans.dashboard import refresh_dashboard
from catalytics.plans.full_run import CatalogueRun
from catalytics.plans.history import update_history
from catalytics.plans.load import REPORT_FILE, load_catalogue
from catalytics.plans.model_comparison import (
    compare_models,
    build_classification_reports,
)
from catalytics.plans.quality_report import check_export
from catalytics.plans.question_report import answer_questions
from catalytics.plans.track_versions import store_versions
from catalytics.sources import files
from catalytics.sources.archive import unpacked
from catalytics.sources.datasets import (
    dataset_path,
    read_feed,
    read_listings,
    read_records,
    read_tracks,
)
from catalytics.sources.scratch import new_scratch_path


def catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export, write the tables and quality report, and return the tracks."""
    with unpacked(read_records(spark, data_dir)) as export_path:
        return load_catalogue(spark, export_path, new_scratch_path(spark, "store"))


def catalogue_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on the CSV export, then write and return the report."""
    with unpacked(read_records(spark, data_dir)) as export_path:
        return check_export(
            spark,
            export_path,
            files.join(new_scratch_path(spark, "store"), REPORT_FILE),
        )


def business_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of the six business questions and return the measures in long format."""
    return answer_questions(
        spark, dataset_path(data_dir, "tracks"), new_scratch_path(spark, "questions")
    )


def hit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic baseline and random forest, write their evaluation and return metrics."""
    return compare_models(
        spark, dataset_path(data_dir, "tracks"), new_scratch_path(spark, "models")
    )


def trained_model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models and return per-class holdout metrics, as averages mask class imbalance."""
    return build_classification_reports(read_tracks(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's ten tables and list them."""
    output_path = new_scratch_path(spark, "dashboard")
    return refresh_dashboard(spark, dataset_path(data_dir, "tracks"), output_path)


def catalogue_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, questions, models and dashboard stages on the CSV export; return a summary."""
    with unpacked(read_records(spark, data_dir)) as export_path:
        job = CatalogueRun(spark, export_path, new_scratch_path(spark, "store"))
        job.run()
    return job.summary()


def score_new_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then reload it to score the typed export's new tracks."""
    tracks = read_tracks(spark, data_dir)
    listings = read_listings(spark, data_dir)
    model_path = new_scratch_path(spark, "forest")
    scoring.train_forest(tracks, model_path)
    return scoring.score_new_tracks(
        tracks, listings, model_path, new_scratch_path(spark, "scores")
    )


def catalogue_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed export's new tracks to a copy of the catalogue and return the result."""
    listings = read_listings(spark, data_dir)
    catalogue = merges.get_or_create_catalogue(
        read_tracks(spark, data_dir), new_scratch_path(spark, "tracks")
    )
    return merges.append_new_tracks(catalogue, listings)


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each track's latest feed reading into a copy of the catalogue and return it."""
    feed = read_feed(spark, data_dir)
    catalogue = merges.get_or_create_catalogue(
        read_tracks(spark, data_dir), new_scratch_path(spark, "tracks")
    )
    return merges.upsert_feed(catalogue, feed)


def catalogue_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 track history, with each version's validity interval."""
    tracks = read_tracks(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return store_versions(tracks, feed, new_scratch_path(spark, "track_versions"))


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that loading the typed export would add, remove or change."""
    return merges.reload_diff(
        read_tracks(spark, data_dir), read_listings(spark, data_dir)
    )


def daily_genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an end-of-day genre summary for each day of the feed."""
    tracks = read_tracks(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return update_history(tracks, feed, new_scratch_path(spark, "genre_history"))
