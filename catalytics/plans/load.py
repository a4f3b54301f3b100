"""Load a CSV export into the catalogue table, its two summary tables and a quality report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catalytics.analytics.summaries import artist_summary, genre_summary
from catalytics.cleaning import rules
from catalytics.cleaning.quarantine import quarantine_records
from catalytics.plans.quality_report import build_report, write_report
from catalytics.schema import CATALOGUE_FIELDS
from catalytics.session import run_concurrently
from catalytics.sources import files
from catalytics.sources.catalogue import Catalogue
from catalytics.sources.export import Export, ExportOptions
from catalytics.sources.records import find_malformed_records
from catalytics.sources.tables import Table

# Output names, relative to the store directory.
TRACKS = "tracks"
GENRE_SUMMARY = "genre_summary"
ARTIST_SUMMARY = "artist_summary"
QUARANTINE = "quarantine"
REPORT_FILE = "quality_report.json"

_SUMMARIES = {GENRE_SUMMARY: genre_summary, ARTIST_SUMMARY: artist_summary}


def get_catalogue(spark: SparkSession, store: str) -> Catalogue:
    """Return the tracks table in ``store``."""
    return Catalogue(spark, files.join(store, TRACKS))


def load_catalogue(
    spark: SparkSession,
    export_path: str,
    store: str,
    options: ExportOptions = ExportOptions(),
    strict: bool = False,
) -> DataFrame:
    """Overwrite all load outputs in the ``store`` directory and return the loaded tracks.

    If a file has no index column, listings can only be ordered by record position. Each track then
    retains ``file_name`` and ``place``, which are its only lineage to the source record.

    Fails before writing anything if the export is missing or a header lacks a field required for
    cleaning. The quality report is written last.
    """
    export = Export(spark, export_path, options)
    columns = (
        [*CATALOGUE_FIELDS, "file_name", "place"]
        if export.by_place
        else [*CATALOGUE_FIELDS]
    )

    def clean_and_write_tracks(listings: DataFrame) -> DataFrame:
        cleaned = rules.standardise(rules.get_valid_listings(listings, strict))
        tracks = get_catalogue(spark, store).replace(cleaned.selectExpr(*columns))
        refresh_summaries(spark, store)
        return tracks

    with export.records(reread=True) as records:
        listings = records.filter("is_listing")
        malformed_records = find_malformed_records(records, options.null_spellings)
        tracks, report, _ = run_concurrently(
            spark,
            [
                lambda: clean_and_write_tracks(listings),
                lambda: build_report(listings, export.has_index),
                lambda: quarantine_records(
                    malformed_records, files.join(store, QUARANTINE)
                ),
            ],
        )
    write_report(spark, files.join(store, REPORT_FILE), report)
    return tracks


def refresh_summaries(spark: SparkSession, store: str) -> None:
    """Rebuild the genre and artist summaries from the store's tracks table."""
    tracks = get_catalogue(spark, store).read()
    write_jobs = (
        partial(Table(spark, files.join(store, name)).replace, summarise(tracks))
        for name, summarise in _SUMMARIES.items()
    )
    run_concurrently(spark, write_jobs)


def register_tables(spark: SparkSession, store: str) -> None:
    """Register the current snapshots of the tracks and summary tables as temporary views."""
    get_catalogue(spark, store).read().createOrReplaceTempView(TRACKS)
    for name in _SUMMARIES:
        Table(spark, files.join(store, name)).read().createOrReplaceTempView(name)
