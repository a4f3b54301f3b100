"""Queries that parse, clean and audit the exports in a data directory.

Queries that write output use a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from catalytics.cleaning import audit, profile, rules
from catalytics.cleaning.quarantine import quarantine_listings, quarantine_records
from catalytics.schema import LISTING_FIELDS
from catalytics.sources.datasets import read_listings, read_records
from catalytics.sources.records import (
    find_malformed_records,
    parse_fields,
    split_records,
)
from catalytics.sources.scratch import new_scratch_path


def csv_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV export's data records into typed columns, without cleaning them."""
    parsed_df = parse_fields(split_records(read_records(spark, data_dir)))
    return parsed_df.filter("is_listing").selectExpr("record_no", *LISTING_FIELDS)


def csv_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV records that don't match the schema, with the reason for each."""
    malformed_df = find_malformed_records(
        parse_fields(split_records(read_records(spark, data_dir)))
    )
    return quarantine_records(
        malformed_df, new_scratch_path(spark, "quarantine"), locator="record_no"
    )


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type and count its values by type."""
    return profile.infer_column_types(split_records(read_records(spark, data_dir)))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count, distinct count and range of each column in the typed export."""
    return profile.profile_columns(read_listings(spark, data_dir))


def first_listing_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed export by track id, keeping the first listing."""
    return rules.deduplicate_listings(read_listings(spark, data_dir))


def clean_tracks(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Apply all cleaning rules to the typed export; ``strict`` fails on a null explicit flag."""
    return rules.clean_listings(read_listings(spark, data_dir), strict)


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the listings rejected by cleaning and return each with the rule it violates."""
    rejected_df = quarantine_listings(
        read_listings(spark, data_dir), new_scratch_path(spark, "rejected")
    )
    return rejected_df.select("row_no", "track_id", "reason", "first_row_no")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows before and after each cleaning rule."""
    return audit.build_cleaning_funnel(read_listings(spark, data_dir))


def clipped_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clipped value count per column of the valid listings, and how far out of range."""
    return audit.summarize_clipping(read_listings(spark, data_dir))


def genre_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw genre spelling to its standardised genre and region."""
    return audit.genre_spellings(read_listings(spark, data_dir))


def renumber_kept_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row numbers to the valid listings, in export order."""
    return audit.renumber_listings(read_listings(spark, data_dir))


def repeated_track_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicting data lost by deduplicating each track to its first listing."""
    return audit.repeated_track_conflicts(read_listings(spark, data_dir))


def genre_summary_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise by genre, counting each track in every genre it is listed under."""
    return audit.summarize_listing_genres(read_listings(spark, data_dir))
