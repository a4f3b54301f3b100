"""Quarantine tables for malformed or rejected rows, so they can be fixed at the source."""

from pyspark.sql import DataFrame

from catalytics.cleaning.audit import rejected_listings
from catalytics.sources.tables import Table

# Columns stored for each malformed CSV record.
RECORD_COLUMNS = ("file_name", "reason", "field_count", "bad_columns", "record")


def quarantine_records(
    malformed_df: DataFrame, path: str, locator: str = "row_no"
) -> DataFrame:
    """Overwrite the table at ``path`` with the output of ``find_malformed_records`` and return it.

    ``locator`` names the column that holds each record's position in the export.
    """
    return Table(malformed_df.sparkSession, path).replace(
        malformed_df.select(locator, *RECORD_COLUMNS)
    )


def quarantine_listings(listings: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the listings rejected by cleaning and return it."""
    return Table(listings.sparkSession, path).replace(rejected_listings(listings))
