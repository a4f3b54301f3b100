"""JSON data quality report: a load's input and output row counts, and rows removed per rule."""

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from catalytics.cleaning.audit import build_cleaning_funnel
from catalytics.schema import CATALOGUE_FIELDS, to_ddl
from catalytics.sources import files
from catalytics.sources.export import Export, ExportOptions

# Report messages for the dropped index column and the rows removed by each cleaning rule.
INDEX_DROPPED = "Dropped unnamed index column"
ROWS_REMOVED = {
    "duplicate_id": "Removed {} duplicate track_ids",
    "null_critical": "Removed {} rows with null critical fields",
    "zero_duration": "Removed {} songs with 0ms duration",
    "too_long": "Removed {} songs longer than 15 minutes",
}

REPORT_FIELDS = {
    "start_rows": "bigint",
    "issues_fixed": "array<string>",
    "end_rows": "bigint",
    "rows_removed": "bigint",
    "columns": "array<string>",
    "timestamp": "string",
}


def build_report(listings: DataFrame, has_index: bool) -> dict:
    """Build the quality report for an export's listings, omitting rules that removed no rows."""
    steps = sorted(build_cleaning_funnel(listings).collect())
    fixes = [
        ROWS_REMOVED[s.rule].format(s.rows_removed) for s in steps if s.rows_removed
    ]
    return {
        "start_rows": steps[0].rows_before,
        "issues_fixed": [INDEX_DROPPED, *fixes] if has_index else fixes,
        "end_rows": steps[-1].rows_after,
        "rows_removed": sum(step.rows_removed for step in steps),
        "columns": list(CATALOGUE_FIELDS),
        "timestamp": datetime.now(timezone.utc).isoformat(),
    }


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Write the report to ``path`` as JSON, overwriting any existing file."""
    files.write_text(spark, path, json.dumps(report, indent=2))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report at ``path`` as a single-row DataFrame."""
    reader = spark.read.schema(to_ddl(REPORT_FIELDS))
    return reader.json(
        files.require_path(spark, path, "quality report"), multiLine=True
    )


def check_export(
    spark: SparkSession,
    export_path: str,
    path: str,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Write and return a CSV export's quality report without loading it into the catalogue."""
    export = Export(spark, export_path, options)
    with export.listings() as listings:
        write_report(spark, path, build_report(listings, export.has_index))
    return read_report(spark, path)
