"""Helpers for building small synthetic tables and comparing query results."""

import csv
import io
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from catalytics import schema
from catalytics.specs import spec_sql

TABLES = {
    "tracks": schema.CATALOGUE_FIELDS,
    "raw_tracks": schema.LISTING_FIELDS,
    "track_csv": schema.RECORD_FIELDS,
    "track_feed": schema.FEED_FIELDS,
    "holdout_scores": schema.SCORE_FIELDS,
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

VALID_TRACK = {
    **dict.fromkeys(schema.UNIT_FEATURES, 0.5),
    "artists": "Band",
    "album_name": "Album",
    "track_name": "Song",
    "popularity": 50,
    "duration_ms": 180_000,
    "explicit": False,
    "key": 5,
    "loudness": -7.0,
    "mode": 1,
    "tempo": 120.0,
    "time_signature": 4,
    "track_genre": "pop",
}


def make_listing(row_no, track_id, **changes):
    """Build an export row from valid defaults, overridden by ``changes``."""
    return {**VALID_TRACK, "row_no": row_no, "track_id": track_id, **changes}


def track(track_id, **changes):
    """Build a catalogue row from valid defaults, overridden by ``changes``."""
    row = {
        **VALID_TRACK,
        "track_id": track_id,
        "explicit": 0,
        "duration_min": 3.0,
        **changes,
    }
    return {**row, "is_hit": int(row["popularity"] >= 70)}


def make_message(feed_id, track_id, hour=0, delay=0, **changes):
    """Build a feed row observed ``hour`` hours after START and received ``delay`` seconds later."""
    observed_at = START + timedelta(hours=hour)
    timestamps = {
        "observed_at": observed_at,
        "received_at": observed_at + timedelta(seconds=delay),
    }
    return {
        **VALID_TRACK,
        "feed_id": feed_id,
        "track_id": track_id,
        **timestamps,
        **changes,
    }


def csv_record(row, names=schema.LISTING_FIELDS):
    """Serialize a listing as a CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row[name] for name in names)
    return buffer.getvalue().removesuffix("\r\n")


def make_arrow_table(rows, fields):
    """Build an Arrow table with the given fields from dict or tuple rows."""
    rows = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark, rows, fields):
    """Build a DataFrame with the given fields from dict or tuple rows."""
    return spark.createDataFrame(make_arrow_table(rows, fields))


def write_data_dir(data_dir, **tables):
    """Write every table as Parquet, empty unless provided, and return the directory path."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, fields in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), fields), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_results_equal(actual, expected):
    """Assert that two results have the same columns, types and rows."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql_spec(spark, query, data_dir):
    """Assert that a query returns the same result as its SQL spec."""
    assert_results_equal(query(spark, data_dir), run_sql(spec_sql(query), data_dir))


def _column_types(table):
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(value):
    return (
        (0,)
        if value is None
        else (1, round(value, 9) if isinstance(value, float) else value)
    )


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
