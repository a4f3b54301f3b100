"""Split an export's CSV records into fields and parse them into typed, validated listings.

A *fields* DataFrame has one string column per listing field, plus ``field_count``. Files, streams
and tables of records all use the same parser to produce this schema and share the later steps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from catalytics.functions.parsing import (
    NULL_MARKERS,
    is_missing,
    parse_value,
    split_fields,
)
from catalytics.functions.sql import (
    all_matching_keys,
    any_of,
    to_column_map,
    first_matching_key,
    literal,
)
from catalytics.schema import LISTING_FIELDS, TRACK_FIELDS

# Export headers without and with the unnamed row index.
PLAIN_HEADER = ",".join(TRACK_FIELDS)
INDEXED_HEADER = f",{PLAIN_HEADER}"

# Accepted header names for the row index, which is always the first column.
INDEX_NAMES = ("", "Unnamed: 0", "row_no")

HAS_INDEX = "layout.places.row_no > 0"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def header_layout_expr(names: str) -> str:
    """Build a SQL struct of header ``names`` and 1-based listing field positions (0 if absent)."""
    positions = [f"int(array_contains({literal(INDEX_NAMES)}, {names}[0])) AS row_no"]
    positions += [
        f"int(array_position({names}, '{name}')) AS {name}" for name in TRACK_FIELDS
    ]
    return f"struct({names} AS names, struct({', '.join(positions)}) AS places)"


def split_records(records_df: DataFrame) -> DataFrame:
    """Split the CSV ``record`` column into one column per field, dropping empty records.

    Each record is read using its ``layout``, or the default indexed layout if that column is
    absent. Fields missing from the layout are null, and fields outside the schema are ignored.

    Headers are detected by content, so they may repeat. ``is_listing`` is false for headers, notes
    and records with too many fields, whose values cannot be reliably mapped to columns.
    """
    if "layout" not in records_df.columns:
        records_df = records_df.withColumns(
            to_column_map(layout=header_layout_expr(literal(["", *TRACK_FIELDS])))
        )
    field_exprs = {
        name: f"get(_fields, layout.places.{name} - 1)" for name in LISTING_FIELDS
    }
    matches_header = (
        f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM _fields[0]) = layout.names[0]"
        " AND slice(_fields, 2, size(_fields)) = slice(layout.names, 2, size(layout.names))"
    )
    is_data = (
        f"if({HAS_INDEX}, {parse_value('row_no', 'bigint')} IS NOT NULL, NOT is_header)"
    )
    return (
        records_df.filter("record != ''")
        # explode() blocks predicate pushdown, which would reparse the record in later filters.
        .withColumns(to_column_map(_fields=f"explode(array({split_fields('record')}))"))
        .withColumns(to_column_map(**field_exprs, field_count="size(_fields)"))
        .withColumns(
            to_column_map(
                is_header=f"if({HAS_INDEX}, track_id <=> 'track_id', {matches_header})"
            )
        )
        .withColumns(
            to_column_map(
                surplus="field_count - size(layout.names)", has_index=HAS_INDEX
            )
        )
        .withColumns(to_column_map(is_listing=f"surplus <= 0 AND {is_data}"))
        .drop("_fields", "layout")
    )


def parse_fields(
    fields_df: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Cast each field to its type. Missing values, null markers and unparsable values become null.

    The few potentially malformed records keep their raw text and fields in ``written``, for
    ``find_malformed_records``. Validating here would generate too much code for the JVM to compile.
    """
    raw_columns = {name: f"_text_{name}" for name in LISTING_FIELDS}

    def build_value_expr(name: str, data_type: str) -> str:
        if data_type == "string":
            return f"if({is_missing(raw_columns[name], null_markers)}, NULL, {raw_columns[name]})"
        return parse_value(raw_columns[name], data_type)

    null_checks = (
        f"{name} IS NULL"
        for name, data_type in TRACK_FIELDS.items()
        if data_type != "string"
    )
    needs_validation = any_of(
        ["surplus != 0", "has_index AND row_no IS NULL", *null_checks]
    )
    raw_fields = ", ".join(
        ["record", *(f"{column} AS {name}" for name, column in raw_columns.items())]
    )
    return (
        fields_df.withColumnsRenamed(raw_columns)
        .withColumns(
            to_column_map(
                **{
                    name: build_value_expr(name, data_type)
                    for name, data_type in LISTING_FIELDS.items()
                }
            )
        )
        .withColumns(
            to_column_map(written=f"if({needs_validation}, struct({raw_fields}), NULL)")
        )
        .drop("record", *raw_columns.values())
    )


def find_malformed_records(
    parsed_df: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Return the parsed records that don't match their header, with the raw text in ``record``.

    ``reason`` is the first of bad_index, too_many_fields, too_few_fields and bad_value that
    applies, and ``bad_columns`` lists the columns that failed to parse. Repeated headers, missing
    values and out-of-range values do not count as malformed.
    """
    parse_failure_conditions = {
        name: f"{name} IS NULL AND NOT {is_missing(f'written.{name}', null_markers)}"
        for name, data_type in TRACK_FIELDS.items()
        if data_type != "string"
    }
    reason = first_matching_key(
        {
            None: "is_header",
            "bad_index": f"has_index AND {parse_value('written.row_no', 'bigint')} IS NULL",
            "too_many_fields": "surplus > 0",
            "too_few_fields": "surplus < 0",
            "bad_value": "size(bad_columns) > 0",
        }
    )
    # Exploding null drops well-formed records. Spark would push a filter on this many fields below
    # the parsing step, duplicating its expressions and making planning time exponential.
    bad_columns_expr = f"explode(nvl2(written, array({all_matching_keys(parse_failure_conditions)}), NULL))"
    return (
        parsed_df.selectExpr(
            "*", "written.record", f"{bad_columns_expr} AS bad_columns"
        )
        .withColumns(to_column_map(reason=reason))
        .filter("reason IS NOT NULL")
        .withColumns(
            to_column_map(bad_columns="if(reason = 'bad_value', bad_columns, array())")
        )
    )
