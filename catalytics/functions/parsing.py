"""Expressions that parse CSV fields into typed values.

Spark's casts are more lenient than the export format: they trim whitespace and accept ``1d``,
``Infinity`` or ``yes``. Each field is therefore validated against a regex before it is cast.
"""

from collections.abc import Sequence

from catalytics.functions.sql import literal, literal_list

# Strings treated as null in a CSV field, matching the pandas defaults.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Regex patterns for booleans, integers and decimals.
BOOLEAN_PATTERN = r"(?i:true|false)"
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# The content of a quoted field, excluding the enclosing quotes.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regex pattern."""
    anchored_pattern = rf"\A{pattern}\z"
    return f"rlike({text}, {literal(anchored_pattern)})"


def is_missing(text: str, null_markers: Sequence[str] = NULL_MARKERS) -> str:
    """Check whether a field is null, empty or a null marker (case- and whitespace-sensitive)."""
    return f"({text} IS NULL OR {text} IN ({literal_list(['', *null_markers])}))"


def parse_value(text: str, data_type: str) -> str:
    """Parse a field as an int, bigint, double or boolean; null if malformed or out of range."""
    cast_expr = f"try_cast({text} AS {data_type})"
    is_valid = matches_pattern(
        text,
        {"boolean": BOOLEAN_PATTERN, "double": DECIMAL_PATTERN}.get(
            data_type, INTEGER_PATTERN
        ),
    )
    if data_type == "double":
        is_valid += f" AND abs({cast_expr}) < double('inf')"
    return f"if({is_valid}, {cast_expr}, NULL)"


def split_fields(record: str) -> str:
    """Split a CSV record into an array of field values.

    A field is quoted if it starts with a quote and has a closing one; quotes inside it are escaped
    by doubling. Any other quote, such as an inch mark, is literal, as are backslashes and spaces.
    """
    field_pattern = literal(rf',(?:"({QUOTED_CONTENT_PATTERN})")?([^,]*+)')
    quoted, unquoted = (
        f"regexp_extract_all(',' || {record}, {field_pattern}, {group})"
        for group in (1, 2)
    )
    values = f"""zip_with({quoted}, {unquoted}, (inner, rest) -> replace(inner, '""', '"') || rest)"""
    return f"""if(contains({record}, '"'), {values}, split({record}, ','))"""
