"""Helpers for building SQL expressions and converting them to DataFrame columns."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def to_column_map(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in expressions.items()}


def literal(value: Any) -> str:
    """Format a value as a SQL literal. Floats are cast to double, as a bare ``0.1`` is a decimal."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case float():
            return f"double('{value}')"
        case date():
            return f"DATE '{value}'"
        case list() | tuple():
            return f"array({literal_list(value)})"
    return str(value)


def literal_list(values: Iterable) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def first_matching_key(conditions: Mapping[Any, str], otherwise: Any = None) -> str:
    """Build a CASE expression that returns the key of the first true condition."""
    branches = (
        f"WHEN {condition} THEN {literal(key)}" for key, condition in conditions.items()
    )
    return f"CASE {' '.join(branches)} ELSE {literal(otherwise)} END"


def all_matching_keys(conditions: Mapping[str, str]) -> str:
    """Build an array of the keys of all true conditions, in the given order."""
    key_exprs = (
        f"if({condition}, {literal(key)}, '')" for key, condition in conditions.items()
    )
    return f"array_remove(array({', '.join(key_exprs)}), '')"


def code_to_label(code: str, labels: Mapping[Any, str]) -> str:
    """Map a code to its label, or to null if it has none."""
    return first_matching_key(
        {label: f"{code} = {literal(key)}" for key, label in labels.items()}
    )


def inline_rows(rows: Iterable[Mapping[str, Any]]) -> str:
    """Build an ``inline`` generator that expands each input row into the given rows of expressions.

    After a global aggregation this gives a report a fixed set of rows even if the input is empty.
    """
    struct_fields = (
        ", ".join(f"{expr} AS `{name}`" for name, expr in row.items()) for row in rows
    )
    return f"inline(array({', '.join(f'struct({row})' for row in struct_fields)}))"
