"""Profile an export before loading it: column statistics and inferred types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from catalytics.functions import parsing
from catalytics.functions.numbers import nan_to_null
from catalytics.functions.sql import first_matching_key, literal, to_aliased_columns
from catalytics.operators.grids import fill_missing_bins, create_local_df, union_by_name
from catalytics.schema import LISTING_FIELDS, TRACK_FIELDS

# Patterns for the value types in a CSV field, narrowest first.
_TYPE_PATTERNS = {
    "booleans": parsing.BOOLEAN_PATTERN,
    "integers": parsing.INTEGER_PATTERN,
    "decimals": parsing.DECIMAL_PATTERN,
}
_VALUE_TYPES = ("nulls", *_TYPE_PATTERNS, "texts")


def _aggregate_distinct_values(
    listings: DataFrame,
    data_types: Sequence[str],
    value_template: str,
    **value_exprs: str,
) -> DataFrame:
    """Count each distinct value per column of the given types, and add ``value_exprs`` as columns.

    ``value_template`` is a SQL template that losslessly converts those columns to a common type.
    """
    column_names = [
        name for name, data_type in TRACK_FIELDS.items() if data_type in data_types
    ]
    return (
        listings.selectExpr(
            *(f"{value_template.format(name)} AS {name}" for name in column_names)
        )
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(*to_aliased_columns(copies="count(*)"))
        .select(
            "column_name",
            "copies",
            *to_aliased_columns(present="value IS NOT NULL", **value_exprs),
        )
    )


def profile_columns(listings: DataFrame) -> DataFrame:
    """Return the missing count, exact distinct count and range of each track column.

    Each column is read once, and the shuffle is partitioned by column name and value.
    """
    placeholder_df = create_local_df(
        listings.sparkSession,
        [(name, 0, False) for name in TRACK_FIELDS],
        {"column_name": "string", "copies": "bigint", "present": "boolean"},
    )
    value_counts = [
        _aggregate_distinct_values(listings, ["string"], "{}", length="length(value)"),
        _aggregate_distinct_values(
            listings, ["double"], nan_to_null("{}"), number="value"
        ),
        _aggregate_distinct_values(
            listings, ["int", "bigint", "boolean"], "bigint({})", number="double(value)"
        ),
    ]
    aggregations = to_aliased_columns(
        total_rows="sum(copies)",
        missing="sum(if(present, 0, copies))",
        distinct_values="count_if(present)",
        min_value="min(number)",
        max_value="max(number)",
        max_length="max(length)",
    )
    return (
        union_by_name([*value_counts, placeholder_df])
        .groupBy("column_name")
        .agg(*aggregations)
    )


def infer_column_types(fields_df: DataFrame) -> DataFrame:
    """Infer each CSV column's type from all its values, and report the value count per type.

    A single bad value changes the inferred type, which is why the load uses an explicit schema.
    """
    conditions = [parsing.is_missing("value")]
    conditions += [
        parsing.matches_pattern("value", pattern) for pattern in _TYPE_PATTERNS.values()
    ]
    type_code = first_matching_key(
        dict(enumerate(conditions)), otherwise=len(conditions)
    )
    count_exprs = {
        name: f"sum(if(kind = {code}, copies, 0))"
        for code, name in enumerate(_VALUE_TYPES)
    }
    type_counts = (
        fields_df.filter("is_listing")
        .selectExpr(f"posexplode(array({', '.join(LISTING_FIELDS)})) AS (bin, value)")
        .groupBy("bin", *to_aliased_columns(kind=type_code))
        .agg(*to_aliased_columns(copies="count(*)"))
        .groupBy("bin")
        .agg(*to_aliased_columns(**count_exprs))
    )
    inferred_type = first_matching_key(
        {
            "string": "texts > 0 OR booleans > 0 AND integers + decimals > 0",
            "boolean": "booleans > 0",
            "bigint": "integers > 0 AND decimals = 0",
        },
        otherwise="double",
    )
    return fill_missing_bins(
        type_counts, [], len(LISTING_FIELDS), _VALUE_TYPES
    ).selectExpr(
        "bin AS field_no",
        f"{literal(list(LISTING_FIELDS))}[bin] AS field_name",
        *_VALUE_TYPES,
        f"{inferred_type} AS inferred_type",
    )
