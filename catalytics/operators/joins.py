"""Null-safe and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalytics.functions.sql import to_column_map, to_aliased_columns
from catalytics.sources.scratch import materialise

# Number of salt buckets per key.
NUM_SALTS = 16_384

# Maximum Bloom filter size in 64-bit words. Below this cap, it uses one word per four keys.
FILTER_WORDS = 1 << 20


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the row count is at most ``max_rows``, else a sort-merge join."""
    return df.hint("broadcast" if rows <= max_rows else "merge")


def split_by_match(
    rows: DataFrame,
    keys: DataFrame,
    key: str,
    key_count: int | None = None,
    reuse: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the semi join and anti join with ``keys``, optimised for wide, mostly unmatched rows.

    A broadcast Bloom filter rules out nearly all unmatched rows without a shuffle, so only the rest
    are joined. ``keys`` is read several times, plus once more if ``key_count`` is not given.
    With ``reuse``, the filter and the joined rows are materialised so that multiple jobs can read
    the matches without rescanning ``rows``.
    """
    num_words = min(
        (keys.count() if key_count is None else key_count) // 4 + 1, FILTER_WORDS
    )
    word_index = to_column_map(_word=f"pmod(xxhash64({key}) >> 18, {num_words})")
    mask = " | ".join(
        f"shiftleft(1L, int((xxhash64({key}) >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_df = (
        keys.withColumns(word_index)
        .groupBy("_word")
        .agg(*to_aliased_columns(_bits=f"bit_or({mask})"))
    )
    if reuse:
        bloom_df = materialise(bloom_df)
    probed_df = rows.withColumns(word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    may_match = f"(({mask}) & ~coalesce(_bits, 0L)) = 0"
    candidates_df = probed_df.filter(may_match).select(rows.columns)
    non_candidates_df = probed_df.filter(f"NOT ({may_match})").select(rows.columns)
    if reuse:
        match_subquery = keys.alias("keys").filter(
            F.col(f"keys.{key}") == F.col(f"rows.{key}").outer()
        )
        flagged_df = materialise(
            candidates_df.alias("rows").withColumn("_found", match_subquery.exists())
        )
        matched_df, unmatched_df = (
            flagged_df.filter(condition).drop("_found")
            for condition in ("_found", "NOT _found")
        )
    else:
        matched_df, unmatched_df = (
            candidates_df.join(keys, key, how) for how in ("semi", "anti")
        )
    return matched_df, non_candidates_df.unionByName(unmatched_df)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join potentially skewed ``rows`` to a lookup table with one row per key.

    Rows are salted by hashing the ``salt_by`` column, and each lookup row is replicated once per
    salt in use for its key. ``rows`` is read twice.
    """
    salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))
    salted_lookup_df = join_null_safe(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return join_null_safe(salted_df, salted_lookup_df, [*keys, "_salt"], "left").drop(
        "_salt"
    )


def with_group_minimum(
    df: DataFrame, key: str, unique_col: str, name: str
) -> DataFrame:
    """Add a column ``name`` holding the minimum of ``unique_col`` for each row's key.

    A plain window would send all rows of a key to one task. Instead, rows are pre-aggregated by key
    and salt, and the minimum of those partial results is joined back on key and salt. Buckets that
    contain only the minimum itself, usually the majority, are filtered out before the join.
    """
    salted_df = df.withColumns(
        to_column_map(_salt=f"pmod(hash({unique_col}), {NUM_SALTS})")
    )
    group_min_df = (
        salted_df.groupBy(key, "_salt")
        .agg(*to_aliased_columns(low=f"min({unique_col})", high=f"max({unique_col})"))
        .withColumn(name, F.expr(f"min(low) OVER (PARTITION BY {key})"))
        .filter(f"high > {name}")
        .select(key, "_salt", name)
    )
    joined_df = join_null_safe(salted_df, group_min_df, [key, "_salt"], "left")
    return joined_df.withColumn(name, F.coalesce(name, unique_col)).drop("_salt")
