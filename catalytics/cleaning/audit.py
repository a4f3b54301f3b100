"""Audit reports on the rows rejected and values modified when cleaning an export."""

from pyspark.sql import DataFrame

from catalytics.cleaning import rules
from catalytics.functions.genres import region_of, standard_genre
from catalytics.functions.sql import (
    inline_rows,
    to_column_map,
    first_matching_key,
    literal,
    to_aliased_columns,
)
from catalytics.operators.joins import with_group_minimum
from catalytics.operators.ordered import number_rows


def rejected_listings(listings: DataFrame) -> DataFrame:
    """Return each rejected listing in full, with its ``reason`` and its track's ``first_row_no``."""
    reason_expr = first_matching_key(
        {rules.DUPLICATE_REASON: "row_no > first_row_no", **rules.REJECTION_CONDITIONS}
    )
    return (
        with_group_minimum(listings, "track_id", "row_no", "first_row_no")
        .withColumns(to_column_map(reason=reason_expr))
        .filter("reason IS NOT NULL")
    )


def build_cleaning_funnel(listings: DataFrame) -> DataFrame:
    """Count input, rejected and output rows per rule, in one pass and one shuffle of narrow rows."""
    steps = dict(enumerate(rules.RULES, 1))
    conditions_by_step = {
        step: rules.REJECTION_CONDITIONS[rule]
        for step, rule in steps.items()
        if rule in rules.REJECTION_CONDITIONS
    }
    per_track = listings.groupBy("track_id").agg(
        *to_aliased_columns(
            copies="count(*)",
            failed_at=f"min_by({first_matching_key(conditions_by_step)}, row_no)",
        )
    )
    remaining_count_exprs = {
        f"left_{n}": f"count_if(failed_at IS NULL OR failed_at > {n})" for n in steps
    }
    report_rows = (
        {
            "step": step,
            "rule": literal(rule),
            "rows_before": f"left_{step - 1}",
            "rows_removed": f"left_{step - 1} - left_{step}",
            "rows_after": f"left_{step}",
        }
        for step, rule in steps.items()
    )
    totals = per_track.agg(
        *to_aliased_columns(left_0="coalesce(sum(copies), 0)", **remaining_count_exprs)
    )
    return totals.selectExpr(inline_rows(report_rows))


def summarize_clipping(listings: DataFrame) -> DataFrame:
    """Profile the raw values of valid listings against each clipped column's allowed range."""
    report_rows = (
        {
            "column_name": literal(column),
            "missing": f"count_if({column} IS NULL)",
            "below": f"count_if({column} < {low})",
            "above": f"count_if({column} > {high})",
            "in_range": f"count_if({column} >= {low} AND {column} <= {high})",
            "raw_min": f"double(min({column}))",
            "raw_max": f"double(max({column}))",
        }
        for column, (low, high) in rules.CLIP_RANGES.items()
    )
    return rules.get_valid_listings(listings).selectExpr(inline_rows(report_rows))


def renumber_listings(listings: DataFrame) -> DataFrame:
    """Number the valid listings from 0 in export order, keeping the original ``row_no``."""
    valid_listings = rules.get_valid_listings(listings).select("row_no", "track_id")
    return number_rows(valid_listings, ["row_no"]).selectExpr(
        "position - 1 AS position", *valid_listings.columns
    )


def genre_spellings(listings: DataFrame) -> DataFrame:
    """Return each raw genre spelling with its standardised name, region and listing count."""
    return (
        listings.filter("track_genre IS NOT NULL")
        .groupBy(*to_aliased_columns(raw_genre="track_genre"))
        .agg(*to_aliased_columns(listings="count(*)"))
        .withColumns(to_column_map(track_genre=standard_genre("raw_genre")))
        .selectExpr(
            "raw_genre",
            "track_genre",
            f"{region_of('track_genre')} AS region",
            "listings",
            "count(*) OVER (PARTITION BY track_genre) AS spellings",
        )
    )


def repeated_track_conflicts(listings: DataFrame) -> DataFrame:
    """Report the conflicting values for each duplicated track ID.

    ``lost_to_first`` flags tracks where deduplication picks an invalid first listing over a valid
    later one. Listings are pre-aggregated by track and genre to handle any number of duplicates.
    """
    genre_agg_cols = to_aliased_columns(
        copies="count(*)",
        earliest="min(row_no)",
        lowest="min(popularity)",
        highest="max(popularity)",
        any_sound="bool_or(sound)",
        earliest_sound="min_by(sound, row_no)",
    )
    track_agg_cols = to_aliased_columns(
        first_row_no="min(earliest)",
        genres="sort_array(collect_list(genre))",
        min_popularity="min(lowest)",
        max_popularity="max(highest)",
        lost_to_first="bool_or(any_sound) AND NOT min_by(earliest_sound, earliest)",
    )
    return (
        listings.filter("track_id IS NOT NULL")
        .withColumns(
            to_column_map(genre=standard_genre("track_genre"), sound=rules.IS_VALID)
        )
        .groupBy("track_id", "genre")
        .agg(*genre_agg_cols)
        # Most tracks have no duplicates, so filter those out before the expensive collect_list.
        .withColumns(to_column_map(listings="sum(copies) OVER (PARTITION BY track_id)"))
        .filter("listings > 1")
        .groupBy("track_id", "listings")
        .agg(*track_agg_cols)
    )


def summarize_listing_genres(listings: DataFrame) -> DataFrame:
    """Return genre metrics, counting each track under every genre it is listed in.

    For comparison, ``first_tracks`` counts each track under only one genre, as the load job does.
    """
    # Keep invalid listings under a null genre for now, since one may be a track's first listing.
    track_genres = (
        listings.filter("track_id IS NOT NULL")
        .withColumns(to_column_map(sound=rules.IS_VALID))
        .transform(rules.standardise)
        .groupBy("track_id", *to_aliased_columns(genre="if(sound, track_genre, NULL)"))
        .agg(
            *to_aliased_columns(
                earliest="min(row_no)",
                popularity="min_by(popularity, row_no)",
                is_hit="min_by(is_hit, row_no)",
            )
        )
    )
    return (
        track_genres.withColumns(
            to_column_map(first_row_no="min(earliest) OVER (PARTITION BY track_id)")
        )
        .filter("genre IS NOT NULL")
        .groupBy(*to_aliased_columns(track_genre="genre"))
        .agg(
            *to_aliased_columns(
                listed_tracks="count(*)",
                first_tracks="count_if(earliest = first_row_no)",
                avg_popularity="bround(avg(popularity), 3)",
                hit_rate="bround(avg(is_hit), 3)",
            )
        )
    )
