"""Single-scan approximate aggregates with error bounds. Only fixed-size sketches are shuffled."""

import math

from pyspark.sql import DataFrame

from catalytics.analytics.boxes import BOX_PLOT_FEATURES, QUARTILES
from catalytics.functions.sql import inline_rows, literal, to_aliased_columns
from catalytics.operators.sketching import aggregate_in_two_stages


def distinct_artists(tracks: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct artist count per genre and overall using HyperLogLog.

    The standard error is 1.04 / sqrt(2 ** precision): 0.8% by default, and less for small counts.
    """
    # Hash first, because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(artists), {precision})"
    agg_specs = {"size": ("count(*)", "sum"), "sketch": (sketch_expr, "hll_union_agg")}
    genre_sketches = aggregate_in_two_stages(tracks, ["track_genre"], agg_specs)
    per_genre = genre_sketches.selectExpr(
        "'genre' AS scope",
        "track_genre",
        "size AS total_tracks",
        "hll_sketch_estimate(sketch) AS approx_artists",
    )
    overall = genre_sketches.selectExpr(
        "'all'",
        "NULL",
        "coalesce(sum(size), 0)",
        "hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return per_genre.union(overall)


def feature_quartiles(tracks: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate box plot quartiles to within ``rank_error`` in rank, with exact min and max."""
    # This size keeps the KLL sketch's error bound below half of rank_error.
    sketch_size = math.ceil(8 / rank_error)

    def build_agg_specs(column: str) -> dict[str, tuple[str, str]]:
        return {
            "n": (f"count({column})", "sum"),
            "min_value": (f"double(min({column}))", "min"),
            "max_value": (f"double(max({column}))", "max"),
            "sketch": (
                f"kll_sketch_agg_double(double({column}), {sketch_size})",
                "kll_merge_agg_double",
            ),
        }

    agg_specs = {
        f"{c}_{name}": spec
        for c in BOX_PLOT_FEATURES
        for name, spec in build_agg_specs(c).items()
    }
    feature_rows = (
        {"feature": literal(c)} | {name: f"{c}_{name}" for name in build_agg_specs(c)}
        for c in BOX_PLOT_FEATURES
    )
    quartile_exprs = {
        name: f"kll_sketch_get_quantile_double(sketch, {literal(probability)})"
        for name, probability in QUARTILES.items()
    }
    return (
        aggregate_in_two_stages(tracks, ["is_hit"], agg_specs)
        .selectExpr("is_hit", inline_rows(feature_rows))
        .filter("n > 0")
        .select(
            "is_hit",
            "feature",
            "n",
            "min_value",
            *to_aliased_columns(**quartile_exprs),
            "max_value",
        )
    )


def approx_frequent_artists(tracks: DataFrame, max_error: float = 0.001) -> DataFrame:
    """Find the most frequent artists (heavy hitters) using a frequent-items sketch.

    ``max_error`` bounds each count's error as a fraction of all tracks. The result includes every
    artist with a share above ``2 * max_error`` and none with a share below ``max_error``.
    """
    # The sketch's error is at most 3.5 / capacity of all rows, which is below half of max_error.
    capacity = math.ceil(8 / max_error)
    num_candidates = math.ceil(1 / max_error)
    agg_specs = {
        "size": ("count(*)", "sum"),
        "sketch": (
            f"approx_top_k_accumulate(artists, {capacity})",
            "approx_top_k_combine",
        ),
    }
    return (
        aggregate_in_two_stages(tracks, [], agg_specs)
        .selectExpr("size", f"inline(approx_top_k_estimate(sketch, {num_candidates}))")
        .filter(f"count > 1.5 * {literal(max_error)} * size")
        .selectExpr(
            "item AS artists", "count AS approx_tracks", "size AS catalogue_tracks"
        )
    )
