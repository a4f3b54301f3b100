"""Artist collaboration metrics. Only this module splits credits into individual artist names."""

from pyspark.sql import DataFrame

from catalytics.analytics.tallies import mean, tally
from catalytics.functions.genres import strip_whitespace
from catalytics.functions.sql import to_aliased_columns
from catalytics.operators.grids import union_by_name
from catalytics.operators.joins import join_salted
from catalytics.session import shuffle_partitions
from catalytics.sources.scratch import materialise

_ARTIST_PARTS_EXPR = (
    f"transform(split(artists, ';'), part -> {strip_whitespace('part')})"
)
_ARTIST_NAMES_EXPR = (
    f"sort_array(array_distinct(array_remove({_ARTIST_PARTS_EXPR}, '')))"
)
_AGG_COLUMNS = ["n_rows", "sum_is_hit", "n_popularity", "sum_popularity"]

# Long credits are split into blocks of this many artists to spread pair generation across tasks.
ARTISTS_PER_BLOCK = 16


def summarize_collaborations(tracks: DataFrame) -> DataFrame:
    """Return joint and solo track metrics for each pair of artists that share a credit.

    Credits are split on semicolons, and names are trimmed and matched exactly. Tracks are
    pre-aggregated by credit, so each pair is generated once per credit rather than once per track.
    Solo metrics are joined before pairing, so the pairs are shuffled only once.
    """
    credit_stats = materialise(
        tally(tracks, "artists").selectExpr(
            "monotonically_increasing_id() AS credit",
            f"{_ARTIST_NAMES_EXPR} AS names",
            *_AGG_COLUMNS,
        )
    )
    solo_credits = credit_stats.filter("size(names) = 1").selectExpr(
        "names[0] AS artist", *_AGG_COLUMNS
    )
    solo_stats = tally(solo_credits, "artist").select(
        "artist",
        *to_aliased_columns(solo_tracks="n_rows", solo_popularity=mean("popularity")),
    )
    collaborators = credit_stats.filter("size(names) > 1").selectExpr(
        "credit", "posexplode(names) AS (place, artist)", *_AGG_COLUMNS
    )
    # Duos have twice as many artist rows as pairs. Join in two batches to keep per-task sorts small.
    batches = (collaborators.filter(f"place % 2 = {parity}") for parity in (0, 1))
    enriched = union_by_name(
        join_salted(batch, solo_stats, ["artist"], "credit") for batch in batches
    )
    pairs = _generate_artist_pairs(enriched.fillna(0, ["solo_tracks"]))
    solo_cols = [
        "solo_tracks_a",
        "solo_popularity_a",
        "solo_tracks_b",
        "solo_popularity_b",
    ]
    return tally(pairs, "artist_a", "artist_b", *solo_cols).select(
        "artist_a",
        "artist_b",
        *to_aliased_columns(
            shared_tracks="n_rows", hits="sum_is_hit", avg_popularity=mean("popularity")
        ),
        *solo_cols,
    )


def _generate_artist_pairs(collaborators: DataFrame) -> DataFrame:
    """Return one row per artist pair in each credit, with the name that sorts first as ``a``.

    Each block receives its own artists and all later ones, then pairs each of its own artists with
    those that follow it.
    """
    fields = ["artist", "solo_tracks", "solo_popularity"]
    pair_exprs = {
        f"{field}_{side}": f"{side}.{field}" for side in "ab" for field in fields
    }
    return (
        collaborators.selectExpr(
            "*", f"explode(sequence(0, place div {ARTISTS_PER_BLOCK})) AS block"
        )
        .repartition(shuffle_partitions(collaborators.sparkSession), "credit", "block")
        .groupBy("credit", "block", *_AGG_COLUMNS)
        .agg(
            *to_aliased_columns(
                names=f"sort_array(collect_list(struct({', '.join(fields)})))"
            )
        )
        .selectExpr(
            "*", f"posexplode(slice(names, 1, {ARTISTS_PER_BLOCK})) AS (place, a)"
        )
        .selectExpr(
            "a", "explode(slice(names, place + 2, size(names))) AS b", *_AGG_COLUMNS
        )
        .select(*to_aliased_columns(**pair_exprs), *_AGG_COLUMNS)
    )
