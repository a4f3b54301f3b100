"""Tests that artist pairs are shuffled once and are complete for long or malformed credits."""

import re
from unittest.mock import patch

import pytest

from catalytics.analytics import collaborations, queries
from catalytics.analytics.tallies import tally
from catalytics.schema import CATALOGUE_FIELDS
from tests.support import assert_matches_sql_spec, write_data_dir, make_df, track

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def credit_of(size):
    return ";".join(f"Band {n}" for n in range(size))


def test_pairs_are_shuffled_once_and_never_checkpointed(spark, capsys):
    tracks_df = make_df(spark, [track("t", artists=credit_of(3))], CATALOGUE_FIELDS)
    original_checkpoint = type(tracks_df).checkpoint
    with patch.object(
        type(tracks_df), "checkpoint", autospec=True, side_effect=original_checkpoint
    ) as checkpoint_spy:
        collaborations.summarize_collaborations(tracks_df).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Exchange hashpartitioning.*artist_[ab]#", plan)) == 1
    assert "Broadcast" not in plan
    assert not any(
        "artist_a" in call.args[0].columns for call in checkpoint_spy.call_args_list
    )


def test_pair_generation_for_long_credit_is_spread_across_partitions(spark):
    tracks_df = make_df(spark, [track("t", artists=credit_of(800))], CATALOGUE_FIELDS)
    with patch.object(collaborations, "tally", wraps=tally) as tally_spy:
        collaborations.summarize_collaborations(tracks_df)
    partition_ids_df = tally_spy.call_args.args[0].selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 800 * 799 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_long_malformed_and_duplicate_credits_yield_all_pairs(spark, tmp_path):
    edge_cases = [
        "A;B",
        "B; A;;A",
        "a;B",
        "A",
        " A ",
        "A;A",
        "\xe9;é",
        "B;C",
        "",
        None,
    ]
    credits = [*edge_cases, ";", *map(credit_of, (1, 2, 15, 16, 17, 32, 33, 50))]
    tracks = [
        track(str(n), artists=names, popularity=5 * n)
        for n, names in enumerate(credits)
    ]
    tracks += [*tracks[:4], track(None, artists="A;B")]
    tracks += [
        track("t", artists=a) | {"popularity": None, "is_hit": None}
        for a in ("C", "C;D")
    ]
    assert_matches_sql_spec(
        spark, queries.artist_collaborations, write_data_dir(tmp_path, tracks=tracks)
    )


@pytest.mark.parametrize("tracks", [[], [track("t")]])
def test_no_pairs_without_multi_artist_tracks(spark, tracks):
    assert collaborations.summarize_collaborations(
        make_df(spark, tracks, CATALOGUE_FIELDS)
    ).isEmpty()
