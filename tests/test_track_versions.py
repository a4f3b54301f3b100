"""Building the version history shuffles only changed tracks, regardless of history length."""

from unittest.mock import patch

import pytest

from catalytics.operators import joins
from catalytics.plans import queries, track_versions
from catalytics.schema import CATALOGUE_FIELDS, FEED_FIELDS
from catalytics.sources import files
from catalytics.sources.scratch import get_checkpoint_dir
from tests.support import (
    assert_matches_sql_spec,
    write_data_dir,
    make_df,
    make_message,
    collect_sorted_rows,
    track,
)


def test_short_histories_are_not_checkpointed(spark, tmp_path):
    tracks = make_df(spark, [track(str(n)) for n in range(2000)], CATALOGUE_FIELDS)
    feed = make_df(
        spark,
        [make_message(n, str(n), popularity=80) for n in range(2000)],
        FEED_FIELDS,
    )
    bytes_before = files.count_bytes(spark, get_checkpoint_dir(spark))
    assert track_versions.store_versions(tracks, feed, str(tmp_path)).count() == 4000
    assert (
        files.count_bytes(spark, get_checkpoint_dir(spark)) - bytes_before < 2000 * 100
    )


def test_long_history_versions_match_sql_spec(spark, odd, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(track_versions, "LONG_HISTORY", 2)
    assert_matches_sql_spec(spark, queries.catalogue_version_history, odd)


def test_long_history_adds_no_extra_scan_of_tracks(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(track_versions, "LONG_HISTORY", 2)
    feed = [
        make_message(n, track_id, hour=n, popularity=n)
        for n, track_id in enumerate("aaab")
    ]
    data_dir = write_data_dir(
        tmp_path, tracks=[track(track_id) for track_id in "abc"], track_feed=feed
    )
    df_class = type(spark.range(0))
    with (
        patch.object(
            df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
        ) as mock_checkpoint,
        patch.object(track_versions.Table, "replace") as mock_replace,
    ):
        queries.catalogue_version_history(spark, data_dir)
    for call in [*mock_checkpoint.call_args_list, mock_replace.call_args]:
        call.args[0].select("*").explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert sum("is_hit#" in scan for scan in scans) == 2


@pytest.mark.parametrize("long_history", [2, 100])
def test_handles_null_and_duplicate_ids_in_short_and_long_histories(
    spark, tmp_path, monkeypatch, long_history
):
    monkeypatch.setattr(track_versions, "LONG_HISTORY", long_history)
    tracks = make_df(
        spark,
        [track(track_id) for track_id in ("read", "still", None)] * 2,
        CATALOGUE_FIELDS,
    )
    messages = [
        make_message(1, "read", 1),
        make_message(2, "read", 2, album_name=None),
        make_message(3, None),
    ]
    feed = make_df(spark, messages * 2, FEED_FIELDS)
    versions = track_versions.store_versions(tracks, feed, str(tmp_path))
    assert collect_sorted_rows(
        versions.select("track_id", "version", "feed_id", "is_current")
    ) == [
        ("read", 1, None, False),
        ("read", 2, 2, True),
        *[("still", 1, None, True)] * 2,
    ]


@pytest.mark.parametrize("reuse", [False, True])
@pytest.mark.parametrize("words", [1, 1000])
def test_split_by_match_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words, reuse
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(3000).selectExpr("nullif(id, 0) AS key")
    keys = spark.range(0, 5000, 7).toDF("key")
    matched, unmatched = joins.split_by_match(df, keys, "key", reuse=reuse)
    assert collect_sorted_rows(matched) == [(n,) for n in range(7, 3000, 7)]
    assert collect_sorted_rows(unmatched) == [
        (None,),
        *((n,) for n in range(3000) if n % 7),
    ]
