"""Streaming results match the equivalent batch job regardless of arrival order and restarts."""

import cProfile
import os
import random
from contextlib import contextmanager
from functools import partial
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from catalytics.cleaning.rules import get_valid_readings
from catalytics.plans.load import load_catalogue
from catalytics.plans.queries import catalogue_load
from catalytics.schema import (
    CATALOGUE_FIELDS,
    FEED_FIELDS,
    LISTING_FIELDS,
    TRACK_FIELDS,
)
from catalytics.sources import keyed
from catalytics.sources.datasets import read_feed, read_tracks
from catalytics.sources.records import INDEXED_HEADER
from catalytics.sources.versions import VersionedFolder
from catalytics.specs import spec_sql
from catalytics.streaming import queries, state
from catalytics.streaming.ingest import FeedIngest, FolderLoad
from catalytics.streaming.inputs import replay_feed, watch_export, watch_feed
from catalytics.streaming.monitors import HitCrossings, HourlyQuality, LiveGenreSummary
from catalytics.streaming.scoring import HitScoring
from tests import brute_force, odd_rows
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    csv_record,
    write_data_dir,
    make_listing,
    make_message,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(autouse=True)
def compact_often(monkeypatch, configure):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", 1)
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_feed_file(inbox, messages):
    name = f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(messages, FEED_FIELDS), inbox / name)


@contextmanager
def stopping_after(writes):
    """Inject a failure right after `writes` commits and assert that the streaming query fails."""
    original_commit = VersionedFolder.commit
    commits = []

    def commit_then_fail(*args):
        commits.append(original_commit(*args))
        if len(commits) == writes:
            raise RuntimeError("stopped")
        return commits[-1]

    with patch.object(VersionedFolder, "commit", commit_then_fail):
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


def crash_and_resume(make_job, stream, writes=1):
    """Fail a job mid-batch after `writes` commits, then resume with a new job instance."""
    with stopping_after(writes):
        make_job().catch_up(stream)
    return make_job().catch_up(stream)


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (FeedIngest, queries.stream_catalogue_ingest),
        (LiveGenreSummary, queries.stream_genre_summary),
        (HourlyQuality, queries.stream_hourly_quality),
        (HitCrossings, queries.stream_hit_crossings),
    ],
)
def test_output_is_exactly_once_with_failure_in_every_batch(
    spark, odd, inbox, job, query
):
    for messages in (odd_rows.FEED[:30], odd_rows.FEED[60:], odd_rows.FEED[30:60]):
        write_feed_file(inbox, messages)
        feed = watch_feed(spark, str(inbox))
        result = crash_and_resume(lambda: job(spark, str(inbox.parent / "job")), feed)
    assert_results_equal(result, run_sql(spec_sql(query), odd))


def test_late_reading_retracts_crossing(spark, inbox):
    job = HitCrossings(spark, str(inbox.parent / "job"))

    def ingest_and_get_crossings(*messages):
        write_feed_file(inbox, messages)
        return collect_sorted_rows(
            job.catch_up(watch_feed(spark, str(inbox))).select("feed_id", "direction")
        )

    assert ingest_and_get_crossings(
        make_message(1, "a", 1), make_message(2, "a", 9, popularity=80)
    ) == [(2, "up")]
    assert ingest_and_get_crossings(make_message(3, "a", 5, popularity=70)) == [
        (3, "up")
    ]


def test_late_file_with_earlier_rows_corrects_ledger(spark, odd, inbox):
    records = [record for _, _, record in odd_rows.RECORDS]
    random.Random(6).shuffle(records)
    make_job = partial(FolderLoad, spark, str(inbox.parent / "job"), str(inbox))
    for n, writes in enumerate([1, 4, 5]):
        (inbox / f"{n}.csv").write_text(
            "\n".join([INDEXED_HEADER, *records[n::3]]), "utf-8"
        )
        ledger = crash_and_resume(make_job, watch_export(spark, str(inbox)), writes)
    assert_results_equal(make_job().tracks(), run_sql(spec_sql(catalogue_load), odd))
    quarantine_counts = make_job().quarantine.read().groupBy("reason").count()
    assert collect_sorted_rows(quarantine_counts) == [
        ("bad_index", 5),
        ("too_many_fields", 3),
    ]
    csv_rows = [
        (index, f"{index % 3}.csv", record) for index, record in enumerate(records)
    ]
    batch_data_dir = write_data_dir(inbox.parent / "delivered", track_csv=csv_rows)
    assert_results_equal(
        ledger, run_sql(spec_sql(queries.stream_csv_folder_load), batch_data_dir)
    )


def assert_scores_unique_and_correct(spark, scores, data_dir):
    messages = get_valid_readings(read_feed(spark, data_dir)).distinct().toPandas()
    messages = messages.dropna(subset=brute_force.FEATURES).sort_values("feed_id")
    actual = scores.toPandas().sort_values("feed_id")
    assert list(actual.feed_id) == list(messages.feed_id)
    expected = brute_force.predict_logistic_probabilities(
        messages, brute_force.modelling_rows(data_dir)
    )
    np.testing.assert_allclose(actual.probability, expected, atol=1e-4)


def test_message_scores_match_optimal_model(spark, sample):
    assert_scores_unique_and_correct(
        spark, queries.stream_hit_scoring(spark, sample), sample
    )


def test_scoring_resumes_with_original_model(spark, odd, tiny, inbox):
    job_dir = str(inbox.parent / "job")
    for messages, data_dir in ((odd_rows.FEED[:30], odd), (odd_rows.FEED[30:], tiny)):
        HitScoring(spark, job_dir).train(read_tracks(spark, data_dir))
        write_feed_file(inbox, messages)
        scores = crash_and_resume(
            lambda: HitScoring(spark, job_dir), watch_feed(spark, str(inbox))
        )
    assert_scores_unique_and_correct(spark, scores, odd)


def test_replay_feed_processes_all_rows_in_multiple_batches(spark, odd, tmp_path):
    job = HitCrossings(spark, str(tmp_path))
    batch_sizes = []
    job.prepare, job.store = lambda stream: stream, lambda batch, _: batch_sizes.append(
        batch.count()
    )
    replay_feed(job, f"{odd}/track_feed.parquet")
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == len(odd_rows.FEED)


@pytest.mark.parametrize(
    ("query", "writes"),
    [
        (queries.stream_csv_folder_load, 5),
        (queries.stream_catalogue_ingest, 3),
        (queries.stream_genre_summary, 3),
        (queries.stream_hourly_quality, 3),
        (queries.stream_hit_crossings, 3),
        (queries.stream_hit_scoring, 4),
    ],
)
def test_query_resumes_after_failure_in_second_batch(
    spark, odd, tmp_path, query, writes
):
    with stopping_after(writes):
        query(spark, odd, str(tmp_path))
    resumed = query(spark, odd, str(tmp_path))
    if spec_sql(query):
        assert_results_equal(resumed, run_sql(spec_sql(query), odd))
    else:
        assert_scores_unique_and_correct(spark, resumed, odd)
    commit_paths = set(tmp_path.rglob("commit-*"))
    assert_results_equal(query(spark, odd, str(tmp_path)), resumed)
    assert set(tmp_path.rglob("commit-*")) == commit_paths


def write_csv_file(inbox, name, fields, track_ids):
    """Write a CSV file with a descending index and CRLF line endings, including in track names."""
    rows = [
        make_listing(-n, track_id, track_name=f"{name}\r\n{n}")
        for n, track_id in enumerate(track_ids)
    ]
    lines = [
        ",".join(fields).removeprefix("row_no"),
        *(csv_record(row, fields) for row in rows),
    ]
    (inbox / name).write_bytes("\r\n".join(lines).encode())


def test_streaming_unindexed_files_matches_batch_load(spark, inbox):
    job = FolderLoad(spark, str(inbox.parent / "job"), str(inbox))
    input_files = {"a.csv": (TRACK_FIELDS, "xyyz"), "a": (LISTING_FIELDS, "wwx")}
    for name, (fields, track_ids) in input_files.items():
        write_csv_file(inbox, name, fields, track_ids)
        ledger = job.catch_up(watch_export(spark, str(inbox)))
    assert collect_sorted_rows(ledger) == [
        ("a", 3, 1, 0, 0, 0, 2),
        ("a.csv", 4, 2, 0, 0, 0, 2),
    ]
    batch_tracks = load_catalogue(spark, str(inbox), str(inbox.parent / "store"))
    assert_results_equal(job.tracks(), batch_tracks.select(*CATALOGUE_FIELDS))
    assert ("a\r\n2",) in collect_sorted_rows(job.tracks().select("track_name"))


def test_running_folder_load_ingests_new_files(spark, inbox):
    job = FolderLoad(spark, str(inbox.parent / "job"), str(inbox))
    active_queries = job.start(
        watch_export(spark, str(inbox)), every="200 milliseconds"
    )
    try:
        write_csv_file(inbox.parent, "new.csv", LISTING_FIELDS, "xyy")
        (inbox.parent / "new.csv").rename(inbox / "new.csv")
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert collect_sorted_rows(job.result()) == [("new.csv", 3, 1, 0, 0, 0, 2)]


def test_unindexed_file_is_rejected_after_indexed_files(spark, inbox):
    job = FolderLoad(spark, str(inbox.parent / "job"), str(inbox))
    write_csv_file(inbox, "first.csv", LISTING_FIELDS, "x")
    ledger_before = collect_sorted_rows(job.catch_up(watch_export(spark, str(inbox))))
    write_csv_file(inbox, "second.csv", TRACK_FIELDS, "y")
    with pytest.raises(StreamingQueryException, match="second.csv lacks the index"):
        job.catch_up(watch_export(spark, str(inbox)))
    assert collect_sorted_rows(job.result()) == ledger_before


@pytest.mark.parametrize(("kind", "keys"), [(HitCrossings, 2), (LiveGenreSummary, 1)])
def test_batch_cost_is_independent_of_history_length(spark, inbox, kind, keys):
    write_feed_file(inbox, [make_message(n, "hot", hour=n / 100) for n in range(5000)])
    for n in range(1, 50):
        hour = n if kind is HitCrossings else 99 + n
        write_feed_file(inbox, [make_message(-n, "hot", hour, popularity=90)])
    for path in inbox.iterdir():
        os.utime(path, (int(path.stem),) * 2)
    job = kind(spark, str(inbox.parent / "job"))
    change_counts = []
    job.store = lambda batch, _: change_counts.append(batch.count())
    (query,) = job.start(watch_feed(spark, str(inbox), files_per_batch=1))
    query.awaitTermination()
    batch_metrics = [
        (p.numInputRows, p.stateOperators[0].numRowsUpdated)
        for p in query.recentProgress
    ]
    assert (batch_metrics[1:], change_counts[1:]) == ([(1, keys)] * 49, [2] * 49)


def test_crossings_are_per_track_when_state_keys_are_shared(spark, inbox):
    track_ids = range(6000)
    for hour in (0, 2, 1):
        popularities = [80 if n >> hour & 1 else 20 for n in track_ids]
        write_feed_file(
            inbox,
            [
                make_message(3 * n + hour, str(n), hour, popularity=popularities[n])
                for n in track_ids
            ],
        )
    job = HitCrossings(spark, str(inbox.parent / "job"))
    (query,) = job.start(watch_feed(spark, str(inbox), files_per_batch=2))
    query.awaitTermination()
    assert max(p.stateOperators[0].numRowsUpdated for p in query.recentProgress) < len(
        track_ids
    )
    batch_data_dir = write_data_dir(
        inbox.parent / "whole", track_feed=pq.read_table(inbox).to_pylist()
    )
    assert_results_equal(
        job.result(), run_sql(spec_sql(queries.stream_hit_crossings), batch_data_dir)
    )


def test_merge_readings_makes_no_python_calls_per_track_or_reading():
    def count_calls(num_tracks):
        ids = np.arange(num_tracks)
        first_batch = pd.DataFrame(
            {"track_id": ids.astype(str), "micros": 0, "feed_id": ids}
        )
        shard_state, _ = state.merge_readings(
            None, [first_batch.assign(popularity=20)], 10, between=True
        )
        second_batch = first_batch.assign(
            micros=10, feed_id=ids + num_tracks, popularity=80
        )
        with cProfile.Profile() as profile:
            _, changes = state.merge_readings(
                shard_state, [second_batch], 10, between=True
            )
        expected = second_batch.assign(sign=1, previous_popularity=20)
        assert pd.DataFrame(changes).to_dict("list") == expected.to_dict("list")
        return sum(entry.callcount for entry in profile.getstats())

    assert count_calls(20_000) < count_calls(100) + 1000


def test_ids_differing_only_after_null_byte_have_separate_crossings(spark, inbox):
    # These malformed IDs are synthetic test data.
    ids = ["a\0x", "a\0y", "a\0z"]
    hit_messages = [
        make_message(10 + n, track_id, 2, popularity=80)
        for n, track_id in enumerate(ids)
    ]
    write_feed_file(
        inbox,
        [
            *(make_message(n, track_id, 1) for n, track_id in enumerate(ids)),
            *hit_messages,
        ],
    )
    crossings = HitCrossings(spark, str(inbox.parent / "job")).catch_up(
        watch_feed(spark, str(inbox))
    )
    assert collect_sorted_rows(crossings.select("feed_id", "track_id")) == list(
        enumerate(ids, 10)
    )


def test_first_listings_are_per_track_when_state_keys_are_shared(spark, inbox):
    job = FolderLoad(spark, str(inbox.parent / "job"), str(inbox))
    ids = [None, *range(1, 6000)]
    for name, start, ids_in_file in (
        ("later.csv", 9000, ids),
        ("earlier.csv", 0, ids[:500]),
    ):
        records = (
            csv_record(make_listing(n, track_id))
            for n, track_id in enumerate(ids_in_file, start)
        )
        (inbox / name).write_text("\n".join([INDEXED_HEADER, *records]), "utf-8")
        _, ranking_query = job.start(watch_export(spark, str(inbox)))
        ranking_query.awaitTermination()
        assert ranking_query.lastProgress.stateOperators[0].numRowsUpdated < len(ids)
    assert collect_sorted_rows(job.result()) == [
        ("earlier.csv", 500, 0, 0, 0, 0, 500),
        ("later.csv", 6000, 500, 0, 0, 0, 5500),
    ]
    assert job.tracks().count() == len(ids)
