"""End-to-end tests for job outputs, missing input handling and failure recovery."""

import json
from datetime import date, datetime, timedelta
from unittest.mock import DEFAULT, patch

import numpy as np
import pytest

from catalytics.analytics import queries as analytics
from catalytics.analytics import summaries
from catalytics.cleaning.queries import (
    clean_tracks,
    csv_record_quarantine,
    csv_typed_records,
)
from catalytics.models.forest import ForestSettings
from catalytics.plans import dashboard, history, load, merges, model_comparison, queries
from catalytics.plans.full_run import STAGES, CatalogueRun
from catalytics.plans.question_report import answer_questions
from catalytics.plans.track_versions import catalogue_as_of, store_versions
from catalytics.schema import CATALOGUE_FIELDS, FEED_FIELDS, TRACK_FIELDS
from catalytics.sources import files
from catalytics.sources.archive import restored, unpacked
from catalytics.sources.datasets import (
    read_feed,
    read_listings,
    read_records,
    read_tracks,
)
from catalytics.sources.records import PLAIN_HEADER
from catalytics.sources.tables import Table, TableSet
from catalytics.specs import spec_sql
from tests import brute_force
from tests.support import (
    START,
    assert_results_equal,
    csv_record,
    make_df,
    make_listing,
    make_message,
    collect_sorted_rows,
    run_sql,
    track,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stored(spark, path):
    return Table(spark, str(path)).read()


@pytest.mark.parametrize(
    "job",
    [
        load.load_catalogue,
        answer_questions,
        model_comparison.compare_models,
        dashboard.refresh_dashboard,
    ],
)
def test_missing_input_fails_before_any_write(spark, tmp_path, job):
    with pytest.raises(files.MissingInputError, match=str(tmp_path / "absent")):
        job(spark, str(tmp_path / "absent"), str(tmp_path / "output"))
    assert not list(tmp_path.iterdir())


def test_load_overwrites_all_outputs(spark, tiny, odd, tmp_path):
    for data_dir in (tiny, odd):
        with restored(read_records(spark, data_dir)) as export_path:
            load.load_catalogue(spark, export_path, str(tmp_path))
    tracks = stored(spark, tmp_path / load.TRACKS)
    assert_results_equal(tracks, run_sql(spec_sql(queries.catalogue_load), odd))
    assert_results_equal(
        stored(spark, tmp_path / load.GENRE_SUMMARY), summaries.genre_summary(tracks)
    )
    assert_results_equal(
        stored(spark, tmp_path / load.ARTIST_SUMMARY), summaries.artist_summary(tracks)
    )
    expected_quarantine = run_sql(spec_sql(csv_record_quarantine), odd).drop_columns(
        "record_no"
    )
    assert_results_equal(
        stored(spark, tmp_path / load.QUARANTINE).drop("row_no"), expected_quarantine
    )
    assert (
        json.loads((tmp_path / load.REPORT_FILE).read_text())["end_rows"]
        == tracks.count()
    )


def test_quality_report_row_counts_reconcile(spark, odd):
    report = queries.catalogue_quality_report(spark, odd).first()
    assert report.issues_fixed == [
        "Dropped unnamed index column",
        "Removed 45 duplicate track_ids",
        "Removed 9 rows with null critical fields",
        "Removed 4 songs with 0ms duration",
        "Removed 1 songs longer than 15 minutes",
    ]
    assert (report.start_rows, report.rows_removed, report.end_rows) == (77, 59, 18)
    assert report.columns == list(CATALOGUE_FIELDS)
    assert datetime.fromisoformat(report.timestamp).tzinfo


def test_load_without_index_deduplicates_in_file_order(spark, tmp_path):
    export_dir = tmp_path / "export"
    output_dir = tmp_path / "store"
    export_dir.mkdir()
    for file_name, track_ids in {"b.csv": "xyz", "a.csv": "wxx"}.items():
        records = (
            csv_record(make_listing(0, track_id), TRACK_FIELDS)
            for track_id in track_ids
        )
        (export_dir / file_name).write_text("\n".join([PLAIN_HEADER, *records]))
    tracks = load.load_catalogue(spark, str(export_dir), str(output_dir))
    expected_lineage = [
        ("w", "a.csv", 1),
        ("x", "a.csv", 2),
        ("y", "b.csv", 2),
        ("z", "b.csv", 3),
    ]
    assert (
        collect_sorted_rows(tracks.select("track_id", "file_name", "place"))
        == expected_lineage
    )
    report = json.loads((output_dir / load.REPORT_FILE).read_text())
    assert report["issues_fixed"] == ["Removed 2 duplicate track_ids"]


def test_question_report_writes_popularity_histogram(spark, odd, tmp_path):
    answer_questions(spark, f"{odd}/tracks.parquet", str(tmp_path))
    (histogram,) = (
        TableSet(spark, str(tmp_path)).read(["q6_popularity_histogram"]).values()
    )
    assert_results_equal(
        histogram, run_sql(spec_sql(analytics.popularity_histogram), odd)
    )


def test_read_tab_returns_published_tables(spark, odd, tmp_path):
    dashboard.refresh_dashboard(spark, f"{odd}/tracks.parquet", str(tmp_path))
    for tab in dashboard.TABS:
        for name, table in dashboard.read_tab(spark, str(tmp_path), tab).items():
            assert_results_equal(
                table, run_sql(spec_sql(getattr(analytics, name)), odd)
            )
    with pytest.raises(ValueError, match="no tab 'lyrics'"):
        dashboard.read_tab(spark, str(tmp_path), "lyrics")


def test_dashboard_refresh_is_isolated_from_concurrent_load(spark, odd, tmp_path):
    catalogue = merges.get_or_create_catalogue(
        read_tracks(spark, odd), str(tmp_path / "tracks")
    )
    build_views = dashboard.build_views

    def load_then_build(tracks):
        catalogue.replace(tracks.limit(3))
        return build_views(tracks)

    with patch.object(dashboard, "build_views", load_then_build):
        published = dashboard.refresh_dashboard(
            spark, catalogue.path, str(tmp_path / "dashboard")
        )
    assert_results_equal(published, run_sql(spec_sql(queries.dashboard_refresh), odd))


def assert_report_matches_confusion_matrix(report, metrics):
    matrix = np.array([[metrics.tn, metrics.fp], [metrics.fn, metrics.tp]])
    support = matrix.sum(axis=1)
    predicted = matrix.sum(axis=0)
    correct = matrix.diagonal()
    counts = np.c_[support, predicted, correct]
    class_metrics = correct[:, None] / np.maximum(
        np.c_[predicted, support, (predicted + support) / 2], 1
    )
    expected = [
        *np.c_[counts, class_metrics],
        [*counts.sum(axis=0), *class_metrics.mean(axis=0)],
        [*counts.sum(axis=0), *np.average(class_metrics, axis=0, weights=support)],
    ]
    rows = sorted(report.collect())
    assert [row.line for row in rows] == ["0", "1", "macro avg", "weighted avg"]
    np.testing.assert_allclose([row[3:9] for row in rows], expected)
    assert {(row.modelling_rows, row.auc) for row in rows} == {
        (metrics.modelling_rows, metrics.auc)
    }


def test_class_report_and_full_run_queries_return_expected_counts(spark, tiny):
    rows = brute_force.modelling_rows(tiny)
    report = (
        queries.trained_model_class_report(spark, tiny).toPandas().set_index("line")
    )
    assert list(report.support["1"]) == [round(rows.is_hit.sum() / 5)] * 2
    assert len(report) == 8 and set(report.modelling_rows) == {len(rows)}
    summary = queries.catalogue_full_run(spark, tiny).first()
    statements = (spec_sql(csv_typed_records), spec_sql(queries.catalogue_load))
    assert summary[:2] == tuple(
        len(run_sql(statement, tiny)) for statement in statements
    )


def test_both_models_beat_single_feature_baseline(spark, sample, tmp_path):
    metrics = model_comparison.compare_models(
        spark, f"{sample}/tracks.parquet", str(tmp_path)
    )
    rows = brute_force.modelling_rows(sample)
    table_names = [
        "confusion_matrices",
        "roc_curves",
        "feature_importances",
        "classification_reports",
    ]
    matrices, curves, importances, reports = (
        TableSet(spark, str(tmp_path)).read(table_names).values()
    )
    assert metrics.count() == 2
    for model in metrics.collect():
        model_filter = f"model_name = '{model.model_name}'"
        counts = [
            row.total_rows for row in sorted(matrices.where(model_filter).collect())
        ]
        assert counts == [model.tn, model.fp, model.fn, model.tp]
        assert sum(counts) == model.test_rows == pytest.approx(len(rows) / 5, abs=1)
        assert (model.modelling_rows, model.hit_rate) == (len(rows), rows.is_hit.mean())
        assert model.accuracy == pytest.approx(model.recall)
        assert model.auc >= brute_force.best_single_auc(rows)
        curve = curves.where(model_filter).toPandas().sort_values("point")
        assert (curve.fpr.diff() * curve.tpr.rolling(2).mean()).sum() == pytest.approx(
            model.auc
        )
        assert_report_matches_confusion_matrix(reports.where(model_filter), model)
    assert (importances.count(), importances.where("in_top_5").count()) == (14, 5)


def test_interrupted_run_resumes_without_reloading(spark, sample, tmp_path):
    with unpacked(read_records(spark, sample)) as export_path:
        job = CatalogueRun(
            spark, export_path, str(tmp_path), ForestSettings(trees=4, max_depth=3)
        )
        with pytest.raises(files.MissingInputError, match=load.TRACKS):
            job.run("dashboard")
        with patch.object(
            model_comparison, "compare_models", side_effect=SimulatedCrash
        ):
            with pytest.raises(SimulatedCrash):
                job.run()
    # The export has been deleted, so the resumed run must read from the stored tables.
    assert job.finished() == ["load", "questions"]
    job.run(resume=True)
    assert job.finished() == list(STAGES)

    summary = job.summary().first()
    tracks = run_sql(spec_sql(queries.catalogue_load), sample).to_pandas()
    popularity_by_genre = tracks.groupby("track_genre").popularity
    assert summary[:7] == (
        len(run_sql(spec_sql(csv_typed_records), sample)),
        len(tracks),
        len(popularity_by_genre),
        tracks.artists.nunique(),
        tracks.is_hit.sum(),
        popularity_by_genre.mean()[popularity_by_genre.size() >= 100].idxmax(),
        len(tracks.dropna(subset=["track_id", *brute_force.FEATURES])),
    )
    assert 0.5 < summary.logistic_auc <= 1 and 0.5 < summary.forest_auc <= 1


def test_new_load_resets_previous_run_progress(spark, tmp_path):
    job = CatalogueRun(spark, str(tmp_path), str(tmp_path))
    with patch.object(dashboard, "refresh_dashboard"):
        job.run("dashboard")
    assert job.finished() == ["dashboard"]
    with patch.object(
        load, "load_catalogue", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        job.run()
    assert job.finished() == []
    with pytest.raises(ValueError, match="no stage"):
        job.run("charts")


def test_append_new_tracks_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        catalogue = merges.get_or_create_catalogue(
            read_tracks(spark, odd), str(tmp_path)
        )
        result = merges.append_new_tracks(catalogue, read_listings(spark, odd))
    assert_results_equal(result, run_sql(spec_sql(queries.catalogue_append_new), odd))


def test_upsert_is_atomic_and_idempotent(spark, odd, tmp_path):
    tracks = read_tracks(spark, odd)
    feed = read_feed(spark, odd)
    catalogue = merges.get_or_create_catalogue(tracks, str(tmp_path))
    with patch.object(files, "write_text", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        merges.upsert_feed(catalogue, feed)
    assert_results_equal(catalogue.read(), tracks)
    first_result, second_result = (
        merges.upsert_feed(catalogue, feed).drop("action") for _ in range(2)
    )
    assert_results_equal(second_result, first_result)
    assert catalogue.read().where("track_id IS NULL").count() == 1


def test_upsert_writes_only_changed_rows_until_compaction(spark, sample, tmp_path):
    tracks = read_tracks(spark, sample)
    existing_id = tracks.where("track_id IS NOT NULL").first().track_id
    catalogue = merges.get_or_create_catalogue(tracks, str(tmp_path))
    for i, (track_id, num_commits) in enumerate(
        [(existing_id, 2), ("new", 3), (existing_id, 4), ("new", 2)]
    ):
        feed = make_df(spark, [make_message(i, track_id, popularity=i)], FEED_FIELDS)
        with patch("catalytics.sources.catalogue.MAX_CHANGES", 3):
            merges.upsert_feed(catalogue, feed)
        written = spark.read.parquet(catalogue.current()[-1].folder)
        assert (written.count(), written.columns) == (1, list(CATALOGUE_FIELDS))
        assert len(catalogue.current()) == num_commits
    changed = catalogue.read().exceptAll(tracks).select("popularity", "track_id")
    assert collect_sorted_rows(changed) == [(2, existing_id), (3, "new")]
    assert catalogue.read().count() == tracks.count() + 1


def test_catalogue_as_of_returns_point_in_time_snapshot(spark, tmp_path):
    tracks = make_df(
        spark, [track("old"), track("still"), track(None)], CATALOGUE_FIELDS
    )
    messages = [
        make_message(1, "old", hour=1),
        make_message(3, "old", hour=2, popularity=80),
        make_message(2, "old", hour=2, popularity=10),
        make_message(4, "new", hour=3, popularity=120),
        make_message(5, "new", hour=4, popularity=100),
        make_message(6, "old", hour=5),
    ]
    for _ in range(2):
        versions = store_versions(
            tracks, make_df(spark, messages, FEED_FIELDS), str(tmp_path)
        )
    assert collect_sorted_rows(
        versions.select("track_id", "version", "feed_id", "is_current")
    ) == [
        ("new", 1, 4, True),
        ("old", 1, None, False),
        ("old", 2, 3, False),
        ("old", 3, 6, True),
        ("still", 1, None, True),
    ]

    def snapshot_at(hour):
        snapshot = catalogue_as_of(spark, str(tmp_path), START + timedelta(hours=hour))
        return collect_sorted_rows(snapshot.select("track_id", "popularity"))

    assert snapshot_at(1.9) == [("old", 50), ("still", 50)]
    assert snapshot_at(2) == [("old", 80), ("still", 50)]
    assert snapshot_at(5) == [("new", 100), ("old", 50), ("still", 50)]


def test_interrupted_history_update_resumes_from_last_stored_day(spark, odd, tmp_path):
    tracks = read_tracks(spark, odd)
    feed = read_feed(spark, odd)
    path = str(tmp_path)
    original_summarise = history.summarise_days
    with patch.object(
        history, "summarise_days", wraps=original_summarise
    ) as mock_summarise:
        mock_summarise.side_effect = [DEFAULT, SimulatedCrash, DEFAULT]
        with pytest.raises(SimulatedCrash):
            history.update_history(tracks, feed, path, days_per_pass=3)
        resumed = history.update_history(tracks, feed, path)
    assert mock_summarise.call_args.args[2] == [
        date(2025, 3, day) for day in (2, 3, 10)
    ]
    assert_results_equal(resumed, run_sql(spec_sql(queries.daily_genre_summary), odd))


def test_history_update_recomputes_incomplete_last_day(spark, odd, tmp_path):
    tracks = read_tracks(spark, odd)
    feed = read_feed(spark, odd)
    path = str(tmp_path)
    history.update_history(
        tracks, feed.where("feed_id != 8"), path, until=date(2025, 3, 2)
    )
    expected = run_sql(spec_sql(queries.daily_genre_summary), odd)
    assert_results_equal(history.update_history(tracks, feed, path), expected)


def test_history_backfill_overwrites_stale_days(spark, odd, tmp_path):
    tracks = read_tracks(spark, odd)
    feed = read_feed(spark, odd)
    path = str(tmp_path)
    stale_days = [date(2025, 3, 2), date(2025, 3, 3)]
    expected = run_sql(spec_sql(queries.daily_genre_summary), odd)
    history.update_history(tracks, feed.where("feed_id != 8"), path)
    assert collect_sorted_rows(
        history.update_history(tracks, feed, path)
    ) != collect_sorted_rows(expected)
    assert_results_equal(
        history.update_history(tracks, feed, path, redo=stale_days), expected
    )


def test_saved_forest_scores_new_tracks_in_export(spark, sample):
    scores = queries.score_new_export(spark, sample).toPandas().set_index("track_id")
    new_tracks_sql = (
        f"FROM ({spec_sql(clean_tracks)}) ANTI JOIN tracks USING (track_id)"
    )
    new_tracks = (
        run_sql(new_tracks_sql, sample)
        .to_pandas()
        .dropna(subset="track_id")
        .set_index("track_id")
    )
    assert sorted(scores.index) == sorted(new_tracks.index)
    rows = new_tracks.join(scores.drop(columns="is_hit"))
    assert (rows.scorable == rows[brute_force.FEATURES].notna().all(axis=1)).all()
    assert (rows.scorable == rows.probability.notna()).all()
    rows = rows[rows.scorable]
    assert brute_force.auc(
        rows.is_hit, rows.probability
    ) >= brute_force.best_single_auc(rows)
