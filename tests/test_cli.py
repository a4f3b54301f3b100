"""End-to-end tests that run the CLI commands in sequence against a single store."""

import shutil

import pyarrow.parquet as pq
import pytest

from catalytics.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args], spark) == 0
        return capsys.readouterr().out

    return run_command


def test_commands_load_publish_and_update_store(run, tiny, tmp_path):
    export = tmp_path / "export.csv"
    store = tmp_path / "store"
    inbox = tmp_path / "inbox"
    records = pq.read_table(f"{tiny}/track_csv.parquet").sort_by("record_no")["record"]
    export.write_text("\n".join(records.to_pylist()), encoding="utf-8")
    inbox.mkdir()
    shutil.copy(f"{tiny}/track_feed.parquet", inbox)

    assert "start_rows" in run("check", export, tmp_path / "report.json")
    run("run", export, store, "--stage", "load")
    genre_counts_sql = "SELECT track_genre, count(*) AS n FROM tracks GROUP BY track_genre HAVING n >= 5"
    assert "hit_rate" in run(
        "sql", store, f"FROM ({genre_counts_sql}) NATURAL JOIN genre_summary SELECT *"
    )
    run("run", export, store, "--stage", "questions")
    assert "Explicit" in run("show", store, "questions")
    run("run", export, store, "--stage", "dashboard")
    assert "Not a Hit" in run("tab", store, "hits")
    assert "added" not in run("append", export, store)
    history_output = run(
        "history",
        store / "tracks",
        inbox,
        tmp_path / "history",
        "--until",
        "2025-03-01",
    )
    assert "2025-03-01" in history_output
    run("versions", store / "tracks", inbox, tmp_path / "versions")
    assert "is_hit" in run("as-of", tmp_path / "versions", "2025-03-05T12:00")
    assert "inserted" in run("merge", inbox, store)
    reconciliation_sql = "SELECT sum(total_tracks) = (SELECT count(track_id) FROM tracks) FROM genre_summary"
    assert "true" in run("sql", store, reconciliation_sql)
    assert "removed" in run("diff", export, store)
    assert "probability" in run("stream", inbox, store, "scores")
    assert "61-70" in run(
        "query", tiny, "popularity_buckets", "--output", tmp_path / "buckets"
    )


def test_missing_input_is_reported_in_one_line(spark, capsys, tmp_path):
    assert main(["train", str(tmp_path)], spark) == 1
    assert (
        capsys.readouterr().err
        == f"catalytics: stored output not found at {tmp_path}/tracks\n"
    )
