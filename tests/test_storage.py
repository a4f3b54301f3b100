"""Tests for atomic table writes and scratch space in the configured checkpoint directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException

from catalytics.sources import files, keyed, scratch
from catalytics.sources.datasets import open_catalogue
from catalytics.sources.files import MissingInputError
from catalytics.sources.tables import Table, TableSet
from tests.support import make_df, collect_sorted_rows

FIELDS = {"name": "string", "value": "int"}


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def failing(spark):
    return spark.range(0, 9, numPartitions=3).filter("assert_true(id < 8) IS NULL")


def test_table_supports_self_referencing_overwrite(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    initial_snapshot = table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert (ids(initial_snapshot), ids(table.read())) == ([0, 1, 2], [0, 10, 11, 12])


def test_failed_write_preserves_existing_table(spark, tmp_path, failing):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(failing)
    assert ids(table.read()) == [0, 1]


def test_open_catalogue_raises_after_failed_initial_write(spark, tmp_path, failing):
    with pytest.raises(PySparkException):
        Table(spark, str(tmp_path)).replace(failing)
    with pytest.raises(MissingInputError, match=str(tmp_path)):
        open_catalogue(spark, str(tmp_path))


def test_append_with_same_commit_number_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for _ in range(2):
        table.append(spark.range(2), number=4)
    assert ids(table.read()) == [0, 1]


def test_table_set_replace_is_atomic(spark, tmp_path, failing):
    tables = TableSet(spark, str(tmp_path))
    tables.replace({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(PySparkException):
        tables.replace({"a": spark.range(5), "b": failing})
    assert [ids(df) for df in tables.read("ab").values()] == [[0], [0, 1]]


def test_retention_keeps_last_two_snapshots(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for num_rows in range(1, 5):
        table.replace(spark.range(num_rows))
    for path in map(Path, table.superseded()):
        if path.is_dir():
            shutil.rmtree(path)
        else:
            path.unlink()
    assert len(list(tmp_path.glob("commit-*.done"))) == 2
    assert (table.read().count(), table.read(table.live(before=3)).count()) == (4, 3)


def test_retention_finds_orphan_files_from_failed_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with patch.object(files, "write_text", side_effect=OSError), pytest.raises(OSError):
        table.append(spark.range(7))
    assert table.superseded() == []
    table.append(spark.range(2))
    assert [spark.read.parquet(path).count() for path in table.superseded()] == [7]


def test_failed_write_text_preserves_existing_file(spark, tmp_path):
    path = str(tmp_path / "report.txt")
    for text in ("older", "old"):
        files.write_text(spark, path, text)
    with pytest.raises(UnicodeError):
        files.write_text(spark, path, "\ud800")
    assert files.read_text(spark, path) == "old"


def test_write_text_overwrites_when_filesystem_rename_fails(spark, tmp_path):
    path = str(tmp_path / "report.txt")
    original_locate = files.locate
    files.write_text(spark, path, "old")

    def locate_on_mock_hdfs(*args):
        fs, hadoop_path = original_locate(*args)
        return Mock(wraps=fs, rename=lambda *_: False), hadoop_path

    with patch.object(files, "locate", locate_on_mock_hdfs):
        files.write_text(spark, path, "new")
    assert files.read_text(spark, path) == "new"


@pytest.mark.parametrize("compact_after", [1, keyed.COMPACT_AFTER])
def test_keyed_table_returns_latest_record_per_key(
    spark, tmp_path, monkeypatch, compact_after
):
    monkeypatch.setattr(keyed, "COMPACT_AFTER", compact_after)
    table = keyed.KeyedTable(spark, str(tmp_path), FIELDS, "name")
    assert table.read().isEmpty()
    updates = [
        [("a", 1), ("b", 1), (None, 1)],
        [("b", 0), ("c", 2)],
        [(None, 3), ("c", 0)],
    ]
    for batch_id in (0, 1, 2, 2):
        table.upsert(
            make_df(spark, updates[batch_id], FIELDS), batch_id, present="value > 0"
        )
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 1)]
    table.upsert(make_df(spark, [("a", 4)], FIELDS))
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 4)]
    assert table.log.live()[0].replaces == (compact_after == 1)


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    with scratch.scratch_folder(spark, "trial") as scratch_dir:
        assert Path(scratch_dir).parent == Path(
            spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
        )
        Path(scratch_dir, "file").touch()
    assert not Path(scratch_dir).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
