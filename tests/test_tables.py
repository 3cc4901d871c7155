"""Tests for atomic table writes, merges and maintenance."""

import datetime
import operator
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from eventweir.operators.frames import create_small_dataframe
from eventweir.operators.maintenance import (
    compact,
    expire_partitions,
    export_to_catalog,
    count_files_per_date,
    find_unreferenced_paths,
)
from eventweir.sources import scratch
from eventweir.sources.tables import Table, folder_date
from tests.helpers import get_executed_plan


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "silver" / "table"), "day")


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from (id, rank, day of March) tuples."""

    def make_df(*values):
        dated_rows = [
            (key, rank, datetime.date(2025, 3, day)) for key, rank, day in values
        ]
        return create_small_dataframe(
            spark, dated_rows, "id string, rank int, day date"
        )

    return make_df


def content(df):
    return sorted((row.id, row.rank, row.day.day) for row in df.collect())


def test_reader_keeps_its_snapshot_and_new_reader_sees_latest_version(
    spark, table, rows
):
    table.append(rows(("a", 1, 1)), {"batch": 0})
    snapshot_df = table.read()
    for batch in range(1, 12):
        table.set_marks({"batch": batch})
    table.overwrite(rows(("b", 2, 2)))
    reopened = Table(spark, table.path)
    assert content(snapshot_df) == [("a", 1, 1)]
    assert content(reopened.read()) == [("b", 2, 2)]
    assert (reopened.date_column, reopened.mark("batch")) == ("day", 11)


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows(("a", 1, 1)))
    failing_df = (
        rows(("b", 1, 1), ("c", 0, 2))
        .repartition(2)
        .withColumn("rank", expr("int(1 / rank)"))
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df, {"batch": 1})
    assert (content(table.read()), table.mark("batch")) == ([("a", 1, 1)], None)


def test_stale_writer_is_rejected(spark, table, rows):
    table.append(rows(("a", 1, 1)))
    stale_folders = table.folders()
    Table(spark, table.path).overwrite(rows(("b", 1, 1)))
    with pytest.raises(RuntimeError, match="another writer"):
        table.replace(stale_folders, rows(("c", 1, 1)))
    assert content(table.read()) == [("b", 1, 1)]


def test_read_fails_on_missing_table_but_succeeds_on_empty_table(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(rows())
    assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)


def test_date_filters_prune_partitions(table, rows):
    table.append(rows(("a", 1, 1), ("b", 1, 2)))
    assert "PartitionFilters: [isnotnull(day" in get_executed_plan(
        table.read().filter("day = '2025-03-02'")
    )


def test_changes_returns_appended_rows_across_compaction(table, rows):
    table.append(rows(("a", 1, 1)))
    start_version = table.current.number
    table.append(rows(("b", 1, 1)))
    compact(table)
    table.append(rows(("c", 1, 2)))
    assert content(table.changes(start_version)) == [("b", 1, 1), ("c", 1, 2)]


def test_compaction_respects_target_size_and_preserves_rows(table, rows):
    table.append(rows(("alone", 0, 2)))
    for part in range(6):
        table.append(rows(*[("copy", part, 1)] * 20))
    rows_before = content(table.read())
    single_file_folders = table.folders({"2025-03-02"})
    partition_bytes = sum(
        table.data.usage(folder)[1] for folder in table.folders({"2025-03-01"})
    )
    compact(table, partition_bytes // 2 + 1)
    assert count_files_per_date(table) == {"2025-03-01": 2, "2025-03-02": 1}
    compact(table)
    version = table.current.number
    compact(table)
    assert count_files_per_date(table) == {"2025-03-01": 1, "2025-03-02": 1}
    assert (content(table.read()), table.folders({"2025-03-02"})) == (
        rows_before,
        single_file_folders,
    )
    assert table.current.number == version


def test_partition_expiry_leaves_files_for_external_cleanup(table, rows):
    table.append(rows(("a", 1, 1), ("b", 1, 2), ("c", 1, 3)))
    expire_partitions(table, datetime.date(2025, 3, 2))
    assert content(table.read()) == [("c", 1, 3)]
    assert find_unreferenced_paths(table, keep_versions=2) == []
    *unreferenced_folders, old_version_file = find_unreferenced_paths(
        table, keep_versions=1
    )
    assert [folder_date(path) for path in unreferenced_folders] == [
        "2025-03-01",
        "2025-03-02",
    ]
    assert all(Path(path).is_dir() for path in unreferenced_folders)
    Path(old_version_file).unlink()
    assert content(Table(table.spark, table.path).read()) == [("c", 1, 3)]
    with pytest.raises(ValueError):
        find_unreferenced_paths(table, keep_versions=0)


def test_export_to_catalog(spark, table, rows):
    table.append(rows(("a", 1, 1), ("b", 1, 2)))
    export_to_catalog(table, "exported_rows")
    assert content(spark.table("exported_rows")) == content(table.read())


def test_scratch_scope_removes_only_its_own_folders(spark):
    def exists(folder):
        return Path(folder.removeprefix("file://")).is_dir()

    outside = scratch.scratch_folder(spark, "outside").path
    with scratch.scratch_scope():
        inside = scratch.scratch_folder(spark, "inside").path
        assert inside.startswith(scratch.get_scratch_root(spark)) and exists(inside)
    assert exists(outside) and not exists(inside)


def test_scratch_root_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_scratch_root(spark).startswith("file://")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)
