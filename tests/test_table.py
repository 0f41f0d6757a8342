"""Tests that table writes are atomic and idempotent, and never delete files."""

from datetime import date
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pricetide.functions.times import to_epoch_day
from pricetide.session import materialized, new_scratch_path
from pricetide.sources import files
from pricetide.sources.table import Table
from tests.support import assert_same_rows, make_dataframe

COLUMNS = {"ds": "date", "n": "bigint"}
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


@pytest.fixture(params=[None, "ds"], ids=["whole", "by_day"])
def table(warehouse, request):
    return warehouse.table(
        "counts", COLUMNS, slicing=request.param and to_epoch_day(request.param)
    )


def rows(spark, *values):
    return make_dataframe(spark, values, COLUMNS)


def add_up(counts):
    return counts.groupBy("ds").agg(F.sum("n").alias("n"))


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().isEmpty() and dict(table.read().dtypes) == COLUMNS


def test_append_is_idempotent_per_label_and_replace_overwrites(spark, table):
    for label, n in (("first", 1), ("second", 2), ("first", 3)):
        table.append(rows(spark, (MAY, n)), label)
    snapshot_df = table.read()
    table.replace(rows(spark, (JUNE, 4)))
    assert_same_rows(table.read(), [(JUNE, 4)])
    assert_same_rows(snapshot_df, [(MAY, 1), (MAY, 2)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(rows(spark, (MAY, 1)))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "current_date() AS ds", "if(id < 7, id, raise_error('x')) AS n"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION|TASK_WRITE_FAILED"):
        table.replace(failing_df, "rebuild")
    assert_same_rows(table.read(), [(MAY, 1)])
    table.replace(rows(spark, (JUNE, 2)), "rebuild")
    assert_same_rows(table.read(), [(JUNE, 2)])


def test_merge_upserts_once_per_label(spark, table):
    table.merge(rows(spark, (MAY, 1), (JUNE, 1), (None, 1)), add_up, "first")
    for _ in range(2):
        table.merge(rows(spark, (JUNE, 5), (None, 2)), add_up, "second")
    table.merge(rows(spark), add_up, "third")
    assert_same_rows(table.read(), [(MAY, 1), (JUNE, 6), (None, 3)])


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("counts", COLUMNS, slicing=to_epoch_day("ds"))
    table.merge(rows(spark, (MAY, 1), (JUNE, 1)), add_up)
    assert_same_rows(table.merge(rows(spark, (JUNE, 1)), add_up), [(JUNE, 2)])


def test_merge_io_does_not_grow_with_commit_count(spark, warehouse, monkeypatch):
    def measure_merge_io(label):
        with monkeypatch.context() as patch:
            spies = [
                Mock(wraps=getattr(files, name))
                for name in ("matching", "read_note", "write_note")
            ]
            for name, spy in zip(("matching", "read_note", "write_note"), spies):
                patch.setattr(files, name, spy)
            input_files = table.read_near(update_df).inputFiles()
            rows_written = table.merge(update_df, add_up, label).count()
        return (
            [spy.call_count for spy in spies],
            len({path.rpartition("/")[0] for path in input_files}),
            rows_written,
        )

    table = warehouse.table("counts", COLUMNS, slicing=to_epoch_day("ds"))
    update_df = rows(spark, (JUNE, 1))
    table.merge(rows(spark, (MAY, 1), (JUNE, 1)), add_up, "batch-1")
    baseline_io = measure_merge_io("batch-2")
    # Grow the commit log with metadata-only commits, which avoids running Spark jobs.
    for version in range(3, 200):
        table._record(
            last_commit := table._last(),
            last_commit._replace(number=version, label=f"batch-{version}"),
        )
    assert measure_merge_io("batch-200") == baseline_io and baseline_io[0][0] == 0
    table.merge(update_df, add_up, "batch-2")
    assert_same_rows(table.read(), [(MAY, 1), (JUNE, 3)])


def test_folder_is_retired_once_all_its_rows_are_superseded(spark, table):
    table.merge(rows(spark, (MAY, 1), (JUNE, 1)), add_up)
    initial_folders = table.folders()
    table.merge(rows(spark, (JUNE, 1)), add_up)
    assert table.retired_folders() == (initial_folders if table.slicing is None else [])
    table.merge(rows(spark, (MAY, 1)), add_up)
    assert initial_folders[0] in table.retired_folders() and not {
        *table.retired_folders()
    } & {*table.folders()}


def test_concurrent_write_conflict_fails_second_commit(spark, table, monkeypatch):
    def save_after_concurrent_append(*args):
        monkeypatch.undo()
        table.append(rows(spark, (MAY, 1)))
        Table._save(*args)

    monkeypatch.setattr(Table, "_save", save_after_concurrent_append)
    with pytest.raises(FileExistsError):
        table.append(rows(spark, (JUNE, 2)))
    assert_same_rows(table.read(), [(MAY, 1)])


def test_external_files_are_registered_once_and_left_in_place(
    spark, warehouse, tmp_path
):
    rows(spark, (MAY, 1)).write.parquet(str(tmp_path / "old"))
    original_files = sorted((tmp_path / "old").iterdir())
    table = warehouse.table("counts", COLUMNS)
    for _ in range(2):
        table.adopt(str(tmp_path / "old"))
    table.append(rows(spark, (JUNE, 2)))
    table.replace(table.read())
    table.adopt(str(tmp_path / "old"))
    assert_same_rows(table.read(), [(MAY, 1), (JUNE, 2)])
    assert sorted((tmp_path / "old").iterdir()) == original_files
    with pytest.raises(FileNotFoundError):
        table.adopt(str(tmp_path / "absent"))


def test_label_with_path_traversal_is_rejected(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(rows(spark), "../elsewhere")


def test_intermediate_results_are_written_to_shared_scratch_dir(spark):
    scratch_dir = new_scratch_path(spark).rpartition("/")[0]
    assert scratch_dir == spark.conf.get("spark.checkpoint.dir", scratch_dir).rstrip(
        "/"
    )
    assert all(
        scratch_dir.removeprefix("file:") in path
        for path in materialized(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session)
