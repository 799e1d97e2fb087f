"""Tests for atomic table writes and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelwire import scratch
from reelwire.schemas import BIGINT, schema
from reelwire.sources.files import Folder
from reelwire.sources.tables import ConcurrentWriteError, Table, publish, read_table


def ids(df):
    return sorted(row.id for row in df.collect())


def create_failing_df(spark):
    id_or_error = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("disk full")
    )
    return spark.range(100).select(id_or_error.alias("id"))


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_publish_overwrites_existing_rows(spark, tmp_path):
    publish(spark.range(5), tmp_path)
    assert (
        ids(publish(spark.range(2), tmp_path))
        == ids(read_table(spark, tmp_path))
        == [0, 1]
    )
    assert ids(publish(spark.range(0), tmp_path)) == []


def test_missing_table_is_empty_only_if_its_schema_is_declared(spark, tmp_path):
    assert ids(Table(spark, tmp_path, schema(id=BIGINT)).read()) == []
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path)


def test_appends_accumulate_rows_and_progress_metadata(spark, tmp_path):
    assert Table(spark, tmp_path).append(spark.range(2), {"a": 1}) == 2
    Table(spark, tmp_path).append(spark.range(2, 3), {"b": 7})
    table = Table(spark, tmp_path)
    assert table.progress == {"a": 1, "b": 7}
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.read(after_version=1)) == [2]


def test_empty_append_writes_nothing(spark, tmp_path):
    assert Table(spark, tmp_path).append(spark.range(0)) == 0
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    publish(spark.range(2), tmp_path)
    with pytest.raises(Exception, match="disk full"):
        write(Table(spark, tmp_path), create_failing_df(spark))
    assert ids(read_table(spark, tmp_path)) == [0, 1]
    assert len(list(tmp_path.iterdir())) == 1


def test_orphaned_staging_files_are_neither_read_nor_removed(spark, tmp_path):
    spark.range(9).write.parquet(f"{tmp_path}/_staging-killed")
    assert ids(publish(spark.range(2), tmp_path)) == [0, 1]
    assert (tmp_path / "_staging-killed").exists()


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert ids(read_table(spark, tmp_path)) == [0]


def test_write_fails_on_concurrent_commit_just_before_rename(
    spark, tmp_path, monkeypatch
):
    def rename_after_concurrent_commit(folder, old, new):
        monkeypatch.undo()
        Table(spark, tmp_path).append(spark.range(1))
        folder.rename(old, new)

    monkeypatch.setattr(Folder, "rename", rename_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        Table(spark, tmp_path).append(spark.range(5))
    assert ids(read_table(spark, tmp_path)) == [0]


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = Table(spark, tmp_path)
    partition_expr = F.floor(F.col("id") / 10)
    table.replace_partitions(spark.range(0, 120, 10), partition_expr, list(range(12)))
    table.replace_partitions(spark.range(1, 3), partition_expr, [0, *range(1, 11)])
    assert ids(read_table(spark, tmp_path)) == [1, 2, 110]


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    publish(spark.range(1), tmp_path)
    table = Table(spark, tmp_path)
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    table.drop_own_superseded(keep=1)
    assert sorted(int(path.name[1:]) for path in tmp_path.iterdir()) == [1, 3, 4]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope():
        inner_dir = get_table_dir(scratch.materialize(outer_df))
        assert inner_dir.is_relative_to(
            urlparse(scratch.get_checkpoint_dir(spark)).path
        )
    assert not inner_dir.exists()
    assert ids(outer_df) == [0, 1, 2]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
