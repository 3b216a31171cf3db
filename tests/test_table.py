"""Test that table writes are atomic and earlier versions remain readable."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, inject_failure, create_df, append_rows
from tierlake import Table, read_table
from tierlake.errors import (
    ConcurrentWriteError,
    UnmanagedDataError,
    LakeError,
    TableNotFoundError,
)
from tierlake.plans.upsert import table_changes
from tierlake.sources import scratch
from tierlake.sources.location import HadoopPath

ID_NAME_DDL = "id int, name string"


def test_missing_table_raises_but_empty_table_is_readable(spark, path):
    with pytest.raises(TableNotFoundError):
        read_table(spark, path)
    append_rows(spark, path, ID_NAME_DDL, [])
    assert Table(spark, path).exists
    assert read_table(spark, path).dtypes == [("id", "int"), ("name", "string")]


def test_replace_can_read_from_target_table(spark, path):
    table = append_rows(spark, path, ID_NAME_DDL, [(1, "a"), (2, None)])
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert_rows(read_table(spark, path), [(11, "a"), (12, None)])
    assert_rows(read_table(spark, path, version=1), [(1, "a"), (2, None)])


def test_failed_write_leaves_table_unchanged(spark, path):
    table = append_rows(spark, path, ID_NAME_DDL, [(1, "a")])
    replacement_df = spark.range(1_000, numPartitions=8).selectExpr(
        "int(id)", "'b' AS name"
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(inject_failure(replacement_df, "id = 999"))
    assert_rows(read_table(spark, path), [(1, "a")])


def test_second_concurrent_writer_is_rejected(spark, path):
    first_writer = append_rows(spark, path, ID_NAME_DDL, [(1, "a")])
    second_writer = Table(spark, path)
    first_writer.append(create_df(spark, ID_NAME_DDL, [(2, "b")]))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(create_df(spark, ID_NAME_DDL, [(3, "c")]))
    assert_rows(read_table(spark, path), [(1, "a"), (2, "b")])


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, path):
    table = append_rows(spark, path, ID_NAME_DDL, [(1, "a")])
    table.append(create_df(spark, "name string, id int", [("b", 2)]))
    with pytest.raises(Exception, match="name"):
        table.append(create_df(spark, "id int, other string", [(3, "c")]))
    assert_rows(read_table(spark, path), [(1, "a"), (2, "b")])


def test_unmanaged_parquet_data_is_read_only(spark, path):
    create_df(spark, ID_NAME_DDL, [(1, "a")]).write.parquet(path, partitionBy="name")
    with pytest.raises(UnmanagedDataError):
        append_rows(spark, path, ID_NAME_DDL, [(2, "b")])
    assert_rows(read_table(spark, path), [(1, "a")])


def test_opening_table_does_not_list_versions(spark, path, monkeypatch):
    table = append_rows(spark, path, ID_NAME_DDL, [(1, "a")])
    monkeypatch.delattr(HadoopPath, "names")
    for version in range(1, 20):
        assert Table(spark, path).version == version
        table.commit(table.parts, table.schema, rows_kept=True)


def test_adopt_does_not_copy_or_modify_source_files(spark, path, tmp_path):
    source_dir = tmp_path / "source"
    create_df(spark, ID_NAME_DDL, [(1, "a")]).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    Table(spark, path).adopt(str(source_dir))
    assert not list(Path(path).rglob("*.parquet"))
    append_rows(spark, path, ID_NAME_DDL, [(2, "b")])
    assert_rows(read_table(spark, path), [(1, "a"), (2, "b")])
    assert sorted(source_dir.iterdir()) == original_files


def test_table_changes_counts_duplicates_and_is_null_safe(spark, path):
    table = append_rows(
        spark, path, ID_NAME_DDL, [(1, None), (1, None), (2, "kept"), (3, "gone")]
    )
    table.replace(
        create_df(spark, ID_NAME_DDL, [(1, None), (2, "kept"), (None, "new")])
    )
    expected = [(1, None, 2, 1), (3, "gone", 1, 0), (None, "new", 0, 1)]
    assert_rows(table_changes(spark, path), expected)
    assert table_changes(spark, path, since_version=0).count() == 3


def test_unused_folders_are_listed_and_not_removed(spark, path):
    table = append_rows(spark, path, ID_NAME_DDL, [(1, "a")])
    oldest_part_uri = table.locate(table.parts[0]).uri
    table.replace(create_df(spark, ID_NAME_DDL, [(2, "b")]))
    assert table.unused_folders(keep_versions=2) == []
    assert table.unused_folders(keep_versions=1) == [oldest_part_uri]
    assert_rows(read_table(spark, path, version=1), [(1, "a")])


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = scratch.materialize(
        create_df(spark, ID_NAME_DDL, [(1, "a")]), "test"
    ).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "test")
