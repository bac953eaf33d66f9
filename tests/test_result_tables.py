"""Tests for result tables under repeated, failed and concurrent writes, and for scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.comparing import assert_rows_equal
from tests.making import day, make_df
from tillstream.sources.folders import (
    Folder,
    materialize,
    create_scratch_folder,
    replace_materialized,
)
from tillstream.sources.result_tables import (
    AppendTable,
    VersionedTable,
    read_result_table,
    write_result_table,
)

SCHEMA = StructType().add("key", "long").add("total", "long")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_append_is_idempotent_and_immediately_visible_to_sql(spark, rows, output):
    table = AppendTable(spark, output, SCHEMA, name="appended")
    assert_rows_equal(spark.sql("SELECT * FROM appended"), [])
    table.append(rows((1, 1)), delivery=0)
    assert_rows_equal(spark.sql("SELECT * FROM appended"), [(1, 1)])
    table.append(rows((1, 1)), delivery=0)
    table.append(rows(), delivery=1)
    table.append(rows((2, 2)), delivery=2)
    assert_rows_equal(spark.sql("SELECT * FROM appended"), [(1, 1), (2, 2)])
    assert_rows_equal(read_result_table(spark, output), [(1, 1), (2, 2)])
    assert_rows_equal(spark.read.parquet(output), [(1, 1, 0), (2, 2, 2)])


def test_upserts_update_insert_and_delete_by_key(spark, rows, output):
    table = VersionedTable(spark, output, SCHEMA, ["key"], name="upserted")
    table.replace(rows((None, 1), (1, 1), (2, 1), (3, 1)))
    snapshot_df = table.read()
    table.upsert(
        rows((None, 5), (1, None), (2, 0), (4, 5)), delete_where=col("total") == 0
    )
    expected = [(None, 5), (1, None), (3, 1), (4, 5)]
    assert_rows_equal(spark.sql("SELECT * FROM upserted"), expected)
    assert_rows_equal(read_result_table(spark, output), expected)
    assert_rows_equal(snapshot_df, [(None, 1), (1, 1), (2, 1), (3, 1)])


def test_merge_is_idempotent_across_reopening_and_compaction(spark, rows, output):
    for label in ["a/1", "b-2", "a/1", "c", "b-2"]:
        table = VersionedTable(spark, output, SCHEMA, ["key"], max_changes=2)
        table.merge(rows((None, 1), (len(label), 10)), label, {"total": F.sum})
    assert table.labels == {"a/1", "b-2", "c"}
    assert_rows_equal(table.read(), [(None, 3), (3, 20), (1, 10)])

    superseded = table.superseded_files()
    assert len(superseded) == 2
    assert not any(
        Path(glob).parent.name in file
        for glob in superseded
        for file in table.read().inputFiles()
    )


def test_read_near_returns_only_requested_keys(spark, rows, output):
    table = VersionedTable(spark, output, SCHEMA, ["key"])
    table.replace(rows(*[(key, 0) for key in [None, *range(10)]]))
    table.upsert(rows((7, 1), (8, 1)))
    assert_rows_equal(
        table.read_near(rows((3, 9), (7, 9), (None, 9))), [(3, 0), (7, 1), (None, 0)]
    )


def test_unchanged_partitions_are_not_rewritten_or_shuffled_after_many_upserts(
    spark, output, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    schema = StructType.fromDDL("day date, key long, total long")
    table = VersionedTable(spark, output, schema, ["day", "key"])
    table.replace(
        make_df(
            spark, [(date, 0, 0) for date in (day(0), day(1), day(2), None)], schema
        )
    )
    table.upsert(
        make_df(spark, [(day(2), 0, 0), (None, 0, 5)], schema),
        delete_where=col("total") == 0,
    )
    for i in range(1, 40):
        table.upsert(make_df(spark, [(day(1), i % 2, i)], schema))

    current_df = read_result_table(spark, output)
    assert_rows_equal(
        current_df, [(day(0), 0, 0), (day(1), 0, 38), (day(1), 1, 39), (None, 0, 5)]
    )
    assert len(list(Path(output).glob(f"*/*={day(0)}/*.parquet"))) == 1
    assert not any(
        str(day(0)) in file
        for file in table.read_near(
            make_df(spark, [(day(1), 0, 0)], schema)
        ).inputFiles()
    )
    read_result_table(spark, output).explain()
    plan = capsys.readouterr().out
    # Only changed rows are shuffled, and the unchanged date partition bypasses the join.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert re.search(rf"^   \+- FileScan .*{day(0)}", plan, re.MULTILINE)


def test_failed_write_leaves_table_unchanged(spark, rows, output):
    table = VersionedTable(spark, output, SCHEMA, ["key"])
    table.upsert(rows((1, 1)), "first")
    failing_df = spark.range(0, 2, 1, 2).selectExpr(
        "id AS key", "if(id = 1, raise_error('disk on fire'), 9) AS total"
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.upsert(failing_df, "second")
    assert_rows_equal(read_result_table(spark, output), [(1, 1)])
    table.upsert(rows((2, 2)), "second")
    assert_rows_equal(read_result_table(spark, output), [(1, 1), (2, 2)])


def test_write_result_table_overwrites_without_deleting_files(spark, rows, output):
    write_result_table(rows((1, 1)), output)
    files_before = set(Path(output).rglob("*"))
    assert_rows_equal(
        write_result_table(rows((2, 2), (2, 2)), output), [(2, 2), (2, 2)]
    )
    assert files_before < set(Path(output).rglob("*"))


def test_rejects_path_containing_another_table(spark, output):
    AppendTable(spark, output, SCHEMA)
    with pytest.raises(ValueError, match="another table"):
        VersionedTable(spark, output, SCHEMA, ["key"])


def test_upsert_requires_key_columns(spark, rows, output):
    with pytest.raises(ValueError, match="no keys"):
        VersionedTable(spark, output, SCHEMA).upsert(rows())


def test_write_text_does_not_overwrite_existing_file(spark, output):
    folder = Folder(spark, output)
    folder.write_text("note", "é")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "other")
    assert (folder.names(), folder.read_text("note")) == (["note"], "é")


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(rows((1, 1)), "test")
    assert_rows_equal(materialized_df, [(1, 1)])
    assert all(
        checkpoint_dir.removeprefix("file:").lstrip("/") in file
        for file in materialized_df.inputFiles()
    )


def test_replace_materialized_deletes_previous_result_but_keeps_source(
    spark, rows, output
):
    rows((1, 1)).write.parquet(output)
    source_df = spark.read.parquet(output)
    first_df = replace_materialized(source_df, source_df.union(source_df), "test")
    first_files = [Path(file.removeprefix("file://")) for file in first_df.inputFiles()]
    assert all(file.exists() for file in first_files)
    assert (
        replace_materialized(first_df, first_df.union(source_df), "test").count() == 3
    )
    assert source_df.count() == 1 and not any(file.exists() for file in first_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark, "test")
