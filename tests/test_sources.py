"""Test table stores, scratch storage and keyed tables."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from hireloom.sources import files
from hireloom.sources.keyed import KeyedTable
from hireloom.sources.literals import create_inline_table
from hireloom.sources.scratch import materialize, get_scratch_root, temporary_folder
from hireloom.sources.stores import FolderStore, create_session_namespace
from tests.comparison import assert_rows_equal

ROW_SCHEMA = "key bigint, value string"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, gone boolean"


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"])
    table.replace(
        create_inline_table(
            spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], ROW_SCHEMA
        )
    )
    return table


def test_latest_commit_replaces_all_rows_for_key(spark, table):
    snapshot = table.read()
    table.merge(
        create_inline_table(spark, [(1, "e"), (3, "f"), (None, "g")], ROW_SCHEMA)
    )
    assert_rows_equal(table.read(), [(1, "e"), (2, "c"), (3, "f"), (None, "g")])
    changes = [(2, None, True), (3, None, True), (None, "h", False)]
    table.merge(create_inline_table(spark, changes, CHANGE_SCHEMA), deleted="gone")
    assert_rows_equal(table.read(), [(1, "e"), (None, "h")])
    assert snapshot.count() == 4


def test_incomplete_commit_is_ignored_and_does_not_block_next_commit(spark, table):
    with pytest.raises(Exception, match="stopped"):
        value = when(col("id") == 99, raise_error("stopped")).otherwise("x")
        table.merge(
            spark.range(100).select(col("id").alias("key"), value.alias("value"))
        )
    create_inline_table(spark, [(1, "unmarked")], ROW_SCHEMA).write.parquet(
        f"{table.path}/_commits/_commit=5"
    )
    table.merge(create_inline_table(spark, [(2, "e")], ROW_SCHEMA))
    assert_rows_equal(table.read(), [(1, "a"), (1, "b"), (2, "e"), (None, "d")])


def test_exceeding_max_commits_triggers_compaction(spark, table):
    table.max_commits = 2
    for value in "ef":
        table.merge(create_inline_table(spark, [(1, value)], ROW_SCHEMA))
    assert_rows_equal(table.read(), [(1, "f"), (2, "c"), (None, "d")])
    assert all("_commit=4" in path for path in table.read().inputFiles())
    superseded = [Path(folder).name for folder in table.superseded_folders()]
    assert superseded == ["_commit=1", "_commit=2", "_commit=3"]


def test_compacting_small_commits_does_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_commits=3)
    table.replace(spark.range(1000).selectExpr("id AS key", "'old' AS value"))
    for index in range(8):
        change = create_inline_table(
            spark, [(index % 5, str(index), index == 3)], CHANGE_SCHEMA
        )
        table.merge(change, deleted="gone")
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        f"_commit={index}" for index in (1, 11, 12)
    }
    assert_rows_equal(
        table.read().filter("key < 6"),
        [(0, "5"), (1, "6"), (2, "7"), (4, "4"), (5, "old")],
    )


def test_expire_purges_deleted_values_from_disk(spark, table):
    def read_stored_values():
        parts = (
            pq.ParquetFile(path).read() for path in Path(table.path).rglob("*.parquet")
        )
        return {value for part in parts for value in part["value"].to_pylist()}

    table.merge(
        create_inline_table(spark, [(1, "private", True)], CHANGE_SCHEMA), "gone"
    )
    table.compact()
    table.expire(timedelta(hours=1))
    KeyedTable.at(spark, table.path).expire()
    assert read_stored_values() == {"a", "b", "c", "d", None}
    table.expire()
    assert read_stored_values() == {"c", "d"}
    assert_rows_equal(table.read(), [(2, "c"), (None, "d")])


def test_folder_store_reads_current_rows_and_direct_parquet_reads_fail(
    spark, table, tmp_path
):
    table.merge(create_inline_table(spark, [(1, "e")], ROW_SCHEMA))
    assert_rows_equal(
        FolderStore(spark, tmp_path).read("table"), [(1, "e"), (2, "c"), (None, "d")]
    )
    for reader in (spark.read, spark.read.schema(ROW_SCHEMA)):
        with pytest.raises(Exception, match="keyed-table.json"):
            reader.parquet(table.path).collect()


@pytest.mark.parametrize("kind", ["folder", "partition", "catalog"])
def test_failed_write_preserves_existing_table(spark, tmp_path, kind):
    store = (
        create_session_namespace(spark, "test")
        if kind == "catalog"
        else FolderStore(spark, tmp_path)
    )

    def write(df):
        if kind == "partition":
            store.write_partition(df, "numbers", "tenant", "Acme")
        else:
            store.write(df, "numbers")

    write(spark.range(3))
    with pytest.raises(Exception, match="bad value"):
        write(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('bad value'), id) AS id"
            )
        )
    assert store.names() == ["numbers"] and store.read("numbers").count() == 3
    write(spark.range(5))
    assert store.read("numbers").count() == 5
    if kind != "catalog":
        assert [
            spark.read.parquet(path).count() for path in store.replaced_tables()
        ] == [3]


def test_keyed_table_refuses_to_replace_plain_parquet_table(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="do not belong to a keyed table"):
        KeyedTable(spark, str(tmp_path / "plain"), ["id"]).replace(spark.range(2))


def test_overwrite_with_empty_dataframe_clears_only_target_partition(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    tenants = ["007", "../a b=%41", "Acmé", "emptied"]
    for tenant in tenants:
        store.write_partition(spark.range(1), "shared", "tenant", tenant)
    store.write_partition(spark.range(0), "shared", "tenant", "emptied")
    stored_df = store.read_partitioned(
        "shared", StructType.fromDDL("tenant string, id bigint")
    )
    assert_rows_equal(stored_df, [(tenant, 0) for tenant in tenants[:-1]])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    with temporary_folder(spark, "test") as folder:
        stored_df = materialize(spark.range(3), "numbers", folder)
        assert folder.startswith(get_scratch_root(spark))
        assert all(Path(folder).name in path for path in stored_df.inputFiles())
        assert stored_df.count() == 3
    assert not files.exists(spark, folder)


def test_scratch_root_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///w"}
    )
    assert get_scratch_root(session) == "hdfs:///w/_scratch"
