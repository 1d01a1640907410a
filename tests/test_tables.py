"""Test table updates, warehouse creation and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from codestrata import files, runtime
from codestrata.schemas import WAREHOUSE_SCHEMAS, parse_schema
from codestrata.sources.table import Table
from codestrata.sources.warehouse import Warehouse
from tests.building import make_df, rows, stopping_before

TABLE_SCHEMA = "project string, id int, value string"


@pytest.fixture
def table(spark, warehouse_dir):
    table = Table(spark, warehouse_dir, parse_schema(TABLE_SCHEMA))
    table.overwrite(
        make_df(
            spark,
            TABLE_SCHEMA,
            [("a", 1, "old"), ("a", 2, "old"), ("b", None, "old"), ("c", 1, "old")],
        )
    )
    return table


def test_updates_by_different_keys_apply_in_order_and_survive_compaction(spark, table):
    original_df = table.read()
    table.upsert(
        make_df(spark, TABLE_SCHEMA, [("a", 3, "gone again"), ("b", None, "new")]),
        ["project", "id"],
    )
    table.replace(
        make_df(spark, TABLE_SCHEMA, [("a", 1, "reloaded")]),
        make_df(spark, "project string", [("a",), ("c",)]),
    )
    table.upsert(make_df(spark, TABLE_SCHEMA, [("a", 2, "back")]), ["project", "id"])
    expected = [("a", 1, "reloaded"), ("a", 2, "back"), ("b", None, "new")]
    assert rows(table.read()) == expected
    assert table.unused_folders() == []

    table.compact()
    assert rows(Table(spark, table.path).read()) == expected
    assert len(table.unused_folders()) == 7
    assert original_df.count() == 4


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, table):
    original_rows = rows(table.read())
    update_df = make_df(spark, TABLE_SCHEMA, [("a", 1, "new")])
    with stopping_before(table.path):
        table.upsert(update_df, ["project", "id"])
    assert rows(table.read()) == original_rows
    table.upsert(update_df, ["project", "id"])
    assert rows(table.read()) == [("a", 1, "new"), *original_rows[1:]]


def test_warehouse_is_created_once_with_expected_schemas(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.table_names() == []
    warehouse.create()
    assert {
        name: dict(warehouse[name].dtypes) for name in warehouse.table_names()
    } == WAREHOUSE_SCHEMAS
    assert warehouse["git_commits"].isEmpty()
    with pytest.raises(FileExistsError):
        warehouse.create()
    with pytest.raises(FileNotFoundError):
        warehouse.table("never_written").read()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(3))
    assert all(
        spark.conf.get(runtime.CHECKPOINT_DIR_KEY) in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    retained_df = runtime.materialize(spark.range(3))
    with runtime.short_lived_scratch(spark):
        temp_dfs = runtime.materialize_all(spark.range(1), spark.range(2))
        assert [df.count() for df in temp_dfs] == [1, 2]
    assert not any(
        files.exists(spark, path) for df in temp_dfs for path in df.inputFiles()
    )
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.new_scratch_path(session, "stage")


def test_materialized_stages_retain_only_final_output(spark):
    def double_ids(df):
        return runtime.materialize(df).selectExpr("2 * id AS id")

    with runtime.short_lived_scratch(spark):
        assert rows(
            runtime.run_materialized_stages(spark.range(3), [double_ids] * 3)
        ) == [(0,), (8,), (16,)]
        assert (
            len(
                list(
                    Path(runtime.new_scratch_path(spark, "probe")).parent.rglob(
                        "_SUCCESS"
                    )
                )
            )
            == 1
        )
