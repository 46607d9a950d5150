"""Tests for stored tables and their catalog registration."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from marketloom import Warehouse, model
from marketloom.frames import run_concurrently
from marketloom.sources.scratch import SHARED_FOLDER_SETTING, create_scratch_folder
from marketloom.sources.stored_table import StoredTable
from marketloom.sources.warehouse import FOREIGN_KEYS_PROPERTY
from tests.builders import make_tables, temporary_settings
from tests.compare import collect_rows


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(
        spark, str(tmp_path / "numbers"), "id bigint", base=spark.range(2)
    )


def test_append_is_idempotent_per_batch(spark, table):
    table.append(spark.range(2, 4), "first")
    table.append(spark.range(2, 9), "first")
    assert collect_sorted_ids(table.read()) == [0, 1, 2, 3]
    assert collect_sorted_ids(table.read(without="first")) == [0, 1]


def test_concurrent_initialization_returns_same_location(spark, table):
    assert (
        len(
            set(run_concurrently(spark, lambda _: table.location(), range(12)).values())
        )
        == 1
    )
    assert table.batches() == []


def test_replace_from_same_table_preserves_reader_snapshot(spark, table):
    table.append(spark.range(2, 4), "first")
    snapshot_df = table.read()
    table.append(spark.range(4, 5), "second")
    table.replace(table.read().filter("id % 2 = 0"))
    assert collect_sorted_ids(table.read()) == [0, 2, 4]
    assert collect_sorted_ids(snapshot_df) == [0, 1, 2, 3]
    assert len(table.superseded_folders()) == 1


def test_failed_write_leaves_no_partial_output(spark, table, tmp_path):
    failing_df = spark.range(0, 8, 1, 1).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id"
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="lost"):
            write(failing_df, "doomed")
    assert collect_sorted_ids(table.read()) == [0, 1]
    assert not list((tmp_path / "numbers").iterdir())


@pytest.mark.parametrize("name", ["", "..", "../other", "_hidden", "a=b", "a*"])
def test_append_rejects_unsafe_batch_names(spark, table, name):
    with pytest.raises(ValueError, match="must start with"):
        table.append(spark.range(1), name)


def test_writes_are_visible_to_sql_in_existing_and_new_namespaces(spark, tmp_path):
    root = str(tmp_path / "a folder's name")
    sellers = make_tables(spark, {model.SELLERS: ["s1", "s2"]}).sellers
    warehouse = Warehouse.create(spark, root, "first_catalog")

    def query_seller_ids(namespace: str) -> list[tuple]:
        return collect_rows(
            spark.sql(f"SELECT seller_id FROM {namespace}.sellers ORDER BY 1")
        )

    assert query_seller_ids("first_catalog") == []
    warehouse.append({model.SELLERS: sellers}, "batch")
    assert query_seller_ids("first_catalog") == [("s1",), ("s2",)]
    warehouse.replace({model.SELLERS: sellers.filter("seller_id = 's2'")})
    assert query_seller_ids("first_catalog") == [("s2",)]

    Warehouse.create(spark, root, "second_catalog")
    assert query_seller_ids("second_catalog") == [("s2",)]
    properties = dict(
        spark.sql("SHOW TBLPROPERTIES second_catalog.order_reviews").collect()
    )
    assert (
        properties[FOREIGN_KEYS_PROPERTY]
        == "order_id -> market_orders on delete cascade"
    )


def test_create_rejects_namespace_owned_by_another_warehouse(spark, tmp_path):
    Warehouse.create(spark, str(tmp_path / "one"), "contested")
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse.create(spark, str(tmp_path / "other"), "contested")


def test_scratch_folder_uses_configured_shared_folder(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        SHARED_FOLDER_SETTING: str(tmp_path),
    }
    with temporary_settings(spark, settings):
        assert create_scratch_folder(spark).startswith(f"{tmp_path}/")


def test_scratch_folder_requires_shared_folder_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_discards_only_versions_published_by_same_instance(spark, table):
    table.replace(spark.range(1))
    reopened = StoredTable(spark, table.path, "id bigint")
    for size in (2, 3, 4):
        reopened.replace(spark.range(size))
        reopened.discard_own_versions(keep=2)
    assert [folder[-1] for folder in reopened.superseded_folders()] == ["1", "3"]
    assert collect_sorted_ids(reopened.read()) == [0, 1, 2, 3]
