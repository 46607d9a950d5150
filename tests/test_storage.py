"""Tests for compacting tables and reclaiming storage from deleted rows."""

from __future__ import annotations

import itertools
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom import Tables, Warehouse, model
from marketloom.operators import deletes, maintenance
from marketloom.plans import integrity_sql, storage
from tests import by_hand, odd_data
from tests.builders import make_tables
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_compaction_preserves_rows_in_few_non_overlapping_files(
    spark, folder, request, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    max_rows = 40
    data = odd_data.read_folder(data_dir)
    reference_db = by_hand.ReferenceDatabase(data)
    by_hand.load(reference_db, data["csv_increments"])
    layout = {
        row.table_name: row
        for row in storage.compact_tables(
            spark, data_dir, str(tmp_path), max_rows
        ).collect()
    }
    tables = Warehouse(spark, str(tmp_path)).tables()
    for table in model.TABLES:
        stats = layout[table.name]
        expected = reference_db.tuples(table)
        assert_same_rows(collect_rows(tables[table]), expected)
        assert stats.n_rows == len(expected) and stats.max_file_rows <= max_rows
        assert stats.n_files <= 2 * math.ceil(stats.n_rows / max_rows)
        assert stats.n_overlaps == (0 if table in maintenance.CLUSTER_COLUMNS else None)


def test_file_overlap_count_matches_pairwise_comparison(spark, tmp_path):
    rng = random.Random(1)
    keys_per_file = [rng.choices([*"abcd", None], k=2) for _ in range(30)]
    for index, keys in enumerate(keys_per_file):
        pq.write_table(
            pa.table({"seller_id": pa.array(keys, pa.string())}),
            tmp_path / f"{index}.parquet",
        )
    items = spark.read.schema(model.ITEMS.schema).parquet(str(tmp_path))
    empty_tables = make_tables(spark, {})
    layout = maintenance.describe_file_layout(
        Tables(
            spark, lambda table: items if table is model.ITEMS else empty_tables[table]
        )
    )
    key_ranges = [
        non_null_keys
        for keys in keys_per_file
        if (non_null_keys := sorted(filter(None, keys)))
    ]
    n_overlaps = sum(
        a[0] < b[-1] and b[0] < a[-1] for a, b in itertools.combinations(key_ranges, 2)
    )
    assert collect_rows(layout.filter("n_rows > 0")) == [
        ("order_items", 60, 30, 2, n_overlaps)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_reclaim_storage_retains_only_current_rows(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    data = odd_data.read_folder(data_dir)
    purge_counts = {table.name: (0, len(data[table.name])) for table in model.TABLES}
    purge_counts |= {
        name: counts
        for name, *counts in fetch_sql_rows(data_dir, integrity_sql.PURGE_CUSTOMERS)
    }
    refreshed_db = by_hand.ReferenceDatabase({})
    by_hand.load(refreshed_db, data["csv_snapshot"])
    expected = [
        ("purge", name, n_deleted, n_remaining, n_remaining)
        for name, (n_deleted, n_remaining) in purge_counts.items()
    ]
    expected += [
        ("refresh", t.name, purge_counts[t.name][1], *[len(refreshed_db.rows[t])] * 2)
        for t in model.TABLES
    ]
    assert_same_rows(collect_rows(storage.reclaim_storage(spark, data_dir)), expected)


def test_purge_and_reclaim_erase_customer_without_rewriting_unaffected_tables(
    spark, tmp_path
):
    csv_rows = {
        model.CUSTOMERS: ["erased", "c2"],
        model.ORDERS: ["o1,erased", "o2,c2"],
        model.PAYMENTS: ["o2,1"],
    }
    tables = make_tables(spark, csv_rows)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append({table: tables[table] for table in csv_rows}, "import")
    payment_files = warehouse.tables().payments.inputFiles()

    def is_purged_id_on_disk() -> bool:
        return any(
            "erased" in str(pq.read_table(path).to_pylist())
            for path in tmp_path.rglob("*.parquet")
        )

    deletes.purge_customers(
        warehouse, tables.customers.filter("customer_id = 'erased'")
    )
    assert warehouse.tables().payments.inputFiles() == payment_files
    assert (
        len(Warehouse(spark, str(tmp_path)).reclaim()) == 2 and is_purged_id_on_disk()
    )
    assert warehouse.reclaim() == [] and not is_purged_id_on_disk()
    assert collect_rows(warehouse.tables().orders.select("order_id")) == [("o2",)]


def test_orphaned_staging_data_is_counted_and_reported(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    make_tables(spark, {model.SELLERS: ["s1"]}).sellers.write.parquet(
        f"{tmp_path}/_staging-killed/sellers"
    )
    assert collect_rows(
        maintenance.count_rows_on_storage(warehouse).filter("n_rows_on_storage > 0")
    ) == [("sellers", 1)]
    assert warehouse.reclaim() == [f"{warehouse.root}/_staging-killed"]
