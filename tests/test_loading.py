"""Tests for strict and quarantine loading, order upserts and the incremental revenue mart."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from marketloom import Tables, Warehouse, model
from marketloom.frames import run_concurrently
from marketloom.model import Table
from marketloom.operators import deletes, key_mentions, quarantine
from marketloom.operators.loading import load
from marketloom.operators.profiling import table_row_counts
from marketloom.operators.refresh_preview import preview_refresh
from marketloom.operators.revenue_mart import SellerRevenueMart
from marketloom.operators.upsert import upsert_orders
from marketloom.plans import loading, reports_sql
from marketloom.plans.inputs import read_pending_records
from marketloom.sources.stored_table import StoredTable
from tests import by_hand, odd_data
from tests.builders import crashing, make_records, make_tables
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

VALID_CSV_ROWS = {
    model.CUSTOMERS: ["c1,u1,01001,são paulo,SP"],
    model.SELLERS: ["s1,01001,town,S"],
    model.GEOLOCATION: ["01001,-23.5,-46.6,town,SP"] * 2,
    model.PRODUCTS: ["p1,unlisted, 1 ,,,,,,"],
    model.ORDERS: ["o1,c1,delivered,2018-01-31,,,,"],
    model.ITEMS: ["o1,1,p1,s1,,49.97,0"],
    model.PAYMENTS: [],
    model.REVIEWS: ['r1,o1,5,"","a, ""b""\r\nc\\",,', "r1,,1,,,,"],
}


def write_csv_files(folder: Path, records_by_table: dict[Table, list[str]]) -> str:
    """Write CSV files with a BOM, an incorrect header, CRLF line endings and no trailing newline."""
    folder.mkdir()
    for table, records in records_by_table.items():
        (folder / f"{table.name}.csv").write_bytes(
            "\r\n".join(["\ufeffsome,header", *records]).encode()
        )
    return str(folder)


def write_archive(spark, folder: Path, *drops: dict[Table, list[str]]) -> str:
    path = str(folder / "archive.parquet")
    make_records(spark, *drops).coalesce(1).write.parquet(path)
    return path


def get_row_counts(warehouse: Warehouse) -> list[int]:
    row_counts = dict(collect_rows(table_row_counts(warehouse.tables())))
    return [row_counts[table.name] for table in model.TABLES]


def get_statuses(outcomes) -> list[str]:
    return [outcome.status.value for outcome in outcomes]


def assert_same_tables(tables: Tables, reference_db: by_hand.ReferenceDatabase) -> None:
    rows_by_table = run_concurrently(
        tables.spark, lambda table: collect_rows(tables[table]), model.TABLES
    )
    for table, rows in rows_by_table.items():
        assert_same_rows(rows, reference_db.tuples(table))


def test_reloading_same_folder_requires_full_refresh(spark, tmp_path):
    source = write_csv_files(tmp_path / "csv", VALID_CSV_ROWS)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    expected_statuses = ["loaded"] * 3 + ["skipped"] + ["loaded"] * 5
    assert get_statuses(load(warehouse, source)) == expected_statuses
    assert collect_rows(warehouse.tables().sellers) == [("s1", "01001", "town", "S ")]
    assert_same_rows(
        collect_rows(warehouse.tables().reviews),
        [
            (1, "r1", "o1", 5, "", 'a, "b"\nc\\', None, None),
            (2, "r1", None, 1, None, None, None, None),
        ],
    )

    reload_outcomes = load(warehouse, source)
    assert get_statuses(reload_outcomes) == ["failed"] + ["not_run"] * 8
    assert reload_outcomes[0].cause == "1 × repeated_key, such as customers c1"
    with pytest.raises(FileNotFoundError):
        load(warehouse, str(tmp_path / "missing"), truncate=True)
    assert get_row_counts(warehouse) == [1, 1, 2, 0, 1, 1, 1, 0, 2]

    assert get_statuses(load(warehouse, source, truncate=True)) == expected_statuses
    assert get_row_counts(warehouse) == [1, 1, 2, 0, 1, 1, 1, 0, 2]
    assert (
        get_statuses(
            load(warehouse, write_csv_files(tmp_path / "nothing", {}), truncate=True)
        )
        == ["skipped"] * 9
    )
    assert get_row_counts(warehouse) == [0] * 9


@pytest.mark.parametrize(
    ("record", "cause"),
    [
        ("o2,c1", "1 × malformed, such as market_orders.csv record 2"),
        (
            "o2,c1,,yesterday,,,,",
            "1 × invalid_value, such as market_orders.csv record 2 order_purchase_timestamp",
        ),
        (
            "o2,,,,,,,",
            "1 × null_required, such as market_orders.csv record 2 customer_id",
        ),
        ("o2,C1,,,,,,", "1 × missing_parent, such as customers C1"),
        ("o1,c1,,,,,,", "1 × repeated_key, such as market_orders o1"),
    ],
)
def test_invalid_record_fails_table_and_aborts_load(spark, tmp_path, record, cause):
    source = write_archive(
        spark,
        tmp_path,
        VALID_CSV_ROWS | {model.ORDERS: [*VALID_CSV_ROWS[model.ORDERS], record]},
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    outcomes = load(warehouse, source)
    assert get_statuses(outcomes)[4:] == [
        "loaded",
        "failed",
        "not_run",
        "not_run",
        "not_run",
    ]
    assert outcomes[5].cause == cause
    assert get_row_counts(warehouse) == [1, 1, 2, 0, 1, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "record",
    ["o2,c1", "o2,c1,,yesterday,,,,", "o2,,,,,,,", "o2,C1,,,,,,", "o1,c1,,,,,,"],
)
def test_preview_matches_outcome_of_failed_refresh(spark, tmp_path, record):
    existing = {
        model.CUSTOMERS: VALID_CSV_ROWS[model.CUSTOMERS],
        model.SELLERS: ["s1", "s2"],
        model.CATEGORY_TRANSLATION: ["old"],
    }
    existing |= {
        model.ORDERS: VALID_CSV_ROWS[model.ORDERS],
        model.ITEMS: VALID_CSV_ROWS[model.ITEMS],
    }
    source = write_archive(
        spark,
        tmp_path,
        VALID_CSV_ROWS | {model.ORDERS: [*VALID_CSV_ROWS[model.ORDERS], record]},
    )
    warehouse = Warehouse.branch(
        make_tables(spark, existing), str(tmp_path / "warehouse")
    )
    preview = {
        name: rest
        for name, *rest in collect_rows(preview_refresh(source, warehouse.tables()))
    }
    assert [
        preview[name]
        for name in ("customers", "sellers", "market_orders", "order_items")
    ] == [
        ["loaded", 1, 0, 0, 0],
        ["loaded", 0, 1, 0, 1],
        ["failed", 0, 0, 0, 1],
        ["not_run", 0, 0, 0, 1],
    ]
    assert get_statuses(load(warehouse, source, truncate=True)) == [
        preview[table.name][0] for table in model.TABLES
    ]
    assert get_row_counts(warehouse) == [
        sum(preview[table.name][1:4]) for table in model.TABLES
    ]


@pytest.mark.parametrize("max_small_delivery", [0, 1_000])
def test_each_drop_is_validated_against_previously_loaded_rows(
    spark, tmp_path, monkeypatch, max_small_delivery
):
    monkeypatch.setattr(key_mentions, "MAX_SMALL_DELIVERY_ROWS", max_small_delivery)
    existing = make_tables(
        spark,
        {model.CUSTOMERS: ["c1"], model.ORDERS: ["o1,gone"], model.PAYMENTS: ["o1,1"]},
    )
    source = write_archive(
        spark,
        tmp_path,
        {model.ORDERS: ["o2,c1,,,,,,"], model.PAYMENTS: ["o1,+01,,,"]},
        {model.ORDERS: ["o3,c9,,,,,,"], model.PAYMENTS: ["o3,1,,,"]},
        {model.PAYMENTS: ["o3,1,,,"]},
        {model.PAYMENTS: ["o1,2,,,", "o2,1,,,"]},
    )
    outcomes = load(Warehouse.branch(existing, str(tmp_path / "warehouse")), source)
    payment_outcomes = [
        outcome for outcome in outcomes if outcome.table is model.PAYMENTS
    ]
    assert get_statuses(payment_outcomes) == ["failed", "not_run", "failed", "loaded"]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
class TestAgainstRowByRowLoading:
    @pytest.fixture
    def data_dir(self, folder, request) -> str:
        return request.getfixturevalue(folder)

    @pytest.fixture
    def data(self, data_dir) -> by_hand.Data:
        return odd_data.read_folder(data_dir)

    @pytest.fixture
    def warehouse(self, spark, data_dir, tmp_path) -> Warehouse:
        return Warehouse.branch(Tables.from_parquet(spark, data_dir), str(tmp_path))

    def test_full_refresh(self, spark, data_dir, data, warehouse):
        reference_db = by_hand.ReferenceDatabase({})
        expected = [
            entry[1:] for entry in by_hand.load(reference_db, data["csv_snapshot"])
        ]
        assert_same_rows(
            collect_rows(loading.full_refresh(spark, data_dir, warehouse.root)),
            expected,
        )
        assert_same_tables(warehouse.tables(), reference_db)

    def test_load_tables(self, spark, data_dir, data, warehouse):
        reference_db = by_hand.ReferenceDatabase(data)
        expected = by_hand.load(reference_db, data["csv_increments"])
        assert_same_rows(
            collect_rows(loading.load_tables(spark, data_dir, warehouse.root)), expected
        )
        assert_same_tables(warehouse.tables(), reference_db)

    def test_resume_load(self, spark, data_dir, data, tmp_path):
        reference_db = by_hand.ReferenceDatabase({})
        log = by_hand.load(reference_db, data["csv_snapshot"])
        expected = [
            (name, n_rows if index < 5 else 0, n_rows)
            for index, (_, name, _, n_rows) in enumerate(log)
        ]
        assert_same_rows(
            collect_rows(loading.resume_load(spark, data_dir, str(tmp_path))), expected
        )
        assert_same_tables(Warehouse(spark, str(tmp_path)).tables(), reference_db)

    def test_load_with_quarantine(self, spark, data_dir, data, warehouse):
        reference_db = by_hand.ReferenceDatabase(data)
        expected = by_hand.load_with_quarantine(reference_db, data["csv_increments"])
        assert len({reason for *_, reason in expected}) == 5
        assert_same_rows(
            collect_rows(loading.load_with_quarantine(spark, data_dir, warehouse.root)),
            expected,
        )
        assert_same_tables(warehouse.tables(), reference_db)
        text_by_id = {
            record["record_id"]: record["record_text"]
            for record in data["csv_increments"]
        }
        quarantined_rows = quarantine.get_quarantine_table(warehouse).read().collect()
        assert all(
            row.record_text == text_by_id[row.record_id] for row in quarantined_rows
        )

    def test_csv_to_reports(self, spark, data_dir, data, tmp_path):
        reference_db = by_hand.ReferenceDatabase({})
        row_counts = {
            name: n_rows
            for _, name, _, n_rows in by_hand.load(reference_db, data["csv_snapshot"])
        }
        category_rows = (
            reference_db.rows[model.CATEGORY_TRANSLATION]
            + reference_db.rows[model.PRODUCTS]
        )
        row_counts[model.CATEGORY_TRANSLATION.name] = len(
            {row["product_category_name"] for row in category_rows} - {None}
        )
        loaded_dir = odd_data.write_folder(
            tmp_path, {table.name: rows for table, rows in reference_db.rows.items()}
        )
        expected = [
            row[:4] for row in fetch_sql_rows(loaded_dir, reports_sql.EXPORT_REPORTS)
        ]
        expected += [
            ("table_row_counts", position, *entry)
            for position, entry in enumerate(row_counts.items(), start=1)
        ]
        assert_same_rows(
            collect_rows(loading.csv_to_reports(spark, data_dir)), expected
        )


def test_empty_input_skips_all_tables(spark, empty_dir):
    assert {
        row[1:] for row in collect_rows(loading.full_refresh(spark, empty_dir))
    } == {("skipped", 0)}
    assert {row[1:] for row in collect_rows(loading.resume_load(spark, empty_dir))} == {
        (0, 0)
    }
    assert collect_rows(loading.load_tables(spark, empty_dir)) == []
    assert collect_rows(loading.load_with_quarantine(spark, empty_dir)) == []


def test_csv_to_reports_skips_export_after_load_failure(spark, tmp_path):
    records = make_records(
        spark, VALID_CSV_ROWS | {model.ITEMS: ["o1,1,unknown,s1,,1,0"]}
    )
    data_dir = odd_data.write_folder(
        tmp_path, {"csv_snapshot": [row.asDict() for row in records.collect()]}
    )
    result = loading.csv_to_reports(spark, data_dir, str(tmp_path / "out"))
    assert [row.value for row in result.orderBy("position").collect()] == [
        1,
        1,
        2,
        0,
        1,
        1,
        0,
        0,
        0,
    ]
    assert not (tmp_path / "out" / "reports").exists()


@pytest.mark.parametrize("truncate", [False, True])
def test_resumed_load_does_not_rewrite_committed_tables(spark, tmp_path, truncate):
    source = write_archive(spark, tmp_path, VALID_CSV_ROWS)
    root = tmp_path / "warehouse"
    with crashing(StoredTable, "append_staged", at_call=5):
        load(Warehouse(spark, str(root)), source, truncate, load_id="night")
    customer_files = Warehouse(spark, str(root)).tables().customers.inputFiles()
    mtimes = {path: path.stat().st_mtime_ns for path in root.rglob("*.parquet")}
    # Simulate a killed application by leaving a deliberately truncated staging file.
    truncated_file = (
        root / "_staging-killed" / "market_orders" / "drop=1" / "part-0.parquet"
    )
    truncated_file.parent.mkdir(parents=True)
    truncated_file.write_bytes(b"PAR1")
    assert get_row_counts(Warehouse(spark, str(root))) == [1, 1, 2, 0, 1, 0, 0, 0, 0]
    for _ in range(2):
        load(Warehouse(spark, str(root)), source, truncate, load_id="night")
        assert get_row_counts(Warehouse(spark, str(root))) == [
            1,
            1,
            2,
            0,
            1,
            1,
            1,
            0,
            2,
        ]
    assert Warehouse(spark, str(root)).tables().customers.inputFiles() == customer_files
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes


def test_load_id_survives_delete_but_is_cleared_by_truncate(spark, tmp_path):
    source = write_archive(spark, tmp_path, {model.REVIEWS: ["r1,o1,5,,,,"]})
    existing = make_tables(
        spark, {model.ORDERS: ["o1,c", "o2,c"], model.REVIEWS: ["r2,o2"]}
    )
    warehouse = Warehouse.branch(existing, str(tmp_path / "warehouse"))
    load(warehouse, source, load_id="night")
    deletes.delete_cascade(
        warehouse, existing.orders.filter("order_id = 'o2'").select("order_id")
    )
    load(warehouse, source, load_id="night")
    assert collect_rows(warehouse.tables().reviews.select("review_id")) == [("r1",)]
    warehouse.truncate()
    assert not warehouse.holds(model.REVIEWS, "night.1")


def test_resumed_quarantine_load_matches_uninterrupted_load(spark, odd_dir, tmp_path):
    data = odd_data.read_folder(odd_dir)
    reference_db = by_hand.ReferenceDatabase(data)
    expected = by_hand.load_with_quarantine(reference_db, data["csv_increments"])
    warehouse = Warehouse.branch(Tables.from_parquet(spark, odd_dir), str(tmp_path))
    with crashing(Warehouse, "append_staged", at_call=7):
        quarantine.load_with_quarantine(
            warehouse, read_pending_records(spark, odd_dir), "night"
        )
    assert quarantine.load_with_quarantine(
        warehouse, read_pending_records(spark, odd_dir), "night"
    ).count() == len(expected)
    assert_same_tables(warehouse.tables(), reference_db)


def test_upsert_orders_is_idempotent(spark, tmp_path):
    existing = make_tables(
        spark, {model.ORDERS: ["kept,c,new", "same,c,new", "nulled,c,new,2024-01-01"]}
    )
    warehouse = Warehouse.branch(existing, str(tmp_path))
    updates = [
        "same,c,new,,,,,",
        "nulled,c,new,,,,,",
        "added,c,first,,,,,",
        "added,c,last,,,,,",
        "added,,unsound,,,,,",
    ]
    records = make_records(spark, {model.ORDERS: updates})
    assert dict(collect_rows(upsert_orders(warehouse, records))) == {
        "nulled": "updated",
        "added": "inserted",
    }
    merged = collect_rows(warehouse.tables().orders)
    assert {row[0]: row[2:4] for row in merged}["added"] == ("last", None)
    assert collect_rows(upsert_orders(warehouse, records)) == []
    assert_same_rows(collect_rows(warehouse.tables().orders), merged)


def test_revenue_mart_applies_each_drop_exactly_once_after_crash(spark, tmp_path):
    items = make_tables(spark, {model.ITEMS: ["o1,1,p,s1,,10", "o1,2,p,idle"]}).items
    records = make_records(
        spark,
        {model.ITEMS: ["o1,1,p,s1,,99,", "o2,1,p,s1,,1.5,", "o2,1,p,s2,,99,"]},
        {model.ITEMS: ["o2,1,p,s1,,99,", "o3,1,p,s2,,2,"]},
    )
    with crashing(StoredTable, "replace", at_call=3):
        SellerRevenueMart(items, str(tmp_path)).refresh(records)
    for replayed_records in (records, records.filter("drop_no = 1")):
        mart = SellerRevenueMart(items, str(tmp_path))
        mart.refresh(replayed_records)
        expected = [
            ("s1", 2, Decimal("11.5"), 1),
            ("s2", 1, 2, 2),
            ("idle", 1, None, None),
        ]
        assert_same_rows(collect_rows(mart.read()), expected)
