"""Tests for warehouse repairs, deletes and data quality checks."""

from __future__ import annotations

import pytest

from marketloom import Warehouse, model
from marketloom.frames import create_literal_df
from marketloom.operators import categories, deletes, labels, refresh_preview, reports
from marketloom.operators.constraints import IntegrityError, audit_references
from marketloom.sources.stored_table import StoredTable
from marketloom.sources.tables import DELETE_REQUESTS_SCHEMA
from tests.builders import crashing, make_records, make_tables
from tests.compare import assert_same_rows, collect_rows
from tests.shop import SHOP_CSV_ROWS


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.branch(make_tables(spark, SHOP_CSV_ROWS), str(tmp_path))


def keys(spark, column: str, *values):
    return create_literal_df(spark, [(value,) for value in values], f"{column} string")


def assert_only_ids_removed(warehouse: Warehouse, *ids: str) -> None:
    """Assert that rows containing any of the IDs were deleted and all other rows are unchanged."""
    before = make_tables(warehouse.spark, SHOP_CSV_ROWS)
    after = warehouse.tables()
    for table in model.TABLES:
        assert_same_rows(
            collect_rows(after[table]),
            [row for row in collect_rows(before[table]) if set(ids).isdisjoint(row)],
        )


def test_category_backfill_is_idempotent_and_preserves_report(warehouse):
    original_report = collect_rows(reports.top_categories_revenue(warehouse.tables()))
    with pytest.raises(IntegrityError, match="cat_x"):
        categories.validate_categories(warehouse.tables())
    for _ in range(2):
        categories.backfill_categories(warehouse)
        translations = collect_rows(warehouse.tables().dictionary)
        assert_same_rows(
            translations, [("cat_a", "alpha"), ("cat_b", "beta"), ("cat_x", None)]
        )
    assert (
        collect_rows(reports.top_categories_revenue(warehouse.tables()))
        == original_report
    )


def test_cascade_deletes_only_order_and_child_rows(spark, warehouse):
    for _ in range(2):
        deletes.delete_cascade(
            warehouse, keys(spark, "order_id", "o1", "o1", None, "O2")
        )
        assert_only_ids_removed(warehouse, "o1")


@pytest.mark.parametrize("published", [0, 2, 4])
def test_interrupted_purge_leaves_no_orphans_and_can_be_retried(
    spark, warehouse, published
):
    customer_keys_df = keys(spark, "customer_id", "c3", "c5")
    with crashing(StoredTable, "replace_staged", at_call=published + 1):
        deletes.purge_customers(warehouse, customer_keys_df)
    assert (
        audit_references(warehouse.tables())
        .filter("n_orphans > 0 AND table_name <> 'products'")
        .isEmpty()
    )
    deletes.purge_customers(warehouse, customer_keys_df)
    assert_only_ids_removed(warehouse, "c3", "c5", "o3", "o5")


def test_blocked_request_deletes_nothing_and_does_not_block_other_requests(
    spark, warehouse
):
    outcomes = [
        (1, "customers", "c1", "blocking"),
        (1, "customers", "c5", "kept"),
        (1, "sellers", "s3", "deleted"),
        (2, "products", "p1", "blocking"),
        (2, "products", "p5", "kept"),
        (3, "products", "p5", "deleted"),
        (3, "products", "p9", "unknown"),
    ]
    requests_df = create_literal_df(
        spark, [outcome[:3] for outcome in outcomes], DELETE_REQUESTS_SCHEMA
    )
    assert_same_rows(
        collect_rows(deletes.delete_restrict(warehouse, requests_df)), outcomes
    )
    assert_only_ids_removed(warehouse, "s3", "p5")


def test_delete_set_null_only_affects_categories_in_lookup_table(spark, warehouse):
    nullified_df = deletes.delete_set_null(
        warehouse, keys(spark, categories.CATEGORY_COL, "cat_a", "cat_x", None)
    )
    assert collect_rows(nullified_df) == [("p1",)]
    assert collect_rows(warehouse.tables().dictionary) == [("cat_b", "beta")]
    expected_df = make_tables(
        spark, {model.PRODUCTS: ["p1", *SHOP_CSV_ROWS[model.PRODUCTS][1:]]}
    ).products
    assert_same_rows(
        collect_rows(warehouse.tables().products), collect_rows(expected_df)
    )


def test_label_variants_map_to_most_frequent_spelling(spark):
    variants = [
        "SÃO PAULO",
        "sao paulo",
        "sa\u0303o paulo",
        " são  paulo",
        "são\u00a0paulo",
    ]
    cities = [
        "são paulo",
        "são paulo",
        *variants,
        "sãopaulo",
        "são pedro",
        "",
        '""',
        " ",
        "😀",
        "😁",
    ]
    tables = make_tables(
        spark,
        {
            model.CUSTOMERS: [
                f"c{index},,,{city}" for index, city in enumerate(cities)
            ],
            model.SELLERS: ["s1,,sao paulo,sp", "s2,,,SP"],
        },
    )
    expected = [
        ("customers", "customer_city", variant, 1, "são paulo") for variant in variants
    ]
    expected += [
        ("customers", "customer_city", " ", 1, ""),
        ("sellers", "seller_state", "sp", 1, "SP"),
    ]
    assert_same_rows(collect_rows(labels.label_variants(tables)), expected)


def test_refresh_preview_compares_rows_by_key_or_as_multisets(spark, tmp_path):
    tables = make_tables(
        spark,
        {
            model.SELLERS: ["same,1", "moved,1", "gone"],
            model.GEOLOCATION: ["1,2,3"] * 2,
        },
    )
    export = {
        model.SELLERS: ["same,1,,", "moved,,1,", "new,,,"],
        model.GEOLOCATION: ["1,2.0,3,,", "1,2,4,,"],
    }
    make_records(spark, export).write.parquet(
        source := str(tmp_path / "export.parquet")
    )
    expected = [
        ("sellers", "loaded", 1, 1, 1, 1),
        ("geolocation", "loaded", 1, 0, 1, 1),
    ]
    expected += [
        (table.name, "skipped", 0, 0, 0, 0)
        for table in model.TABLES
        if table not in export
    ]
    assert_same_rows(
        collect_rows(refresh_preview.preview_refresh(source, tables)), expected
    )
