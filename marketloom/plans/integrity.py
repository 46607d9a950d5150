"""Jobs that check constraints, backfill the category lookup table and apply deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import union_all
from marketloom.operators import (
    categories,
    constraints,
    deletes,
    delivery_checks,
    labels,
    profiling,
    refresh_preview,
)
from marketloom.plans.inputs import (
    SNAPSHOT,
    delete_requests,
    read_pending_records,
    read_tables,
    create_working_branch,
)
from marketloom.sources.tables import parquet_path

_ORDER_TABLES = (model.ORDERS, model.ITEMS, model.PAYMENTS, model.REVIEWS)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the primary keys that pending batches would duplicate."""
    return delivery_checks.check_primary_key(
        read_pending_records(spark, data_dir), read_tables(spark, data_dir)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required columns of pending batches."""
    return delivery_checks.check_not_null(read_pending_records(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending records with no parent row in the stored tables, the same batch or an earlier batch."""
    return delivery_checks.check_foreign_key(
        read_pending_records(spark, data_dir), read_tables(spark, data_dir)
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed records and invalid values in pending batches."""
    return delivery_checks.check_column_types(read_pending_records(spark, data_dir))


def preview_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a full refresh from the snapshot would insert, update, delete or leave unchanged."""
    return refresh_preview.preview_refresh(
        parquet_path(data_dir, SNAPSHOT), read_tables(spark, data_dir)
    )


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key in the stored tables."""
    return constraints.audit_references(read_tables(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and approximate distinct count of each column."""
    return profiling.profile_columns(read_tables(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-canonical spellings of cities, states, categories, statuses and payment types."""
    return labels.label_variants(read_tables(spark, data_dir))


def backfill_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add missing product categories to the lookup table; return it with the new entries flagged."""
    warehouse = create_working_branch(read_tables(spark, data_dir), output_dir)
    original_lookup_df = warehouse.tables().dictionary
    categories.backfill_categories(warehouse)
    return categories.mark_new_entries(
        warehouse.tables().dictionary, original_lookup_df
    )


def _with_deleted_counts(
    counts_before_df: DataFrame, counts_after_df: DataFrame
) -> DataFrame:
    return counts_before_df.join(counts_after_df, "table_name").selectExpr(
        "table_name", "n_rows - n_left AS n_deleted", *counts_after_df.columns[1:]
    )


def delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested orders with their items, payments and reviews; count deleted and remaining rows."""
    warehouse = create_working_branch(read_tables(spark, data_dir), output_dir)
    counts_before_df = profiling.table_row_counts(warehouse.tables(), _ORDER_TABLES)
    deletes.delete_cascade(
        warehouse,
        deletes.get_requested_keys(delete_requests(spark, data_dir), model.ORDERS),
    )
    tables_after = warehouse.tables()
    counts_after_df = union_all(
        tables_after[table].selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS n_left",
            "count(DISTINCT order_id) AS n_orders_left",
        )
        for table in _ORDER_TABLES
    )
    return _with_deleted_counts(counts_before_df, counts_after_df)


def delete_restrict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested customers, products and sellers unless referenced; return the outcome for each key."""
    warehouse = create_working_branch(read_tables(spark, data_dir), output_dir)
    return deletes.delete_restrict(warehouse, delete_requests(spark, data_dir))


def delete_set_null(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested categories; return each product's resulting category and whether it was set to null."""
    warehouse = create_working_branch(read_tables(spark, data_dir), output_dir)
    category_keys_df = deletes.get_requested_keys(
        delete_requests(spark, data_dir), model.CATEGORY_TRANSLATION
    )
    cleared_df = deletes.delete_set_null(warehouse, category_keys_df).withColumn(
        "was_cleared", F.lit(True)
    )
    products_df = warehouse.tables().products.select(
        "product_id", categories.CATEGORY_COL
    )
    return products_df.join(cleared_df, "product_id", "left").fillna(
        {"was_cleared": False}
    )


def purge_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge the requested customers and all dependent rows; count deleted and remaining rows."""
    warehouse = create_working_branch(read_tables(spark, data_dir), output_dir)
    affected_tables = (model.CUSTOMERS, *_ORDER_TABLES)
    counts_before_df = profiling.table_row_counts(warehouse.tables(), affected_tables)
    deletes.purge_customers(
        warehouse,
        deletes.get_requested_keys(delete_requests(spark, data_dir), model.CUSTOMERS),
    )
    counts_after_df = profiling.table_row_counts(
        warehouse.tables(), affected_tables
    ).withColumnRenamed("n_rows", "n_left")
    return _with_deleted_counts(counts_before_df, counts_after_df)
