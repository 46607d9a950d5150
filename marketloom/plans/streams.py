"""Jobs that replay a table as a stream and return the result once all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom import model
from marketloom.functions.times import DELIVERY_COL, PURCHASE_COL
from marketloom.model import Table
from marketloom.operators.categories import mark_new_entries
from marketloom.plans.inputs import INCREMENTS, read_tables, create_working_branch
from marketloom.sources.csv_records import ARCHIVE_SCHEMA, filter_data_records
from marketloom.sources.scratch import resolve_output_folder
from marketloom.sources.tables import parquet_path
from marketloom.streaming import deliveries, reviews, totals
from marketloom.streaming.replay import replay_as_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, root: str, table: Table, *columns: str
) -> DataFrame:
    return replay_as_stream(
        spark, parquet_path(data_dir, table.name), table.schema_of(*columns), root
    )


def _read_record_stream(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    return filter_data_records(
        replay_as_stream(
            spark, parquet_path(data_dir, INCREMENTS), ARCHIVE_SCHEMA, root
        )
    )


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage incoming CSV records as typed rows, quarantine invalid records and count both."""
    root = resolve_output_folder(spark, output_dir)
    return deliveries.ingest_csv(
        _read_record_stream(spark, data_dir, root), root
    ).catch_up()


def stream_order_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update order counts per status as new and re-sent orders arrive."""
    root = resolve_output_folder(spark, output_dir)
    tables = read_tables(spark, data_dir)
    return deliveries.order_status(
        _read_record_stream(spark, data_dir, root), tables.orders, root
    ).catch_up()


def stream_backfill_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing category dictionary entries as products arrive."""
    tables = read_tables(spark, data_dir)
    warehouse = create_working_branch(tables, output_dir)
    job = deliveries.backfill_categories(
        _read_record_stream(spark, data_dir, warehouse.root), warehouse
    )
    return mark_new_entries(job.catch_up(), tables.dictionary)


def stream_daily_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily order counts per state, including late-arriving orders."""
    root = resolve_output_folder(spark, output_dir)
    order_stream = _read_table_stream(
        spark, data_dir, root, model.ORDERS, "customer_id", PURCHASE_COL
    )
    return totals.daily_orders(
        order_stream, read_tables(spark, data_dir), root
    ).catch_up()


def stream_category_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update revenue per category as order items arrive."""
    root = resolve_output_folder(spark, output_dir)
    item_stream = _read_table_stream(
        spark, data_dir, root, model.ITEMS, "product_id", "price"
    )
    return totals.category_revenue(
        item_stream, read_tables(spark, data_dir), root
    ).catch_up()


def stream_payment_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the exported payment share report as payments arrive."""
    root = resolve_output_folder(spark, output_dir)
    return totals.payment_share(
        _read_table_stream(spark, data_dir, root, model.PAYMENTS, "payment_type"), root
    ).catch_up()


def stream_delivery_speed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the mean delivery time per state over four-week sliding windows."""
    root = resolve_output_folder(spark, output_dir)
    order_stream = _read_table_stream(
        spark, data_dir, root, model.ORDERS, "customer_id", PURCHASE_COL, DELIVERY_COL
    )
    return totals.delivery_speed(
        order_stream, read_tables(spark, data_dir), root
    ).catch_up()


def stream_dedupe_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate reviews regardless of how late the duplicates arrive."""
    root = resolve_output_folder(spark, output_dir)
    review_stream = _read_table_stream(
        spark, data_dir, root, model.REVIEWS, *reviews.REVIEW_DEDUP_COLUMNS
    )
    return reviews.dedupe_reviews(review_stream, root).catch_up()


def stream_match_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join delivered orders to reviews submitted within the following week, regardless of arrival order."""
    root = resolve_output_folder(spark, output_dir)
    order_stream = _read_table_stream(
        spark, data_dir, root, model.ORDERS, "order_id", DELIVERY_COL
    )
    review_stream = _read_table_stream(
        spark,
        data_dir,
        root,
        model.REVIEWS,
        "order_id",
        "id",
        "review_score",
        "review_answer_timestamp",
    )
    return reviews.match_reviews(order_stream, review_stream, root).catch_up()
