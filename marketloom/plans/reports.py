"""Jobs that run and export the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.frames import union_all
from marketloom.operators import report_suite, reports
from marketloom.plans.inputs import read_tables
from marketloom.sources.scratch import resolve_output_folder


def top_categories_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by revenue."""
    return reports.top_categories_revenue(read_tables(spark, data_dir))


def top_sellers_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sellers by revenue."""
    return reports.top_sellers_revenue(read_tables(spark, data_dir))


def avg_order_value_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per customer state."""
    return reports.avg_order_value_by_state(read_tables(spark, data_dir))


def payment_types_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's count and share of all payments."""
    return reports.payment_types_share(read_tables(spark, data_dir))


def delivery_speed_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days from purchase to delivery per customer state."""
    return reports.delivery_speed_by_state(read_tables(spark, data_dir))


def review_score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-rated categories among those with at least 50 reviewed items."""
    return reports.review_score_by_category(read_tables(spark, data_dir))


def monthly_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by purchase month."""
    return reports.monthly_order_trend(read_tables(spark, data_dir))


def price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items sold in each of five price buckets."""
    return reports.price_buckets(read_tables(spark, data_dir))


def top_products_by_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by items sold."""
    return reports.top_products_by_items(read_tables(spark, data_dir))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status."""
    return reports.order_status_counts(read_tables(spark, data_dir))


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary orders."""
    return reports.preview_orders(read_tables(spark, data_dir))


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent delivered or shipped orders."""
    return reports.recent_orders(read_tables(spark, data_dir))


def payment_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and the mean, minimum and maximum value per payment type."""
    return reports.payment_stats_by_type(read_tables(spark, data_dir))


def top_orders_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten orders by value, with the customer's state."""
    return reports.top_orders_by_value(read_tables(spark, data_dir))


def run_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten standard reports in one job and return rows of report, position, label and value."""
    return report_suite.run_report_suite(read_tables(spark, data_dir))


def export_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the category, payment and delivery reports as CSV files and return their contents."""
    exports = report_suite.export_reports(
        read_tables(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    null_cnt_col = F.lit(None).cast("bigint").alias("cnt")
    return union_all(
        report_suite.to_long_form(
            report_suite.REPORTS[name],
            df,
            df["cnt"] if "cnt" in df.columns else null_cnt_col,
        )
        for name, df in exports.items()
    )
