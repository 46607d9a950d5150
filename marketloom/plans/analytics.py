"""Jobs that build data marts and analyse sales, delivery, payments and buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom import model
from marketloom.operators import (
    buyers,
    fulfilment,
    geography,
    marts,
    payments,
    reviews,
    sales,
    sketches,
)
from marketloom.plans.inputs import read_tables, create_working_branch
from marketloom.sources.scratch import resolve_output_folder
from marketloom.sources.stored_table import write_table


def order_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per order with item, payment, delivery time and review metrics."""
    mart_df = marts.order_mart(read_tables(spark, data_dir))
    return write_table(
        mart_df, f"{resolve_output_folder(spark, output_dir)}/order_mart"
    )


def sales_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write revenue and order counts by month, category and state, including all subtotals."""
    cube_df = marts.sales_cube(read_tables(spark, data_dir))
    return write_table(
        cube_df, f"{resolve_output_folder(spark, output_dir)}/sales_cube"
    )


def seller_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each seller's sales, missed shipping deadlines and average review score."""
    scorecard_df = marts.seller_scorecard(read_tables(spark, data_dir))
    return write_table(
        scorecard_df, f"{resolve_output_folder(spark, output_dir)}/seller_scorecard"
    )


def allocate_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each payment across its order's sellers, exact to the cent, and write the result."""
    allocations_df = payments.allocate_payments(read_tables(spark, data_dir))
    return write_table(
        allocations_df, f"{resolve_output_folder(spark, output_dir)}/seller_payments"
    )


def zip_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the median coordinates of each zip prefix."""
    locations_df = geography.zip_locations(read_tables(spark, data_dir))
    return write_table(
        locations_df, f"{resolve_output_folder(spark, output_dir)}/zip_locations"
    )


def sample_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a deterministic 10% sample of orders with their child rows; return child row counts per order."""
    tables = read_tables(spark, data_dir)
    warehouse = create_working_branch(tables, output_dir)
    warehouse.replace(marts.sample_orders(tables, seed=seed))
    sample = warehouse.tables()
    counts_df = sample.orders.select("order_id")
    for child, count_col in (
        (model.ITEMS, "n_items"),
        (model.PAYMENTS, "n_payments"),
        (model.REVIEWS, "n_reviews"),
    ):
        counts_df = counts_df.join(
            sample[child].groupBy("order_id").agg(F.count("*").alias(count_col)),
            "order_id",
            "left",
        )
    return counts_df.fillna(0)


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth for each category."""
    return sales.category_monthly_growth(read_tables(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    return sales.top_products_per_category(read_tables(spark, data_dir))


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue and compute the cumulative revenue share."""
    return sales.seller_revenue_concentration(read_tables(spark, data_dir))


def order_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped and delivered orders by purchase month."""
    return fulfilment.order_conversion_funnel(read_tables(spark, data_dir))


def order_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are out of sequence or inconsistent with the order status."""
    return fulfilment.order_timeline_anomalies(read_tables(spark, data_dir))


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and p90 durations of approval, handling and transit by state."""
    return fulfilment.delivery_stage_times(read_tables(spark, data_dir))


def late_delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late delivery rate for each route from seller state to customer state."""
    return fulfilment.late_delivery_by_route(read_tables(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of undelivered orders in each state."""
    return fulfilment.open_order_backlog(read_tables(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average freight cost by seller-to-customer distance bucket."""
    return geography.freight_by_distance(read_tables(spark, data_dir))


def fit_freight_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base charge and a rate per kilogram for each route."""
    return geography.fit_freight_rates(read_tables(spark, data_dir))


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each order."""
    return reviews.latest_review_per_order(read_tables(spark, data_dir))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days (negative for early deliveries)."""
    return reviews.review_score_by_delay(read_tables(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total differs from their item prices plus freight."""
    return payments.payment_reconciliation(read_tables(spark, data_dir))


def payment_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by payment type combination and number of instalments."""
    return payments.payment_patterns(read_tables(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention for each first-purchase cohort."""
    return buyers.buyer_cohort_retention(read_tables(spark, data_dir))


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.buyer_rfm_scores(read_tables(spark, data_dir))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches by month and state; return approximate distinct counts, including totals."""
    sketches_df = sketches.buyer_sketches(read_tables(spark, data_dir))
    return sketches.approx_distinct_buyers(
        write_table(
            sketches_df, f"{resolve_output_folder(spark, output_dir)}/buyer_sketches"
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six price percentiles for each category."""
    return sketches.approx_price_quantiles(read_tables(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products (at least 0.5% of items sold) using fixed memory."""
    return sketches.approx_heavy_products(read_tables(spark, data_dir))
