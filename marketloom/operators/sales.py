"""Revenue growth by category and revenue concentration among products and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.exact import TOTAL_TYPE, percentage
from marketloom.functions.times import PURCHASE_COL, truncate_to_month
from marketloom.operators.dimensions import get_product_categories
from marketloom.operators.reports import greatest_first
from marketloom.scaling.ranking import running_total
from marketloom.sources.tables import Tables


def _get_priced_items(tables: Tables) -> DataFrame:
    return tables.items.filter("price IS NOT NULL")


def category_monthly_growth(tables: Tables) -> DataFrame:
    """Return growth over the previous calendar month: ``category, month, revenue, previous_revenue, growth_pct``."""
    order_months = tables.orders.filter(f"{PURCHASE_COL} IS NOT NULL").select(
        "order_id", truncate_to_month(PURCHASE_COL).alias("month")
    )
    category_window = Window.partitionBy("category").orderBy("month")
    is_consecutive_month = F.lag("month").over(category_window) == F.add_months(
        "month", -1
    )
    previous_revenue = F.col("previous_revenue")
    return (
        _get_priced_items(tables)
        .join(order_months, "order_id")
        .join(get_product_categories(tables), "product_id")
        .groupBy("category", "month")
        .agg(F.sum("price").alias("revenue"))
        .withColumn(
            "previous_revenue",
            F.when(is_consecutive_month, F.lag("revenue").over(category_window)),
        )
        .withColumn(
            "growth_pct",
            percentage(
                F.col("revenue") - previous_revenue, previous_revenue, TOTAL_TYPE
            ),
        )
    )


def top_products_per_category(tables: Tables, n: int = 5) -> DataFrame:
    """Return each category's top ``n`` products by revenue: ``category, position, product_id, revenue, n_items``.

    Spark applies the limit within each task before the shuffle, so a large category does not cause skew.
    """
    rank_window = Window.partitionBy("category").orderBy(
        greatest_first("revenue", "product_id")
    )
    return (
        _get_priced_items(tables)
        .groupBy("product_id")
        .agg(F.sum("price").alias("revenue"), F.count("*").alias("n_items"))
        .join(get_product_categories(tables), "product_id")
        .select(
            "category",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
            "revenue",
            "n_items",
        )
        .filter(F.col("position") <= n)
    )


def seller_revenue_concentration(tables: Tables) -> DataFrame:
    """Rank sellers with revenue, highest first: ``seller_id, position, revenue, running_revenue, running_pct``."""
    seller_revenue = (
        tables.items.groupBy("seller_id")
        .agg(F.sum("price").alias("revenue"))
        .filter("revenue > 0")
    )
    running_revenue = F.col("running_total").cast(TOTAL_TYPE)
    return running_total(
        seller_revenue, greatest_first("revenue", "seller_id"), "revenue"
    ).select(
        "seller_id",
        "position",
        "revenue",
        running_revenue.alias("running_revenue"),
        percentage(running_revenue, F.col("grand_total")).alias("running_pct"),
    )
