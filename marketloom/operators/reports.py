"""The standard reports.

Shared conventions:

* Revenue is the item price only. It excludes freight and includes cancelled orders.
* A null state, status or payment type forms its own group. Only the category has a default label.
* Null sorts as the greatest value, and ties are broken by ascending label, so ordering is deterministic.

Items, payments and reviews are pre-aggregated per key before joins, so that a skewed product,
seller or order key reaches the join as a single row. Where the individual rows
are needed, the join is salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.exact import (
    TOTAL_TYPE,
    exact_mean,
    money_sum,
    percentage,
    ratio,
    whole_ratio,
)
from marketloom.functions.times import (
    DELIVERY_COL,
    PURCHASE_COL,
    elapsed_seconds,
    mean_days,
    truncate_to_month,
)
from marketloom.operators.dimensions import (
    get_customer_states,
    get_orders_with_state,
    get_product_categories,
)
from marketloom.sources.tables import Tables

# Boundaries between price buckets.
PRICE_EDGES = (50, 100, 200, 500)
# The statuses of orders that have left the seller.
DISPATCHED_STATUSES = ("delivered", "shipped")


def greatest_first(value: str, label: str) -> list[Column]:
    """Return sort expressions for descending ``value``, breaking ties by ``label``."""
    return [F.desc_nulls_first(value), F.asc_nulls_last(label)]


def least_first(value: str, label: str) -> list[Column]:
    """Return sort expressions for ascending ``value``, breaking ties by ``label``."""
    return [F.asc_nulls_last(value), F.asc_nulls_last(label)]


def _sum_revenue_by(tables: Tables, key: str) -> DataFrame:
    return tables.items.groupBy(key).agg(F.sum("price").alias("revenue"))


def top_categories_revenue(tables: Tables, n: int = 20) -> DataFrame:
    """Return the top ``n`` categories by revenue: ``category, revenue``."""
    return (
        _sum_revenue_by(tables, "product_id")
        .join(get_product_categories(tables), "product_id")
        .groupBy("category")
        .agg(money_sum("revenue").alias("revenue"))
        .orderBy(greatest_first("revenue", "category"))
        .limit(n)
    )


def top_sellers_revenue(tables: Tables, n: int = 20) -> DataFrame:
    """Return the top ``n`` sellers by revenue: ``seller_id, seller_city, seller_state, revenue``."""
    return (
        _sum_revenue_by(tables, "seller_id")
        .join(tables.sellers, "seller_id")
        .select("seller_id", "seller_city", "seller_state", "revenue")
        .orderBy(greatest_first("revenue", "seller_id"))
        .limit(n)
    )


def avg_order_value_by_state(tables: Tables) -> DataFrame:
    """Return the mean revenue of orders that have items: ``customer_state, avg_order_value``."""
    return (
        _sum_revenue_by(tables, "order_id")
        .join(get_orders_with_state(tables), "order_id")
        .groupBy("customer_state")
        .agg(ratio(F.sum("revenue"), F.count("*"), TOTAL_TYPE).alias("avg_order_value"))
        .orderBy(greatest_first("avg_order_value", "customer_state"))
    )


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Return ``payment_type, cnt`` for a batch or streaming DataFrame of payments."""
    return payments.groupBy("payment_type").agg(F.count("*").alias("cnt"))


def with_payment_share(counts: DataFrame) -> DataFrame:
    """Add each type's percentage, ``pct``, to the output of ``payment_type_counts`` and sort by count."""
    total = counts.agg(F.sum("cnt")).scalar()
    shares = counts.withColumn("total", total).withColumn(
        "pct", percentage(F.col("cnt"), F.col("total"))
    )
    return shares.drop("total").orderBy(greatest_first("cnt", "payment_type"))


def payment_types_share(tables: Tables) -> DataFrame:
    """Each type's share of the payment rows, not of money or orders: ``payment_type, cnt, pct``."""
    return with_payment_share(payment_type_counts(tables.payments))


def delivery_speed_by_state(tables: Tables) -> DataFrame:
    """Return the mean days from purchase to delivery, regardless of status: ``customer_state, avg_days``."""
    return (
        tables.orders.filter(f"{DELIVERY_COL} IS NOT NULL")
        .select(
            "customer_id", elapsed_seconds(PURCHASE_COL, DELIVERY_COL).alias("seconds")
        )
        .join(get_customer_states(tables), "customer_id")
        .groupBy("customer_state")
        .agg(mean_days(F.sum("seconds"), F.count("seconds")).alias("avg_days"))
        .orderBy(least_first("avg_days", "customer_state"))
    )


def review_score_by_category(
    tables: Tables, min_reviews: int = 50, n: int = 20
) -> DataFrame:
    """Return the ``n`` best-rated categories: ``category, avg_score, n_reviews``.

    A review counts once for every item of its order, for both the mean and ``min_reviews``. To avoid
    join fan-out, each order's review totals are multiplied by its item count per category.
    """
    total_columns = ("n_reviews", "n_scores", "score_sum")
    reviewed_orders = (
        tables.reviews.groupBy("order_id")
        .agg(F.count("*"), F.count("review_score"), F.sum("review_score"))
        .toDF("order_id", *total_columns)
        .join(tables.orders, "order_id", "left_semi")
    )
    return (
        tables.items.join(get_product_categories(tables), "product_id")
        .groupBy("order_id", "category")
        .agg(F.count("*").alias("n_items"))
        .join(reviewed_orders, "order_id")
        .groupBy("category")
        .agg(
            *(
                F.sum(F.col("n_items") * F.col(column)).alias(column)
                for column in total_columns
            )
        )
        .select(
            "category",
            whole_ratio(F.col("score_sum"), F.col("n_scores")).alias("avg_score"),
            "n_reviews",
        )
        .filter(F.col("n_reviews") >= min_reviews)
        .orderBy(greatest_first("avg_score", "category"))
        .limit(n)
    )


def monthly_order_trend(tables: Tables) -> DataFrame:
    """Count orders per purchase month, with undated orders last: ``month, n_orders``."""
    return (
        tables.orders.groupBy(
            truncate_to_month(PURCHASE_COL).cast("timestamp_ntz").alias("month")
        )
        .agg(F.count("*").alias("n_orders"))
        .orderBy(F.asc_nulls_last("month"))
    )


def price_buckets(tables: Tables, edges: Sequence[int] = PRICE_EDGES) -> DataFrame:
    """Count items per price bucket: ``bucket, cnt``.

    Lower bounds are inclusive. Items with a null price fall into the top bucket.
    """
    if not edges or any(lower >= upper for lower, upper in pairwise(edges)):
        raise ValueError(f"edges must be given in ascending order: {edges}")
    price = F.col("price")
    bucket = F.when(price < edges[0], f"< {edges[0]}")
    for lower, upper in pairwise(edges):
        bucket = bucket.when(price < upper, f"{lower}–{upper}")
    return (
        tables.items.groupBy(bucket.otherwise(f">= {edges[-1]}").alias("bucket"))
        .agg(F.count("*").alias("cnt"))
        .orderBy(greatest_first("cnt", "bucket"))
    )


def top_products_by_items(tables: Tables, n: int = 20) -> DataFrame:
    """Return the top ``n`` products by items sold: ``product_id, n_items``."""
    return (
        tables.items.groupBy("product_id")
        .agg(F.count("*").alias("n_items"))
        .orderBy(greatest_first("n_items", "product_id"))
        .limit(n)
    )


def order_status_counts(tables: Tables) -> DataFrame:
    """Count orders per status: ``order_status, cnt``."""
    return (
        tables.orders.groupBy("order_status")
        .agg(F.count("*").alias("cnt"))
        .orderBy(greatest_first("cnt", "order_status"))
    )


def preview_orders(tables: Tables, n: int = 10) -> DataFrame:
    """Return ``n`` arbitrary orders with all their columns."""
    return tables.orders.limit(n)


def recent_orders(
    tables: Tables, statuses: Sequence[str] = DISPATCHED_STATUSES, n: int = 10
) -> DataFrame:
    """Return the ``n`` latest orders in the given statuses: ``order_id, order_status`` and the purchase time."""
    return (
        tables.orders.filter(F.col("order_status").isin(list(statuses)))
        .select("order_id", "order_status", PURCHASE_COL)
        .orderBy(greatest_first(PURCHASE_COL, "order_id"))
        .limit(n)
    )


def payment_stats_by_type(tables: Tables) -> DataFrame:
    """Return ``payment_type, cnt, avg_payment, min_payment, max_payment``; only ``cnt`` includes null values."""
    return (
        tables.payments.groupBy("payment_type")
        .agg(
            F.count("*").alias("cnt"),
            exact_mean("payment_value").alias("avg_payment"),
            F.min("payment_value").alias("min_payment"),
            F.max("payment_value").alias("max_payment"),
        )
        .orderBy(greatest_first("cnt", "payment_type"))
    )


def top_orders_by_value(tables: Tables, n: int = 10) -> DataFrame:
    """Return the top ``n`` orders by value: ``order_id, customer_state, order_sum``."""
    return (
        _sum_revenue_by(tables, "order_id")
        .join(get_orders_with_state(tables), "order_id")
        .select("order_id", "customer_state", F.col("revenue").alias("order_sum"))
        .orderBy(greatest_first("order_sum", "order_id"))
        .limit(n)
    )
