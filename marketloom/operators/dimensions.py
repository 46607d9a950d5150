"""Dimension joins that enrich facts with their category, state or buyer.

These joins have no broadcast hints, because every dimension grows with the marketplace. Spark
broadcasts a side automatically if it is small enough, and otherwise splits skewed partitions adaptively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.times import PURCHASE_COL, truncate_to_day
from marketloom.sources.tables import Tables

# Fallback label for products whose category has no English name.
UNKNOWN_CATEGORY = "(unknown)"


def get_product_categories(tables: Tables) -> DataFrame:
    """Return ``product_id, category``, using the English name or "(unknown)" if it is missing for any reason."""
    return tables.products.join(
        tables.dictionary, "product_category_name", "left"
    ).select(
        "product_id",
        F.coalesce("product_category_name_english", F.lit(UNKNOWN_CATEGORY)).alias(
            "category"
        ),
    )


def get_customer_states(tables: Tables) -> DataFrame:
    """Return ``customer_id, customer_state`` for each customer."""
    return tables.customers.select("customer_id", "customer_state")


def get_seller_states(tables: Tables) -> DataFrame:
    """Return ``seller_id, seller_state`` for each seller."""
    return tables.sellers.select("seller_id", "seller_state")


def get_orders_with_state(tables: Tables) -> DataFrame:
    """Return orders with their ``customer_state``, excluding those without a matching customer."""
    return tables.orders.join(get_customer_states(tables), "customer_id")


def get_buyer_orders(tables: Tables) -> DataFrame:
    """Select the orders that have a purchase timestamp and a known buyer.

    Returns ``order_id, customer_unique_id, customer_state, purchase_date``. A buyer is a person,
    identified by ``customer_unique_id``, who has one or more customer ids.
    """
    return (
        tables.orders.filter(f"{PURCHASE_COL} IS NOT NULL")
        .join(tables.customers.filter("customer_unique_id IS NOT NULL"), "customer_id")
        .select(
            "order_id",
            "customer_unique_id",
            "customer_state",
            truncate_to_day(PURCHASE_COL).alias("purchase_date"),
        )
    )
