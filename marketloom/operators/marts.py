"""Denormalized data marts for dashboards, and warehouse sampling for ad-hoc analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom import model
from marketloom.functions.exact import money_sum, whole_ratio
from marketloom.functions.times import (
    DELIVERY_COL,
    CARRIER_HANDOVER_COL,
    MICROS_PER_DAY,
    PURCHASE_COL,
    truncate_to_day,
    elapsed_micros,
    truncate_to_month,
)
from marketloom.model import OnDelete, Table
from marketloom.operators.dimensions import (
    get_customer_states,
    get_orders_with_state,
    get_product_categories,
)
from marketloom.scaling.joins import salted_join
from marketloom.sources.tables import Tables

_SAMPLE_RESOLUTION = 1_000_000_000


def _aggregate_scores_per_order(tables: Tables) -> DataFrame:
    return tables.reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("n_scores"),
    )


def order_mart(tables: Tables) -> DataFrame:
    """Return one row per order with its customer state, items, payments, delivery time and mean review score.

    Each child table is pre-aggregated to one row per order to avoid join fan-out.
    """
    items = tables.items.groupBy("order_id").agg(
        F.count("*").alias("n_items"),
        F.count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    payments = tables.payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    return (
        tables.orders.join(get_customer_states(tables), "customer_id", "left")
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(_aggregate_scores_per_order(tables), "order_id", "left")
        .select(
            "order_id",
            "customer_state",
            truncate_to_day(PURCHASE_COL).alias("purchase_date"),
            "order_status",
            F.expr("coalesce(n_items, 0) AS n_items"),
            F.expr("coalesce(n_sellers, 0) AS n_sellers"),
            "revenue",
            "freight",
            "paid",
            whole_ratio(
                elapsed_micros(PURCHASE_COL, DELIVERY_COL), F.lit(MICROS_PER_DAY)
            ).alias("delivery_days"),
            whole_ratio(F.col("score_sum"), F.col("n_scores")).alias("avg_score"),
        )
    )


def sales_cube(tables: Tables) -> DataFrame:
    """Aggregate ``n_items, n_orders, revenue`` by ``month, category, customer_state``, with all subtotals.

    A rolled-up dimension is null, and ``level`` is the grouping ID bitmask: 4 for month, 2 for category
    and 1 for state. An order has one month and one state, so order counts are additive across both. When
    categories are rolled up, an order counts only under its first category, which avoids a distinct count.
    """
    orders = get_orders_with_state(tables).select(
        "order_id", truncate_to_month(PURCHASE_COL).alias("month"), "customer_state"
    )
    dimensions = ["month", "category", "customer_state"]
    base_aggregates = (
        tables.items.join(get_product_categories(tables), "product_id")
        .groupBy("order_id", "category")
        .agg(F.count("*").alias("n_items"), F.sum("price").alias("revenue"))
        .join(orders, "order_id")
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
            == 1,
        )
        .groupBy(*dimensions)
        .agg(
            F.sum("n_items").alias("n_items"),
            F.count("*").alias("n_orders"),
            F.count_if("is_first").alias("n_first"),
            money_sum("revenue").alias("revenue"),
        )
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("n_items").alias("n_items"),
            F.expr(
                "if(grouping(category) = 1, sum(n_first), sum(n_orders)) AS n_orders"
            ),
            money_sum("revenue").alias("revenue"),
        )
        .select("level", *dimensions, "n_items", "n_orders", "revenue")
    )


def seller_scorecard(tables: Tables) -> DataFrame:
    """Compute ``n_items, n_orders, revenue, n_late_items, avg_score`` for every seller over stored orders.

    An item is late if its order was handed to the carrier after the item's shipping deadline. A review
    counts once per seller in its order, regardless of how many items the seller has in it.
    """
    orders = tables.orders.select("order_id", CARRIER_HANDOVER_COL).join(
        _aggregate_scores_per_order(tables), "order_id", "left"
    )
    items = tables.items.select("order_id", "seller_id", "shipping_limit_date", "price")
    seller_metrics = (
        salted_join(items, orders, "order_id")
        .groupBy("seller_id", "order_id", "score_sum", "n_scores")
        .agg(
            F.count("*").alias("n_items"),
            F.sum("price").alias("revenue"),
            F.expr(
                f"count_if({CARRIER_HANDOVER_COL} > shipping_limit_date) AS n_late_items"
            ),
        )
        .groupBy("seller_id")
        .agg(
            F.sum("n_items").alias("n_items"),
            F.count("*").alias("n_orders"),
            money_sum("revenue").alias("revenue"),
            F.sum("n_late_items").alias("n_late_items"),
            whole_ratio(F.sum("score_sum"), F.sum("n_scores")).alias("avg_score"),
        )
    )
    return (
        tables.sellers.select("seller_id")
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, ["n_items", "n_orders", "n_late_items"])
    )


def sample_orders(
    tables: Tables, fraction: float = 0.1, seed: int = 0
) -> dict[Table, DataFrame]:
    """Return a deterministic sample of orders with all their items, payments and reviews.

    Sampling uses a hash of the seed and the order id, so each child table is filtered during its
    scan and only sampled rows are joined.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1: {fraction}")
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "order_id"), F.lit(_SAMPLE_RESOLUTION))
    is_sampled = hash_bucket < int(fraction * _SAMPLE_RESOLUTION)
    orders = tables.orders.filter(is_sampled)
    return {model.ORDERS: orders} | {
        key.child: tables[key.child]
        .filter(is_sampled)
        .join(orders, "order_id", "left_semi")
        for key in model.get_referencing_keys(model.ORDERS, OnDelete.CASCADE)
    }
