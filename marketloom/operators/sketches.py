"""Approximate aggregations using fixed-size sketches that can be merged regardless of partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.dimensions import get_buyer_orders, get_product_categories
from marketloom.scaling.frequent import frequent_values
from marketloom.sources.tables import Tables

# 2^12 HyperLogLog registers: a standard error of 1.6%.
SKETCH_BITS = 12
# A KLL sketch of this size has a rank error below 0.2 percentage points with 99% confidence.
QUANTILE_SKETCH_SIZE = 1_600

PRICE_PERCENTILES = (10, 25, 50, 75, 90, 99)


def buyer_sketches(tables: Tables) -> DataFrame:
    """Return ``month, customer_state, n_orders`` and ``buyers``, a HyperLogLog sketch of distinct buyers."""
    return (
        get_buyer_orders(tables)
        .groupBy(F.trunc("purchase_date", "month").alias("month"), "customer_state")
        .agg(
            F.count("*").alias("n_orders"),
            # Hash first, because the sketch would otherwise skip empty strings.
            F.hll_sketch_agg(F.xxhash64("customer_unique_id"), SKETCH_BITS).alias(
                "buyers"
            ),
        )
    )


def approx_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge ``buyer_sketches`` into ``level, month, customer_state, n_orders, approx_buyers``."""
    return (
        sketches.cube("month", "customer_state")
        .agg(
            F.expr(
                "array('month_state', 'month', 'state', 'all')[int(grouping_id())] AS level"
            ),
            F.sum("n_orders").alias("n_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select("level", "month", "customer_state", "n_orders", "approx_buyers")
    )


def approx_price_quantiles(
    tables: Tables, percentiles: Sequence[int] = PRICE_PERCENTILES
) -> DataFrame:
    """Return ``category, percentile, n_items, approx_price``; the price is always an observed value."""
    ranks = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        tables.items.filter("price IS NOT NULL")
        .selectExpr("product_id", "bigint(price * 100) AS cents")
        .join(get_product_categories(tables), "product_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_items"),
            F.expr(f"kll_sketch_agg_bigint(cents, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({ranks}))) AS (i, cents)",
        )
        .selectExpr(
            "category",
            f"array({', '.join(map(str, percentiles))})[i] AS percentile",
            "n_items",
            "CAST(cents * 0.01 AS decimal(18,2)) AS approx_price",
        )
    )


def approx_heavy_products(
    tables: Tables, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return ``product_id, approx_items, total_items`` for heavy hitters with at least ``share`` of all items.

    Products below ``share - tolerance`` are excluded, and count error is at most ``tolerance`` of all items.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError(
            f"need 0 < tolerance < share <= 1, got {tolerance} and {share}"
        )
    candidates = frequent_values(
        tables.items,
        "product_id",
        k=math.ceil(2 / share),
        tracked=math.ceil(6 / tolerance),
    )
    return candidates.filter(
        F.col("count") >= F.col("n_rows") * (share - tolerance / 2)
    ).toDF("product_id", "approx_items", "total_items")
