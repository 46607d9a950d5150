"""Product recommendations using cluster-based collaborative filtering.

Buyers are clustered by label propagation over all their purchases. Within a cluster, a product's score is its buyer
count plus a global popularity prior. No product pairs are computed, so purchase histories are never truncated and
the cost is linear in their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.frames import run_with_row_count, side_by_side
from marketloom.functions.times import PURCHASE_COL, truncate_to_day
from marketloom.learning.communities import assign_communities, aggregate_edge_weights
from marketloom.operators.dimensions import get_buyer_orders
from marketloom.scaling.ranking import number_rows
from marketloom.session import shuffle_partitions
from marketloom.sources.scratch import checkpoint, scratch_table
from marketloom.sources.tables import Tables

BUYER = "customer_unique_id"

# Smoothing prior: each cluster is scored as if it had this many extra buyers with average purchase rates.
PRIOR_BUYERS = 50
PLACES_PER_PAGE = 1_000

_EVERYONE = 0


def _get_purchase_history(tables: Tables, holdout_days: int) -> DataFrame:
    """Return the distinct ``BUYER, product_id`` pairs purchased before the last ``holdout_days`` days."""
    last_day = tables.orders.agg(F.max(truncate_to_day(PURCHASE_COL))).scalar()
    train_orders = get_buyer_orders(tables).filter(
        F.col("purchase_date") <= F.date_sub(last_day, holdout_days)
    )
    return (
        tables.items.join(train_orders, "order_id")
        .select(BUYER, "product_id")
        .distinct()
    )


def _cluster_buyers(purchases: DataFrame) -> DataFrame:
    """Return ``buyer, group`` after one round of label propagation, seeded by each buyer's most popular product."""
    seeds = purchases.groupBy("buyer").agg(
        F.expr("xxhash64(max(struct(product_weight, product))) | 1 AS group")
    )
    product_groups = assign_communities(
        aggregate_edge_weights(purchases, checkpoint(seeds), "product"), "product"
    )
    return assign_communities(
        aggregate_edge_weights(purchases, product_groups, "buyer"), "buyer"
    )


def _rank_products_by_group(
    purchases: DataFrame, groups: DataFrame, n_buyers: int
) -> DataFrame:
    """Rank products within each group and across all buyers.

    Returns ``group, product, score, place``, where each group occupies a contiguous range of ``place`` values.
    """
    scores = (
        purchases.join(groups, "buyer")
        .selectExpr(
            "product",
            "product_weight",
            f"stack(2, group, 1, {_EVERYONE}L, 0) AS (group, vote)",
        )
        .groupBy("group", "product")
        .agg(
            F.expr(
                f"sum(vote) + {PRIOR_BUYERS} * max(product_weight) / {max(n_buyers, 1)} AS score"
            )
        )
    )
    return scratch_table(
        number_rows(scores, ["group", F.desc("score"), "product"], "place")
    )


def _candidates(buyers: DataFrame, rankings: DataFrame, n: int) -> DataFrame:
    """Select each buyer's candidate products from the top of their group's ranking and the global ranking.

    Takes enough rows to leave ``n`` products once past purchases are excluded. Long ranges are split into pages
    and repartitioned, so that a high-volume buyer does not skew a single task.
    """
    bounds = scratch_table(
        rankings.groupBy("group").agg(
            F.min("place").alias("top"), F.max("place").alias("bottom")
        )
    )
    return (
        buyers.withColumn("group", F.expr(f"explode(array(group, {_EVERYONE}L))"))
        .join(bounds, "group")
        .selectExpr(
            "buyer", "top", f"least(bottom, top + buyer_weight + {n - 1}) AS last"
        )
        .selectExpr(
            "buyer", "last", f"explode(sequence(top, last, {PLACES_PER_PAGE})) AS first"
        )
        .repartition(shuffle_partitions(buyers.sparkSession), "buyer", "first")
        .selectExpr(
            "buyer",
            f"explode(sequence(first, least(last, first + {PLACES_PER_PAGE - 1}))) AS place",
        )
        .join(rankings, "place")
    )


def recommend_products(
    tables: Tables, n: int = 10, holdout_days: int = 90
) -> DataFrame:
    """Return the top ``n`` products each buyer has not yet purchased, as ``customer_unique_id, position, product_id``.

    The last ``holdout_days`` days are held out for evaluation; pass 0 to use all purchases.
    """
    histories = scratch_table(
        _get_purchase_history(tables, holdout_days).toDF("buyer", "product")
    )
    (buyer_weights, n_buyers), product_weights = side_by_side(
        tables.spark,
        lambda: run_with_row_count(
            histories.groupBy("buyer").agg(F.count("*").alias("buyer_weight")),
            scratch_table,
        ),
        lambda: scratch_table(
            histories.groupBy("product").agg(F.count("*").alias("product_weight"))
        ),
    )
    weighted_histories = histories.join(buyer_weights, "buyer").join(
        product_weights, "product"
    )
    purchases = scratch_table(weighted_histories).withColumn("weight", F.lit(1))
    groups = _cluster_buyers(purchases)
    rank_window = Window.partitionBy("buyer").orderBy(F.desc("score"), "product")
    return (
        _candidates(
            groups.join(buyer_weights, "buyer"),
            _rank_products_by_group(purchases, groups, n_buyers),
            n,
        )
        .groupBy("buyer", "product")
        .agg(F.max("score").alias("score"))
        .join(histories, ["buyer", "product"], "left_anti")
        .select("buyer", F.row_number().over(rank_window).alias("position"), "product")
        .filter(F.col("position") <= n)
        .toDF(BUYER, "position", "product_id")
    )
