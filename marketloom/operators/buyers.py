"""Buyer analytics: cohort retention, RFM scoring and customer identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.exact import TOTAL_TYPE, percentage
from marketloom.operators.dimensions import get_buyer_orders
from marketloom.scaling.components import connected_components
from marketloom.scaling.joins import salted_join
from marketloom.scaling.quantiles import exact_quantiles
from marketloom.sources.scratch import checkpoint, scratch_table
from marketloom.sources.tables import Tables

_RFM_MEASURES = {
    "r_score": "unix_date(last_purchase)",
    "f_score": "n_orders",
    "m_score": "spend",
}
_QUINTILES = (20, 40, 60, 80)


def buyer_cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly retention, with buyers grouped into cohorts by month of first purchase.

    Returns ``cohort_month, months_since, n_buyers, cohort_size, retention_pct``. Each buyer's orders are
    aggregated to a set of active months, which stays small because it has at most one entry per month.
    """
    return (
        get_buyer_orders(tables)
        .groupBy("customer_unique_id")
        .agg(F.collect_set(F.trunc("purchase_date", "month")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("n_buyers"))
        # Every buyer is active in the cohort's first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size", F.max("n_buyers").over(Window.partitionBy("cohort_month"))
        )
        .withColumn(
            "retention_pct", percentage(F.col("n_buyers"), F.col("cohort_size"))
        )
    )


def buyer_activity(tables: Tables) -> DataFrame:
    """Return ``customer_unique_id, last_purchase, n_orders, spend``. Orders without items count, with zero spend."""
    order_values_df = tables.items.groupBy("order_id").agg(
        F.sum("price").alias("order_value")
    )
    return (
        get_buyer_orders(tables)
        .join(order_values_df, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("purchase_date").alias("last_purchase"),
            F.count("*").alias("n_orders"),
            F.coalesce(F.sum("order_value"), F.lit(0)).cast(TOTAL_TYPE).alias("spend"),
        )
    )


def buyer_rfm_scores(tables: Tables) -> DataFrame:
    """Return ``buyer_activity`` with the quintile scores ``r_score, f_score, m_score``, each from 1 to 5.

    At least k/5 of all values are below a value if and only if it exceeds the k-th quintile. Twelve
    thresholds therefore determine all scores without sorting the buyers, and ties get the same score.
    """
    buyers_df = checkpoint(buyer_activity(tables))
    stack_args = ", ".join(
        f"'{score}', CAST({measure} AS {TOTAL_TYPE})"
        for score, measure in _RFM_MEASURES.items()
    )
    distribution_df = checkpoint(
        buyers_df.selectExpr(
            f"stack({len(_RFM_MEASURES)}, {stack_args}) AS (score, level)"
        )
        .groupBy("score", "level")
        .agg(F.count("*").alias("n_buyers"))
    )
    quintiles = exact_quantiles(
        distribution_df, ["score"], "level", _QUINTILES, weight="n_buyers"
    ).collect()

    def build_score_sql(score: str) -> str:
        threshold_exprs = [
            f"int({_RFM_MEASURES[score]} > {row.level:f})"
            for row in quintiles
            if row.score == score
        ]
        return f"{' + '.join(['1', *threshold_exprs])} AS {score}"

    return buyers_df.selectExpr("*", *map(build_score_sql, _RFM_MEASURES))


def link_customer_identities(tables: Tables) -> DataFrame:
    """Group customers that are transitively linked by a shared buyer id or review.

    Returns ``customer_id, group_id, group_size``. Customers with the same buyer id map to a single graph
    node, and each shared review is an intermediate node, which avoids generating pairwise edges.
    """
    customer_nodes_df = tables.customers.selectExpr(
        "customer_id",
        "coalesce(concat('b:', customer_unique_id), concat('c:', customer_id)) AS node",
    )
    shared_reviews_df = scratch_table(
        tables.reviews.groupBy("review_id")
        .agg(F.expr("min(order_id) < max(order_id) AS is_shared"))
        .filter("is_shared AND review_id IS NOT NULL")
    )
    edges_df = (
        tables.reviews.join(shared_reviews_df, "review_id", "left_semi")
        .join(tables.orders, "order_id")
        .join(customer_nodes_df, "customer_id")
        .selectExpr("node", "concat('r:', review_id) AS review")
    )
    members_df = checkpoint(
        customer_nodes_df.join(
            connected_components(edges_df, "node", "review"), "node", "left"
        ).selectExpr("customer_id", "coalesce(component, node) AS component")
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(members_df, groups_df, "component").drop("component")
