"""Order review analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.exact import exact_mean
from marketloom.functions.times import DELIVERY_COL, ESTIMATED_DELIVERY_COL, delay_days
from marketloom.sources.tables import Tables

HAS_VALID_SCORE = "review_score BETWEEN 1 AND 5"
HAS_LOW_SCORE = "review_score BETWEEN 1 AND 2"


def latest_review_per_order(tables: Tables) -> DataFrame:
    """Return each order's most recently answered review and its ``n_reviews``, breaking ties by highest id.

    Uses an aggregate rather than a window, so an order with many reviews is reduced before the shuffle.
    """
    return (
        tables.reviews.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max(
                F.struct("review_answer_timestamp", "id", "review_id", "review_score")
            ).alias("latest"),
            F.count("*").alias("n_reviews"),
        )
        .select(
            "order_id",
            "latest.id",
            "latest.review_id",
            "latest.review_score",
            "latest.review_answer_timestamp",
            "n_reviews",
        )
    )


def review_score_by_delay(tables: Tables) -> DataFrame:
    """Return ``delay_days, n_reviews, n_low, avg_score`` by delivery delay in days (negative if early)."""
    delays = tables.orders.filter(
        f"{DELIVERY_COL} IS NOT NULL AND {ESTIMATED_DELIVERY_COL} IS NOT NULL"
    ).select("order_id", delay_days().alias("delay_days"))
    return (
        tables.reviews.filter(HAS_VALID_SCORE)
        .join(delays, "order_id")
        .groupBy("delay_days")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(F.expr(HAS_LOW_SCORE)).alias("n_low"),
            exact_mean("review_score").alias("avg_score"),
        )
    )
