"""Jobs that train a model on a subset of the data and score the remaining rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.learning import (
    catalogue,
    comments,
    delivery,
    demand,
    recommendations,
    segments,
    topics,
)
from marketloom.plans.inputs import read_tables


def predict_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delivery time in days from features available at purchase time."""
    return delivery.predict_delivery_days(read_tables(spark, data_dir))


def predict_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery from features available at purchase time."""
    return delivery.predict_late_delivery(read_tables(spark, data_dir))


def classify_review_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify review comments to identify dissatisfied customers."""
    return comments.classify_review_comments(read_tables(spark, data_dir))


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract complaint topics and the categories and sellers associated with each."""
    return topics.review_complaint_topics(read_tables(spark, data_dir))


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a product's category from its measurements."""
    return catalogue.predict_product_category(read_tables(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each buyer."""
    return recommendations.recommend_products(read_tables(spark, data_dir))


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per state for the latest four weeks from the preceding history."""
    return demand.forecast_daily_orders(read_tables(spark, data_dir))


def segment_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the buyers into five segments by recency, frequency and spend."""
    return segments.segment_buyers(read_tables(spark, data_dir))
