"""Graph jobs for product co-purchase analysis and customer identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import baskets, buyers, product_network
from marketloom.plans.inputs import read_tables


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders and compute their lift."""
    return baskets.products_bought_together(
        baskets.Baskets.of(read_tables(spark, data_dir))
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return product_network.product_pagerank(
        baskets.Baskets.of(read_tables(spark, data_dir))
    )


def propagate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing categories using label propagation over the co-purchase graph."""
    return product_network.propagate_categories(read_tables(spark, data_dir))


def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into connected components linked by shared buyer ids or reviews."""
    return buyers.link_customer_identities(read_tables(spark, data_dir))
