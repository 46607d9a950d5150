"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketloom.operators.buyers import buyer_activity
from marketloom.sources.scratch import checkpoint
from marketloom.sources.tables import Tables

_FEATURE_COLS = ("recency_days", "n_orders", "spend")


def segment_buyers(tables: Tables, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Segment buyers with k-means and return ``customer_unique_id, recency_days, n_orders, spend, segment``.

    Features are log-transformed and standardised, so that neither their scale nor a few outliers
    dominate the clustering. Segments are numbered from 0 in ascending order of spend.
    """
    observation = Observation()
    activity = checkpoint(
        buyer_activity(tables).observe(
            observation, F.expr("coalesce(max(unix_date(last_purchase)), 0) AS day_no")
        )
    )
    buyers = activity.selectExpr(
        "customer_unique_id",
        f"{observation.get['day_no']} - unix_date(last_purchase) AS recency_days",
        "n_orders",
        "spend",
    )
    log_exprs = [f"log1p(greatest({column}, 0))" for column in _FEATURE_COLS]
    stats = buyers.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    if not any(stddev for _, stddev in stats):
        return buyers.withColumn("segment", F.lit(0))

    scaled_sql = ", ".join(
        f"({expr} - {mean}D) / {stddev}D" if stddev else "0D"
        for expr, (mean, stddev) in zip(log_exprs, stats, strict=True)
    )
    features = buyers.withColumn(
        "features", array_to_vector(F.expr(f"array({scaled_sql})"))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=20, tol=1e-2).fit(features)
    cluster_spends = [
        (centroid[-1], cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segments = [sorted(cluster_spends).index(spend) for spend in cluster_spends]
    return model.transform(features).select(
        *buyers.columns, F.lit(segments)[F.col("prediction")].alias("segment")
    )
