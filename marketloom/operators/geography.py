"""Zip prefix locations and freight cost analysis by distance and route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.exact import exact_mean
from marketloom.functions.geo import great_circle_km
from marketloom.operators.dimensions import get_orders_with_state, get_seller_states
from marketloom.scaling.quantiles import exact_quantiles
from marketloom.sources.scratch import checkpoint, scratch_table
from marketloom.sources.tables import Tables


def _get_valid_geolocations(tables: Tables) -> DataFrame:
    return tables.geolocation.selectExpr(
        "geolocation_zip_code_prefix AS zip_prefix",
        "geolocation_lat AS lat",
        "geolocation_lng AS lng",
        "geolocation_state AS state",
    ).filter(
        "zip_prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"
    )


def _get_distinct_points(tables: Tables) -> DataFrame:
    return checkpoint(_get_valid_geolocations(tables).drop("state").distinct())


def _compute_median_points(points: DataFrame) -> DataFrame:
    coordinates = points.selectExpr(
        "zip_prefix", "stack(2, true, lat, false, lng) AS (is_lat, degrees)"
    )
    return (
        exact_quantiles(coordinates, ["zip_prefix", "is_lat"], "degrees", [50])
        .groupBy("zip_prefix")
        .agg(
            F.expr("max(degrees) FILTER (WHERE is_lat) AS lat"),
            F.expr("max(degrees) FILTER (WHERE NOT is_lat) AS lng"),
        )
    )


def zip_locations(tables: Tables) -> DataFrame:
    """Return one location per zip prefix: ``zip_prefix, n_points, lat, lng, state``.

    The location is the median of the distinct points, so it is robust to duplicates and outliers.
    The state is the most frequent one for the prefix.
    """
    points = _get_distinct_points(tables)
    states = (
        _get_valid_geolocations(tables)
        .filter("state IS NOT NULL")
        .groupBy("zip_prefix", "state")
        .agg(F.count("*").alias("n_samples"))
        .groupBy("zip_prefix")
        .agg(F.expr("min(struct(-n_samples, state)).state AS state"))
    )
    return (
        points.groupBy("zip_prefix")
        .agg(F.count("*").alias("n_points"))
        .join(_compute_median_points(points), "zip_prefix")
        .join(states, "zip_prefix", "left")
    )


def freight_by_distance(tables: Tables, band_km: int = 250) -> DataFrame:
    """Aggregate items by seller-to-customer distance band: ``from_km, n_items, avg_km, avg_freight``."""
    locations = scratch_table(
        _compute_median_points(_get_distinct_points(tables)).selectExpr(
            "zip_prefix", "double(lat)", "double(lng)"
        )
    )
    origins = tables.sellers.join(
        locations.toDF("seller_zip_code_prefix", "from_lat", "from_lng"),
        "seller_zip_code_prefix",
    )
    destinations = tables.customers.join(
        locations.toDF("customer_zip_code_prefix", "to_lat", "to_lng"),
        "customer_zip_code_prefix",
    )
    return (
        tables.items.filter("freight_value IS NOT NULL")
        .join(tables.orders.join(destinations, "customer_id"), "order_id")
        .join(origins, "seller_id")
        .withColumn("km", great_circle_km("from_lat", "from_lng", "to_lat", "to_lng"))
        .groupBy(
            (F.floor(F.col("km") / band_km) * band_km).cast("int").alias("from_km")
        )
        .agg(
            F.count("*").alias("n_items"),
            F.avg("km").alias("avg_km"),
            exact_mean("freight_value").alias("avg_freight"),
        )
    )


def fit_freight_rates(tables: Tables, min_items: int = 30) -> DataFrame:
    """Fit a least-squares regression of freight on weight for each route with at least ``min_items`` items.

    Returns ``seller_state, customer_state, n_items, base_charge, rate_per_kg``. The fit is computed from
    aggregated moments, so a route's items are never collected into a single task.
    """
    weights = tables.products.filter("product_weight_g > 0").selectExpr(
        "product_id", "product_weight_g / 1000 AS kg"
    )
    return (
        tables.items.filter("freight_value > 0")
        .join(weights, "product_id")
        .join(get_seller_states(tables), "seller_id")
        .join(get_orders_with_state(tables), "order_id")
        .filter("seller_state IS NOT NULL AND customer_state IS NOT NULL")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("n_items"),
            F.regr_intercept("freight_value", "kg").alias("base_charge"),
            F.regr_slope("freight_value", "kg").alias("rate_per_kg"),
            F.expr("min(kg) < max(kg) AS has_slope"),
        )
        .filter(F.col("has_slope") & (F.col("n_items") >= min_items))
        .drop("has_slope")
    )
