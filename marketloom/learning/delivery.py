"""Predict delivery duration and late deliveries at purchase time.

Sellers, routes and weeks have too high a cardinality for one-hot encoding, so they are target encoded.
Each value is replaced by its effect: the difference between the mean label of its training orders and
the global mean, shrunk toward zero for rare values. Effects are computed out of fold to prevent
target leakage. A small linear model then combines them with the promised delivery time and the
shipment features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketloom.frames import run_concurrently
from marketloom.functions.times import (
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_COL,
    delay_days,
    elapsed_days,
)
from marketloom.learning.holdout import is_held_out
from marketloom.learning.logistic import fit_probability
from marketloom.operators.dimensions import get_customer_states, get_seller_states
from marketloom.sources.scratch import checkpoint, scratch_table
from marketloom.sources.tables import Tables

# Pseudo-count of orders for smoothing each target encoding toward the global mean.
PRIOR_ORDERS = 10
N_FOLDS = 5
REG_PARAM = 1e-3

_FACTORS = {
    "seller": "xxhash64(seller_id)",
    "route": "xxhash64(seller_state, '>', customer_state)",
    "destination": "xxhash64(customer_state)",
    "week": f"xxhash64(unix_date(date({PURCHASE_COL})) DIV 7)",
}
_ORDER_FEATURES = (
    "coalesce(ln(1 + greatest(max(promised_days), 0)), 0)",
    "double(max(promised_days) IS NULL)",
    "ln(count(*))",
    "ln(1 + coalesce(sum(n_items), 0))",
    "ln(1 + greatest(max(freight), 0))",
    "avg(double(seller_state <=> customer_state))",
)


@dataclass(frozen=True)
class _FeatureSet:
    """Feature rows (``order_id, is_held_out, outcome, label, features``) and the min and max training label."""

    rows: DataFrame
    lowest: float
    highest: float

    @property
    def training(self) -> DataFrame:
        return self.rows.filter("NOT is_held_out")

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter("is_held_out")


def _build_shipments(
    tables: Tables, orders_df: DataFrame, outcome: Column, label: Column
) -> DataFrame:
    """Build one row per order and seller. Held-out orders get a null ``label`` to prevent target leakage."""
    parcels_df = (
        tables.items.groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("n_items"),
            F.max("freight_value").cast("double").alias("freight"),
        )
        .join(get_seller_states(tables), "seller_id", "left")
    )
    # Placeholder rows for orders without items avoid an outer join, where Spark could not split partitions
    # skewed by an order with many sellers.
    empty_orders_df = orders_df.select("order_id").join(
        tables.items.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        orders_df.select(
            "order_id",
            "customer_id",
            PURCHASE_COL,
            elapsed_days(PURCHASE_COL, ESTIMATED_DELIVERY_COL).alias("promised_days"),
            (is_held_out("order_id") | outcome.isNull()).alias("is_held_out"),
            outcome.alias("outcome"),
        )
        .withColumn("label", F.when(~F.col("is_held_out"), label))
        .withColumn(
            "fold",
            F.expr(
                f"if(is_held_out, {N_FOLDS}, int(pmod(xxhash64(order_id), {N_FOLDS})))"
            ),
        )
        .join(get_customer_states(tables), "customer_id", "left")
        .join(
            parcels_df.unionByName(empty_orders_df, allowMissingColumns=True),
            "order_id",
        )
        .selectExpr(
            "*", *(f"{hash_expr} AS {factor}" for factor, hash_expr in _FACTORS.items())
        )
        .drop("customer_id", "seller_id", PURCHASE_COL)
    )


def _target_encode_factor(
    shipments_df: DataFrame, factor: str, global_mean: float
) -> DataFrame:
    """Compute the out-of-fold target encoding per factor value and ``fold``. Held-out orders form an extra fold."""
    return (
        shipments_df.filter("NOT is_held_out")
        .groupBy(factor, F.col("fold").alias("source"))
        .agg(
            F.sum(F.col("label") - global_mean).alias("excess"),
            F.count("*").alias("n_seen"),
        )
        .withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0, {N_FOLDS}), source))")
        )
        .groupBy(factor, "fold")
        .agg(F.expr(f"sum(excess) / (sum(n_seen) + {PRIOR_ORDERS}) AS {factor}_effect"))
    )


def _build_feature_set(
    tables: Tables, orders_df: DataFrame, outcome: Column, label: Column
) -> _FeatureSet:
    observation = Observation()
    stat_exprs = (
        F.expr(f"coalesce({name}(label), 0) AS {name}")
        for name in ("min", "avg", "max")
    )
    shipments_df = scratch_table(
        _build_shipments(tables, orders_df, outcome, label).observe(
            observation, *stat_exprs
        )
    )
    label_stats = observation.get
    encodings = run_concurrently(
        tables.spark,
        lambda factor: scratch_table(
            _target_encode_factor(shipments_df, factor, label_stats["avg"])
        ),
        _FACTORS,
    )

    encoded_df = shipments_df
    feature_exprs = list(_ORDER_FEATURES)
    for factor in _FACTORS:
        encoded_df = encoded_df.join(encodings[factor], [factor, "fold"], "left")
        effect_expr = f"coalesce({factor}_effect, 0)"
        feature_exprs.append(f"avg({effect_expr})")
        if factor in ("seller", "route"):
            # Include the max because the slowest shipment determines the order's delivery time.
            feature_exprs.append(f"max({effect_expr})")
    features_df = encoded_df.groupBy("order_id", "is_held_out", "outcome", "label").agg(
        array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias("features")
    )
    return _FeatureSet(checkpoint(features_df), label_stats["min"], label_stats["max"])


def _filter_orders(tables: Tables, has_outcome: str, include_open: bool) -> DataFrame:
    return tables.orders.filter(
        f"({has_outcome}) OR {DELIVERY_COL} IS NULL" if include_open else has_outcome
    )


def predict_delivery_days(tables: Tables, include_open: bool = False) -> DataFrame:
    """Return ``order_id, actual_days, predicted_days`` for held-out and, optionally, undelivered orders.

    The target is log-transformed to limit the influence of a few very slow deliveries.
    """
    orders_df = _filter_orders(
        tables, f"{DELIVERY_COL} >= {PURCHASE_COL}", include_open
    )
    feature_set = _build_feature_set(
        tables, orders_df, elapsed_days(PURCHASE_COL, DELIVERY_COL), F.log1p("outcome")
    )
    if feature_set.lowest < feature_set.highest:
        scored_df = (
            LinearRegression(regParam=REG_PARAM, solver="normal")
            .fit(feature_set.training)
            .transform(feature_set.held_out)
        )
    else:
        scored_df = feature_set.held_out.withColumn(
            "prediction", F.lit(feature_set.lowest)
        )
    clamped_prediction = F.least(
        F.greatest("prediction", F.lit(feature_set.lowest)), F.lit(feature_set.highest)
    )
    return scored_df.select(
        "order_id",
        F.col("outcome").alias("actual_days"),
        F.expm1(clamped_prediction).alias("predicted_days"),
    )


def predict_late_delivery(tables: Tables, include_open: bool = False) -> DataFrame:
    """Return ``order_id, is_late, late_probability`` for held-out and, optionally, undelivered orders."""
    orders_df = _filter_orders(
        tables,
        f"{DELIVERY_COL} IS NOT NULL AND {ESTIMATED_DELIVERY_COL} IS NOT NULL",
        include_open,
    )
    feature_set = _build_feature_set(
        tables, orders_df, delay_days() > 0, F.col("outcome").cast("double")
    )
    if feature_set.lowest < feature_set.highest:
        probability = fit_probability(feature_set.training, REG_PARAM, standardise=True)
    else:
        probability = F.lit(feature_set.lowest)
    return feature_set.held_out.select(
        "order_id",
        F.col("outcome").alias("is_late"),
        probability.alias("late_probability"),
    )
