"""Payment patterns, reconciliation against order charges, and allocation to sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.exact import TOTAL_TYPE, money_sum
from marketloom.sources.scratch import scratch_table
from marketloom.sources.tables import Tables

_PAYMENT_KEY_COLUMNS = ["order_id", "payment_sequential"]
_BILLION = 10**9


def payment_reconciliation(tables: Tables) -> DataFrame:
    """Return ``order_id, due, paid, difference, finding`` for orders whose payments differ from price plus freight."""
    charges = tables.items.groupBy("order_id").agg(
        F.expr("coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS charged")
    )
    receipts = tables.payments.groupBy("order_id").agg(
        F.expr("coalesce(sum(payment_value), 0) AS received")
    )
    mismatch_type = (
        F.when(F.col("charged").isNull(), "no_items")
        .when(F.col("received").isNull(), "no_payments")
        .when(F.col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        tables.orders.select("order_id")
        .join(charges, "order_id", "left")
        .join(receipts, "order_id", "left")
        .withColumn("due", F.coalesce("charged", F.lit(0)).cast(TOTAL_TYPE))
        .withColumn("paid", F.coalesce("received", F.lit(0)).cast(TOTAL_TYPE))
        .withColumn("difference", F.expr("paid - due").cast(TOTAL_TYPE))
        .filter("difference <> 0")
        .select("order_id", "due", "paid", "difference", mismatch_type.alias("finding"))
    )


def payment_patterns(tables: Tables) -> DataFrame:
    """Aggregate orders by payment pattern: ``payment_mix, installments, n_orders, n_payments, total_paid``.

    An order's mix is its distinct payment types, sorted and joined by "+"; ``installments`` is the
    maximum across its payments. Only the distinct types are collected for each order.
    """
    return (
        tables.payments.groupBy("order_id")
        .agg(
            F.sort_array(F.collect_set("payment_type")).alias("types"),
            F.max("payment_installments").alias("installments"),
            F.count("*").alias("n_payments"),
            F.sum("payment_value").alias("paid"),
        )
        .groupBy(
            F.when(F.size("types") > 0, F.array_join("types", "+")).alias(
                "payment_mix"
            ),
            "installments",
        )
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("n_payments").alias("n_payments"),
            money_sum("paid").alias("total_paid"),
        )
    )


def _compute_seller_weights(items: DataFrame) -> DataFrame:
    """Return ``order_id, seller_id, weight, total`` in whole cents. If an order has no charges, each weight is 1."""
    charge_expr = (
        "greatest(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0), 0)"
    )
    cents = F.expr(f"CAST({charge_expr} * 100 AS decimal(27,0)) AS cents")
    seller_charges = scratch_table(items.groupBy("order_id", "seller_id").agg(cents))
    agg_exprs = F.sum("cents").alias("sum"), F.count("*").alias("n_sellers")
    order_totals = scratch_table(seller_charges.groupBy("order_id").agg(*agg_exprs))
    return seller_charges.join(order_totals, "order_id").selectExpr(
        "order_id",
        "seller_id",
        "if(sum = 0, 1, cents) AS weight",
        "CAST(if(sum = 0, n_sellers, sum) AS decimal(27,0)) AS total",
    )


def allocate_payments(tables: Tables) -> DataFrame:
    """Allocate each payment to its order's sellers using the largest remainder method.

    Returns ``order_id, payment_sequential, seller_id, payment_type, amount``. A seller's share is proportional to
    its prices and freight in the order, truncated to whole cents. Leftover cents go to the sellers with the largest
    remainders, with ties broken by the smallest id, so the amounts sum exactly to the payment. If the order has no
    items, the full payment is allocated to a null seller.
    """
    payments = tables.payments.selectExpr(
        *_PAYMENT_KEY_COLUMNS,
        "payment_type",
        "if(payment_value < 0, -1, 1) AS sign",
        "bigint(abs(payment_value) * 100) AS cents",
    )
    payment_window = Window.partitionBy(*_PAYMENT_KEY_COLUMNS)
    remainder_rank = F.row_number().over(
        payment_window.orderBy(F.desc("loss"), "seller_id")
    )
    gets_extra_cent = remainder_rank <= F.col("cents") - F.sum("whole").over(
        payment_window
    )
    return (
        payments.join(
            scratch_table(_compute_seller_weights(tables.items)), "order_id", "left"
        )
        .fillna({"weight": 1, "total": 1})
        # Use two-step long division, since cents * weight can overflow the maximum decimal precision.
        .withColumn("upper", F.expr(f"int(cents DIV {_BILLION}) * weight"))
        .withColumn(
            "lower",
            F.expr(f"upper % total * {_BILLION} + int(cents % {_BILLION}) * weight"),
        )
        .selectExpr(
            "*",
            f"upper DIV total * {_BILLION} + lower DIV total AS whole",
            "lower % total AS loss",
        )
        # Repartition to avoid skew: with the join's partitioning, one task would rank all payments of an order.
        .repartition(*_PAYMENT_KEY_COLUMNS)
        .withColumn("allocated", F.col("whole") + gets_extra_cent.cast("int"))
        .selectExpr(
            *_PAYMENT_KEY_COLUMNS,
            "seller_id",
            "payment_type",
            "CAST(sign * allocated * 0.01 AS decimal(18,2)) AS amount",
        )
    )
