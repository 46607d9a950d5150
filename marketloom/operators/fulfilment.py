"""Order fulfilment metrics: timeline anomalies, conversion funnel, stage durations, late deliveries and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.exact import percentage
from marketloom.functions.times import (
    APPROVAL_COL,
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    CARRIER_HANDOVER_COL,
    MICROS_PER_DAY,
    PURCHASE_COL,
    truncate_to_day,
    delay_days,
    elapsed_micros,
    truncate_to_month,
)
from marketloom.operators.dimensions import get_orders_with_state, get_seller_states
from marketloom.scaling.joins import null_safe_join
from marketloom.scaling.quantiles import exact_quantiles
from marketloom.sources.scratch import scratch_table
from marketloom.sources.tables import Tables

STAGES = {
    "approval": (PURCHASE_COL, APPROVAL_COL),
    "handling": (APPROVAL_COL, CARRIER_HANDOVER_COL),
    "transit": (CARRIER_HANDOVER_COL, DELIVERY_COL),
}

ABANDONED_STATUSES = ("canceled", "unavailable")

TIMELINE_ANOMALY_RULES = {
    "approval_before_purchase": f"{APPROVAL_COL} < {PURCHASE_COL}",
    "handover_before_approval": f"{CARRIER_HANDOVER_COL} < {APPROVAL_COL}",
    "delivery_before_handover": f"{DELIVERY_COL} < {CARRIER_HANDOVER_COL}",
    "delivery_before_purchase": f"{DELIVERY_COL} < {PURCHASE_COL}",
    "delivered_without_date": f"order_status = 'delivered' AND {DELIVERY_COL} IS NULL",
    "date_without_delivered": f"order_status IS DISTINCT FROM 'delivered' AND {DELIVERY_COL} IS NOT NULL",
}


def order_timeline_anomalies(tables: Tables) -> DataFrame:
    """Return ``order_id, problem, order_status`` for each rule in ``TIMELINE_ANOMALY_RULES`` that an order matches."""
    stack_args = ", ".join(
        f"'{rule_name}', {condition}"
        for rule_name, condition in TIMELINE_ANOMALY_RULES.items()
    )
    return (
        tables.orders.selectExpr(
            "*",
            f"stack({len(TIMELINE_ANOMALY_RULES)}, {stack_args}) AS (problem, applies)",
        )
        .filter("applies")
        .select("order_id", "problem", "order_status")
    )


def order_conversion_funnel(tables: Tables) -> DataFrame:
    """Return ``month, n_orders, n_approved, n_shipped, n_delivered, delivered_pct`` for each purchase month.

    A timestamp for a later stage implies the earlier stages, so counts never increase along the funnel.
    """
    return (
        tables.orders.groupBy(truncate_to_month(PURCHASE_COL).alias("month"))
        .agg(
            F.count("*").alias("n_orders"),
            F.count(F.coalesce(APPROVAL_COL, CARRIER_HANDOVER_COL, DELIVERY_COL)).alias(
                "n_approved"
            ),
            F.count(F.coalesce(CARRIER_HANDOVER_COL, DELIVERY_COL)).alias("n_shipped"),
            F.count(DELIVERY_COL).alias("n_delivered"),
        )
        .withColumn(
            "delivered_pct", percentage(F.col("n_delivered"), F.col("n_orders"))
        )
    )


def delivery_stage_times(tables: Tables) -> DataFrame:
    """Return ``customer_state, stage, n_orders, avg_days, median_days, p90_days``, using exact percentiles.

    An order is included in a stage only if both timestamps are non-null and the duration is non-negative.
    """
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            elapsed_micros(start_col, end_col).alias("micros"),
        )
        for stage, (start_col, end_col) in STAGES.items()
    ]
    durations_df = scratch_table(
        get_orders_with_state(tables)
        .select("customer_state", F.inline(F.array(*stage_structs)))
        .filter("micros >= 0")
    )
    group_cols = ["customer_state", "stage"]
    days_sql = f"micros / {MICROS_PER_DAY}"
    means_df = durations_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_orders"), F.expr(f"avg({days_sql}) AS avg_days")
    )
    percentiles_df = (
        exact_quantiles(durations_df, group_cols, "micros", [50, 90])
        .groupBy(*group_cols)
        .agg(
            F.expr(f"max({days_sql}) FILTER (WHERE percent = 50) AS median_days"),
            F.expr(f"max({days_sql}) FILTER (WHERE percent = 90) AS p90_days"),
        )
    )
    return null_safe_join(means_df, percentiles_df, group_cols)


def late_delivery_by_route(tables: Tables) -> DataFrame:
    """Return ``seller_state, customer_state, n_orders, n_late, late_pct`` for each route.

    An order is late if it is delivered at least one day after the estimated date. It is counted once
    per distinct seller state.
    """
    origins_df = (
        tables.items.join(get_seller_states(tables), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    deliveries_df = (
        get_orders_with_state(tables)
        .filter(f"{DELIVERY_COL} IS NOT NULL AND {ESTIMATED_DELIVERY_COL} IS NOT NULL")
        .select("order_id", "customer_state", (delay_days() > 0).alias("is_late"))
    )
    return (
        origins_df.join(deliveries_df, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(F.count("*").alias("n_orders"), F.count_if("is_late").alias("n_late"))
        .withColumn("late_pct", percentage(F.col("n_late"), F.col("n_orders")))
    )


def open_order_backlog(tables: Tables) -> DataFrame:
    """Return ``customer_state, day, n_opened, n_closed, n_open`` for each day on which an order opens or closes.

    An order closes on its delivery date, or on its purchase date if that is later. Abandoned orders are
    excluded. The running total is computed over daily aggregates rather than individual orders, so window
    partitions stay small even for high-volume states.
    """
    is_abandoned = F.col("order_status").isin(list(ABANDONED_STATUSES)).eqNullSafe(True)
    closing_day = F.when(
        F.col(DELIVERY_COL).isNotNull(),
        F.greatest(truncate_to_day(DELIVERY_COL), truncate_to_day(PURCHASE_COL)),
    )
    running_total_window = Window.partitionBy("customer_state").orderBy("day")
    return (
        get_orders_with_state(tables)
        .filter(F.col(PURCHASE_COL).isNotNull() & ~is_abandoned)
        .select(
            "customer_state",
            truncate_to_day(PURCHASE_COL).alias("opened"),
            closing_day.alias("closed"),
        )
        .selectExpr(
            "customer_state", "stack(2, opened, true, closed, false) AS (day, opens)"
        )
        .filter("day IS NOT NULL")
        .groupBy("customer_state", "day")
        .agg(
            F.expr("count_if(opens) AS n_opened"),
            F.expr("count_if(NOT opens) AS n_closed"),
        )
        .withColumn(
            "n_open", F.expr("sum(n_opened - n_closed)").over(running_total_window)
        )
    )
