"""Forecast daily orders per state.

A state's level is the exponentially weighted mean of its daily orders. Most states have too few orders to
estimate their own weekly seasonality, so the level is scaled by seasonal factors pooled across all states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketloom.functions.times import PURCHASE_COL, truncate_to_day
from marketloom.operators.dimensions import get_orders_with_state
from marketloom.sources.scratch import checkpoint
from marketloom.sources.tables import Tables

LEVEL_HALF_LIFE_WEEKS = 4
SEASONALITY_HALF_LIFE_WEEKS = 16


def _weight(half_life_weeks: float) -> str:
    """Return SQL for the decay weight of a row ``age`` days old. Decay is applied weekly to avoid weekday bias."""
    return f"pow(0.5, (age DIV 7) / {half_life_weeks})"


def _total_weight(ages: range, half_life_weeks: float) -> float:
    """Sum the decay weights over ``ages``, including days with no orders and therefore no rows."""
    return sum(0.5 ** (age // 7 / half_life_weeks) for age in ages)


def _estimate_weekly_seasonality(train_df: DataFrame, n_days: int) -> list[float]:
    """Return each weekday's order volume relative to the mean of all seven, indexed by ``age`` modulo 7."""
    if n_days < 14:
        return [1.0] * 7
    weighted_orders = F.expr(f"sum(n_orders * {_weight(SEASONALITY_HALF_LIFE_WEEKS)})")
    weekday_totals = dict(
        train_df.groupBy(F.expr("age % 7")).agg(weighted_orders).collect()
    )
    weights = [
        _total_weight(range(day, n_days, 7), SEASONALITY_HALF_LIFE_WEEKS)
        for day in range(7)
    ]
    # Add-one smoothing keeps the seasonal factors stable on sparse data.
    means = [
        (weekday_totals.get(day, 0) + 1) / weight for day, weight in enumerate(weights)
    ]
    return [7 * mean / sum(means) for mean in means]


def forecast_daily_orders(tables: Tables, horizon_days: int = 28) -> DataFrame:
    """Backtest on the last ``horizon_days`` days, returning ``customer_state, day, actual_orders, forecast_orders``."""
    date_range = Observation()
    daily_orders_df = checkpoint(
        get_orders_with_state(tables)
        .filter(f"{PURCHASE_COL} IS NOT NULL AND customer_state IS NOT NULL")
        .groupBy(
            "customer_state", F.unix_date(truncate_to_day(PURCHASE_COL)).alias("day_no")
        )
        .agg(F.count("*").alias("n_orders"))
        .observe(
            date_range,
            F.expr("coalesce(min(day_no), 0) AS first"),
            F.expr("coalesce(max(day_no), 0) AS last"),
        )
    )
    train_end_day = date_range.get["last"] - horizon_days
    n_days = max(train_end_day - date_range.get["first"] + 1, 1)
    train_df = daily_orders_df.withColumn(
        "age", train_end_day - F.col("day_no")
    ).filter("age >= 0")

    level = F.expr(f"sum(n_orders * {_weight(LEVEL_HALF_LIFE_WEEKS)})") / _total_weight(
        range(n_days), LEVEL_HALF_LIFE_WEEKS
    )
    seasonality = F.lit(_estimate_weekly_seasonality(train_df, n_days))[
        F.expr(f"pmod({train_end_day} - day_no, 7)")
    ]
    return (
        train_df.groupBy("customer_state")
        .agg(level.alias("level"))
        .selectExpr(
            "*",
            f"explode(sequence({train_end_day + 1}, {train_end_day + horizon_days})) AS day_no",
        )
        .join(daily_orders_df, ["customer_state", "day_no"], "left")
        .select(
            "customer_state",
            F.date_from_unix_date("day_no").alias("day"),
            F.expr("coalesce(n_orders, 0) AS actual_orders"),
            (F.col("level") * seasonality).alias("forecast_orders"),
        )
    )
