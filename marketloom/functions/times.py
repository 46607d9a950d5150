"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.exact import ratio

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Order lifecycle timestamp columns.
PURCHASE_COL = "order_purchase_timestamp"
APPROVAL_COL = "order_approved_at"
CARRIER_HANDOVER_COL = "order_delivered_carrier_date"
DELIVERY_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")


def elapsed_micros(start: str, end: str) -> Column:
    """Return the microseconds from ``start`` to ``end``. Large sums can overflow; sum ``elapsed_seconds`` instead."""
    return (elapsed_seconds(start, end) * MICROS_PER_SECOND).cast("long")


def elapsed_days(start: str, end: str) -> Column:
    """Return the fractional days from ``start`` to ``end`` as a double."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def mean_days(total_seconds: Column, n_durations: Column) -> Column:
    """Return the exact mean duration in days, rounded to two decimal places."""
    return ratio(total_seconds, n_durations * SECONDS_PER_DAY)


def truncate_to_day(timestamp: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(timestamp).cast("date")


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return F.trunc(truncate_to_day(timestamp), "month")


def delay_days() -> Column:
    """Return the calendar days from estimated to actual delivery; negative for early deliveries."""
    return F.datediff(
        truncate_to_day(DELIVERY_COL), truncate_to_day(ESTIMATED_DELIVERY_COL)
    )
