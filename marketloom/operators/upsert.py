"""Upsert new and re-sent orders into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.model import ORDERS
from marketloom.operators.parsing import get_valid_rows
from marketloom.scaling.joins import matching_rows
from marketloom.sources.scratch import scratch_table
from marketloom.sources.warehouse import Warehouse

_ORDER_STRUCT_SQL = f"struct({', '.join(ORDERS.columns)})"


def upsert_orders(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert the latest valid record for each order. Nulls overwrite stored values too.

    The customer foreign key is not validated. Returns ``order_id, action`` for the orders that were
    "inserted" or "updated"; upserting the same records again returns no rows.
    """
    stored = warehouse.tables().orders
    latest = scratch_table(
        get_valid_rows(records, ORDERS)
        .groupBy("order_id")
        .agg(F.expr(f"max_by({_ORDER_STRUCT_SQL}, record_id) AS version"))
        .select("version.*")
    )
    warehouse.replace(
        {ORDERS: stored.join(latest, "order_id", "left_anti").unionByName(latest)}
    )

    previous_versions = matching_rows(stored, latest, ORDERS.key).selectExpr(
        "order_id", f"{_ORDER_STRUCT_SQL} AS before"
    )
    return (
        latest.join(previous_versions, "order_id", "left")
        .filter(f"NOT before <=> {_ORDER_STRUCT_SQL}")
        .selectExpr("order_id", "if(before IS NULL, 'inserted', 'updated') AS action")
    )
