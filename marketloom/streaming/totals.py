"""Incremental aggregates over orders, items and payments, including arbitrarily late data.

These jobs use no watermark because no row may be dropped. Their state is one row per group.

Spark disables adaptive query execution in stateful queries, so a hot customer or product key would
skew the dimension join into a single task. Jobs that need a join therefore run it per micro-batch
and merge each batch's totals into a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.functions.exact import TOTAL_TYPE
from marketloom.functions.times import (
    DELIVERY_COL,
    PURCHASE_COL,
    truncate_to_day,
    elapsed_seconds,
    mean_days,
)
from marketloom.operators.dimensions import get_customer_states, get_product_categories
from marketloom.operators.report_suite import REPORTS
from marketloom.operators.reports import payment_type_counts, with_payment_share
from marketloom.sources.csv_export import write_csv_file
from marketloom.sources.stored_table import StoredTable
from marketloom.sources.tables import Tables
from marketloom.streaming.job import StreamJob, for_each_batch


class StoredTotals:
    """A stored table of sums per group, to which each batch is added exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, group_schema: str, sum_schema: str
    ):
        self._groups = StructType.fromDDL(group_schema).names
        self._sums = StructType.fromDDL(sum_schema).fields
        self._table = StoredTable(spark, path, f"{group_schema}, {sum_schema}")

    def is_started(self) -> bool:
        return bool(self._table.batches())

    def read(self) -> DataFrame:
        return self._table.read()

    def add(self, df: DataFrame, batch_name: str) -> None:
        """Merge ``df``, which must have the table's columns, into the totals.

        Only the latest batch can be replayed; such a replay is detected and skipped.
        """
        if self._table.holds(batch_name):
            return
        sum_exprs = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in self._sums
        )
        self._table.replace(
            self.read().unionByName(df).groupBy(*self._groups).agg(*sum_exprs),
            batch_name,
        )
        self._table.discard_own_versions()


def daily_orders(orders: DataFrame, tables: Tables, root: str) -> StreamJob:
    """Count orders as ``day, customer_state, n_orders``. Unknown customers are grouped under a null state."""
    job_name = "daily_orders"
    totals = StoredTotals(
        tables.spark,
        f"{root}/{job_name}",
        "day date, customer_state string",
        "n_orders bigint",
    )
    states_df = get_customer_states(tables)
    dated_df = orders.filter(f"{PURCHASE_COL} IS NOT NULL").select(
        "customer_id", truncate_to_day(PURCHASE_COL).alias("day")
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        enriched_df = batch_df.join(states_df, "customer_id", "left")
        totals.add(
            enriched_df.selectExpr("day", "customer_state", "1L AS n_orders"),
            batch_name,
        )

    return StreamJob(
        for_each_batch(dated_df, root, job_name, process_batch), totals.read
    )


def category_revenue(items: DataFrame, tables: Tables, root: str) -> StreamJob:
    """Aggregate ``category, n_items, revenue`` for every category with items."""
    job_name = "category_revenue"
    totals = StoredTotals(
        tables.spark,
        f"{root}/{job_name}",
        "category string",
        f"n_items bigint, revenue {TOTAL_TYPE}",
    )
    categories_df = get_product_categories(tables)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        product_totals = batch_df.groupBy("product_id").agg(
            F.count("*").alias("n_items"), F.sum("price").alias("revenue")
        )
        totals.add(
            product_totals.join(categories_df, "product_id").drop("product_id"),
            batch_name,
        )

    return StreamJob(
        for_each_batch(
            items.select("product_id", "price"), root, job_name, process_batch
        ),
        totals.read,
    )


def delivery_speed(orders: DataFrame, tables: Tables, root: str) -> StreamJob:
    """Compute average delivery time over four-week sliding windows that start each Monday.

    The output columns are ``window_start, customer_state, n_orders, avg_days``. Each batch is
    pre-aggregated by week, so only the weekly totals are exploded into their four windows.
    """
    job_name = "delivery_speed"
    totals = StoredTotals(
        tables.spark,
        f"{root}/{job_name}",
        "window_start date, customer_state string",
        "n_orders bigint, seconds decimal(32,6)",
    )
    states_df = get_customer_states(tables)
    deliveries_df = orders.filter(
        f"{PURCHASE_COL} IS NOT NULL AND {DELIVERY_COL} IS NOT NULL"
    ).select(
        "customer_id",
        F.date_sub(
            truncate_to_day(DELIVERY_COL), F.weekday(truncate_to_day(DELIVERY_COL))
        ).alias("monday"),
        elapsed_seconds(PURCHASE_COL, DELIVERY_COL).alias("seconds"),
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        windowed_df = (
            batch_df.join(states_df, "customer_id")
            .groupBy("monday", "customer_state")
            .agg(F.count("*").alias("n_orders"), F.sum("seconds").alias("seconds"))
            .withColumn(
                "window_start",
                F.expr("explode(array(monday, monday - 7, monday - 14, monday - 21))"),
            )
        )
        totals.add(windowed_df.drop("monday"), batch_name)

    def read_result() -> DataFrame:
        return (
            totals.read()
            .withColumn("avg_days", mean_days(F.col("seconds"), F.col("n_orders")))
            .drop("seconds")
        )

    return StreamJob(
        for_each_batch(deliveries_df, root, job_name, process_batch), read_result
    )


def payment_share(payments: DataFrame, root: str) -> StreamJob:
    """``payment_type, cnt, pct``, exported to ``<root>/payment_types_share.csv`` after every batch."""
    spark = payments.sparkSession
    job_name = "payment_share"
    report = REPORTS["payment_types_share"]
    counts = StoredTotals(
        spark, f"{root}/{job_name}", "payment_type string", "cnt bigint"
    )

    def read_result() -> DataFrame:
        return with_payment_share(counts.read())

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        counts.add(payment_type_counts(batch_df), batch_name)
        write_csv_file(read_result(), report.order(), root, report.name)

    return StreamJob(
        for_each_batch(payments, root, job_name, process_batch), read_result
    )
