"""Streaming jobs over raw CSV records, as returned by ``csv_records.filter_data_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom import model
from marketloom.operators import parsing
from marketloom.operators.categories import CATEGORY_COL, find_missing_categories
from marketloom.operators.ingest import StagingArea
from marketloom.scaling.joins import matching_rows
from marketloom.sources.filesystem import FileSystem
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.history import History
from marketloom.streaming.job import StreamJob, parse_batch_number, for_each_batch
from marketloom.streaming.totals import StoredTotals


def ingest_csv(records_df: DataFrame, root: str) -> StreamJob:
    """Stage each record exactly once with row-level validation. The job's result is the ``StagingArea`` summary."""
    spark = records_df.sparkSession
    staging_area = StagingArea(spark, root)
    fs = FileSystem(spark, root)

    def stage_batch(batch_df: DataFrame, batch: str) -> None:
        # Micro-batches get no predicate pushdown. Partition by table so that each table scans only its own records.
        with fs.staging_folder(root) as landing_path:
            batch_df.write.partitionBy("table_name").parquet(f"{landing_path}/records")
            staging_area.add(
                spark.read.schema(batch_df.schema).parquet(f"{landing_path}/records"),
                batch,
            )

    return StreamJob(
        for_each_batch(records_df, root, "ingest", stage_batch), staging_area.summary
    )


def backfill_categories(records_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append missing categories of incoming products to the translation table, which is the job's result."""
    categories_df = parsing.select_well_formed_fields(
        records_df, model.PRODUCTS, [CATEGORY_COL]
    )

    def read_translations() -> DataFrame:
        return warehouse.tables().dictionary

    def insert_missing(products_df: DataFrame, batch: str) -> None:
        warehouse.append(
            {
                model.CATEGORY_TRANSLATION: find_missing_categories(
                    products_df, read_translations()
                )
            },
            batch,
        )

    return StreamJob(
        for_each_batch(categories_df, warehouse.root, "new_categories", insert_missing),
        read_translations,
    )


def order_status(records_df: DataFrame, orders_df: DataFrame, root: str) -> StreamJob:
    """Maintain order counts by status (``order_status, cnt``), seeded from ``orders_df`` on the first run.

    An order's status comes from its valid record with the highest id, regardless of arrival order. Each
    batch's latest status per order is stored, and updates the counts only if its id exceeds all earlier ones.
    """
    spark = records_df.sparkSession
    name = "status_counts"
    schema = "order_id string, record_id bigint, order_status string"
    history = History(spark, f"{root}/order_statuses", schema, slot="hash(order_id)")
    counts = StoredTotals(spark, f"{root}/{name}", "order_status string", "cnt bigint")
    if not counts.is_started():
        initial_df = orders_df.selectExpr(
            "order_id", "bigint(NULL) AS record_id", "order_status"
        )
        history.add(initial_df.repartitionByRange(F.hash("order_id")), 0)
        counts.add(history.batch(0).selectExpr("order_status", "1L AS cnt"), "stored")

    def get_latest_statuses(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("order_id").agg(
            F.expr(f"max(struct(record_id, order_status)) AS {alias}")
        )

    def update_counts(batch_df: DataFrame, batch: str) -> None:
        batch_no = parse_batch_number(batch) + 1
        history.add(
            get_latest_statuses(batch_df, "new").select("order_id", "new.*"), batch_no
        )
        updates_df = history.batch(batch_no)
        previous_df = matching_rows(
            history.look_up(updates_df.select("slot"), before=batch_no),
            updates_df,
            ["order_id"],
        )
        deltas_df = (
            updates_df.join(get_latest_statuses(previous_df, "old"), "order_id", "left")
            .filter("(old.record_id >= record_id) IS NOT TRUE")
            .selectExpr(
                "stack(2, order_status, 1, old.order_status, if(old IS NULL, 0, -1)) AS (order_status, cnt)"
            )
        )
        counts.add(deltas_df, batch)

    statuses_df = parsing.get_valid_rows(records_df, model.ORDERS).select(
        "order_id", "record_id", "order_status"
    )
    return StreamJob(
        for_each_batch(statuses_df, root, name, update_counts),
        lambda: counts.read().filter("cnt > 0"),
    )
