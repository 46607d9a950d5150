"""Jobs that create the warehouse and load CSV records into it."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import create_literal_df, union_all
from marketloom.functions.exact import TOTAL_TYPE
from marketloom.model import Table
from marketloom.operators import (
    backup,
    constraints,
    loading,
    parsing,
    profiling,
    quarantine,
    runbook,
    upsert,
)
from marketloom.operators.ingest import StagingArea, ingest
from marketloom.operators.report_suite import REPORTS, to_long_form
from marketloom.operators.revenue_mart import SellerRevenueMart
from marketloom.plans.inputs import (
    INCREMENTS,
    SNAPSHOT,
    read_pending_records,
    read_tables,
    read_snapshot_records,
    create_working_branch,
)
from marketloom.sources.csv_records import open_delivery
from marketloom.sources.scratch import resolve_output_folder
from marketloom.sources.tables import parquet_path
from marketloom.sources.warehouse import DEFAULT_NAMESPACE, Warehouse


def _resolve_namespace(namespace: str | None) -> str:
    """Return the given namespace, or generate a unique one for this run."""
    return namespace or f"{DEFAULT_NAMESPACE}_{uuid.uuid4().hex}"


def create_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create and populate the warehouse, rerun creation to exercise idempotency, and describe each column."""
    root = resolve_output_folder(spark, output_dir)
    namespace = _resolve_namespace(namespace)
    tables = read_tables(spark, data_dir)
    Warehouse.create(spark, root, namespace).append(
        {table: tables[table] for table in model.TABLES}, "import"
    )
    return profiling.describe_warehouse(Warehouse.create(spark, root, namespace))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table for post-load validation."""
    return profiling.table_row_counts(read_tables(spark, data_dir))


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate all tables and load the snapshot; return each table's status and final row count."""
    warehouse = create_working_branch(read_tables(spark, data_dir), output_dir)
    outcomes = loading.load(warehouse, parquet_path(data_dir, SNAPSHOT), truncate=True)
    statuses = [(outcome.table.name, outcome.status.value) for outcome in outcomes]
    return create_literal_df(spark, statuses, "table_name string, status string").join(
        profiling.table_row_counts(warehouse.tables()), "table_name"
    )


def load_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incremental batch in a separate run; return each table's status and row count after each run."""
    warehouse = create_working_branch(read_tables(spark, data_dir), output_dir)
    row_counts = dict(profiling.table_row_counts(warehouse.tables()).collect())
    load_log = []
    for outcome in loading.load_incrementally(
        warehouse, open_delivery(spark, parquet_path(data_dir, INCREMENTS))
    ):
        row_counts[outcome.table.name] += outcome.n_added
        load_log.append(
            (
                outcome.drop_no,
                outcome.table.name,
                outcome.status.value,
                row_counts[outcome.table.name],
            )
        )
    return create_literal_df(
        spark, load_log, "drop_no int, table_name string, status string, n_rows bigint"
    )


def resume_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt a load while orders are staged, then resume from persisted state."""
    root = resolve_output_folder(spark, output_dir)
    snapshot_path = parquet_path(data_dir, SNAPSHOT)
    last_committed_table = model.TABLES[model.TABLES.index(model.ORDERS) - 1]
    with closing(
        loading.load_incrementally(
            Warehouse(spark, root), open_delivery(spark, snapshot_path), SNAPSHOT
        )
    ) as outcomes:
        for outcome in outcomes:
            if outcome.table is last_committed_table:
                break
        # Resume before the first run can clean up, so its uncommitted files still exist during the second run.
        reopened_warehouse = Warehouse(spark, root)
        counts_at_stop_df = profiling.table_row_counts(
            reopened_warehouse.tables()
        ).withColumnRenamed("n_rows", "rows_at_stop")
        loading.load(reopened_warehouse, snapshot_path, load_id=SNAPSHOT)
    return counts_at_stop_df.join(
        profiling.table_row_counts(reopened_warehouse.tables()), "table_name"
    )


def csv_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the pipeline from CSV snapshot to exported reports; return the report rows and table row counts."""
    result = runbook.csv_to_reports(
        spark,
        parquet_path(data_dir, SNAPSHOT),
        resolve_output_folder(spark, output_dir),
        _resolve_namespace(namespace),
    )
    load_order = F.lit([table.name for table in model.TABLES])
    row_counts_df = profiling.table_row_counts(result.warehouse.tables()).select(
        F.lit("table_row_counts").alias("report"),
        F.array_position(load_order, F.col("table_name")).cast("int").alias("position"),
        F.col("table_name").alias("label"),
        F.col("n_rows").cast(TOTAL_TYPE).alias("value"),
    )
    return union_all(
        [
            row_counts_df,
            *(
                to_long_form(REPORTS[name], report_df)
                for name, report_df in result.exports.items()
            ),
        ]
    )


def ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all nine snapshot tables into typed staging tables; count staged and rejected records."""
    staging_area = StagingArea(spark, resolve_output_folder(spark, output_dir))
    staging_area.add(read_snapshot_records(spark, data_dir), SNAPSHOT)
    return staging_area.summary().drop("drop_no")


def _ingest(records_df: DataFrame, table: Table, output_dir: str | None) -> DataFrame:
    return ingest(
        records_df,
        table,
        f"{resolve_output_folder(records_df.sparkSession, output_dir)}/{table.name}",
    ).rows


def ingest_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse reviews from the snapshot, preserving multi-line comments."""
    return _ingest(read_snapshot_records(spark, data_dir), model.REVIEWS, output_dir)


def ingest_items_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse items from all incremental batches, with strict integer validation and exact decimal amounts."""
    return _ingest(read_pending_records(spark, data_dir), model.ITEMS, output_dir)


def ingest_geolocation_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse geolocations from the snapshot and all incremental batches, preserving precision and duplicates."""
    records_df = read_snapshot_records(spark, data_dir).unionByName(
        read_pending_records(spark, data_dir)
    )
    return _ingest(records_df, model.GEOLOCATION, output_dir)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to well-formed incoming reviews in arrival order, starting after the maximum stored id."""
    columns = ["review_id", "order_id"]
    incoming_df = parsing.select_well_formed_fields(
        read_pending_records(spark, data_dir), model.REVIEWS, columns
    )
    keyed_df = constraints.assign_surrogate_keys(
        incoming_df, read_tables(spark, data_dir).reviews, "id"
    )
    return keyed_df.select("record_id", "id", *columns)


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid records from all incremental batches; return quarantined records with their rejection reason."""
    warehouse = create_working_branch(read_tables(spark, data_dir), output_dir)
    rejected_df = quarantine.load_with_quarantine(
        warehouse, read_pending_records(spark, data_dir), load_id=INCREMENTS
    )
    return rejected_df.select("record_id", "drop_no", "table_name", "reason")


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming orders; return the merged table with each row marked inserted, updated or unchanged."""
    warehouse = create_working_branch(read_tables(spark, data_dir), output_dir)
    changes_df = upsert.upsert_orders(warehouse, read_pending_records(spark, data_dir))
    return (
        warehouse.tables()
        .orders.join(changes_df, "order_id", "left")
        .fillna({"action": "unchanged"})
    )


def refresh_seller_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the seller revenue mart and refresh it with the items from all incremental batches."""
    mart = SellerRevenueMart(
        read_tables(spark, data_dir).items, resolve_output_folder(spark, output_dir)
    )
    mart.refresh(read_pending_records(spark, data_dir))
    return mart.read()


def backup_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up all tables to CSV and verify that the rows round-trip unchanged."""
    tables = read_tables(spark, data_dir)
    return backup.verify_backup(
        tables, backup.write_backup(tables, resolve_output_folder(spark, output_dir))
    )
