"""Warehouse maintenance jobs that compact files and reclaim storage from deleted rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketloom import model
from marketloom.frames import create_literal_df
from marketloom.operators import deletes, loading, maintenance, profiling
from marketloom.plans.inputs import (
    INCREMENTS,
    SNAPSHOT,
    delete_requests,
    read_tables,
    create_working_branch,
)
from marketloom.sources.scratch import resolve_output_folder
from marketloom.sources.tables import parquet_path
from marketloom.sources.warehouse import Warehouse


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rows: int = 50_000,
) -> DataFrame:
    """Load all incremental batches, compact the resulting small files and return each table's file layout."""
    warehouse = create_working_branch(read_tables(spark, data_dir), output_dir)
    loading.load(warehouse, parquet_path(data_dir, INCREMENTS), load_id=INCREMENTS)
    maintenance.compact_tables(warehouse, max_rows)
    return maintenance.describe_file_layout(warehouse.tables())


def reclaim_storage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """On a copy of the tables, purge requested customers, then refresh; reclaim storage and count rows after each."""
    warehouse = Warehouse(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/warehouse-{uuid.uuid4().hex}",
    )
    source_tables = read_tables(spark, data_dir)
    warehouse.replace({table: source_tables[table] for table in model.TABLES})

    def get_row_counts() -> dict[str, int]:
        return dict(profiling.table_row_counts(warehouse.tables()).collect())

    def reclaim_and_count() -> list[tuple[str, int, int]]:
        warehouse.reclaim()
        stored_counts = dict(maintenance.count_rows_on_storage(warehouse).collect())
        return [
            (name, n_rows, stored_counts[name])
            for name, n_rows in get_row_counts().items()
        ]

    initial_counts = get_row_counts()
    deletes.purge_customers(
        warehouse,
        deletes.get_requested_keys(delete_requests(spark, data_dir), model.CUSTOMERS),
    )
    report = [
        ("purge", name, initial_counts[name] - n_rows, n_rows, n_stored)
        for name, n_rows, n_stored in reclaim_and_count()
    ]
    post_purge_counts = {name: n_rows for _, name, _, n_rows, _ in report}
    loading.load(warehouse, parquet_path(data_dir, SNAPSHOT), truncate=True)
    report += [
        ("refresh", name, post_purge_counts[name], n_rows, n_stored)
        for name, n_rows, n_stored in reclaim_and_count()
    ]
    schema = "stage string, table_name string, n_discarded bigint, n_rows bigint, n_rows_on_storage bigint"
    return create_literal_df(spark, report, schema)
