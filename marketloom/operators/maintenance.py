"""Warehouse file maintenance: small-file compaction and physical storage statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import create_literal_df, union_all
from marketloom.functions.times import PURCHASE_COL
from marketloom.model import Table
from marketloom.operators.profiling import table_row_counts
from marketloom.sources.tables import Tables
from marketloom.sources.warehouse import Warehouse

# Each of these tables is clustered by its most common lookup column.
CLUSTER_COLUMNS = {
    model.ORDERS: PURCHASE_COL,
    model.ITEMS: "seller_id",
    model.REVIEWS: "order_id",
}


def compact_tables(warehouse: Warehouse, max_rows: int) -> None:
    """Rewrite every table into files of at most ``max_rows`` rows, using at most twice the minimum file count.

    Tables in ``CLUSTER_COLUMNS`` are range-partitioned, so a lookup can skip nearly all of their files.
    The primary key breaks ties, which lets a skewed value spread across multiple files and tasks.
    """
    if max_rows < 1:
        raise ValueError(f"a file must be allowed at least one row: {max_rows}")
    tables = warehouse.tables()
    row_counts = dict(table_row_counts(tables).collect())

    def repartition_table(table: Table) -> DataFrame:
        n_files = max(1, math.ceil(row_counts[table.name] / max_rows))
        if table not in CLUSTER_COLUMNS:
            return tables[table].repartition(n_files)
        sort_columns = (CLUSTER_COLUMNS[table], *table.key)
        return (
            tables[table]
            .repartitionByRange(n_files, *sort_columns)
            .sortWithinPartitions(*sort_columns)
        )

    warehouse.replace(
        {table: repartition_table(table) for table in model.TABLES}, max_rows
    )


def _describe_table_files(tables: Tables, table: Table) -> DataFrame:
    """Compute a table's file statistics, including the number of overlapping file ranges.

    Overlaps are counted with a sweep line over the files' min/max values to avoid pairwise comparison.
    A file overlaps the ranges that are open when it starts. At equal values, range ends are processed
    first, then single-value files (which are never open), then range starts.
    """
    column = CLUSTER_COLUMNS.get(table, "NULL")
    file_stats = (
        tables[table]
        .groupBy(F.input_file_name())
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"min({column}) AS low"),
            F.expr(f"max({column}) AS high"),
        )
    )
    starts = file_stats.selectExpr("n", "low AS value", "int(low < high) AS step")
    ends = file_stats.filter("low < high").selectExpr("NULL", "high", "-1")
    n_open = "sum(step) OVER (PARTITION BY value IS NULL ORDER BY value, step ROWS UNBOUNDED PRECEDING) - step"
    n_overlaps = (
        "coalesce(sum(n_open) FILTER (WHERE step >= 0), 0)"
        if table in CLUSTER_COLUMNS
        else "bigint(NULL)"
    )
    return (
        starts.union(ends)
        .withColumn("n_open", F.expr(n_open))
        .selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(n), 0) AS n_rows",
            "count(n) AS n_files",
            "coalesce(max(n), 0) AS max_file_rows",
            f"{n_overlaps} AS n_overlaps",
        )
    )


def describe_file_layout(tables: Tables) -> DataFrame:
    """Return file statistics per table: ``table_name, n_rows, n_files, max_file_rows, n_overlaps``.

    ``n_overlaps`` is null for tables not in ``CLUSTER_COLUMNS``.
    """
    return union_all(_describe_table_files(tables, table) for table in model.TABLES)


def count_rows_on_storage(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name, n_rows_on_storage``, counting rows in current, superseded and orphaned files."""

    def read_all_files(table: Table) -> DataFrame:
        reader = warehouse.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        folders = warehouse.data_folders(table)
        return (
            reader.parquet(*folders)
            if folders
            else create_literal_df(warehouse.spark, [], table.schema)
        )

    return table_row_counts(Tables(warehouse.spark, read_all_files)).withColumnRenamed(
        "n_rows", "n_rows_on_storage"
    )
