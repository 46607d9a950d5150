"""Warehouse profiling: row counts, column statistics and the declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import create_literal_df, run_concurrently, union_all
from marketloom.model import Table
from marketloom.operators.sketches import SKETCH_BITS
from marketloom.scaling.frequent import group_by_merge_bucket
from marketloom.sources.tables import Tables
from marketloom.sources.warehouse import (
    PRIMARY_KEY_PROPERTY,
    REQUIRED_PROPERTY,
    Warehouse,
)


def table_row_counts(
    tables: Tables, selected_tables: Sequence[Table] = model.TABLES
) -> DataFrame:
    """Return ``table_name, n_rows``, including empty tables, from a single aggregation that reads no columns."""
    row_markers = (
        tables[table].selectExpr(f"'{table.name}' AS table_name", "1 AS n")
        for table in selected_tables
    )
    zero_counts = create_literal_df(
        tables.spark,
        [(table.name, 0) for table in selected_tables],
        "table_name string, n int",
    )
    return (
        union_all([zero_counts, *row_markers])
        .groupBy("table_name")
        .agg(F.expr("sum(n) AS n_rows"))
    )


def _aggregate_column_stats(
    data: DataFrame | GroupedData, table: Table, stat_exprs: Iterable[str]
) -> DataFrame:
    """Aggregate a table in one pass and unpivot each column's statistics into a row."""
    structs = ", ".join(f"struct({fields})" for fields in stat_exprs)
    return data.agg(F.expr(f"array({structs}) AS columns")).selectExpr(
        f"'{table.name}' AS table_name", "inline(columns)"
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return ``table_name, column_name, n_rows, n_nulls, approx_distinct``, scanning each table once."""

    def build_stats_sql(column: str) -> str:
        # Hash first so that every type uses the same sketch and empty strings are counted.
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return f"'{column}' AS column_name, count(*) AS n_rows, count({column}) AS n_values, {sketch} AS sketch"

    partial_stats = union_all(
        _aggregate_column_stats(
            group_by_merge_bucket(tables[table]),
            table,
            map(build_stats_sql, table.columns),
        )
        for table in model.TABLES
    )
    profiles = partial_stats.groupBy("table_name", "column_name").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_rows - n_values) AS n_nulls"),
        F.expr(
            "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n_values)) AS approx_distinct"
        ),
    )
    columns = [
        (table.name, column) for table in model.TABLES for column in table.columns
    ]
    all_columns = create_literal_df(
        tables.spark, columns, "table_name string, column_name string"
    )
    return all_columns.join(profiles, all_columns.columns, "left").fillna(0)


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """List each column's catalog metadata and non-null count.

    Returns ``table_name, column_name, position, data_type, is_key, is_required, n_values``.
    """
    spark = warehouse.spark

    def describe_table(table: Table) -> DataFrame:
        df = spark.table(warehouse.catalog_name(table))
        properties = warehouse.properties(table)
        primary_key, required = (
            properties[name].split(",")
            for name in (PRIMARY_KEY_PROPERTY, REQUIRED_PROPERTY)
        )
        stat_exprs = (
            f"'{column}' AS column_name, {position} AS position, '{data_type}' AS data_type, "
            f"{column in primary_key} AS is_key, {column in required} AS is_required, count({column}) AS n_values"
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        )
        return _aggregate_column_stats(df, table, stat_exprs)

    return union_all(run_concurrently(spark, describe_table, model.TABLES).values())
