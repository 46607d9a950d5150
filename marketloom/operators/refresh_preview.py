"""Dry run of a full refresh: reports the changes without truncating any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import create_literal_df, run_concurrently, union_all
from marketloom.functions.hashing import row_hash
from marketloom.model import Table
from marketloom.operators.loading import load
from marketloom.sources.scratch import create_scratch_folder
from marketloom.sources.tables import Tables
from marketloom.sources.warehouse import Warehouse


def _hash_rows(df: DataFrame, table: Table, is_stored: bool) -> DataFrame:
    """Reduce each row to a 128-bit key hash and a 64-bit content hash."""
    key_columns = table.csv_key or table.csv_columns
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{row_hash(key_columns, seed=1)} AS identity_high",
        f"{row_hash(key_columns, seed=2)} AS identity_low",
        f"{row_hash(table.csv_columns)} AS content",
        f"{is_stored} AS is_stored",
    )


def preview_refresh(source: str, tables: Tables) -> DataFrame:
    """Return ``table_name, status, n_unchanged, n_updated, n_inserted, n_deleted`` for each of the nine tables.

    The real loader runs against a scratch warehouse, so a table that would fail or be skipped
    shows all its stored rows as deleted. Rows are matched by primary key. Locations and reviews have
    none in an export, so they are matched on all CSV columns.
    """
    scratch_warehouse = Warehouse(tables.spark, create_scratch_folder(tables.spark))
    statuses = {
        outcome.table.name: outcome.status.value
        for outcome in load(scratch_warehouse, source)
    }
    refreshed = scratch_warehouse.tables()

    def union_row_hashes(table: Table) -> DataFrame:
        return _hash_rows(refreshed[table], table, is_stored=False).union(
            _hash_rows(tables[table], table, is_stored=True)
        )

    changes = (
        union_all(
            run_concurrently(tables.spark, union_row_hashes, model.TABLES).values()
        )
        .groupBy("table_name", "identity_high", "identity_low")
        .agg(
            F.expr("count_if(is_stored) AS n_stored"),
            F.expr("count_if(NOT is_stored) AS n_exported"),
            F.expr("min(content) = max(content) AS is_same"),
        )
        .withColumn("n_matched", F.least("n_stored", "n_exported"))
        .groupBy("table_name")
        .agg(
            F.expr("sum(if(is_same, n_matched, 0)) AS n_unchanged"),
            F.expr("sum(if(is_same, 0, n_matched)) AS n_updated"),
            F.expr("sum(n_exported - n_matched) AS n_inserted"),
            F.expr("sum(n_stored - n_matched) AS n_deleted"),
        )
    )
    outcomes = create_literal_df(
        tables.spark, list(statuses.items()), "table_name string, status string"
    )
    return outcomes.join(changes, "table_name", "left").fillna(0)
