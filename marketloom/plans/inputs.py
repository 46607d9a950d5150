"""Readers for the job inputs in a data folder: the nine tables, raw CSV records and delete requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.csv_records import filter_data_records, read_archive
from marketloom.sources.scratch import resolve_output_folder
from marketloom.sources.tables import Tables, parquet_path, read_delete_requests
from marketloom.sources.warehouse import Warehouse

SNAPSHOT = "csv_snapshot"
INCREMENTS = "csv_increments"
DELETE_REQUESTS = "delete_requests"


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the nine tables from a warehouse, or from a folder with one ``<table>.parquet`` per table."""
    if Warehouse.exists(spark, data_dir):
        return Warehouse(spark, data_dir).tables()
    return Tables.from_parquet(spark, data_dir)


def read_snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV data records of the full snapshot."""
    return filter_data_records(read_archive(spark, parquet_path(data_dir, SNAPSHOT)))


def read_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV data records of all incremental batches."""
    return filter_data_records(read_archive(spark, parquet_path(data_dir, INCREMENTS)))


def delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keys requested for deletion."""
    return read_delete_requests(spark, parquet_path(data_dir, DELETE_REQUESTS))


def create_working_branch(tables: Tables, output_dir: str | None) -> Warehouse:
    """Create a warehouse branch from ``tables``; writes to it do not modify the source tables."""
    return Warehouse.branch(tables, resolve_output_folder(tables.spark, output_dir))
