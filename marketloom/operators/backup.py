"""Back up the warehouse to CSV files, verify the backup, and restore from it.

Unlike a delivery, a backup preserves review ids and line breaks exactly as stored. Restoring skips key
validation, so the warehouse returns to its original state, including any orphan rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import run_concurrently, union_all
from marketloom.functions.hashing import row_hash
from marketloom.model import Field, FieldKind, Table
from marketloom.operators.constraints import IntegrityError
from marketloom.operators.parsing import parse_records
from marketloom.sources.csv_export import write_csv_folder
from marketloom.sources.csv_records import delivery_from_folder
from marketloom.sources.filesystem import FileSystem
from marketloom.sources.tables import Tables
from marketloom.sources.warehouse import Warehouse

_PREFIX = "backup-"
_RESTORE_KIND_OVERRIDES = {
    FieldKind.SERIAL: FieldKind.BIG_INTEGER,
    FieldKind.STATE: FieldKind.TEXT,
}


def _list_backup_numbers(fs: FileSystem, folder: str) -> list[int]:
    suffixes = (
        name.removeprefix(_PREFIX)
        for name in fs.names(folder)
        if name.startswith(_PREFIX)
    )
    return [int(suffix) for suffix in suffixes if suffix.isdecimal()]


def write_backup(tables: Tables, folder: str) -> str:
    """Atomically write the next backup to ``<folder>/backup-<number>`` and return its path."""
    fs = FileSystem(tables.spark, folder)
    with fs.staging_folder(folder) as staging_dir:

        def write_table(table: Table) -> None:
            write_csv_folder(
                tables[table].selectExpr(*table.columns), f"{staging_dir}/{table.name}"
            )

        run_concurrently(tables.spark, write_table, model.TABLES)
        backup_path = f"{folder}/{_PREFIX}{max(_list_backup_numbers(fs, folder), default=0) + 1:06d}"
        fs.rename(staging_dir, backup_path)
    return backup_path


def _read_backup(spark: SparkSession, backup_path: str) -> dict[Table, DataFrame]:
    """Return the parsed records for each table, including the ``fault`` column."""
    delivery = delivery_from_folder(spark, backup_path)
    if missing_tables := [
        table.name for table in model.TABLES if table not in delivery.drops[0]
    ]:
        raise FileNotFoundError(
            f"the backup at {backup_path} lacks {', '.join(missing_tables)}"
        )

    def read_table(table: Table) -> DataFrame:
        fields = tuple(
            Field(field.name, _RESTORE_KIND_OVERRIDES.get(field.kind, field.kind))
            for field in table.fields
        )
        return parse_records(
            delivery.records, replace(table, fields=fields), keep_cr=True
        )

    return run_concurrently(spark, read_table, model.TABLES)


def _compute_checksums(df: DataFrame, table: Table, is_stored: bool) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{is_stored} AS is_stored",
        "count(*) - count(fault) AS n",
        f"sum(CAST({row_hash([*table.columns, 'fault'])} AS decimal(19,0))) AS fingerprint",
    )


def verify_backup(tables: Tables, backup_path: str) -> DataFrame:
    """Read a backup the same way a restore does and compare it with the stored tables.

    Returns ``table_name, n_rows, n_read_back, is_identical``. All columns are compared without
    normalisation, using the sum of the row hashes to avoid shuffling the rows.
    """
    checksum_dfs = [
        _compute_checksums(df, table, is_stored)
        for table, parsed_df in _read_backup(tables.spark, backup_path).items()
        for df, is_stored in (
            (tables[table].selectExpr("*", "string(NULL) AS fault"), True),
            (parsed_df, False),
        )
    ]
    return (
        union_all(checksum_dfs)
        .groupBy("table_name")
        .agg(
            F.expr("sum(n) FILTER (WHERE is_stored) AS n_rows"),
            F.expr("sum(n) FILTER (WHERE NOT is_stored) AS n_read_back"),
            F.expr(
                "min(struct(n, fingerprint)) = max(struct(n, fingerprint)) AS is_identical"
            ),
        )
    )


def restore_backup(warehouse: Warehouse, backup_path: str) -> None:
    """Overwrite all nine tables from a backup. If any record is corrupt, fail without making changes."""
    table_dfs = _read_backup(warehouse.spark, backup_path)
    faults_df = union_all(
        df.select("file_name", "record_no", "fault") for df in table_dfs.values()
    )
    if corrupt_row := faults_df.filter("fault IS NOT NULL").first():
        raise IntegrityError(
            f"record {corrupt_row.record_no} of {corrupt_row.file_name} is damaged: {corrupt_row.fault}"
        )
    warehouse.replace(table_dfs)
    warehouse.forget_loads()
