"""Record-level parsing and validation, with no checks against keys or stored data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import run_concurrently, union_all
from marketloom.model import Table
from marketloom.operators import parsing
from marketloom.sources.filesystem import FileSystem
from marketloom.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

_ACCEPTED_PARTITION = "is_rejected=false"
_REJECTED_PARTITION = "is_rejected=true"


@dataclass(frozen=True)
class IngestResult:
    """A table's accepted rows and rejected records. Every input record is in exactly one of the two."""

    rows: DataFrame
    rejected: DataFrame


def _write_partitioned_by_validity(
    records: DataFrame, table: Table, reject_reasons: Sequence[str], folder: str
) -> None:
    """Parse the records once and write them to a new ``folder``, partitioned by ``is_rejected``.

    A record is rejected if its error is in ``reject_reasons``. Both partitions contain the typed columns
    and the rejected-record columns; readers select the ones they need.
    """
    observation = Observation()
    (
        parsing.parse_records(records, table)
        .selectExpr(*table.csv_columns, *parsing.REJECTED_COLUMNS)
        .withColumn(
            "is_rejected", F.col("reason").isin(list(reject_reasons)).eqNullSafe(True)
        )
        .observe(observation, F.count_if("is_rejected").alias("n_rejected"))
        .write.partitionBy("is_rejected")
        .parquet(folder)
    )
    if n_rejected := observation.get["n_rejected"]:
        logger.warning("%d records for %s were set aside", n_rejected, table.name)


def ingest(records: DataFrame, table: Table, folder: str) -> IngestResult:
    """Parse the records for ``table`` into a new ``folder``, rejecting malformed records and invalid values."""
    _write_partitioned_by_validity(
        records, table, [parsing.MALFORMED, parsing.INVALID_VALUE], folder
    )

    def read_partition(schema: str, condition: str) -> DataFrame:
        stored = records.sparkSession.read.schema(
            f"{schema}, is_rejected boolean"
        ).parquet(folder)
        return stored.filter(condition).drop("is_rejected")

    return IngestResult(
        rows=read_partition(table.schema_of(*table.csv_columns), "NOT is_rejected"),
        rejected=read_partition(parsing.REJECTED_SCHEMA, "is_rejected"),
    )


class StagingArea:
    """One typed staging table per CSV schema under ``root``, plus a quarantine table for invalid records."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._files = FileSystem(spark, root)
        self.quarantine = StoredTable(
            spark, f"{root}/quarantine", parsing.REJECTED_SCHEMA
        )
        self.tables = {
            table: StoredTable(
                spark,
                f"{root}/{table.name}",
                f"record_id bigint, drop_no int, {table.schema_of(*table.csv_columns)}",
            )
            for table in model.TABLES
        }

    def add(self, records: DataFrame, batch: str) -> None:
        """Stage or quarantine each record. Idempotent: re-adding a batch appends only its missing parts."""
        (table_names,) = records.agg(F.collect_set("table_name")).first()
        tables = [table for table in model.TABLES if table.name in table_names]
        run_concurrently(
            self._spark,
            lambda table: self._add_table(records, table, f"{batch}-{table.name}"),
            tables,
        )

    def _add_table(self, records: DataFrame, table: Table, batch: str) -> None:
        destinations = {
            _ACCEPTED_PARTITION: self.tables[table],
            _REJECTED_PARTITION: self.quarantine,
        }
        with self._files.staging_folder(self._root) as folder:
            _write_partitioned_by_validity(
                records, table, parsing.RECORD_ERRORS, folder
            )
            for partition in self._files.names(folder):
                if not destinations[partition].holds(batch):
                    destinations[partition].append_staged(
                        f"{folder}/{partition}", batch
                    )

    def summary(self) -> DataFrame:
        """Count records by outcome: ``drop_no, table_name, n_staged, n_malformed, n_invalid, n_null_required``."""
        staged = (
            stored.read().selectExpr(
                "drop_no", f"'{table.name}' AS table_name", "string(NULL) AS reason"
            )
            for table, stored in self.tables.items()
        )
        return (
            union_all(
                [
                    *staged,
                    self.quarantine.read().select("drop_no", "table_name", "reason"),
                ]
            )
            .groupBy("drop_no", "table_name")
            .agg(
                F.expr("count_if(reason IS NULL) AS n_staged"),
                F.expr(f"count_if(reason = '{parsing.MALFORMED}') AS n_malformed"),
                F.expr(f"count_if(reason = '{parsing.INVALID_VALUE}') AS n_invalid"),
                F.expr(
                    f"count_if(reason = '{parsing.NULL_REQUIRED}') AS n_null_required"
                ),
            )
        )
