"""Permissive loader: appends valid records and quarantines the rest with a rejection reason.

The result is equivalent to processing records sequentially by drop, load order and arrival. Validation
depends only on the first drop in which each parent was accepted and on the first valid record for each
key, so all drops are validated together. Only keys and record ids are shuffled for these checks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import (
    run_with_row_count,
    run_concurrently,
    side_by_side,
    union_all,
)
from marketloom.model import Table
from marketloom.operators import key_mentions, parsing
from marketloom.operators.constraints import assign_surrogate_keys
from marketloom.operators.key_mentions import (
    KEY,
    get_incoming_key_references,
    get_primary_key_roles,
    get_foreign_key_roles,
    get_stored_key_references,
)
from marketloom.sources.scratch import scratch_table
from marketloom.sources.stored_table import StoredTable, validate_batch_name
from marketloom.sources.tables import Tables
from marketloom.sources.warehouse import Warehouse

_ARRIVAL_ORDER_COLUMNS = ("drop_no", "record_id")
_KEYED_TABLES = [table for table in model.TABLES if table.csv_key]


def get_quarantine_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of records rejected by permissive loads, with their raw text and rejection reason."""
    return StoredTable(
        warehouse.spark, f"{warehouse.root}/quarantine", parsing.REJECTED_SCHEMA
    )


class _KeyValidator:
    """Parses records and reports key constraint violations as ``record_id, fault, fault_column``."""

    def __init__(self, records: DataFrame, stored: Tables):
        def parse_table(table: Table) -> tuple[DataFrame, int]:
            columns = (
                *_ARRIVAL_ORDER_COLUMNS,
                *table.csv_columns,
                "fault",
                "fault_column",
            )
            return run_with_row_count(
                parsing.parse_records(records, table).selectExpr(*columns),
                scratch_table,
            )

        parsed = run_concurrently(stored.spark, parse_table, model.TABLES)
        self._parsed = {table: df for table, (df, _) in parsed.items()}
        self._old_keys = self._stored_keys(
            stored, sum(n_rows for _, n_rows in parsed.values())
        )
        self._key_verdicts: list[DataFrame] = []
        # Check duplicates last: rejecting one never orphans a child, since the key exists either way.
        for child_tables in model.get_child_load_order():
            self._key_verdicts.append(scratch_table(self._orphans(child_tables)))
        self._key_verdicts.append(scratch_table(self._repeats()))

    def accepted(self, table: Table) -> DataFrame:
        """Return the typed rows that passed all checks."""
        return self._without_verdict(self._sound(table)).drop("fault", "fault_column")

    def verdicts(self) -> DataFrame:
        """Return one row for each rejected record."""
        parse_results = union_all(
            df.select("record_id", "fault", "fault_column")
            for df in self._parsed.values()
        )
        return union_all(
            [parse_results.filter("fault IS NOT NULL"), *self._key_verdicts]
        )

    def _sound(self, table: Table) -> DataFrame:
        return self._parsed[table].filter("fault IS NULL")

    def _without_verdict(self, df: DataFrame) -> DataFrame:
        return (
            df.join(union_all(self._key_verdicts), "record_id", "left_anti")
            if self._key_verdicts
            else df
        )

    def _new_keys(self, tables: Sequence[Table]) -> DataFrame:
        return self._without_verdict(
            union_all(
                get_incoming_key_references(
                    self._sound(table),
                    get_primary_key_roles(table),
                    *_ARRIVAL_ORDER_COLUMNS,
                )
                for table in tables
            )
        )

    def _stored_keys(self, stored: Tables, n_records: int) -> DataFrame:
        """Return the stored keys needed for validation. For a small delivery, the tables are scanned only once."""
        roles = {
            table: get_primary_key_roles(table) | get_foreign_key_roles(table)
            for table in model.TABLES
        }
        referenced_keys = union_all(
            get_incoming_key_references(self._sound(table), table_roles)
            for table, table_roles in roles.items()
            if table_roles
        )
        keys = get_stored_key_references(
            stored, _KEYED_TABLES, referenced_keys, n_records
        )
        return (
            scratch_table(keys)
            if n_records <= key_mentions.MAX_SMALL_DELIVERY_ROWS
            else keys
        )

    def _with_stored_keys(
        self, new_keys: DataFrame, tables: Sequence[Table]
    ) -> DataFrame:
        """Union the new keys with the stored keys, whose arrival columns are null and so sort first."""
        stored_keys = self._old_keys.filter(
            F.col("owner").isin([table.name for table in tables])
        )
        return new_keys.unionByName(stored_keys, allowMissingColumns=True)

    def _orphans(self, child_tables: Sequence[Table]) -> DataFrame:
        foreign_keys = union_all(
            get_incoming_key_references(
                self._sound(child),
                get_foreign_key_roles(child),
                *_ARRIVAL_ORDER_COLUMNS,
            )
            for child in child_tables
        )
        parent_tables = [
            table
            for table in model.TABLES
            if any(table in get_foreign_key_roles(child) for child in child_tables)
        ]
        first_drops = (
            self._new_keys(parent_tables)
            .groupBy(*KEY)
            .agg(F.min("drop_no").alias("drop_no"))
        )
        parent_keys = self._with_stored_keys(first_drops, parent_tables).selectExpr(
            "owner AS parent_table", "key_text AS parent_key", "drop_no AS since_drop"
        )
        parent_exists = F.expr(
            "owner = parent_table AND key_text = parent_key AND (since_drop > drop_no) IS NOT TRUE"
        )
        key_column_entries = ", ".join(
            f"'{table.name}', '{table.key[0]}'" for table in parent_tables
        )
        return (
            foreign_keys.join(parent_keys, parent_exists, "left_anti")
            .groupBy("record_id")
            .agg(
                F.lit(parsing.MISSING_PARENT).alias("fault"),
                F.expr(f"map({key_column_entries})[min(owner)] AS fault_column"),
            )
        )

    def _repeats(self) -> DataFrame:
        candidates = self._new_keys(_KEYED_TABLES)
        first_records = (
            self._with_stored_keys(candidates, _KEYED_TABLES)
            .groupBy(*KEY)
            .agg(
                F.min(F.struct(*_ARRIVAL_ORDER_COLUMNS))["record_id"].alias("record_id")
            )
            .filter("record_id IS NOT NULL")
        )
        return candidates.join(first_records, "record_id", "left_anti").selectExpr(
            "record_id",
            f"'{parsing.REPEATED_KEY}' AS fault",
            "string(NULL) AS fault_column",
        )


def load_with_quarantine(
    warehouse: Warehouse, records: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Append valid records, quarantine the rest, and return this load's quarantined records.

    The first applicable reason is reported: malformed, invalid_value, null_required, missing_parent,
    repeated_key. A rejected record cannot satisfy a foreign key, and only the first valid record for
    each key is kept. Rerunning with the same ``load_id`` completes an interrupted load.
    """
    batch = validate_batch_name(load_id or f"load-{uuid.uuid4().hex}")
    stored = warehouse.tables(without=batch)
    quarantine = get_quarantine_table(warehouse)
    validator = _KeyValidator(records, stored)

    def get_accepted_rows(table: Table) -> DataFrame:
        df = validator.accepted(table)
        return (
            assign_surrogate_keys(
                df, stored[table], table.serial, _ARRIVAL_ORDER_COLUMNS
            )
            if table.serial
            else df
        )

    def quarantine_rejected_records() -> None:
        quarantine.append(
            parsing.to_rejected_records(
                records.join(scratch_table(validator.verdicts()), "record_id")
            ),
            batch,
        )

    side_by_side(
        warehouse.spark,
        quarantine_rejected_records,
        lambda: warehouse.append(
            {table: get_accepted_rows(table) for table in model.TABLES}, batch
        ),
    )
    return quarantine.read_batches([batch])
