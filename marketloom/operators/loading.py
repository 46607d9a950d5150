"""Strict loader: loads each table atomically, parents first, and stops a run at the first invalid table.

All tables of all drops are first parsed concurrently into a hidden staging folder. Each drop is then
a separate run: its staged keys are validated against each other and against the data stored so far, and
its tables are published in load order, each with a single rename, until one has a violation.

Validation can treat a staged parent as loaded, since no child is published after its parent has failed.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import run_concurrently, side_by_side
from marketloom.model import Table
from marketloom.operators.constraints import assign_surrogate_keys, find_key_violations
from marketloom.operators.parsing import parse_records
from marketloom.sources.csv_records import DEFAULT_FILE_PATTERN, Delivery, open_delivery
from marketloom.sources.stored_table import validate_batch_name
from marketloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class LoadStatus(Enum):
    """The status of a table in a load run."""

    LOADED = "loaded"
    SKIPPED = "skipped"
    FAILED = "failed"
    NOT_RUN = "not_run"


@dataclass(frozen=True)
class Violation:
    """A reason for rejecting a table, with its occurrence count and an example."""

    reason: str
    n_cases: int
    example: str

    def __str__(self) -> str:
        return f"{self.n_cases} × {self.reason}, such as {self.example}"


@dataclass(frozen=True)
class Outcome:
    """The result of loading one table from one drop."""

    drop_no: int
    table: Table
    status: LoadStatus
    n_added: int = 0
    violations: Sequence[Violation] = ()

    @property
    def cause(self) -> str | None:
        """A human-readable failure message, or None if there are no violations."""
        return "; ".join(map(str, self.violations)) or None


class _Staging:
    """Parsed records staged under ``<folder>/<table>/drop=<n>``, with their row counts and validation errors."""

    _BOOKKEEPING = "drop_no int, table_name string, fault string, place struct<id: bigint, text: string>"

    def __init__(
        self, records: DataFrame, pending: dict[int, list[Table]], folder: str
    ):
        self._spark = records.sparkSession
        self._folder = folder
        self._n_rows: dict[tuple[int, str], int] = defaultdict(int)
        self._faults: dict[tuple[int, str], list[Violation]] = defaultdict(list)
        tables = [
            table
            for table in model.TABLES
            if any(table in drop for drop in pending.values())
        ]
        run_concurrently(
            self._spark,
            lambda table: self._write(records, table, list(pending)),
            tables,
        )
        if tables:
            self._take_stock(tables)

    def _write(self, records: DataFrame, table: Table, drops: list[int]) -> None:
        location_expr = "struct(record_id AS id, concat_ws(' ', file_name, 'record', record_no, fault_column) AS text)"
        rows = parse_records(records, table).selectExpr(
            *table.csv_columns,
            *(["record_id"] if table.serial else []),
            *(
                "drop_no",
                "table_name",
                "fault",
                f"if(fault IS NULL, NULL, {location_expr}) AS place",
            ),
        )
        if len(drops) == 1:
            # Write directly to the partition folder to avoid the sort that partitionBy requires.
            rows.write.parquet(self._parsed_folder(drops[0], table))
        else:
            rows.selectExpr("*", "drop_no AS drop").write.partitionBy("drop").parquet(
                f"{self._folder}/{table.name}"
            )

    def _take_stock(self, tables: Sequence[Table]) -> None:
        reader = self._spark.read.schema(self._BOOKKEEPING).option(
            "recursiveFileLookup", True
        )
        staged = reader.parquet(*(f"{self._folder}/{table.name}" for table in tables))
        # Selecting an example requires a sort, so aggregate valid rows separately to avoid sorting them.
        group_columns = ("drop_no", "table_name", "fault")
        invalid = (
            staged.filter("fault IS NOT NULL")
            .groupBy(*group_columns)
            .agg(F.count("*"), F.min("place")["text"])
        )
        valid = (
            staged.filter("fault IS NULL")
            .groupBy(*group_columns)
            .agg(F.count("*"), F.lit(None))
        )
        for drop_no, table_name, error, n_records, example in invalid.union(
            valid
        ).collect():
            self._n_rows[drop_no, table_name] += n_records
            if error:
                self._faults[drop_no, table_name].append(
                    Violation(error, n_records, example)
                )

    def _parsed_folder(self, drop_no: int, table: Table) -> str:
        return f"{self._folder}/{table.name}/drop={drop_no}"

    def finished_folder(self, drop_no: int, table: Table) -> str:
        """Return the folder to publish. Its files may keep metadata columns, since reads use the table's schema."""
        return self._parsed_folder(drop_no, table) + (
            "-numbered" if table.serial else ""
        )

    def n_rows(self, drop_no: int, table: Table) -> int:
        return self._n_rows[drop_no, table.name]

    def faults(self, drop_no: int, table: Table) -> list[Violation]:
        return self._faults[drop_no, table.name]

    def rows(self, drop_no: int, table: Table) -> DataFrame:
        schema = f"{table.schema_of(*table.csv_columns)}, record_id bigint"
        return self._spark.read.schema(schema).parquet(
            self._parsed_folder(drop_no, table)
        )


def _validate_and_assign_keys(
    warehouse: Warehouse, staging: _Staging, drop_no: int, tables: Sequence[Table]
) -> dict[str, list[Violation]]:
    """Validate a drop's keys and assign surrogate keys concurrently, returning the violations per table.

    Both steps stop before the first table with an invalid record, since the run cannot get past it.
    """
    stored = warehouse.tables()
    violations = {table.name: list(staging.faults(drop_no, table)) for table in tables}
    reachable = takewhile(lambda table: not violations[table.name], tables)
    incoming = {
        table: staging.rows(drop_no, table)
        for table in reachable
        if staging.n_rows(drop_no, table)
    }

    def validate_keys() -> None:
        n_incoming = sum(staging.n_rows(drop_no, table) for table in incoming)
        for table_name, *violation in find_key_violations(
            incoming, stored, n_incoming
        ).collect():
            violations[table_name].append(Violation(*violation))

    def write_with_surrogate_keys() -> None:
        for table, rows in incoming.items():
            if table.serial:
                keyed_rows = assign_surrogate_keys(rows, stored[table], table.serial)
                keyed_rows.selectExpr(*table.columns).write.parquet(
                    staging.finished_folder(drop_no, table)
                )

    side_by_side(warehouse.spark, validate_keys, write_with_surrogate_keys)
    return violations


def load_incrementally(
    warehouse: Warehouse, delivery: Delivery, load_id: str | None = None
) -> Iterator[Outcome]:
    """Append a delivery one drop at a time, yielding each table's outcome as soon as it is final.

    The rows are stored under ``load_id``. Rerunning with the id of an interrupted or failed load
    resumes it: completed tables are left untouched and the rest are loaded.
    """
    load_id = validate_batch_name(load_id or f"load-{uuid.uuid4().hex}")
    pending = {
        drop_no: [
            table
            for table in tables
            if not warehouse.holds(table, f"{load_id}.{drop_no}")
        ]
        for drop_no, tables in delivery.drops.items()
    }
    with warehouse.staging_folder() as folder:
        staging = _Staging(delivery.records, pending, folder)
        for drop_no, tables in pending.items():
            violations = _validate_and_assign_keys(warehouse, staging, drop_no, tables)
            has_failed = False
            for table in model.TABLES:
                if has_failed:
                    yield Outcome(drop_no, table, LoadStatus.NOT_RUN)
                elif table not in delivery.drops[drop_no]:
                    yield Outcome(drop_no, table, LoadStatus.SKIPPED)
                elif table not in tables or not staging.n_rows(drop_no, table):
                    yield Outcome(drop_no, table, LoadStatus.LOADED)
                elif violations[table.name]:
                    has_failed = True
                    outcome = Outcome(
                        drop_no,
                        table,
                        LoadStatus.FAILED,
                        violations=violations[table.name],
                    )
                    logger.warning(
                        "%s of drop %d was refused: %s",
                        table.name,
                        drop_no,
                        outcome.cause,
                    )
                    yield outcome
                else:
                    warehouse.append_staged(
                        table,
                        staging.finished_folder(drop_no, table),
                        f"{load_id}.{drop_no}",
                    )
                    yield Outcome(
                        drop_no,
                        table,
                        LoadStatus.LOADED,
                        staging.n_rows(drop_no, table),
                    )


def load(
    warehouse: Warehouse,
    source: str,
    truncate: bool = False,
    load_id: str | None = None,
    file_pattern: str = DEFAULT_FILE_PATTERN,
) -> list[Outcome]:
    """Load a folder of CSV files or an archive of records; a missing source fails before any change.

    With ``truncate`` this is a full refresh: all nine tables are truncated first, even those absent from
    the source. Rerunning a refresh with the same ``load_id`` resumes it instead of truncating again.
    Returns nine outcomes per drop, in load order.
    """
    if load_id is not None:
        validate_batch_name(load_id)
    delivery = open_delivery(warehouse.spark, source, file_pattern)
    if truncate:
        warehouse.truncate(load_id)
    # A source with no files still produces a run, which skips every table.
    return list(
        load_incrementally(
            warehouse, Delivery(delivery.records, delivery.drops or {0: []}), load_id
        )
    )


def succeeded(outcomes: Sequence[Outcome]) -> bool:
    """Return True if no table failed to load."""
    return all(outcome.status is not LoadStatus.FAILED for outcome in outcomes)
