"""The warehouse: nine stored tables under one root folder, registered in a Spark catalog namespace."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from marketloom import model
from marketloom.frames import run_concurrently
from marketloom.model import Table
from marketloom.sources.filesystem import FileSystem
from marketloom.sources.load_log import LoadLog
from marketloom.sources.stored_table import REWRITE, StoredTable
from marketloom.sources.tables import Tables

DEFAULT_NAMESPACE = "marketplace"

# Parquet tables cannot enforce constraints, so they are declared as properties and checked by the loader.
PRIMARY_KEY_PROPERTY = "marketloom.primary_key"
REQUIRED_PROPERTY = "marketloom.required"
FOREIGN_KEYS_PROPERTY = "marketloom.foreign_keys"

_WAREHOUSE_PROPERTY = "marketloom.warehouse"
_MARKER_NAME = "_marketloom"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_constraint_properties(table: Table) -> dict[str, str]:
    return {
        PRIMARY_KEY_PROPERTY: ",".join(table.key),
        REQUIRED_PROPERTY: ",".join(
            field.name for field in table.fields if field.required
        ),
        FOREIGN_KEYS_PROPERTY: ",".join(
            f"{foreign_key.column} -> {foreign_key.parent.name} on delete {foreign_key.on_delete.value}"
            for foreign_key in model.FOREIGN_KEYS
            if foreign_key.child is table
        ),
    }


class Warehouse:
    """Reads and writes the nine tables under ``root``. Construct one with ``create`` or ``branch``.

    All state is stored under ``root``, so any session can resume where another stopped.
    Without a ``namespace``, the catalog is not used.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        base: Tables | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._base = base
        self._loads = LoadLog(self._files, f"{self.root}/_loads")
        self._stored: dict[Table, StoredTable] = {}

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
    ) -> Warehouse:
        """Open the warehouse, creating the namespace and any missing tables. Existing data is preserved.

        The tables can then be queried in SQL as ``<namespace>.<table>``.
        """
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"a namespace holds only letters, digits and underscores: {namespace!r}"
            )
        warehouse = cls(spark, root, namespace)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {_quote_sql_string(warehouse.root)}"
        )
        run_concurrently(spark, warehouse._declare, model.TABLES)
        warehouse._files.make_folder(f"{warehouse.root}/{_MARKER_NAME}")
        return warehouse

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether ``create`` has initialised a warehouse at ``root``."""
        return FileSystem(spark, root).exists(f"{root}/{_MARKER_NAME}")

    @classmethod
    def branch(cls, base: Tables, root: str) -> Warehouse:
        """Create a zero-copy branch of ``base`` that stores its changes under ``root``.

        Use it to load or delete rows without modifying the base tables. It is not registered in the catalog.
        """
        return cls(base.spark, root, base=base)

    def catalog_name(self, table: Table) -> str:
        """Return the table's qualified name for use in SQL."""
        if not self.namespace:
            raise ValueError("a branch is not in the catalog")
        return f"`{self.namespace}`.{table.name}"

    def properties(self, table: Table) -> dict[str, str]:
        """Return the table's properties from the catalog."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.catalog_name(table)}").collect()
        )

    def _declare(self, table: Table) -> None:
        name = self.catalog_name(table)
        # Store a hash of the root because the catalog redacts values that might contain a secret.
        root_hash = hashlib.sha256(self.root.encode()).hexdigest()
        if self.spark.catalog.tableExists(name):
            if self.properties(table).get(_WAREHOUSE_PROPERTY) != root_hash:
                raise ValueError(
                    f"{name} already belongs to something other than the warehouse at {self.root}"
                )
            self._follow(table)
            return
        properties = _get_constraint_properties(table) | {
            _WAREHOUSE_PROPERTY: root_hash
        }
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({table.schema})
            USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_sql_string(self._table(table).location())}
            TBLPROPERTIES ({", ".join(f"'{key}' = '{value}'" for key, value in properties.items())})"""
        )

    def _follow(self, table: Table) -> None:
        """Set the table's catalog location to its current version."""
        if self.namespace:
            location = _quote_sql_string(self._table(table).location())
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name(table)} SET LOCATION {location}"
            )

    def _table(self, table: Table) -> StoredTable:
        if table not in self._stored:
            base = self._base[table] if self._base else None
            self._stored[table] = StoredTable(
                self.spark, f"{self.root}/{table.name}", table.schema, base
            )
        return self._stored[table]

    def tables(self, without: str | None = None) -> Tables:
        """Return table snapshots, excluding the batch ``without``. Call again to see later writes."""
        return Tables(self.spark, lambda table: self._table(table).read(without))

    def superseded_folders(self) -> list[str]:
        """List old versions and leftover staging folders. Deleted rows stay in storage until these are removed."""
        stored_tables = [self._table(table) for table in model.TABLES]
        parents = [self.root, *(table.path for table in stored_tables)]
        staging_folders = [
            folder
            for parent in parents
            for folder in self._files.staging_folders(parent)
        ]
        return [
            folder for table in stored_tables for folder in table.superseded_folders()
        ] + staging_folders

    def reclaim(self) -> list[str]:
        """Delete the superseded versions written by this instance. They must have no active readers.

        Folders written by other runs are never deleted; they are returned for their owner to clean up.
        """
        for table in model.TABLES:
            self._table(table).discard_own_versions(keep=1)
        return self.superseded_folders()

    def data_folders(self, table: Table) -> list[str]:
        """List every folder that may contain the table's data: current, superseded or staged."""
        staged_paths = (
            f"{folder}/{table.name}"
            for folder in self._files.staging_folders(self.root)
        )
        return [
            *self._files.folders(self._table(table).path),
            *filter(self._files.exists, staged_paths),
        ]

    def staging_folder(self) -> AbstractContextManager[str]:
        """Return a context manager for a hidden folder in which to stage files before publishing them."""
        return self._files.staging_folder(self.root)

    def holds(self, table: Table, batch: str) -> bool:
        """Return whether the batch has been loaded into the table since the warehouse was last truncated."""
        return self._table(table).holds(batch) or self._loads.has(table, batch)

    def _stage(
        self, dfs: Mapping[Table, DataFrame], staging_root: str, max_file_rows: int = 0
    ) -> dict[Table, str]:
        def stage_table(table: Table) -> str:
            folder = f"{staging_root}/{table.name}"
            writer = dfs[table].selectExpr(*table.columns).write
            (
                writer.option("maxRecordsPerFile", max_file_rows)
                if max_file_rows
                else writer
            ).parquet(folder)
            return folder

        return run_concurrently(self.spark, stage_table, dfs)

    def append_staged(self, table: Table, staged_path: str, batch: str) -> None:
        """Move a staged folder of typed rows into the table."""
        self._table(table).append_staged(staged_path, batch)
        self._follow(table)

    def append(self, dfs: Mapping[Table, DataFrame], batch: str) -> None:
        """Append rows without validation, skipping tables that have already loaded this batch.

        All tables are fully staged first, then published in the order given.
        """
        pending_dfs = {
            table: df for table, df in dfs.items() if not self.holds(table, batch)
        }
        with self.staging_folder() as staging_root:
            for table, staged_path in self._stage(pending_dfs, staging_root).items():
                self.append_staged(table, staged_path, batch)

    def replace(self, dfs: Mapping[Table, DataFrame], max_file_rows: int = 0) -> None:
        """Overwrite tables. All are fully staged first, then published in the order given.

        Each table's existing batches are recorded in the load log, so they cannot be appended again.
        """
        with self.staging_folder() as staging_root:
            for table, staged_path in self._stage(
                dfs, staging_root, max_file_rows
            ).items():
                self._loads.record(table, set(self._table(table).batches()) - {REWRITE})
                self._table(table).replace_staged(staged_path)
                self._follow(table)

    def forget_loads(self) -> None:
        """Reset the load log so that earlier load ids can be reused once their data has been replaced."""
        self._loads.begin_era(None)

    def truncate(self, load_id: str | None = None) -> None:
        """Truncate all nine tables, child tables first, so that an interruption leaves no orphan rows.

        If ``load_id`` performed the last truncation, this is a retry and the data it has loaded is preserved.
        """
        if load_id and self._loads.begun_by() == load_id:
            return
        for table in reversed(model.TABLES):
            self._table(table).truncate()
            self._follow(table)
        self._loads.begin_era(load_id)
