"""Primary and foreign key constraints on typed rows, checked with set-based joins rather than row by row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import create_literal_df, union_all
from marketloom.model import ForeignKey, Table
from marketloom.operators.key_mentions import (
    KEY,
    NEW,
    STORED,
    get_incoming_key_references,
    get_primary_key_roles,
    get_foreign_key_roles,
    get_stored_key_references,
)
from marketloom.operators.parsing import MISSING_PARENT, REPEATED_KEY
from marketloom.scaling.ranking import number_rows
from marketloom.sources.tables import Tables


class IntegrityError(Exception):
    """Raised when stored rows violate a declared constraint."""


def find_duplicate_keys(
    incoming_df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys duplicated within or across the two inputs, with ``n_rows, is_stored``."""
    all_keys_df = incoming_df.selectExpr(*key_cols, "false AS is_stored").union(
        stored_df.selectExpr(*key_cols, "true AS is_stored")
    )
    return (
        all_keys_df.groupBy(*key_cols)
        .agg(F.expr("count(*) AS n_rows"), F.expr("bool_or(is_stored) AS is_stored"))
        .filter("n_rows > 1")
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key_col: str) -> DataFrame:
    """Return the child rows whose ``key_col`` has no matching parent. Null keys are not treated as orphans."""
    return child_df.filter(f"{key_col} IS NOT NULL").join(
        parent_df.select(key_col), key_col, "left_anti"
    )


def assign_surrogate_keys(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    key_col: str,
    order_by: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Assign consecutive keys to incoming rows in ``order_by`` order, starting after the maximum stored ``key_col``."""
    next_key = stored_df.selectExpr(f"coalesce(max({key_col}), 0) + 1").scalar()
    return number_rows(incoming_df, order_by, key_col, next_key)


def find_key_violations(
    incoming_dfs: Mapping[Table, DataFrame], stored_tables: Tables, n_incoming: int
) -> DataFrame:
    """Find the key violations that appending the ``n_incoming`` rows in ``incoming_dfs`` would cause.

    Returns ``table_name, reason, n_cases, example``, where ``n_cases`` counts distinct keys. A missing parent
    is attributed to the first table in load order that references it. All key references go through one
    aggregation, so a single shuffle covers every primary and foreign key, and hot keys are pre-aggregated
    before the shuffle.
    """
    roles_by_table = {
        table: roles
        for table in incoming_dfs
        if (roles := get_primary_key_roles(table) | get_foreign_key_roles(table))
    }
    if not roles_by_table:
        return create_literal_df(
            stored_tables.spark,
            [],
            "table_name string, reason string, n_cases bigint, example string",
        )
    incoming_refs_df = union_all(
        get_incoming_key_references(incoming_dfs[table], roles_by_table[table])
        for table in roles_by_table
    )
    stored_refs_df = get_stored_key_references(
        stored_tables,
        (owner for table in roles_by_table for owner in roles_by_table[table]),
        incoming_refs_df,
        n_incoming,
    )
    load_order_sql = f"array({', '.join(repr(table.name) for table in model.TABLES)})"
    return (
        incoming_refs_df.union(stored_refs_df)
        .groupBy(*KEY)
        .agg(
            F.expr(f"count_if(role = '{NEW}') AS n_new"),
            F.expr(f"count_if(role IN ('{NEW}', '{STORED}')) AS n_rows"),
            F.expr(
                f"int(min(nullif(array_position({load_order_sql}, role), 0))) AS first_child"
            ),
        )
        .filter("n_rows = 0 OR (n_rows > 1 AND n_new > 0)")
        .selectExpr(
            f"if(n_rows = 0, element_at({load_order_sql}, first_child), owner) AS table_name",
            f"if(n_rows = 0, '{MISSING_PARENT}', '{REPEATED_KEY}') AS reason",
            "concat_ws(' ', owner, key_text, key_number) AS example",
        )
        .groupBy("table_name", "reason")
        .agg(F.expr("count(*) AS n_cases"), F.expr("min(example) AS example"))
    )


def _audit_foreign_key(tables: Tables, fk: ForeignKey) -> DataFrame:
    ref_counts_df = tables[fk.child].groupBy(fk.column).agg(F.expr("count(*) AS n"))
    parent_keys_df = tables[fk.parent].selectExpr(fk.column, "true AS is_found")
    is_missing = f"{fk.column} IS NOT NULL AND is_found IS NULL"
    return ref_counts_df.join(parent_keys_df, fk.column, "left").selectExpr(
        f"'{fk.child.name}' AS table_name",
        f"'{fk.column}' AS column_name",
        "coalesce(sum(n), 0) AS n_rows",
        f"coalesce(sum(n) FILTER (WHERE {fk.column} IS NULL), 0) AS n_null",
        f"coalesce(sum(n) FILTER (WHERE {is_missing}), 0) AS n_orphans",
        f"count_if({is_missing}) AS n_missing_keys",
    )


def audit_references(tables: Tables) -> DataFrame:
    """Return ``table_name, column_name, n_rows, n_null, n_orphans, n_missing_keys`` for each foreign key."""
    return union_all(_audit_foreign_key(tables, fk) for fk in model.FOREIGN_KEYS)
