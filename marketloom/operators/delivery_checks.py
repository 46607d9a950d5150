"""Data quality checks that validate pending deliveries without loading them.

Each check ignores the errors covered by the others, so one error never masks another. All nine
table schemas are handled in the same scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import create_literal_df, union_all
from marketloom.functions import csv_fields
from marketloom.model import FieldKind, Table
from marketloom.operators.constraints import find_duplicate_keys
from marketloom.operators.parsing import (
    MAX_FIELDS,
    field,
    get_field_column,
    case_by_table,
    split_fields,
)
from marketloom.sources.tables import Tables

RECORD_LEVEL_COLUMN = "(record)"


def _split_well_formed_records(
    records_df: DataFrame, tables: Sequence[Table], n_fields: int = MAX_FIELDS
) -> DataFrame:
    return split_fields(records_df, tables, n_fields).filter("is_well_formed")


def _count_conditions_per_column(
    fields_df: DataFrame,
    condition_pairs: list[tuple[str, str]],
    report_columns: list[tuple[str, str, int]],
    count_names: tuple[str, str],
) -> DataFrame:
    """Count the rows matching each condition in ``condition_pairs``, per table.

    Returns one row for each (table, column, pair index) in ``report_columns``, including zero counts.
    """
    counts_sql = ", ".join(
        f"array(count_if({first}), count_if({second}))"
        for first, second in condition_pairs
    )
    counts_df = fields_df.groupBy("table_name").agg(
        F.expr(f"array({counts_sql}) AS counts")
    )
    columns_df = create_literal_df(
        fields_df.sparkSession,
        report_columns,
        "table_name string, column_name string, slot int",
    )
    return columns_df.join(counts_df, "table_name", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce(counts[slot][{i}], 0) AS {name}"
            for i, name in enumerate(count_names)
        ),
    )


def check_not_null(records_df: DataFrame) -> DataFrame:
    """Count the nulls in each required column of the well-formed records.

    Returns ``table_name, column_name, n_records, n_nulls``.
    """
    required_columns = [
        (table.name, column.name, position)
        for table in model.TABLES
        for position, column in enumerate(table.csv_fields)
        if column.required
    ]
    n_fields = 1 + max(position for _, _, position in required_columns)
    condition_pairs = [
        ("true", f"{field(position)} IS NULL") for position in range(n_fields)
    ]
    return _count_conditions_per_column(
        _split_well_formed_records(records_df, model.TABLES, n_fields),
        condition_pairs,
        required_columns,
        ("n_records", "n_nulls"),
    )


def _invalid_field_sql(position: int) -> str:
    """Build a SQL predicate that is true if the non-null field at ``position`` is invalid for its column type."""
    tables_by_kind: dict[FieldKind, list[str]] = {}
    for table in model.TABLES:
        for column in table.csv_fields[position : position + 1]:
            tables_by_kind.setdefault(column.kind, []).append(repr(table.name))
    when_clauses = " ".join(
        f"WHEN table_name IN ({', '.join(table_names)}) THEN {csv_fields.cast_field(field(position), kind)} IS NULL"
        for kind, table_names in tables_by_kind.items()
    )
    return f"CASE {when_clauses} END"


def check_column_types(records_df: DataFrame) -> DataFrame:
    """Count the invalid values in each typed column.

    Returns ``table_name, column_name, n_checked, n_bad``. Malformed records are counted only under the
    pseudo-column "(record)", which is reported for every table.
    """
    report_columns = [
        (table.name, RECORD_LEVEL_COLUMN, MAX_FIELDS) for table in model.TABLES
    ] + [
        (table.name, column.name, position)
        for table in model.TABLES
        for position, column in enumerate(table.csv_fields)
        if column.kind is not FieldKind.TEXT
    ]
    preconditions = [
        f"is_well_formed AND {field(position)} IS NOT NULL"
        for position in range(MAX_FIELDS)
    ]
    condition_pairs = [
        (condition, f"{condition} AND {_invalid_field_sql(i)}")
        for i, condition in enumerate(preconditions)
    ]
    condition_pairs.append(("true", "NOT is_well_formed"))
    return _count_conditions_per_column(
        split_fields(records_df),
        condition_pairs,
        report_columns,
        ("n_checked", "n_bad"),
    )


def check_primary_key(records_df: DataFrame, tables: Tables) -> DataFrame:
    """Find primary keys that are duplicated within the incoming records or conflict with stored rows.

    Returns ``table_name, key_text, key_number, n_rows, is_stored``; ``key_number`` is the second column
    of a composite key. Records with a null or invalid key are excluded.
    """
    keyed_tables = [table for table in model.TABLES if table.csv_key]
    key_number_cols = {
        table: table.key[1] for table in keyed_tables if len(table.key) > 1
    }
    number_text_sql = case_by_table(
        {
            table: get_field_column(table, column)
            for table, column in key_number_cols.items()
        }
    )
    has_composite_key = (
        f"table_name IN ({', '.join(repr(table.name) for table in key_number_cols)})"
    )
    incoming_df = (
        _split_well_formed_records(records_df, keyed_tables)
        .selectExpr(
            "table_name", f"{field(0)} AS key_text", f"{number_text_sql} AS number_text"
        )
        .selectExpr(
            "*",
            f"{csv_fields.with_pushdown_barrier(csv_fields.cast_field('number_text', FieldKind.INTEGER))} AS key_number",
        )
        .filter(
            f"key_text IS NOT NULL AND (key_number IS NOT NULL OR NOT {has_composite_key})"
        )
    )
    stored_df = union_all(
        tables[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key[0]} AS key_text",
            f"CAST({key_number_cols.get(table, 'NULL')} AS int) AS key_number",
        )
        for table in keyed_tables
    )
    return find_duplicate_keys(
        incoming_df, stored_df, ["table_name", "key_text", "key_number"]
    )


def check_foreign_key(records_df: DataFrame, tables: Tables) -> DataFrame:
    """Find records that reference a parent that is neither stored nor delivered in the same or an earlier drop.

    Returns ``record_id, column_name, drop_no, table_name, key_value``. The deferred foreign key is not checked.
    """
    foreign_keys = [fk for fk in model.FOREIGN_KEYS if not fk.deferred]
    children = list(dict.fromkeys(fk.child for fk in foreign_keys))
    parents = list(dict.fromkeys(fk.parent for fk in foreign_keys))

    def build_fk_map_sql(child: Table) -> str:
        map_entries = (
            f"'{fk.column}', {get_field_column(child, fk.column)}"
            for fk in model.get_immediate_foreign_keys(child)
        )
        return f"map({', '.join(map_entries)})"

    fk_map_sql = case_by_table({child: build_fk_map_sql(child) for child in children})
    references_df = (
        _split_well_formed_records(records_df, children)
        .selectExpr(
            "record_id",
            "drop_no",
            "table_name",
            f"explode({fk_map_sql}) AS (column_name, key_value)",
        )
        .filter("key_value IS NOT NULL")
    )
    parent_column_sql = case_by_table(
        {parent: repr(parent.key[0]) for parent in parents}
    )
    incoming_parents_df = (
        _split_well_formed_records(records_df, parents, n_fields=1)
        .groupBy(
            F.expr(f"{parent_column_sql} AS parent_column"),
            F.expr(f"{field(0)} AS parent_key"),
        )
        .agg(F.min("drop_no").alias("since_drop"))
    )
    stored_parent_dfs = (
        tables[parent].selectExpr(
            f"'{parent.key[0]}' AS parent_column",
            f"{parent.key[0]} AS parent_key",
            "NULL AS since_drop",
        )
        for parent in parents
    )
    join_condition = F.expr(
        "column_name = parent_column AND key_value = parent_key AND (since_drop > drop_no) IS NOT TRUE"
    )
    return references_df.join(
        union_all([incoming_parents_df, *stored_parent_dfs]),
        join_condition,
        "left_anti",
    ).select("record_id", "column_name", "drop_no", "table_name", "key_value")
