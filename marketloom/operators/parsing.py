"""Parsing of raw CSV records into typed rows.

CSV dialect:

* Fields are comma-separated and map to a table's columns by position.
* Inside double quotes, commas and line breaks are literal, ``""`` is an escaped quote and CR LF becomes LF.
* An unquoted empty field is null and a quoted one is the empty string. Text is never trimmed.
* A record is malformed if it has the wrong field count, a stray or unclosed quote, or invalid UTF-8.
* A value is invalid unless it fits its type as written. Values are never rounded, truncated or coerced to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketloom import model
from marketloom.functions import csv_fields
from marketloom.model import FieldKind, Table

MALFORMED = "malformed"
INVALID_VALUE = "invalid_value"
NULL_REQUIRED = "null_required"
MISSING_PARENT = "missing_parent"
REPEATED_KEY = "repeated_key"

# Record-level validation errors, in order of precedence.
RECORD_ERRORS = (MALFORMED, INVALID_VALUE, NULL_REQUIRED)

MAX_FIELDS = max(len(table.csv_fields) for table in model.TABLES)

REJECTED_SCHEMA = (
    "record_id bigint, drop_no int, table_name string, file_name string, record_no bigint, "
    "reason string, column_name string, record_text string"
)
REJECTED_COLUMNS = (
    "record_id",
    "drop_no",
    "table_name",
    "file_name",
    "bigint(record_no) AS record_no",
    "fault AS reason",
    "fault_column AS column_name",
    "if(fault IS NULL, NULL, record_text) AS record_text",
)


def field(position: int) -> str:
    """Return the name of the ``split_fields`` output column for a zero-based field position."""
    return f"field_{position}"


def get_field_column(table: Table, column: str) -> str:
    """Return the name of the ``split_fields`` output column that holds the text of a table's column."""
    return field(table.csv_columns.index(column))


def case_by_table(exprs_by_table: dict[Table, str]) -> str:
    """Build a SQL CASE expression on ``table_name``, so that a single scan can handle all table schemas."""
    cases = " ".join(
        f"WHEN '{table.name}' THEN {expr}" for table, expr in exprs_by_table.items()
    )
    return f"CASE table_name {cases} END"


def split_fields(
    records: DataFrame,
    tables: Sequence[Table] = model.TABLES,
    n_fields: int = MAX_FIELDS,
    keep_cr: bool = False,
) -> DataFrame:
    """Return the records for ``tables`` with ``is_well_formed`` and the text of their first ``n_fields`` fields."""
    n_expected = case_by_table({table: str(len(table.csv_fields)) for table in tables})
    return (
        records.filter(
            f"table_name IN ({', '.join(repr(table.name) for table in tables)})"
        )
        .selectExpr("*", f"{csv_fields.strip_trailing_cr('record_text')} AS line")
        .selectExpr(
            "*",
            f"{csv_fields.with_pushdown_barrier(csv_fields.tokens('line'))} AS tokens",
        )
        .selectExpr(
            "* EXCEPT (line, tokens)",
            f"array_size(tokens) <=> {n_expected} AND is_valid_utf8(line) AS is_well_formed",
            *(
                f"{csv_fields.unquote_field(f'get(tokens, {i})', keep_cr)} AS {field(i)}"
                for i in range(n_fields)
            ),
        )
    )


def select_well_formed_fields(
    records: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Select ``record_id`` and the text of ``columns`` from a table's well-formed records, ignoring other errors."""
    return (
        split_fields(records, [table], len(table.csv_fields))
        .filter("is_well_formed")
        .selectExpr(
            "record_id",
            *(f"{get_field_column(table, column)} AS {column}" for column in columns),
        )
    )


def parse_records(records: DataFrame, table: Table, keep_cr: bool = False) -> DataFrame:
    """Parse the records for ``table`` into typed columns, with the first error in ``fault`` and ``fault_column``.

    ``fault`` is null for a valid record. The typed columns of a malformed record are undefined. With
    ``keep_cr``, a CR LF inside quotes is preserved.
    """
    fields = table.csv_fields
    casts = [
        f"{csv_fields.cast_field(field(i), column.kind)} AS {column.name}"
        for i, column in enumerate(fields)
    ]
    rules = [("NOT is_well_formed", MALFORMED, "NULL")]
    rules += [
        (
            f"{field(i)} IS NOT NULL AND {column.name} IS NULL",
            INVALID_VALUE,
            repr(column.name),
        )
        for i, column in enumerate(fields)
        if column.kind is not FieldKind.TEXT
    ]
    rules += [
        (f"{column.name} IS NULL", NULL_REQUIRED, repr(column.name))
        for column in fields
        if column.required
    ]
    cases = " ".join(
        f"WHEN {condition} THEN array('{reason}', {name})"
        for condition, reason, name in rules
    )
    return (
        split_fields(records, [table], len(fields), keep_cr)
        .selectExpr("*", *casts)
        .selectExpr(
            "*", f"{csv_fields.with_pushdown_barrier(f'CASE {cases} END')} AS finding"
        )
        .selectExpr(
            *records.columns,
            *table.csv_columns,
            "finding[0] AS fault",
            "finding[1] AS fault_column",
        )
    )


def get_valid_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return ``drop_no, record_id`` and the typed columns of the records that pass record-level validation."""
    return (
        parse_records(records, table)
        .filter("fault IS NULL")
        .selectExpr("drop_no", "record_id", *table.csv_columns)
    )


def to_rejected_records(invalid_records: DataFrame) -> DataFrame:
    """Project invalid parsed records to ``REJECTED_SCHEMA``: source location, rejection reason and raw text."""
    return invalid_records.selectExpr(*REJECTED_COLUMNS)
