"""Key references from all tables in one narrow schema, so that a single shuffle can check every constraint.

A key reference has the ``KEY`` columns, which identify a table and a primary key value, and a ``role``:
``NEW`` for an incoming row with that key, ``STORED`` for a stored row, or the name of the child table
whose incoming row references it through a foreign key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import union_all
from marketloom.model import Table
from marketloom.sources.tables import Tables

KEY = ["owner", "key_text", "key_number"]
NEW = "new"
STORED = "stored"

# A row references at most four keys. Up to this many rows, the 8-byte key hashes are broadcast to
# prefilter the stored keys; above it, all stored keys are shuffled.
MAX_SMALL_DELIVERY_ROWS = 500_000


def get_primary_key_roles(table: Table) -> dict[Table, str]:
    """Return the role for an incoming row's own primary key, if the table's CSV files include one."""
    return {table: NEW} if table.csv_key else {}


def get_foreign_key_roles(table: Table) -> dict[Table, str]:
    """Map each required parent table to the role of the incoming row's foreign key reference."""
    return {key.parent: table.name for key in model.get_immediate_foreign_keys(table)}


def _key_reference_exprs(owner: Table, role: str) -> list[str]:
    text_expr, number_expr = (*owner.key, "int(NULL)")[:2]
    return [
        f"'{owner.name}' AS owner",
        f"{text_expr} AS key_text",
        f"{number_expr} AS key_number",
        f"'{role}' AS role",
    ]


def get_incoming_key_references(
    rows: DataFrame, roles: Mapping[Table, str], *passthrough_columns: str
) -> DataFrame:
    """Return one key reference per row and role, with the ``passthrough_columns``. Null keys are skipped."""
    structs = ", ".join(
        f"struct({', '.join(_key_reference_exprs(owner, role))})"
        for owner, role in roles.items()
    )
    return rows.selectExpr(f"inline(array({structs}))", *passthrough_columns).filter(
        "key_text IS NOT NULL"
    )


def get_stored_key_references(
    stored: Tables, owners: Iterable[Table], incoming: DataFrame, n_incoming: int
) -> DataFrame:
    """Return a superset of the stored keys of ``owners`` that ``incoming`` references.

    ``n_incoming`` is the number of source rows behind those references, and determines whether to prefilter.
    """
    keys = union_all(
        stored[owner].selectExpr(*_key_reference_exprs(owner, STORED))
        for owner in dict.fromkeys(owners)
    )
    if n_incoming > MAX_SMALL_DELIVERY_ROWS:
        return keys
    hashes = F.broadcast(incoming.selectExpr("xxhash64(key_text) AS key_hash"))
    return keys.join(hashes, F.expr("xxhash64(key_text) = key_hash"), "left_semi")
