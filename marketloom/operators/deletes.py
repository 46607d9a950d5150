"""Deletes that apply the foreign key ON DELETE actions: cascade, restrict and set null.

Null, duplicate and unknown keys are safe to pass: only existing rows are deleted, and only their
children are affected. Child tables are always published before their parents, so an interrupted run
leaves no orphans and a retry produces the same final state. Unchanged tables are not rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketloom import model
from marketloom.frames import run_with_row_count, run_concurrently, union_all
from marketloom.model import OnDelete, Table
from marketloom.sources.scratch import checkpoint, scratch_table
from marketloom.sources.tables import Tables
from marketloom.sources.warehouse import Warehouse

RESTRICT_DELETE_TABLES = tuple(
    table
    for table in model.TABLES
    if model.get_referencing_keys(table, OnDelete.RESTRICT)
)

_REQUEST_KEY_COLUMNS = ["request_id", "table_name"]


def get_requested_keys(requests_df: DataFrame, table: Table) -> DataFrame:
    """Return the keys requested for deletion from ``table``, aliased to its primary key column."""
    return requests_df.filter(f"table_name = '{table.name}'").selectExpr(
        f"key_value AS {table.key[0]}"
    )


def _find_matching_keys(
    tables: Tables, table: Table, values_df: DataFrame, staging_dir: str | None = None
) -> DataFrame | None:
    """Return the primary keys of the rows that match ``values_df`` on its columns, or ``None`` if no row matches.

    The keys are materialised so that Spark knows their size and can avoid shuffling a large child table
    to delete a few rows.
    """
    matched_df = (
        tables[table].join(values_df, values_df.columns, "left_semi").select(*table.key)
    )
    keys_df, n_keys = run_with_row_count(
        matched_df, lambda df: scratch_table(df, staging_dir)
    )
    return keys_df if n_keys else None


def _get_remaining_rows(
    tables: Tables,
    table: Table,
    delete_keys_df: DataFrame,
    cascade_actions: Sequence[OnDelete],
    staging_dir: str,
) -> dict[Table, DataFrame]:
    """Return the post-delete rows of each affected table, descendants before ``table``; empty if no row matches."""
    children = [
        fk.child
        for action in cascade_actions
        for fk in model.get_referencing_keys(table, action)
    ]
    if not children:
        is_unaffected = (
            tables[table]
            .join(delete_keys_df, delete_keys_df.columns, "left_semi")
            .isEmpty()
        )
        return (
            {}
            if is_unaffected
            else {
                table: tables[table].join(
                    delete_keys_df, delete_keys_df.columns, "left_anti"
                )
            }
        )
    keys_df = _find_matching_keys(tables, table, delete_keys_df, staging_dir)
    if keys_df is None:
        return {}
    child_results = run_concurrently(
        tables.spark,
        lambda child: _get_remaining_rows(
            tables, child, keys_df, cascade_actions, staging_dir
        ),
        children,
    )
    remaining_dfs = {
        descendant: df
        for result in child_results.values()
        for descendant, df in result.items()
    }
    return remaining_dfs | {
        table: tables[table].join(keys_df, keys_df.columns, "left_anti")
    }


def _delete(
    warehouse: Warehouse,
    table: Table,
    keys_df: DataFrame,
    cascade_actions: Sequence[OnDelete],
) -> None:
    # Use a temporary staging folder so that the deleted keys are not retained after the delete.
    with warehouse.staging_folder() as staging_dir:
        warehouse.replace(
            _get_remaining_rows(
                warehouse.tables(),
                table,
                keys_df.select(*table.key).distinct(),
                cascade_actions,
                staging_dir,
            )
        )


def delete_cascade(warehouse: Warehouse, order_ids_df: DataFrame) -> None:
    """Delete orders and cascade to their items, payments and reviews."""
    _delete(warehouse, model.ORDERS, order_ids_df, [OnDelete.CASCADE])


def purge_customers(warehouse: Warehouse, customer_ids_df: DataFrame) -> None:
    """Delete customers, overriding RESTRICT to also delete their orders and all dependent rows."""
    _delete(
        warehouse,
        model.CUSTOMERS,
        customer_ids_df,
        [OnDelete.RESTRICT, OnDelete.CASCADE],
    )


def delete_set_null(warehouse: Warehouse, category_names_df: DataFrame) -> DataFrame:
    """Delete category translations, set the category to null on their products, and return those product ids."""
    tables = warehouse.tables()
    (category_col,) = model.CATEGORY_TRANSLATION.key
    delete_keys_df = _find_matching_keys(
        tables,
        model.CATEGORY_TRANSLATION,
        category_names_df.select(category_col).distinct(),
    )
    if delete_keys_df is None:
        return tables.products.select("product_id").limit(0)
    products_df = tables.products.join(
        delete_keys_df.withColumn("is_doomed", F.lit(True)), category_col, "left"
    )
    affected_ids_df = products_df.filter("is_doomed").select("product_id")
    updated_dfs = {
        model.CATEGORY_TRANSLATION: tables.dictionary.join(
            delete_keys_df, category_col, "left_anti"
        )
    }
    if not affected_ids_df.isEmpty():
        updated_category = F.expr(f"if(is_doomed, NULL, {category_col})")
        updated_dfs = {
            model.PRODUCTS: products_df.withColumn(category_col, updated_category)
        } | updated_dfs
    warehouse.replace(updated_dfs)
    return affected_ids_df


def _get_key_usage(tables: Tables, table: Table, requests_df: DataFrame) -> DataFrame:
    """Return ``table_name, key_value, is_used`` for the requested keys that exist in ``table``."""
    (key_col,) = table.key
    requested_keys_df = get_requested_keys(requests_df, table).distinct()
    child_dfs = [
        tables[fk.child] for fk in model.get_referencing_keys(table, OnDelete.RESTRICT)
    ]
    key_occurrences_df = union_all(
        [
            tables[table].selectExpr(key_col, "false AS is_use"),
            *(child_df.selectExpr(key_col, "true AS is_use") for child_df in child_dfs),
        ]
    )
    return (
        key_occurrences_df.groupBy(key_col)
        .agg(
            F.expr("bool_or(NOT is_use) AS is_stored"),
            F.expr("bool_or(is_use) AS is_used"),
        )
        .join(requested_keys_df, key_col, "left_semi")
        .filter("is_stored")
        .selectExpr(
            f"'{table.name}' AS table_name", f"{key_col} AS key_value", "is_used"
        )
    )


def evaluate_restrict_requests(tables: Tables, requests_df: DataFrame) -> DataFrame:
    """Evaluate each customer, product or seller delete request independently, without modifying any data.

    Returns ``request_id, table_name, key_value, outcome``. The outcome is "unknown" if the key is not in its
    table, "blocking" if an order or item still references it, "kept" if another key blocks the same request,
    and "deleted" otherwise.
    """
    valid_requests_df = requests_df.filter(
        F.col("table_name").isin([table.name for table in RESTRICT_DELETE_TABLES])
        & F.col("key_value").isNotNull()
    ).select(*_REQUEST_KEY_COLUMNS, "key_value")
    key_usage_df = union_all(
        _get_key_usage(tables, table, requests_df) for table in RESTRICT_DELETE_TABLES
    )
    keys_df = checkpoint(
        valid_requests_df.distinct().join(
            key_usage_df, ["table_name", "key_value"], "left"
        )
    )
    rejected_df = checkpoint(
        keys_df.filter("is_used")
        .selectExpr(*_REQUEST_KEY_COLUMNS, "true AS is_refused")
        .distinct()
    )
    outcome = (
        F.when(F.col("is_used").isNull(), "unknown")
        .when(F.col("is_used"), "blocking")
        .when(F.col("is_refused"), "kept")
        .otherwise("deleted")
    )
    return keys_df.join(rejected_df, _REQUEST_KEY_COLUMNS, "left").select(
        *_REQUEST_KEY_COLUMNS, "key_value", outcome.alias("outcome")
    )


def delete_restrict(warehouse: Warehouse, requests_df: DataFrame) -> DataFrame:
    """Apply the unblocked delete requests and return all outcomes from ``evaluate_restrict_requests``."""
    tables = warehouse.tables()
    delete_counts = Observation()
    is_deleted = "outcome = 'deleted'"
    count_exprs = (
        F.expr(f"count_if({is_deleted} AND table_name = '{t.name}') AS {t.name}")
        for t in RESTRICT_DELETE_TABLES
    )
    outcomes_df = scratch_table(
        evaluate_restrict_requests(tables, requests_df).observe(
            delete_counts, *count_exprs
        )
    )
    deleted_df = outcomes_df.filter(is_deleted)
    warehouse.replace(
        {
            table: tables[table].join(
                get_requested_keys(deleted_df, table).distinct(),
                list(table.key),
                "left_anti",
            )
            for table in RESTRICT_DELETE_TABLES
            if delete_counts.get[table.name]
        }
    )
    return outcomes_df
