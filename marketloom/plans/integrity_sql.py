"""DuckDB SQL for the expected results of the constraint check, backfill and delete jobs."""

from marketloom import model
from marketloom.model import FieldKind, Table
from marketloom.plans.sql_fragments import (
    parsed_records_sql,
    pending_records_sql,
    union_all,
)


def _all_keys_sql(table: Table) -> str:
    key_exprs = f"{table.key[0]} AS key_text, {table.key[1] if table.key[1:] else 'NULL::INTEGER'} AS key_number"
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    return f"""SELECT '{table.name}' AS table_name, {key_exprs}, true AS is_stored FROM {table.name}
    UNION ALL SELECT table_name, {key_exprs}, false FROM {pending_records_sql(table)} WHERE {key_not_null}"""


CHECK_PRIMARY_KEY = f"""
SELECT table_name, key_text, key_number, count(*) AS n_rows, bool_or(is_stored) AS is_stored
FROM ({union_all(_all_keys_sql(table) for table in model.TABLES if table.csv_key)})
GROUP BY ALL HAVING n_rows > 1
"""

CHECK_NOT_NULL = union_all(
    f"""SELECT '{table.name}' AS table_name, '{column.name}' AS column_name, count(*) AS n_records,
        count(*) - count(fields[{position}]) AS n_nulls
    FROM {pending_records_sql(table)}"""
    for table in model.TABLES
    for position, column in enumerate(table.csv_fields, start=1)
    if column.required
)

CHECK_FOREIGN_KEY = union_all(
    f"""SELECT record_id, '{fk.column}' AS column_name, drop_no, table_name, {fk.column} AS key_value
    FROM {pending_records_sql(fk.child)} AS child
    ANTI JOIN {fk.parent.name} USING ({fk.column})
    ANTI JOIN {pending_records_sql(fk.parent)} AS parent
        ON parent.{fk.column} = child.{fk.column} AND parent.drop_no <= child.drop_no
    WHERE key_value IS NOT NULL"""
    for fk in model.FOREIGN_KEYS
    if not fk.deferred
)


def _type_counts_sql(table: Table) -> str:
    count_exprs = [
        "{column_name: '(record)', n_checked: count(*), n_bad: count(*) FILTER (NOT is_well_formed)}"
    ]
    count_exprs += [
        f"""{{column_name: '{column.name}', n_checked: count(fields[{position}]) FILTER (is_well_formed),
            n_bad: count(fields[{position}]) FILTER (is_well_formed AND {column.name} IS NULL)}}"""
        for position, column in enumerate(table.csv_fields, start=1)
        if column.kind is not FieldKind.TEXT
    ]
    return f"""SELECT '{table.name}' AS table_name, unnest([{", ".join(count_exprs)}], recursive := true)
    FROM {pending_records_sql(table, "true")}"""


CHECK_COLUMN_TYPES = union_all(map(_type_counts_sql, model.TABLES))


def _export_outcome_sql(table: Table) -> str:
    export_cte = f"export_{table.name}"
    violation_queries = [f"FROM {export_cte} WHERE fault IS NOT NULL"]
    violation_queries += [
        f"SELECT 1 FROM {export_cte} GROUP BY {', '.join(table.key)} HAVING count(*) > 1"
    ] * bool(table.csv_key)
    violation_queries += [
        f"FROM {export_cte} ANTI JOIN export_{fk.parent.name} USING ({fk.column}) WHERE {fk.column} IS NOT NULL"
        for fk in model.get_immediate_foreign_keys(table)
    ]

    def count_matching_rows_sql(columns: list[str]) -> str:
        select_prefix = f"SELECT {', '.join(columns)} FROM"
        return f"(SELECT count(*) FROM ({select_prefix} {table.name} INTERSECT ALL {select_prefix} {export_cte}))"

    return f"""SELECT '{table.name}' AS table_name, {model.TABLES.index(table)} AS place,
        EXISTS (FROM csv_snapshot WHERE csv_snapshot.table_name = '{table.name}') AS is_delivered,
        {" OR ".join(f"EXISTS ({query})" for query in violation_queries)} AS is_faulty,
        (SELECT count(*) FROM {export_cte}) AS n_exported, (SELECT count(*) FROM {table.name}) AS n_stored,
        {count_matching_rows_sql(table.csv_columns)} AS n_same, {count_matching_rows_sql(table.csv_key or table.csv_columns)} AS n_matched"""


PREVIEW_REFRESH = f"""
WITH {", ".join(f"export_{table.name} AS MATERIALIZED {parsed_records_sql('csv_snapshot', table)}" for table in model.TABLES)}
SELECT table_name, status, loads * n_same AS n_unchanged, loads * (n_matched - n_same) AS n_updated,
    loads * (n_exported - n_matched) AS n_inserted, n_stored - loads * n_matched AS n_deleted
FROM (
    SELECT *, (status = 'loaded')::INTEGER AS loads
    FROM (
        SELECT *, CASE WHEN place > min(place) FILTER (is_faulty) OVER () THEN 'not_run'
            WHEN is_faulty THEN 'failed' WHEN is_delivered THEN 'loaded' ELSE 'skipped' END AS status
        FROM ({union_all(map(_export_outcome_sql, model.TABLES))})
    )
)
"""

AUDIT_REFERENCES = union_all(
    f"""SELECT '{fk.child.name}' AS table_name, '{fk.column}' AS column_name, count(*) AS n_rows,
        count(*) - count(child.{fk.column}) AS n_null,
        count(child.{fk.column}) FILTER (parent.{fk.column} IS NULL) AS n_orphans,
        count(DISTINCT child.{fk.column}) FILTER (parent.{fk.column} IS NULL) AS n_missing_keys
    FROM {fk.child.name} AS child
    LEFT JOIN {fk.parent.name} AS parent ON parent.{fk.column} = child.{fk.column}"""
    for fk in model.FOREIGN_KEYS
)


def backfilled_dictionary_sql(products_relation: str) -> str:
    """Build SQL for the category lookup table with missing ``products_relation`` categories added and flagged."""
    return f"""
SELECT *, false AS is_new FROM product_category_name_translation
UNION
SELECT product_category_name, NULL, true
FROM {products_relation} ANTI JOIN product_category_name_translation USING (product_category_name)
WHERE product_category_name IS NOT NULL
"""


BACKFILL_CATEGORIES = backfilled_dictionary_sql("products")


def _requested_keys_sql(table: Table) -> str:
    return f"""(SELECT {table.key[0]} FROM {table.name}
    WHERE {table.key[0]} IN (SELECT key_value FROM delete_requests WHERE table_name = '{table.name}'))"""


def _delete_counts_sql(
    table: Table, key_col: str, delete_keys_sql: str, extra_columns_sql: str = ""
) -> str:
    return f"""SELECT '{table.name}' AS table_name, count(*) FILTER (goes) AS n_deleted,
        count(*) FILTER (NOT goes) AS n_left {extra_columns_sql}
    FROM (SELECT *, ifnull({key_col} IN {delete_keys_sql}, false) AS goes FROM {table.name})"""


_ORDER_TABLES = (model.ORDERS, model.ITEMS, model.PAYMENTS, model.REVIEWS)
_ORDERS_LEFT = ", count(DISTINCT order_id) FILTER (NOT goes) AS n_orders_left"
_PURGED_ORDERS = f"(SELECT order_id FROM market_orders WHERE customer_id IN {_requested_keys_sql(model.CUSTOMERS)})"

DELETE_CASCADE = union_all(
    _delete_counts_sql(
        table, "order_id", _requested_keys_sql(model.ORDERS), _ORDERS_LEFT
    )
    for table in _ORDER_TABLES
)

PURGE_CUSTOMERS = union_all(
    [
        _delete_counts_sql(
            model.CUSTOMERS, "customer_id", _requested_keys_sql(model.CUSTOMERS)
        ),
        *(
            _delete_counts_sql(table, "order_id", _PURGED_ORDERS)
            for table in _ORDER_TABLES
        ),
    ]
)

DELETE_RESTRICT = union_all(f"""SELECT request_id, table_name, key_value,
        CASE WHEN NOT is_known THEN 'unknown' WHEN is_used THEN 'blocking'
            WHEN bool_or(is_known AND is_used) OVER (PARTITION BY request_id) THEN 'kept'
            ELSE 'deleted' END AS outcome
    FROM (
        SELECT DISTINCT *, key_value IN (SELECT {fk.column} FROM {fk.parent.name}) AS is_known,
            key_value IN (SELECT {fk.column} FROM {fk.child.name}) AS is_used
        FROM delete_requests WHERE table_name = '{fk.parent.name}' AND key_value IS NOT NULL
    )""" for fk in model.FOREIGN_KEYS if fk.on_delete is model.OnDelete.RESTRICT)

DELETE_SET_NULL = f"""
SELECT product_id, if(was_cleared, NULL, product_category_name) AS product_category_name, was_cleared
FROM (SELECT *, ifnull(product_category_name IN {_requested_keys_sql(model.CATEGORY_TRANSLATION)}, false) AS was_cleared FROM products)
"""
