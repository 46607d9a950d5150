"""DuckDB SQL for the expected results of the loading jobs."""

from marketloom import model
from marketloom.model import Table
from marketloom.plans.sql_fragments import (
    LATEST_ORDERS,
    parsed_records_sql,
    pending_records_sql,
    union_all,
)

CREATE_TABLES = union_all(
    f"""SELECT '{table.name}' AS table_name, '{column.name}' AS column_name, {position} AS position,
        '{column.data_type}' AS data_type, {column.name in table.key} AS is_key, {column.required} AS is_required,
        count({column.name}) AS n_values
    FROM {table.name}"""
    for table in model.TABLES
    for position, column in enumerate(table.fields, start=1)
)

TABLE_ROW_COUNTS = union_all(
    f"SELECT '{table.name}' AS table_name, count(*) AS n_rows FROM {table.name}"
    for table in model.TABLES
)


def staging_summary_sql(archive: str, group_by_cols: str) -> str:
    """Build SQL that counts an archive's staged records and its rejected records by error type."""
    return union_all(
        f"""SELECT {group_by_cols}, count(*) FILTER (fault IS NULL) AS n_staged,
            count(*) FILTER (fault = 'malformed') AS n_malformed,
            count(*) FILTER (fault = 'invalid_value') AS n_invalid,
            count(*) FILTER (fault = 'null_required') AS n_null_required
        FROM {parsed_records_sql(archive, table)} GROUP BY ALL"""
        for table in model.TABLES
    )


def _typed_rows_sql(archive: str, table: Table) -> str:
    return f"""SELECT {", ".join(table.csv_columns)} FROM {parsed_records_sql(archive, table)}
    WHERE fault IS NULL OR fault = 'null_required'"""


INGEST_CSV = staging_summary_sql("csv_snapshot", "table_name")

INGEST_REVIEWS_CSV = _typed_rows_sql("csv_snapshot", model.REVIEWS)

INGEST_ITEMS_CSV = _typed_rows_sql("csv_increments", model.ITEMS)

INGEST_GEOLOCATION_CSV = union_all(
    _typed_rows_sql(archive, model.GEOLOCATION)
    for archive in ("csv_snapshot", "csv_increments")
)

ASSIGN_SURROGATE_KEYS = f"""
SELECT record_id, (SELECT ifnull(max(id), 0) FROM order_reviews) + row_number() OVER (ORDER BY record_id) AS id,
    review_id, order_id
FROM {pending_records_sql(model.REVIEWS)}
"""

UPSERT_ORDERS = f"""
WITH latest AS {LATEST_ORDERS}
SELECT latest.*, CASE WHEN market_orders.order_id IS NULL THEN 'inserted'
    WHEN latest IS DISTINCT FROM market_orders THEN 'updated' ELSE 'unchanged' END AS action
FROM latest LEFT JOIN market_orders ON market_orders.order_id = latest.order_id
UNION ALL
SELECT *, 'unchanged' FROM market_orders ANTI JOIN latest USING (order_id)
"""

REFRESH_SELLER_REVENUE = f"""
SELECT seller_id, count(*) AS n_items, sum(price) AS revenue, max(drop_no) AS last_drop_no
FROM (
    SELECT seller_id, price, drop_no
    FROM {pending_records_sql(model.ITEMS, "fault IS NULL")} ANTI JOIN order_items USING (order_id, order_item_id)
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY drop_no, record_id) = 1
    UNION ALL
    SELECT seller_id, price, NULL FROM order_items
) GROUP BY ALL
"""
