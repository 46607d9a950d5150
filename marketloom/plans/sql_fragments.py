"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from marketloom import model
from marketloom.model import FieldKind, Table

CATEGORISED_ITEMS = """(
    SELECT order_items.*, ifnull(product_category_name_english, '(unknown)') AS category
    FROM order_items
    JOIN products USING (product_id)
    LEFT JOIN product_category_name_translation USING (product_category_name)
)"""

TIMED_ORDERS = """(
    SELECT order_id, customer_id, order_status, order_purchase_timestamp AS purchase,
        order_approved_at AS approval, order_delivered_carrier_date AS handover,
        order_delivered_customer_date AS delivery, order_estimated_delivery_date AS estimate
    FROM market_orders
)"""

CUSTOMER_ORDERS = f"(SELECT * FROM {TIMED_ORDERS} JOIN customers USING (customer_id))"

BUYER_ORDERS = f"(SELECT * FROM {CUSTOMER_ORDERS} WHERE customer_unique_id IS NOT NULL AND purchase IS NOT NULL)"

MICROS_PER_DAY = 86_400_000_000


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL to divide integers to two decimals, rounding half away from zero. DuckDB's ``/`` is not exact."""
    num_sql = f"({numerator})::HUGEINT"
    den_sql = f"nullif(({denominator})::HUGEINT, 0)"
    hundredths = f"sign({num_sql}) * sign({den_sql}) * ((200 * abs({num_sql}) + abs({den_sql})) // (2 * abs({den_sql})))"
    return f"(({hundredths})::DECIMAL(26, 0) * 0.01)"


def rounded_money_sql(amount: str, divisor: str) -> str:
    """Build SQL to divide a monetary amount by an integer, rounding to the nearest cent."""
    return rounded_ratio_sql(f"({amount})::DECIMAL(30, 2) * 100", f"({divisor}) * 100")


def micros_between_sql(start: str, end: str) -> str:
    """Build SQL for the difference between two timestamps in microseconds."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def mean_days_sql(start: str, end: str) -> str:
    """Build a SQL aggregate for the mean days between two timestamps, rounded to two decimals."""
    return rounded_ratio_sql(
        f"sum({micros_between_sql(start, end)})",
        f"count({micros_between_sql(start, end)})::HUGEINT * {MICROS_PER_DAY}",
    )


def union_all(queries) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_CAST_RULES = {
    FieldKind.INTEGER: (r"[+-]?\d+", "INTEGER"),
    FieldKind.MONEY: (r"[+-]?(\d+\.?|\d*\.\d{1,2}0*)", "DECIMAL(18, 2)"),
    FieldKind.COORDINATE: (r"[+-]?(\d+\.?|\d*\.\d{1,20}0*)", "DECIMAL(23, 20)"),
    FieldKind.TIMESTAMP: (
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?",
        "TIMESTAMP",
    ),
}


def _cast_value_sql(text: str, kind: FieldKind) -> str:
    if kind is FieldKind.TEXT:
        return text
    if kind is FieldKind.STATE:
        return f"if(length(rtrim({text}, ' ')) <= 2, rpad(rtrim({text}, ' '), 2, ' '), NULL)"
    pattern, data_type = _CAST_RULES[kind]
    return f"if(regexp_full_match({text}, ' *{pattern} *'), try_cast(trim({text}, ' ') AS {data_type}), NULL)"


def parsed_records_sql(archive: str, table: Table) -> str:
    """Build SQL to parse a table's data records into ``is_well_formed``, ``fields``, typed columns and ``fault``."""
    columns = list(enumerate(table.csv_fields, start=1))
    cast_exprs = ", ".join(
        f"{_cast_value_sql(f'fields[{i}]', column.kind)} AS {column.name}"
        for i, column in columns
    )
    has_invalid_value = " OR ".join(
        f"(fields[{i}] IS NOT NULL AND {column.name} IS NULL)" for i, column in columns
    )
    has_null_required = " OR ".join(
        [f"{column.name} IS NULL" for _, column in columns if column.required]
        or ["false"]
    )
    return f"""(
    SELECT *, CASE WHEN NOT is_well_formed THEN 'malformed' WHEN {has_invalid_value} THEN 'invalid_value'
        WHEN {has_null_required} THEN 'null_required' END AS fault
    FROM (
        SELECT *, {cast_exprs}
        FROM (
            SELECT *, regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(columns) - 1}}}') AS is_well_formed,
                [
                    if(token[1] = '"', replace(replace(token[2:-2], '""', '"'), e'\\r\\n', e'\\n'), nullif(token, ''))
                    FOR token IN regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1)
                ] AS fields
            FROM (
                SELECT *, regexp_replace(record_text, '\\r$', '') AS line
                FROM {archive} WHERE table_name = '{table.name}' AND record_no <> 0
            )
        )
    )
)"""


def pending_records_sql(table: Table, condition: str = "is_well_formed") -> str:
    """Build SQL to filter the ``parsed_records_sql`` rows of all incremental batches by ``condition``."""
    return f"(SELECT * FROM {parsed_records_sql('csv_increments', table)} WHERE {condition})"


LATEST_ORDERS = f"""(
    SELECT {", ".join(model.ORDERS.columns)} FROM {pending_records_sql(model.ORDERS, "fault IS NULL")}
    QUALIFY record_id = max(record_id) OVER (PARTITION BY order_id)
)"""
