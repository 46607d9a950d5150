"""DuckDB SQL for the results of the streaming jobs once all available input is processed."""

from marketloom import model
from marketloom.plans.integrity_sql import backfilled_dictionary_sql
from marketloom.plans.loading_sql import staging_summary_sql
from marketloom.plans.reports_sql import PAYMENT_TYPES_SHARE
from marketloom.plans.sql_fragments import (
    CATEGORISED_ITEMS,
    CUSTOMER_ORDERS,
    LATEST_ORDERS,
    TIMED_ORDERS,
    mean_days_sql,
    pending_records_sql,
)

STREAM_INGEST_CSV = staging_summary_sql("csv_increments", "drop_no, table_name")

STREAM_ORDER_STATUS = f"""
WITH latest AS {LATEST_ORDERS}
SELECT order_status, count(*) AS cnt
FROM (SELECT * FROM latest UNION ALL SELECT * FROM market_orders ANTI JOIN latest USING (order_id))
GROUP BY ALL
"""

STREAM_BACKFILL_CATEGORIES = backfilled_dictionary_sql(
    pending_records_sql(model.PRODUCTS)
)

STREAM_DAILY_ORDERS = f"""
SELECT purchase::DATE AS day, customer_state, count(*) AS n_orders
FROM {TIMED_ORDERS} LEFT JOIN customers USING (customer_id) WHERE purchase IS NOT NULL GROUP BY ALL
"""

STREAM_CATEGORY_REVENUE = f"""
SELECT category, count(*) AS n_items, sum(price) AS revenue FROM {CATEGORISED_ITEMS} GROUP BY ALL
"""

STREAM_PAYMENT_SHARE = PAYMENT_TYPES_SHARE

STREAM_DELIVERY_SPEED = f"""
SELECT window_start, customer_state, count(*) AS n_orders, {mean_days_sql("purchase", "delivery")} AS avg_days
FROM (
    SELECT *, date_trunc('week', delivery)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM {CUSTOMER_ORDERS} WHERE purchase IS NOT NULL AND delivery IS NOT NULL
) GROUP BY ALL
"""

STREAM_DEDUPE_REVIEWS = """
SELECT DISTINCT review_id, order_id, review_score, review_answer_timestamp FROM order_reviews
"""

STREAM_MATCH_REVIEWS = f"""
SELECT delivered.order_id, id, delivery AS delivered_at, review_score
FROM {TIMED_ORDERS} AS delivered
LEFT JOIN order_reviews ON order_reviews.order_id = delivered.order_id
    AND review_answer_timestamp BETWEEN delivery AND delivery + INTERVAL 168 HOURS
WHERE delivery IS NOT NULL
"""
