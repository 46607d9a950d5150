"""The standard reports in DuckDB SQL."""

from marketloom.plans.sql_fragments import (
    CATEGORISED_ITEMS,
    CUSTOMER_ORDERS,
    mean_days_sql,
    rounded_ratio_sql,
    rounded_money_sql,
    union_all,
)

_ORDER_SUMS = f"""(SELECT order_id, sum(price) AS order_sum FROM order_items GROUP BY ALL)
JOIN {CUSTOMER_ORDERS} USING (order_id)"""

TOP_CATEGORIES_REVENUE = f"""
SELECT category, sum(price) AS revenue FROM {CATEGORISED_ITEMS}
GROUP BY ALL ORDER BY revenue DESC NULLS FIRST, category LIMIT 20
"""

TOP_SELLERS_REVENUE = """
SELECT seller_id, seller_city, seller_state, revenue
FROM (SELECT seller_id, sum(price) AS revenue FROM order_items GROUP BY ALL) JOIN sellers USING (seller_id)
ORDER BY revenue DESC NULLS FIRST, seller_id LIMIT 20
"""

AVG_ORDER_VALUE_BY_STATE = f"""
SELECT customer_state, {rounded_money_sql("sum(order_sum)", "count(*)")} AS avg_order_value FROM {_ORDER_SUMS}
GROUP BY ALL ORDER BY avg_order_value DESC NULLS FIRST, customer_state
"""

PAYMENT_TYPES_SHARE = f"""
SELECT *, {rounded_ratio_sql("100 * cnt", "SELECT count(*) FROM order_payments")} AS pct
FROM (SELECT payment_type, count(*) AS cnt FROM order_payments GROUP BY ALL)
ORDER BY cnt DESC, payment_type
"""

DELIVERY_SPEED_BY_STATE = f"""
SELECT customer_state, {mean_days_sql("purchase", "delivery")} AS avg_days
FROM {CUSTOMER_ORDERS} WHERE delivery IS NOT NULL
GROUP BY ALL ORDER BY avg_days, customer_state
"""

REVIEW_SCORE_BY_CATEGORY = f"""
SELECT category, {rounded_ratio_sql("sum(review_score)", "count(review_score)")} AS avg_score, count(*) AS n_reviews
FROM {CATEGORISED_ITEMS} JOIN order_reviews USING (order_id) SEMI JOIN market_orders USING (order_id)
GROUP BY ALL HAVING n_reviews >= 50 ORDER BY avg_score DESC NULLS FIRST, category LIMIT 20
"""

MONTHLY_ORDER_TREND = """
SELECT date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS month, count(*) AS n_orders
FROM market_orders GROUP BY ALL ORDER BY month
"""

PRICE_BUCKETS = """
SELECT ['< 50', '50–100', '100–200', '200–500', '>= 500'][
        5 - len([edge FOR edge IN [50, 100, 200, 500] IF price < edge])
    ] AS bucket, count(*) AS cnt
FROM order_items GROUP BY ALL ORDER BY cnt DESC, bucket
"""

TOP_PRODUCTS_BY_ITEMS = """
SELECT product_id, count(*) AS n_items FROM order_items GROUP BY ALL ORDER BY n_items DESC, product_id LIMIT 20
"""

ORDER_STATUS_COUNTS = """
SELECT order_status, count(*) AS cnt FROM market_orders GROUP BY ALL ORDER BY cnt DESC, order_status
"""

RECENT_ORDERS = """
SELECT order_id, order_status, order_purchase_timestamp FROM market_orders
WHERE order_status IN ('delivered', 'shipped')
ORDER BY order_purchase_timestamp DESC NULLS FIRST, order_id LIMIT 10
"""

PAYMENT_STATS_BY_TYPE = f"""
SELECT payment_type, count(*) AS cnt,
    {rounded_money_sql("sum(payment_value)", "count(payment_value)")} AS avg_payment,
    min(payment_value) AS min_payment, max(payment_value) AS max_payment
FROM order_payments GROUP BY ALL ORDER BY cnt DESC, payment_type
"""

TOP_ORDERS_BY_VALUE = f"""
SELECT order_id, customer_state, order_sum FROM {_ORDER_SUMS}
ORDER BY order_sum DESC NULLS FIRST, order_id LIMIT 10
"""


def _long_form_sql(
    name: str, query: str, label: str, value: str, order_by: str = "", cnt: str = "NULL"
) -> str:
    return f"""
SELECT '{name}' AS report,
    (row_number() OVER (ORDER BY {order_by or f"{value} DESC NULLS FIRST"}, {label}))::INTEGER AS position,
    {label} AS label, {value}::DECIMAL(28, 2) AS value, {cnt}::BIGINT AS cnt
FROM ({query})"""


_EXPORTED = [
    _long_form_sql(
        "top_categories_revenue", TOP_CATEGORIES_REVENUE, "category", "revenue"
    ),
    _long_form_sql(
        "payment_types_share",
        PAYMENT_TYPES_SHARE,
        "payment_type",
        "pct",
        "cnt DESC",
        "cnt",
    ),
    _long_form_sql(
        "delivery_speed_by_state",
        DELIVERY_SPEED_BY_STATE,
        "customer_state",
        "avg_days",
        "avg_days",
    ),
]
_OTHERS = [
    _long_form_sql("top_sellers_revenue", TOP_SELLERS_REVENUE, "seller_id", "revenue"),
    _long_form_sql(
        "avg_order_value_by_state",
        AVG_ORDER_VALUE_BY_STATE,
        "customer_state",
        "avg_order_value",
    ),
    _long_form_sql(
        "review_score_by_category", REVIEW_SCORE_BY_CATEGORY, "category", "avg_score"
    ),
    _long_form_sql(
        "monthly_order_trend",
        MONTHLY_ORDER_TREND,
        "strftime(month, '%Y-%m')",
        "n_orders",
        "month",
    ),
    _long_form_sql("price_buckets", PRICE_BUCKETS, "bucket", "cnt"),
    _long_form_sql(
        "top_products_by_items", TOP_PRODUCTS_BY_ITEMS, "product_id", "n_items"
    ),
    _long_form_sql("order_status_counts", ORDER_STATUS_COUNTS, "order_status", "cnt"),
]

RUN_REPORT_SUITE = (
    f"SELECT report, position, label, value FROM ({union_all(_EXPORTED + _OTHERS)})"
)

EXPORT_REPORTS = f"SELECT report, position, nullif(label, '') AS label, value, cnt FROM ({union_all(_EXPORTED)})"
