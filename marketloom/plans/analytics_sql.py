"""DuckDB SQL equivalents of the mart and analytics jobs."""

from marketloom.plans.sql_fragments import (
    BUYER_ORDERS,
    CATEGORISED_ITEMS,
    CUSTOMER_ORDERS,
    MICROS_PER_DAY,
    TIMED_ORDERS,
    micros_between_sql,
    rounded_ratio_sql,
    rounded_money_sql,
    union_all,
)

_MEAN_SCORE = rounded_ratio_sql("sum(review_score)", "count(review_score)")

ORDER_MART = f"""
SELECT order_id, customer_state, purchase::DATE AS purchase_date, order_status,
    ifnull(n_items, 0) AS n_items, ifnull(n_sellers, 0) AS n_sellers, revenue, freight, paid,
    {rounded_ratio_sql(micros_between_sql("purchase", "delivery"), str(MICROS_PER_DAY))} AS delivery_days, avg_score
FROM {TIMED_ORDERS}
LEFT JOIN customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, count(*) AS n_items, count(DISTINCT seller_id) AS n_sellers, sum(price) AS revenue,
        sum(freight_value) AS freight
    FROM order_items GROUP BY ALL
) USING (order_id)
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT order_id, {_MEAN_SCORE} AS avg_score FROM order_reviews GROUP BY ALL) USING (order_id)
"""

SALES_CUBE = f"""
SELECT grouping(month, category, customer_state)::INTEGER AS level, month, category, customer_state,
    count(*) AS n_items, count(DISTINCT order_id) AS n_orders, sum(price) AS revenue
FROM (
    SELECT *, date_trunc('month', purchase)::DATE AS month
    FROM {CATEGORISED_ITEMS} JOIN {CUSTOMER_ORDERS} USING (order_id)
)
GROUP BY CUBE (month, category, customer_state) HAVING n_items > 0
"""

SELLER_SCORECARD = f"""
WITH sold AS (SELECT * FROM order_items JOIN {TIMED_ORDERS} USING (order_id))
SELECT seller_id, count(order_id) AS n_items, count(DISTINCT order_id) AS n_orders, sum(price) AS revenue,
    count(*) FILTER (handover > shipping_limit_date) AS n_late_items, any_value(mean_score) AS avg_score
FROM sellers
LEFT JOIN sold USING (seller_id)
LEFT JOIN (
    SELECT seller_id, {_MEAN_SCORE} AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN order_reviews USING (order_id) GROUP BY ALL
) USING (seller_id)
GROUP BY ALL
"""

ZIP_LOCATIONS = """
WITH samples AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
        geolocation_state AS state
    FROM geolocation WHERE zip_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
)
SELECT * FROM (
    SELECT zip_prefix, count(*) AS n_points, list_sort(list(lat))[(count(*) + 1) // 2] AS lat,
        list_sort(list(lng))[(count(*) + 1) // 2] AS lng
    FROM (SELECT DISTINCT zip_prefix, lat, lng FROM samples) GROUP BY zip_prefix
) LEFT JOIN (
    SELECT zip_prefix, state FROM samples WHERE state IS NOT NULL GROUP BY zip_prefix, state
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, state) = 1
) USING (zip_prefix)
"""

CATEGORY_MONTHLY_GROWTH = f"""
WITH monthly AS (
    SELECT category, date_trunc('month', purchase)::DATE AS month, sum(price)::DECIMAL(28, 2) AS revenue
    FROM {CATEGORISED_ITEMS} JOIN {TIMED_ORDERS} USING (order_id)
    WHERE price IS NOT NULL AND purchase IS NOT NULL GROUP BY ALL
)
SELECT later.*, earlier.revenue AS previous_revenue,
    {rounded_ratio_sql("(later.revenue - earlier.revenue) * 10000", "earlier.revenue * 100")} AS growth_pct
FROM monthly AS later
LEFT JOIN monthly AS earlier
    ON earlier.category = later.category AND earlier.month + INTERVAL 1 MONTH = later.month
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER AS position,
    product_id, revenue, n_items
FROM (
    SELECT category, product_id, sum(price) AS revenue, count(*) AS n_items
    FROM {CATEGORISED_ITEMS} WHERE price IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 5
"""

SELLER_REVENUE_CONCENTRATION = f"""
SELECT * EXCLUDE (total), {rounded_ratio_sql("running_revenue * 10000", "total * 100")} AS running_pct
FROM (
    SELECT seller_id, row_number() OVER ranking AS position, revenue,
        (sum(revenue) OVER ranking)::DECIMAL(28, 2) AS running_revenue,
        (sum(revenue) OVER ())::DECIMAL(28, 2) AS total
    FROM (SELECT seller_id, sum(price) AS revenue FROM order_items GROUP BY ALL HAVING revenue > 0)
    WINDOW ranking AS (ORDER BY revenue DESC, seller_id)
)
"""

ORDER_CONVERSION_FUNNEL = f"""
SELECT date_trunc('month', purchase)::DATE AS month, count(*) AS n_orders,
    count(*) FILTER (approval IS NOT NULL OR handover IS NOT NULL OR delivery IS NOT NULL) AS n_approved,
    count(*) FILTER (handover IS NOT NULL OR delivery IS NOT NULL) AS n_shipped,
    count(delivery) AS n_delivered, {rounded_ratio_sql("100 * count(delivery)", "count(*)")} AS delivered_pct
FROM {TIMED_ORDERS} GROUP BY ALL
"""

ORDER_TIMELINE_ANOMALIES = union_all(
    f"SELECT order_id, '{anomaly}' AS problem, order_status FROM {TIMED_ORDERS} WHERE {condition}"
    for anomaly, condition in (
        ("approval_before_purchase", "approval < purchase"),
        ("handover_before_approval", "handover < approval"),
        ("delivery_before_handover", "delivery < handover"),
        ("delivery_before_purchase", "delivery < purchase"),
        ("delivered_without_date", "order_status = 'delivered' AND delivery IS NULL"),
        (
            "date_without_delivered",
            "ifnull(order_status, '') <> 'delivered' AND delivery IS NOT NULL",
        ),
    )
)

_STAGE_DURATIONS = union_all(
    f"""SELECT customer_state, '{stage}' AS stage, {micros_between_sql(start, end)} AS micros
    FROM {CUSTOMER_ORDERS} WHERE {end} >= {start}"""
    for stage, start, end in (
        ("approval", "purchase", "approval"),
        ("handling", "approval", "handover"),
        ("transit", "handover", "delivery"),
    )
)

DELIVERY_STAGE_TIMES = f"""
SELECT customer_state, stage, count(*) AS n_orders, avg(micros) / {MICROS_PER_DAY} AS avg_days,
    list_sort(list(micros))[(count(*) + 1) // 2] / {MICROS_PER_DAY} AS median_days,
    list_sort(list(micros))[(9 * count(*) + 9) // 10] / {MICROS_PER_DAY} AS p90_days
FROM ({_STAGE_DURATIONS}) GROUP BY customer_state, stage
"""

LATE_DELIVERY_BY_ROUTE = f"""
SELECT seller_state, customer_state, count(*) AS n_orders, count(*) FILTER (is_late) AS n_late,
    {rounded_ratio_sql("100 * count(*) FILTER (is_late)", "count(*)")} AS late_pct
FROM (
    SELECT DISTINCT order_id, seller_state, customer_state, delivery::DATE > estimate::DATE AS is_late
    FROM {CUSTOMER_ORDERS} JOIN order_items USING (order_id) JOIN sellers USING (seller_id)
)
WHERE is_late IS NOT NULL GROUP BY ALL
"""

OPEN_ORDER_BACKLOG = f"""
WITH spans AS (
    SELECT customer_state, purchase::DATE AS opened, if(delivery < purchase, purchase, delivery)::DATE AS closed
    FROM {CUSTOMER_ORDERS}
    WHERE purchase IS NOT NULL AND ifnull(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT *, (sum(n_opened - n_closed) OVER (PARTITION BY customer_state ORDER BY day))::BIGINT AS n_open
FROM (
    SELECT customer_state, day, count(*) FILTER (opens) AS n_opened, count(*) FILTER (NOT opens) AS n_closed
    FROM (
        SELECT customer_state, opened AS day, true AS opens FROM spans
        UNION ALL SELECT customer_state, closed, false FROM spans WHERE closed IS NOT NULL
    ) GROUP BY ALL
)
"""

FREIGHT_BY_DISTANCE = f"""
WITH places AS (SELECT zip_prefix, radians(lat::DOUBLE) AS lat, radians(lng::DOUBLE) AS lng FROM ({ZIP_LOCATIONS}))
SELECT (floor(km / 250) * 250)::INTEGER AS from_km, count(*) AS n_items, avg(km) AS avg_km,
    {rounded_money_sql("sum(freight_value)", "count(*)")} AS avg_freight
FROM (
    SELECT freight_value, 2 * 6371 * asin(sqrt(least(1,
        sin((home.lat - shop.lat) / 2) ** 2 + cos(shop.lat) * cos(home.lat) * sin((home.lng - shop.lng) / 2) ** 2
    ))) AS km
    FROM order_items JOIN sellers USING (seller_id) JOIN {CUSTOMER_ORDERS} USING (order_id)
    JOIN places AS shop ON shop.zip_prefix = seller_zip_code_prefix
    JOIN places AS home ON home.zip_prefix = customer_zip_code_prefix
    WHERE freight_value IS NOT NULL
) GROUP BY ALL
"""

FIT_FREIGHT_RATES = f"""
SELECT seller_state, customer_state, count(*) AS n_items,
    regr_intercept(freight_value, product_weight_g / 1000) AS base_charge,
    regr_slope(freight_value, product_weight_g / 1000) AS rate_per_kg
FROM order_items JOIN products USING (product_id) JOIN sellers USING (seller_id)
JOIN {CUSTOMER_ORDERS} USING (order_id)
WHERE freight_value > 0 AND product_weight_g > 0 AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL HAVING n_items >= 30 AND count(DISTINCT product_weight_g) > 1
"""

LATEST_REVIEW_PER_ORDER = """
SELECT order_id, id, review_id, review_score, review_answer_timestamp,
    count(*) OVER (PARTITION BY order_id) AS n_reviews
FROM order_reviews WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, id DESC) = 1
"""

REVIEW_SCORE_BY_DELAY = f"""
SELECT (delivery::DATE - estimate::DATE)::INTEGER AS delay_days, count(*) AS n_reviews,
    count(*) FILTER (review_score <= 2) AS n_low, {_MEAN_SCORE} AS avg_score
FROM order_reviews JOIN {TIMED_ORDERS} USING (order_id)
WHERE review_score BETWEEN 1 AND 5 AND delay_days IS NOT NULL GROUP BY ALL
"""

PAYMENT_RECONCILIATION = """
SELECT order_id, ifnull(charged, 0) AS due, ifnull(received, 0) AS paid, paid - due AS difference,
    CASE WHEN n_items IS NULL THEN 'no_items' WHEN n_payments IS NULL THEN 'no_payments'
        WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM market_orders
LEFT JOIN (
    SELECT order_id, count(*) AS n_items, sum(ifnull(price::DECIMAL(28, 2), 0) + ifnull(freight_value, 0)) AS charged
    FROM order_items GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS n_payments, sum(payment_value) AS received FROM order_payments GROUP BY ALL
) USING (order_id)
WHERE difference <> 0
"""

PAYMENT_PATTERNS = """
SELECT payment_mix, installments, count(*) AS n_orders, sum(n)::BIGINT AS n_payments, sum(paid) AS total_paid
FROM (
    SELECT string_agg(DISTINCT payment_type, '+' ORDER BY payment_type) AS payment_mix,
        max(payment_installments) AS installments, count(*) AS n, sum(payment_value) AS paid
    FROM order_payments GROUP BY order_id
) GROUP BY ALL
"""

BUYER_COHORT_RETENTION = f"""
WITH visits AS (
    SELECT customer_unique_id, date_trunc('month', purchase)::DATE AS month,
        min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM {BUYER_ORDERS}
)
SELECT *, {rounded_ratio_sql("100 * n_buyers", "cohort_size")} AS retention_pct
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
        count(DISTINCT customer_unique_id) AS n_buyers
    FROM visits GROUP BY ALL
) JOIN (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM visits GROUP BY ALL
) USING (cohort_month)
"""

BUYER_RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_unique_id, max(purchase)::DATE AS last_purchase, count(DISTINCT order_id) AS n_orders,
        ifnull(sum(price), 0) AS spend
    FROM {BUYER_ORDERS} LEFT JOIN order_items USING (order_id) GROUP BY ALL
)
"""

ALLOCATE_PAYMENTS = """
WITH charges AS (
    SELECT order_id, seller_id,
        greatest((ifnull(sum(price), 0) + ifnull(sum(freight_value), 0)) * 100, 0)::HUGEINT AS charged
    FROM order_items GROUP BY ALL
), weighted AS (
    SELECT *, abs(payment_value::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
        if(sum(charged) OVER (PARTITION BY order_id, payment_sequential) > 0, charged, 1) AS weight
    FROM order_payments LEFT JOIN charges USING (order_id)
), cut AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id, payment_sequential) AS total,
        cents * weight // total AS whole, cents * weight % total AS loss
    FROM weighted
)
SELECT order_id, payment_sequential, seller_id, payment_type,
    (sign(payment_value) * (whole + (place <= n_left)::INTEGER))::DECIMAL(30, 0) * 0.01 AS amount
FROM (
    SELECT *, row_number() OVER (payment ORDER BY loss DESC, seller_id) AS place,
        cents - sum(whole) OVER payment AS n_left
    FROM cut WINDOW payment AS (PARTITION BY order_id, payment_sequential)
)
"""
