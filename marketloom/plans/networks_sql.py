"""DuckDB SQL equivalents of the co-purchase jobs, using a naive self-join to generate all product pairs."""

PRODUCTS_BOUGHT_TOGETHER = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM order_items)
)
SELECT *, n_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM members) / n_a / n_b AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING n_both >= 3
)
"""


def _pagerank_iteration_sql(number: int) -> str:
    previous_cte = f"scores_{number - 1}"
    return f"""scores_{number} AS MATERIALIZED (
    SELECT product_id, n_neighbours, n, 0.15 / n + 0.85 * (
        ifnull(received, 0) + (SELECT ifnull(sum(score), 0) FROM {previous_cte} WHERE n_neighbours = 0) / n
    ) AS score
    FROM nodes LEFT JOIN (
        SELECT target AS product_id, sum(score * share) AS received
        FROM edges JOIN {previous_cte} USING (product_id) GROUP BY target
    ) USING (product_id)
)"""


PRODUCT_PAGERANK = f"""
WITH members AS (SELECT DISTINCT order_id, product_id FROM order_items),
edges AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
nodes AS MATERIALIZED (
    SELECT product_id, count(target) AS n_neighbours, (count(*) OVER ())::DOUBLE AS n
    FROM (SELECT DISTINCT product_id FROM members) LEFT JOIN edges USING (product_id) GROUP BY product_id
),
scores_0 AS (SELECT *, 1 / n AS score FROM nodes),
{", ".join(map(_pagerank_iteration_sql, range(1, 11)))}
SELECT product_id, score, n_neighbours FROM scores_10
"""
