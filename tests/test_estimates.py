"""Check that sketches and samples stay within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from marketloom import Tables, model
from marketloom.operators import marts
from marketloom.operators.sketches import PRICE_PERCENTILES
from marketloom.plans import analytics, integrity
from marketloom.plans.sql_fragments import BUYER_ORDERS, CATEGORISED_ITEMS
from tests import odd_data
from tests.compare import collect_rows, fetch_sql_rows


@pytest.fixture(scope="module", params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def data(data_dir):
    return odd_data.read_folder(data_dir)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.1 * exact, 2 if exact else 0)


def test_distinct_buyers(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT ['month_state', 'month', 'state', 'all'][grouping(month, customer_state) + 1],
            month, customer_state, count(*), count(DISTINCT customer_unique_id)
        FROM (SELECT *, date_trunc('month', purchase)::DATE AS month FROM {BUYER_ORDERS})
        GROUP BY CUBE (month, customer_state) HAVING count(*) > 0""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(analytics.approx_distinct_buyers(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        n_orders, n_buyers = estimates[row[:3]]
        assert n_orders == row[3] and is_within_tolerance(n_buyers, row[4])


def test_price_quantiles(spark, data_dir):
    prices = dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT category, list_sort(list(price)) FROM {CATEGORISED_ITEMS} WHERE price IS NOT NULL GROUP BY ALL",
        )
    )
    rows = sorted(collect_rows(analytics.approx_price_quantiles(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (category, p) for category in sorted(prices) for p in PRICE_PERCENTILES
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for category, percentile, n_items, price in rows:
        lower_rank = bisect_left(prices[category], price)
        upper_rank = bisect_right(prices[category], price)
        assert n_items == len(prices[category]) and lower_rank < upper_rank
        assert (
            100 * lower_rank <= (percentile + 1) * n_items
            and 100 * upper_rank >= (percentile - 1) * n_items
        )


def test_heavy_hitter_products(spark, data_dir, data):
    counts = Counter(item["product_id"] for item in data["order_items"])
    total = counts.total()
    rows = collect_rows(analytics.approx_heavy_products(spark, data_dir))
    assert {product for product, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for product, estimate, n_items in rows:
        assert n_items == total and counts[product] >= 0.004 * total
        assert abs(estimate - counts[product]) <= 0.001 * total


def test_column_profiles(spark, data_dir, data):
    profiles = collect_rows(integrity.profile_columns(spark, data_dir))
    assert sorted(row[:2] for row in profiles) == sorted(
        (t.name, name) for t in model.TABLES for name in t.columns
    )
    for table, column, n_rows, n_nulls, n_distinct in profiles:
        values = [row[column] for row in data[table]]
        assert (n_rows, n_nulls) == (len(values), values.count(None))
        assert is_within_tolerance(n_distinct, len(set(values) - {None}))


def test_sample_keeps_ten_percent_of_orders_with_all_child_rows(spark, data_dir, data):
    sample = collect_rows(analytics.sample_orders(spark, data_dir))
    n_orders = len(data["market_orders"])
    assert abs(len(sample) - 0.1 * n_orders) <= 1.5 * math.sqrt(n_orders) + 3
    assert {row[0] for row in sample} <= {
        order["order_id"] for order in data["market_orders"]
    }
    child_counts = [
        Counter(row["order_id"] for row in data[t.name])
        for t in (model.ITEMS, model.PAYMENTS, model.REVIEWS)
    ]
    assert all(
        counts == [counter[order] for counter in child_counts]
        for order, *counts in sample
    )


def test_sample_depends_on_seed_not_partitioning(spark, sample_dir):
    tables = Tables.from_parquet(spark, sample_dir)
    repartitioned = Tables(spark, lambda table: tables[table].repartition(7))

    def sample_order_ids(source: Tables, seed: int) -> set[tuple]:
        return set(
            collect_rows(
                marts.sample_orders(source, seed=seed)[model.ORDERS].select("order_id")
            )
        )

    assert (
        sample_order_ids(tables, 1)
        == sample_order_ids(repartitioned, 1)
        != sample_order_ids(tables, 2)
    )
