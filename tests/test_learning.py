"""Check that models beat simple baselines on holdout data, avoid data leakage and handle edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketloom import Tables, model
from marketloom.functions.times import DELIVERY_COL, PURCHASE_COL
from marketloom.learning import (
    catalogue,
    comments,
    delivery,
    demand,
    recommendations,
    topics,
)
from marketloom.learning.holdout import is_held_out
from marketloom.plans import predictions
from marketloom.plans.analytics_sql import BUYER_RFM_SCORES
from marketloom.plans.sql_fragments import (
    BUYER_ORDERS,
    CUSTOMER_ORDERS,
    MICROS_PER_DAY,
    TIMED_ORDERS,
    micros_between_sql,
)
from tests.builders import make_tables
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

HOLDOUT_SUFFIX_PREDICATE = "[-1:] IN ('0', '1', '2', '3')"


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_realistic(data_dir, large_dir) -> bool:
    return data_dir == large_dir


def area_under_roc(rows: list[tuple]) -> float:
    labels = np.array([label for _, label, _ in rows])
    ranks = pd.Series([score for _, _, score in rows]).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_delivery_days(spark, data_dir, is_realistic):
    days_sql = f"SELECT order_id, {micros_between_sql('purchase', 'delivery')} / {MICROS_PER_DAY} AS days FROM {TIMED_ORDERS}"
    rows = collect_rows(predictions.predict_delivery_days(spark, data_dir))
    holdout_rows = fetch_sql_rows(
        data_dir, f"{days_sql} WHERE days >= 0 AND order_id{HOLDOUT_SUFFIX_PREDICATE}"
    )
    assert_same_rows([row[:2] for row in rows], holdout_rows)
    assert all(0 <= predicted < math.inf for _, _, predicted in rows)
    if is_realistic:
        train_rows = fetch_sql_rows(
            data_dir,
            f"{days_sql} WHERE days >= 0 AND NOT order_id{HOLDOUT_SUFFIX_PREDICATE}",
        )
        median = np.median([actual for _, actual in train_rows])
        error = sum(abs(actual - predicted) for _, actual, predicted in rows)
        assert error <= 0.85 * sum(abs(actual - median) for _, actual, _ in rows)


def test_late_deliveries(spark, data_dir, is_realistic):
    rows = collect_rows(predictions.predict_late_delivery(spark, data_dir))
    expected_sql = f"""SELECT order_id, delivery::DATE > estimate::DATE AS is_late FROM {TIMED_ORDERS}
        WHERE is_late IS NOT NULL AND order_id{HOLDOUT_SUFFIX_PREDICATE}"""
    assert_same_rows([row[:2] for row in rows], fetch_sql_rows(data_dir, expected_sql))
    assert all(0 <= probability <= 1 for _, _, probability in rows)
    assert not is_realistic or area_under_roc(rows) >= 0.62


def test_negative_review_classification(spark, data_dir, is_realistic):
    rows = collect_rows(predictions.classify_review_comments(spark, data_dir))
    expected_sql = f"""SELECT id, review_score <= 2 FROM order_reviews
        WHERE review_score BETWEEN 1 AND 5 AND review_comment_message <> '' AND review_id{HOLDOUT_SUFFIX_PREDICATE}"""
    assert_same_rows([row[:2] for row in rows], fetch_sql_rows(data_dir, expected_sql))
    assert all(0 <= probability <= 1 for _, _, probability in rows)
    assert not is_realistic or area_under_roc(rows) >= 0.8


def test_product_categories(spark, data_dir, is_realistic):
    rows = collect_rows(predictions.predict_product_category(spark, data_dir))
    products = fetch_sql_rows(
        data_dir, "SELECT product_id, product_category_name FROM products"
    )
    scoring_rows = [
        row for row in products if row[1] is None or row[0].endswith(tuple("0123"))
    ]
    assert_same_rows([row[:2] for row in rows], scoring_rows)
    assert {row[2] for row in rows} <= {
        category for _, category in set(products) - set(scoring_rows)
    }
    assert (
        not is_realistic
        or np.mean(
            [actual == predicted for _, actual, predicted in rows if actual is not None]
        )
        >= 0.5
    )


def test_recommendations(spark, data_dir, is_realistic):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommended = defaultdict(list)
    purchases_sql = f"""SELECT customer_unique_id, product_id,
        purchase::DATE > (SELECT max(purchase)::DATE - 90 FROM {TIMED_ORDERS})
        FROM order_items JOIN {BUYER_ORDERS} USING (order_id)"""
    for buyer, product, is_holdout in fetch_sql_rows(data_dir, purchases_sql):
        (holdout_purchases if is_holdout else train_purchases)[buyer].add(product)
    for buyer, rank, product in sorted(
        collect_rows(predictions.recommend_products(spark, data_dir))
    ):
        recommended[buyer].append(product)
        assert rank == len(recommended[buyer])

    n_buyers = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular = [product for product, _ in n_buyers.most_common()]
    hits = baseline_hits = 0
    assert recommended.keys() <= train_purchases.keys()
    for buyer, purchased in train_purchases.items():
        eligible = {
            product
            for product in recommended[buyer]
            if product in n_buyers and product not in purchased
        }
        assert (
            len(eligible)
            == len(recommended[buyer])
            == min(10, len(popular) - len(purchased))
        )
        hits += not holdout_purchases[buyer].isdisjoint(eligible)
        baseline_hits += not holdout_purchases[buyer].isdisjoint(
            islice((p for p in popular if p not in purchased), 10)
        )
    assert not is_realistic or hits >= 1.2 * baseline_hits


def test_daily_forecasts(spark, data_dir, is_realistic):
    expected = fetch_sql_rows(
        data_dir,
        f"""WITH dated AS (
            SELECT customer_state, purchase::DATE AS bought, min(bought) OVER () AS first, max(bought) OVER () AS last
            FROM {CUSTOMER_ORDERS} WHERE purchase IS NOT NULL AND customer_state IS NOT NULL
        )
        SELECT customer_state, day, count(*) FILTER (bought = day),
            count(*) FILTER (bought <= last - 28) / (last - first - 27) AS mean
        FROM (SELECT *, last - unnest(range(28))::INTEGER AS day FROM dated)
        GROUP BY customer_state, day, first, last HAVING mean > 0""",
    )
    rows = collect_rows(predictions.forecast_daily_orders(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in expected])
    assert all(0 <= row[3] < math.inf for row in rows)
    errors = [
        sum(abs(actual - forecast) for *_, actual, forecast in table)
        for table in (rows, expected)
    ]
    assert not is_realistic or errors[0] <= 0.9 * errors[1]


def test_buyer_segments(spark, data_dir, is_realistic):
    rows = collect_rows(predictions.segment_buyers(spark, data_dir))
    expected_sql = f"""SELECT customer_unique_id, max(last_purchase) OVER () - last_purchase, n_orders, spend
        FROM ({BUYER_RFM_SCORES})"""
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(data_dir, expected_sql))
    assert {row[4] for row in rows} == (set(range(5)) if rows else set())
    if is_realistic:
        features = pd.DataFrame(
            np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
        )
        features = (features - features.mean()) / features.std(ddof=0)
        residuals = features - features.groupby([row[4] for row in rows]).transform(
            "mean"
        )
        assert (residuals**2).sum().sum() <= 0.45 * (features**2).sum().sum()


@pytest.mark.parametrize(
    ("predict", "table", "id_column", "column", "other_value"),
    [
        (
            delivery.predict_delivery_days,
            model.ORDERS,
            "order_id",
            DELIVERY_COL,
            f"{DELIVERY_COL} + ({DELIVERY_COL} - {PURCHASE_COL})",
        ),
        (
            delivery.predict_late_delivery,
            model.ORDERS,
            "order_id",
            DELIVERY_COL,
            f"{DELIVERY_COL} + INTERVAL 90 DAYS",
        ),
        (
            comments.classify_review_comments,
            model.REVIEWS,
            "review_id",
            "review_score",
            "6 - review_score",
        ),
        (
            catalogue.predict_product_category,
            model.PRODUCTS,
            "product_id",
            "product_category_name",
            "'other'",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_model(
    spark, sample_dir, predict, table, id_column, column, other_value
):
    tables = Tables.from_parquet(spark, sample_dir)
    modified_label = F.when(is_held_out(id_column), F.expr(other_value)).otherwise(
        F.col(column)
    )
    modified_df = tables[table].withColumn(column, modified_label)
    modified_tables = Tables(
        spark,
        lambda requested: modified_df if requested is table else tables[requested],
    )
    before, after = (
        {row[0]: row[2] for row in predict(source).collect()}
        for source in (tables, modified_tables)
    )
    assert after == pytest.approx(before)


def test_open_order_prediction_reflects_seller_delivery_history(spark):
    delivery_dates = {"slow": "2024-01-21", "fast": "2024-01-03"}
    orders = {
        f"{seller}{n}x": (seller, delivered)
        for seller, delivered in delivery_dates.items()
        for n in range(40)
    }
    orders |= {seller: (seller, "") for seller in delivery_dates}
    tables = make_tables(
        spark,
        {
            model.ORDERS: [
                f"{order},c,,2024-01-01,,,{delivered}"
                for order, (_, delivered) in orders.items()
            ],
            model.ITEMS: [
                f"{order},1,p,{seller}" for order, (seller, _) in orders.items()
            ],
        },
    )
    rows = collect_rows(delivery.predict_delivery_days(tables, include_open=True))
    assert {order: days for order, _, days in rows} == pytest.approx(
        {"slow": 20, "fast": 2}, rel=0.05
    )


def test_forecast_captures_weekly_seasonality_and_ignores_holdout(spark):
    days = pd.date_range("2024-01-01", periods=12 * 7).date
    counts = [
        50 if index >= 8 * 7 else 20 if day.weekday() == 0 else 5
        for index, day in enumerate(days)
    ]
    orders = [
        f"{day}-{n},c,,{day}"
        for day, count in zip(days, counts, strict=True)
        for n in range(count)
    ]
    forecast_df = demand.forecast_daily_orders(
        make_tables(spark, {model.CUSTOMERS: ["c,,,,SP"], model.ORDERS: orders})
    )
    for row in forecast_df.collect():
        assert row.forecast_orders == pytest.approx(
            20 if row.day.weekday() == 0 else 5, rel=0.05
        )


def test_comment_classifier_uses_full_text_and_ignores_case(spark):
    # Synthetic review comments.
    train_rows = ["a,,1,,a broken straße", "b,,5,,a lovely thing"] * 20
    texts = [
        "broken straße",
        "BROKEN STRASSE",
        "a " * 20_000 + "broken",
        "a",
        "unheard",
    ]
    tables = make_tables(
        spark, {model.REVIEWS: [*(f"0,,3,,{text}" for text in texts), *train_rows]}
    )
    rows = sorted(comments.classify_review_comments(tables).collect())
    lowercase_prob, uppercase_prob, long_text_prob, neutral_prob, unseen_prob = (
        row.low_probability for row in rows
    )
    assert lowercase_prob == uppercase_prob
    assert long_text_prob > neutral_prob
    assert 0 < unseen_prob < lowercase_prob


def test_category_predictions_are_independent_of_block_size(spark, sample_dir):
    tables = Tables.from_parquet(spark, sample_dir)
    assert_same_rows(
        collect_rows(
            catalogue.predict_product_category(tables, categories_per_block=20)
        ),
        collect_rows(catalogue.predict_product_category(tables)),
    )


def test_recommendations_are_independent_of_candidate_page_size(
    spark, odd_dir, monkeypatch
):
    expected = collect_rows(predictions.recommend_products(spark, odd_dir))
    monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 3)
    assert expected
    assert_same_rows(
        collect_rows(predictions.recommend_products(spark, odd_dir)), expected
    )


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    items = [f"all,{n},p{n},s" for n in range(2_500)] + [
        f"few,{n},q{n},s" for n in range(3)
    ]
    tables = make_tables(
        spark,
        {
            model.CUSTOMERS: ["c1,wholesale", "c2,private"],
            model.ORDERS: ["all,c1,,2024-01-01", "few,c2,,2024-01-01"],
            model.ITEMS: items,
        },
    )
    rows = collect_rows(recommendations.recommend_products(tables, holdout_days=0))
    assert sorted(product for buyer, _, product in rows if buyer == "wholesale") == [
        "q0",
        "q1",
        "q2",
    ]
    assert len(rows) == 3 + 10


def test_recommends_co_purchased_products_before_bestsellers(spark):
    baskets = {f"fan{n}": [f"niche{k:02d}" for k in range(40)] for n in range(80)}
    baskets |= {f"other{n}": ["bestseller"] for n in range(200)} | {
        "collector": baskets["fan0"][:30]
    }
    tables = make_tables(
        spark,
        {
            model.CUSTOMERS: [f"{buyer},{buyer}" for buyer in baskets],
            model.ORDERS: [f"{buyer},{buyer},,2024-01-01" for buyer in baskets],
            model.ITEMS: [
                f"{buyer},{n},{item},s"
                for buyer, items in baskets.items()
                for n, item in enumerate(items)
            ],
        },
    )
    rows = collect_rows(recommendations.recommend_products(tables, holdout_days=0))
    assert (
        sorted(product for buyer, _, product in rows if buyer == "collector")
        == baskets["fan0"][30:]
    )


def test_complaint_topics_report_total_complaints_per_seller(
    spark, data_dir, is_realistic
):
    complaints_sql = """SELECT seller_id, count(DISTINCT id) FROM order_reviews JOIN order_items USING (order_id)
        WHERE review_score IN (1, 2) AND concat(review_comment_title, review_comment_message) <> '' GROUP BY ALL"""
    n_complaints = dict(fetch_sql_rows(data_dir, complaints_sql))
    rows = predictions.review_complaint_topics(spark, data_dir).collect()
    assert all(0 < row.n_reviews <= row.n_complaints for row in rows)
    assert all(
        row.n_complaints == n_complaints[row.label]
        for row in rows
        if row.dimension == "seller"
    )
    assert not is_realistic or {row.dimension for row in rows} == {
        "all",
        "category",
        "seller",
    }


def test_recovers_synthetic_complaint_topics_per_seller(spark):
    # Synthetic review comments.
    keywords = {
        "slow": ["late", "waiting", "weeks", "courier", "delay", "tracking"],
        "careless": ["broken", "cracked", "dented", "pieces", "crushed", "scratched"],
        "greedy": ["charged", "twice", "refund", "invoice", "fee", "overpriced"],
        "good": ["lovely", "fast", "thanks", "perfect", "great", "happy"],
    }
    rng = random.Random(9)
    sellers = list(keywords) * 80 + ["good"] * 200
    reviews = [
        f"r{n},o{n},{5 if seller == 'good' else 1},,the parcel was {' '.join(rng.sample(keywords[seller], 4))}"
        for n, seller in enumerate(sellers)
    ]
    items = [f"o{n},1,p,{seller}" for n, seller in enumerate(sellers)]
    tables = make_tables(spark, {model.REVIEWS: reviews, model.ITEMS: items})
    rows = (
        topics.review_complaint_topics(tables).where("dimension = 'seller'").collect()
    )
    assert [row.topic_share for row in rows] == [1, 1, 1]
    assert {row.label: set(row.keywords.split()) for row in rows} == {
        seller: set(words) for seller, words in keywords.items() if seller != "good"
    }
    assert all(row.lift == pytest.approx(3, rel=0.1) for row in rows)


def test_recovers_many_complaint_topics_from_large_vocabulary(spark):
    # Synthetic data: 15 topics of 80 words each, plus positive reviews that use none of those words.
    rng = random.Random(10)
    sellers = [f"s{topic}" for topic in range(15)] * 200
    comments = [
        " ".join(f"{seller}w{word}" for word in rng.sample(range(80), 8))
        for seller in sellers
    ]
    reviews = [f"r,o{n},1,,{comment}" for n, comment in enumerate(comments)] + [
        "r,,5,,lovely"
    ] * 6_000
    items = [f"o{n},1,p,{seller}" for n, seller in enumerate(sellers)]
    tables = make_tables(spark, {model.REVIEWS: reviews, model.ITEMS: items})
    rows = (
        topics.review_complaint_topics(tables).where("dimension = 'seller'").collect()
    )
    assert sorted(row.topic for row in rows) == list(range(1, 16))
    assert all(
        row.n_reviews == 200
        and row.keywords.count(f"{row.label}w") == topics.N_KEYWORDS
        for row in rows
    )
