"""Tests for the standard reports against hand-calculated results, including row order."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from marketloom.frames import create_literal_df
from marketloom.functions.exact import TOTAL_TYPE, ratio, whole_ratio
from marketloom.operators import reports
from tests.builders import make_tables
from tests.compare import collect_rows
from tests.shop import SHOP_CSV_ROWS

EXPECTED = {
    reports.top_categories_revenue: "beta None | alpha 599.97 | (unknown) 300.00",
    reports.top_sellers_revenue: "s1 None None 599.97 | s2 None None 300.00",
    reports.avg_order_value_by_state: "None None | RJ 700.00 | SP 99.99",
    reports.payment_types_share: "card 3 50.00 | bank_slip 1 16.67 | voucher 1 16.67 | None 1 16.67",
    reports.delivery_speed_by_state: "SP 2.25 | None None",
    partial(
        reports.review_score_by_category, min_reviews=3
    ): "alpha 4.67 4 | (unknown) 3.00 3",
    partial(reports.review_score_by_category, min_reviews=4): "alpha 4.67 4",
    reports.monthly_order_trend: "2018-01-01 00:00:00 1 | 2018-02-01 00:00:00 2 | 2018-04-01 00:00:00 1 | None 1",
    reports.price_buckets: ">= 500 2 | 100–200 1 | 200–500 1 | 50–100 1 | < 50 1",
    partial(reports.price_buckets, edges=[100]): ">= 100 4 | < 100 2",
    partial(reports.top_products_by_items, n=3): "p1 3 | p2 1 | p3 1",
    reports.order_status_counts: "delivered 2 | canceled 1 | created 1 | shipped 1",
    reports.recent_orders: "o4 delivered None | o3 shipped 2018-02-10 08:00:00 | o1 delivered 2018-01-31 23:59:59",
    reports.payment_stats_by_type: (
        "card 3 95.01 90.00 100.01 | bank_slip 1 700.00 700.00 700.00 | voucher 1 9.97 9.97 9.97 | "
        "None 1 None None None"
    ),
    reports.top_orders_by_value: "o4 None None | o3 RJ 700.00 | o2 SP 100.00 | o1 SP 99.97",
}


@pytest.fixture(scope="module")
def shop(spark):
    return make_tables(spark, SHOP_CSV_ROWS)


@pytest.mark.parametrize(
    "report", EXPECTED, ids=lambda report: getattr(report, "func", report).__name__
)
def test_report_returns_expected_rows_in_order(shop, report):
    assert (
        " | ".join(" ".join(map(str, row)) for row in collect_rows(report(shop)))
        == EXPECTED[report]
    )


def test_preview_orders_returns_distinct_complete_rows(shop):
    orders = set(collect_rows(shop.orders))
    assert set(collect_rows(reports.preview_orders(shop))) == orders
    assert len(set(collect_rows(reports.preview_orders(shop, n=2))) & orders) == 2


@pytest.mark.parametrize("edges", [[], [100, 50], [50, 50]])
def test_price_buckets_requires_strictly_ascending_edges(shop, edges):
    with pytest.raises(ValueError, match="ascending"):
        reports.price_buckets(shop, edges)


def exact_ratio(numerator: int, denominator: int) -> tuple[Decimal | None]:
    if not denominator:
        return (None,)
    hundredths = Fraction(100 * numerator, denominator)
    return (
        Decimal(int(hundredths + Fraction(1 if hundredths > 0 else -1, 2))).scaleb(-2),
    )


@pytest.mark.parametrize(
    ("divide", "data_type", "digits"),
    [
        (partial(ratio, data_type=TOTAL_TYPE), TOTAL_TYPE, 20),
        (whole_ratio, "bigint", 12),
    ],
)
def test_ratio_rounds_half_up_without_double_rounding(spark, divide, data_type, digits):
    rng, magnitude = random.Random(3), 10**digits
    cases = [
        (805, 201),
        (201, 200),
        (-201, 200),
        (201, -200),
        (1, 0),
        (0, 7),
        (magnitude * 1005 - 1, magnitude * 1000),
    ]
    cases += [
        (
            rng.randint(-magnitude, magnitude),
            rng.randint(1, 10 ** rng.randint(1, digits)),
        )
        for _ in range(500)
    ]
    operands_df = create_literal_df(
        spark, [tuple(map(str, case)) for case in cases], "top string, bottom string"
    )
    quotients_df = operands_df.select(
        divide(F.col("top").cast(data_type), F.col("bottom").cast(data_type))
    )
    assert collect_rows(quotients_df) == [exact_ratio(*case) for case in cases]
