"""Tests for the physical plans of lazy jobs with automatic broadcast joins disabled."""

from __future__ import annotations

import re

import pytest

from marketloom.plans import analytics, integrity, reports
from tests.builders import temporary_settings

TOP_K_REPORTS = [
    reports.top_categories_revenue,
    reports.top_sellers_revenue,
    reports.review_score_by_category,
    reports.top_products_by_items,
    reports.recent_orders,
    reports.top_orders_by_value,
]
OTHER_REPORTS = [
    reports.avg_order_value_by_state,
    reports.delivery_speed_by_state,
    reports.monthly_order_trend,
    reports.price_buckets,
    reports.order_status_counts,
    reports.payment_stats_by_type,
    integrity.check_primary_key,
    integrity.check_foreign_key,
    integrity.check_not_null,
    integrity.check_column_types,
    analytics.category_monthly_growth,
    analytics.top_products_per_category,
    analytics.open_order_backlog,
    analytics.late_delivery_by_route,
    analytics.payment_reconciliation,
    analytics.buyer_cohort_retention,
    analytics.fit_freight_rates,
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job) -> str:
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", TOP_K_REPORTS + OTHER_REPORTS)
def test_plan_has_no_python_udf_cartesian_join_broadcast_or_single_partition(
    plan_of, job
):
    assert not re.findall("Python|Cartesian|Broadcast|SinglePartition", plan_of(job))


@pytest.mark.parametrize("job", TOP_K_REPORTS)
def test_top_k_report_avoids_global_sort(plan_of, job):
    plan = plan_of(job)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<product_id:string,price:decimal(18,2)>" in plan_of(
        reports.top_categories_revenue
    )
    assert "PushedFilters: [In(order_status, [delivered,shipped])]" in plan_of(
        reports.recent_orders
    )


def test_top_products_per_category_applies_group_limit_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of(analytics.top_products_per_category)


@pytest.mark.parametrize(
    "job",
    [
        integrity.check_not_null,
        integrity.check_column_types,
        integrity.check_primary_key,
    ],
)
def test_integrity_check_parses_each_record_once(plan_of, job):
    assert plan_of(job).count("regexp_extract_all") == 1
