"""Tests for the distributed algorithms, with thresholds lowered to exercise the large-data code paths."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from marketloom.frames import create_literal_df
from marketloom.plans import (
    analytics,
    analytics_sql,
    networks,
    networks_sql,
    reports,
    reports_sql,
)
from marketloom.scaling import joins
from marketloom.scaling.components import connected_components
from marketloom.scaling.quantiles import exact_quantiles
from marketloom.scaling.ranking import number_rows, running_total
from tests import by_hand, odd_data
from tests.builders import temporary_settings
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(autouse=True)
def as_on_large_data(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 3)
    with temporary_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, n_partitions):
    ids = random.Random(4).sample(range(-(10**15), 10**15), 2_000)
    df = create_literal_df(
        spark, [(row_id,) for row_id in ids], "id bigint"
    ).repartition(n_partitions)
    expected = [
        (row_id, row_number) for row_number, row_id in enumerate(sorted(ids), start=100)
    ]
    assert_same_rows(
        collect_rows(number_rows(df, ["id"], "place", first=100)), expected
    )


def test_running_total_accumulates_across_range_partitions(spark):
    rng = random.Random(5)
    amounts = [rng.choice([None, 7, rng.randint(-50, 500)]) for _ in range(1_000)]
    totals = list(accumulate(amount or 0 for amount in amounts))
    df = create_literal_df(spark, list(enumerate(amounts)), "id int, amount bigint")
    expected = [
        (index, amount, index + 1, totals[index], totals[-1])
        for index, amount in enumerate(amounts)
    ]
    assert_same_rows(collect_rows(running_total(df, ["id"], "amount")), expected)


@pytest.mark.parametrize("max_sorted_rows", [5, 100_000])
def test_quantiles_are_exact_for_any_distribution(spark, max_sorted_rows):
    rng = random.Random(6)
    percentiles = [1, 50, 90, 100]
    groups = {
        None: [Decimal(rng.randint(-900, 900)) for _ in range(1_000)],
        "bunched": [
            Decimal(-999),
            Decimal(999),
            *(1 + Decimal(step).scaleb(-20) for step in range(500)),
        ],
        "equal": [Decimal(3)] * 300,
        "mostly equal": [Decimal(3)] * 300 + [Decimal(step) for step in range(40)],
        "pair": [Decimal(1), Decimal(2)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_literal_df(spark, rows, "label string, level decimal(23,20)")
    expected = [
        (group, percentile, sorted(values)[(percentile * len(values) + 99) // 100 - 1])
        for group, values in groups.items()
        for percentile in percentiles
    ]
    quantiles = exact_quantiles(
        df, ["label"], "level", percentiles, max_sorted_rows=max_sorted_rows
    )
    assert_same_rows(collect_rows(quantiles), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(7).sample(range(1_500), 1_500)
    star = range(2_000, 2_500)
    cycle = [3_000, 3_001, 3_002]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairwise(cycle * 2),
        (4_000, 4_000),
    ]
    components = connected_components(
        create_literal_df(spark, edges, "a int, b int"), "a", "b"
    )
    actual = (
        components.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == [sorted(chain), list(star), cycle]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_and_reduces_skew(spark, how):
    fact_df = spark.range(0, 9_000, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "id * 2 AS doubled")
    hot_keys = joins.HotKeys.find(fact_df, "key")
    joined_df = hot_keys.join(fact_df, lookup_df, how)
    assert len(hot_keys.salts_by_hash) == 2
    assert_same_rows(
        collect_rows(joined_df), collect_rows(fact_df.join(lookup_df, "key", how))
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2_500
    )


@pytest.mark.parametrize(
    ("job", "plain_version"),
    [
        (reports.review_score_by_category, reports_sql.REVIEW_SCORE_BY_CATEGORY),
        (analytics.seller_scorecard, analytics_sql.SELLER_SCORECARD),
        (networks.product_pagerank, networks_sql.PRODUCT_PAGERANK),
        (networks.propagate_categories, by_hand.propagated_categories),
        (networks.link_customer_identities, by_hand.linked_customers),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_salting_preserves_job_results(spark, odd_dir, monkeypatch, job, plain_version):
    # With this many partitions, only a few rows are needed to reach the hot-key threshold.
    monkeypatch.setattr(joins, "shuffle_partitions", lambda spark: 100)
    data = odd_data.read_folder(odd_dir)
    expected = (
        plain_version(data)
        if callable(plain_version)
        else fetch_sql_rows(odd_dir, plain_version)
    )
    assert_same_rows(collect_rows(job(spark, odd_dir)), expected)
