"""Tests for co-purchase networks and customer linking against brute-force pairwise implementations."""

from __future__ import annotations

import math
import random

import pytest

from marketloom import Tables, model
from marketloom.operators import baskets, product_network
from marketloom.plans import networks, networks_sql
from tests import by_hand, odd_data
from tests.builders import make_tables
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

DATA_DIR_FIXTURES = ["sample_dir", "odd_dir", "empty_dir"]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_linked_customers(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    expected = by_hand.linked_customers(odd_data.read_folder(data_dir))
    assert_same_rows(
        collect_rows(networks.link_customer_identities(spark, data_dir)), expected
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_propagated_categories(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    expected = by_hand.propagated_categories(odd_data.read_folder(data_dir))
    assert_same_rows(
        collect_rows(networks.propagate_categories(spark, data_dir)), expected
    )


def test_labels_propagate_from_both_chain_ends_and_stop_at_unknown_products(spark):
    edges = [
        "left a",
        "a b",
        "b c",
        "c d",
        "d e",
        "e right",
        "right ghost",
        "ghost far",
    ]
    tables = make_tables(
        spark,
        {
            model.PRODUCTS: ["left,zinc", "right,Zinc", *"abcde", "far"],
            model.ITEMS: [
                f"{edge},{item_id},{product},s"
                for edge in edges
                for item_id, product in enumerate(edge.split())
            ],
        },
    )
    assert_same_rows(
        collect_rows(product_network.propagate_categories(tables)),
        [
            ("a", "zinc", 1),
            ("b", "zinc", 2),
            ("c", "Zinc", 3),
            ("d", "Zinc", 2),
            ("e", "Zinc", 1),
            ("far", None, None),
        ],
    )


@pytest.fixture(scope="module")
def overlapping_dir(tmp_path_factory) -> str:
    """Write overlapping baskets ranging from one product to most of the catalogue, including duplicates."""
    rng = random.Random(8)
    basket_products = [
        rng.sample(range(120), size)
        for size in [100, 90, 80, 40, 40, 35, *rng.choices(range(1, 12), k=150)]
    ]
    items = [
        {
            "order_id": f"o{order}",
            "order_item_id": product,
            "product_id": f"p{product}",
            "seller_id": "s",
        }
        for order, products in enumerate(
            [
                *basket_products,
                basket_products[0],
                basket_products[4],
                [500],
                [501, 502],
            ]
        )
        for product in products
    ]
    return odd_data.write_folder(
        tmp_path_factory.mktemp("baskets"), {"order_items": items}
    )


@pytest.mark.parametrize("max_small_basket", [1, 6, 50])
def test_pair_and_neighbour_counts_are_exact_for_large_baskets(
    spark, overlapping_dir, monkeypatch, max_small_basket
):
    monkeypatch.setattr(baskets, "TILE_PRODUCTS", 16)
    order_baskets = baskets.Baskets.of(
        Tables.from_parquet(spark, overlapping_dir), max_small_basket
    )
    assert_same_rows(
        collect_rows(baskets.products_bought_together(order_baskets)),
        fetch_sql_rows(overlapping_dir, networks_sql.PRODUCTS_BOUGHT_TOGETHER),
    )
    expected = [
        (product, n)
        for product, _, n in fetch_sql_rows(
            overlapping_dir, networks_sql.PRODUCT_PAGERANK
        )
        if n
    ]
    assert_same_rows(collect_rows(baskets.neighbour_counts(order_baskets)), expected)


def test_large_orders_are_not_exploded_into_all_pairs(spark):
    n_products = 60_000
    items = spark.range(n_products).selectExpr(
        "explode(array('huge', if(id > 0, 'nearly as huge', 'own'), string(id DIV 2))) AS order_id",
        "format_string('%05d', id) AS product_id",
    )
    order_baskets = baskets.Baskets.of(Tables(spark, lambda table: items))
    assert (
        baskets.products_bought_together(order_baskets).count() == n_products // 2 - 1
    )
    ranks = product_network.product_pagerank(order_baskets, iterations=2)
    total_score, min_degree, max_degree = ranks.selectExpr(
        "sum(score)", "min(n_neighbours)", "max(n_neighbours)"
    ).first()
    assert math.isclose(total_score, 1)
    assert min_degree == max_degree == n_products - 1
