"""Iterative jobs on the co-purchase graph, where two products are linked by the orders they share.

The graph's edges are never materialized. Messages pass from products to baskets and back, which
costs one row per product in a basket rather than one per pair.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketloom.frames import run_with_row_count, run_concurrently, side_by_side
from marketloom.operators.baskets import Baskets, get_basket_members, neighbour_counts
from marketloom.scaling.joins import HotKeys
from marketloom.sources.scratch import checkpoint, create_scratch_folder, scratch_table
from marketloom.sources.stored_table import StoredTable
from marketloom.sources.tables import Tables

ITERATIONS_PER_CHECKPOINT = 5


def _assign_numeric_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add numeric ids, materialized to keep them stable. They sort, hash and shuffle far faster than strings."""
    return scratch_table(df.withColumn(id_column, F.monotonically_increasing_id()))


def _compute_basket_gains(members: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``basket, product, gain, n_partners``; a product receives ``gain`` times its basket's total.

    A basket's total includes the product's own contribution. A synthetic basket per product, with a
    negative gain, cancels it out, so that each iteration reads the previous one only once.
    """
    partner_counts = (
        members.groupBy("order_id")
        .agg(F.expr("count(*) - 1 AS n_partners"))
        .filter("n_partners > 0")
    )
    with_partners = members.join(
        _assign_numeric_ids(partner_counts, "basket"), "order_id"
    )
    with_ids = HotKeys.find(members, "product_id").join(with_partners, products)
    gains = checkpoint(
        with_ids.selectExpr("basket", "product", "1L AS gain", "n_partners")
    )
    self_loop_offsets = (
        gains.groupBy("product")
        .count()
        .selectExpr("-1 - product", "product", "-count", "0L")
    )
    return gains.union(self_loop_offsets)


def _compute_pagerank_scores(
    members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``product_id, score`` for every product."""
    products, n_products = run_with_row_count(
        members.select("product_id").distinct(),
        lambda ids: _assign_numeric_ids(ids, "product"),
    )
    gains, n_connected = run_with_row_count(
        _compute_basket_gains(members, products), scratch_table, where="gain < 0"
    )
    hot_keys = run_concurrently(
        members.sparkSession,
        lambda key: HotKeys.find(gains, key),
        ["product", "basket"],
    )

    # All isolated products have the same score, so track it as a single scalar.
    uniform_score = isolated_score = 1 / max(n_products, 1)
    total_weight = F.sum("n_partners").alias("total_weight")
    sent = F.expr("sum(score / total_weight) AS total")
    received = F.expr("sum(gain * total)") * damping
    scores = gains.groupBy("product").agg(
        total_weight, F.lit(uniform_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        isolated_score = (
            1 - damping + damping * (n_products - n_connected) * isolated_score
        ) * uniform_score
        basket_totals = (
            hot_keys["product"].join(gains, scores).groupBy("basket").agg(sent)
        )
        contributions = hot_keys["basket"].join(gains, basket_totals)
        scores = contributions.groupBy("product").agg(
            total_weight, (received + isolated_score).alias("score")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return (
        products.join(scores, "product", "left")
        .select("product_id", "score")
        .fillna({"score": isolated_score})
    )


def product_pagerank(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations and return ``product_id, score, n_neighbours``.

    Scores of isolated products (dangling nodes) are redistributed over all products, so the scores sum to 1.
    """
    scores, neighbours = side_by_side(
        baskets.members.sparkSession,
        lambda: _compute_pagerank_scores(baskets.members, iterations, damping),
        lambda: checkpoint(neighbour_counts(baskets)),
    )
    return scores.join(neighbours, "product_id", "left").fillna({"n_neighbours": 0})


def _assign_majority_category(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Return ``product_id, category`` by majority vote of each unlabelled product's labelled neighbours."""
    votes = labelled.groupBy("order_id", "category").agg(F.count("*").alias("weight"))
    return (
        unlabelled.join(votes, "order_id")
        .groupBy("product_id", "category")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("product_id")
        .agg(F.expr("min(struct(-weight, category)).category AS category"))
    )


def propagate_categories(tables: Tables) -> DataFrame:
    """Return ``product_id, suggested_category, round_no`` for each product without a category.

    Labels propagate one hop per step until a step labels nothing; ``round_no`` is the step that
    labelled the product, or null if none did. Only labels from the previous step need to vote: older
    ones have already propagated to all their neighbours.
    """
    spark = tables.spark
    categories = tables.products.selectExpr(
        "product_id", "product_category_name AS category"
    )
    members = scratch_table(get_basket_members(tables).join(categories, "product_id"))
    hot_products = HotKeys.find(members.filter("category IS NULL"), "product_id")
    step_results = StoredTable(
        spark,
        create_scratch_folder(spark),
        "order_id string, product_id string, category string, step int",
    )
    for step in count(1):
        unlabelled = members.filter("category IS NULL").select("order_id", "product_id")
        new_labels = _assign_majority_category(
            members.filter("category IS NOT NULL"), unlabelled
        )
        progress = Observation()
        step_results.append(
            hot_products.join(unlabelled, new_labels, "left")
            .withColumn("step", F.lit(step))
            .observe(
                progress,
                F.expr("count(category) AS n_labelled"),
                F.expr("count(*) AS n_members"),
            ),
            batch=str(step),
        )
        if progress.get["n_labelled"] in (0, progress.get["n_members"]):
            break
        members = step_results.read_batches([str(step)])
    suggestions = (
        step_results.read()
        .filter("category IS NOT NULL")
        .selectExpr("product_id", "category AS suggested_category", "step AS round_no")
        .distinct()
    )
    return (
        categories.filter("category IS NULL")
        .select("product_id")
        .join(suggestions, "product_id", "left")
    )
