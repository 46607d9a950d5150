"""Market basket analysis. A basket is the set of distinct products in one order.

A basket of n products generates O(n^2) pairs, and a single basket may contain much of the catalogue.
Every order is counted regardless of size, but a product's largest baskets are never expanded into
pairs: they are only probed for the candidate pairs generated from its smaller baskets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.scaling.joins import salted_join
from marketloom.sources.scratch import scratch_table
from marketloom.sources.tables import Tables

# Only baskets up to this size are expanded unconditionally, which bounds the number of pairs per member.
MAX_SMALL_BASKET = 32
# The remaining members of a larger basket are joined in tiles of approximately this many products.
TILE_PRODUCTS = 512

_MEMBER = ["order_id", "product_id"]


def get_basket_members(tables: Tables) -> DataFrame:
    """Return the distinct ``order_id, product_id`` pairs, ignoring quantity."""
    return tables.items.select(*_MEMBER).distinct()


@dataclass(frozen=True)
class Baskets:
    """Materialised basket ``members``, plus the ``size`` of each basket too large for full pair expansion."""

    members: DataFrame
    large: DataFrame

    @classmethod
    def of(cls, tables: Tables, max_small_basket: int = MAX_SMALL_BASKET) -> Baskets:
        members_df = scratch_table(get_basket_members(tables))
        sizes_df = members_df.groupBy("order_id").agg(F.count("*").alias("size"))
        return cls(
            members_df, scratch_table(sizes_df.filter(F.col("size") > max_small_basket))
        )

    def sized_members(self) -> DataFrame:
        """Return all members with their basket's ``size``, which is null for small baskets."""
        return self.members.join(self.large, "order_id", "left")

    def large_members(self) -> DataFrame:
        """Return the members of large baskets with their basket's ``size``."""
        return self.members.join(self.large, "order_id")

    def largest_per_product(self, n: int) -> DataFrame:
        """Return each product's top ``n`` large baskets by size as ``product_id, orders``."""
        size_window = Window.partitionBy("product_id").orderBy(
            F.desc("size"), "order_id"
        )
        return (
            self.large_members()
            .withColumn("rank", F.row_number().over(size_window))
            .filter(F.col("rank") <= n)
            .groupBy("product_id")
            .agg(F.collect_list("order_id").alias("orders"))
        )


def _join_on_basket(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join two sets of members on basket, salting large baskets into tiles. Drops ``order_id, size``."""
    n_tiles_sql = f"coalesce(size DIV {TILE_PRODUCTS}, 0) + 1"
    replicated_df = left_df.withColumn(
        "tile", F.expr(f"explode(sequence(0, {n_tiles_sql} - 1))")
    )
    salted_df = right_df.withColumn("tile", F.expr(f"pmod(hash(*), {n_tiles_sql})"))
    return (
        replicated_df.drop("size")
        .join(salted_df.drop("size"), ["order_id", "tile"])
        .drop("order_id", "tile")
    )


def _count_shared_orders(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return ``product_a, product_b, n_both`` for pairs that co-occur in at least ``min_orders`` baskets.

    Uses prefix filtering: a qualifying pair's smallest shared basket cannot be among either product's
    ``min_orders - 1`` largest. Those baskets can therefore be excluded from candidate generation without
    missing a pair, and are probed afterwards to complete the counts.
    """
    largest_baskets_df = scratch_table(baskets.largest_per_product(min_orders - 1))
    excluded_df = largest_baskets_df.selectExpr(
        "explode(orders) AS order_id", "product_id"
    )
    prefix_df = baskets.sized_members().join(excluded_df, _MEMBER, "left_anti")
    candidates_df = (
        _join_on_basket(
            *(
                prefix_df.withColumnRenamed("product_id", name)
                for name in ("product_a", "product_b")
            )
        )
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("n_expanded"))
        .join(largest_baskets_df.toDF("product_a", "aside_a"), "product_a", "left")
        .join(largest_baskets_df.toDF("product_b", "aside_b"), "product_b", "left")
        .withColumn(
            "aside",
            F.expr(
                "array_union(coalesce(aside_a, array()), coalesce(aside_b, array()))"
            ),
        )
        .filter(f"n_expanded + size(aside) >= {min_orders}")
        .withColumn("order_id", F.explode_outer("aside"))
        .withColumn(
            "product_id",
            F.expr("if(array_contains(aside_a, order_id), product_b, product_a)"),
        )
    )
    return (
        candidates_df.join(baskets.large_members(), _MEMBER, "left")
        .groupBy("product_a", "product_b")
        .agg(F.expr("max(n_expanded) + count(size) AS n_both"))
        .filter(f"n_both >= {min_orders}")
    )


def products_bought_together(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders.

    Returns ``product_a, product_b, n_both, n_a, n_b, lift``. Lift is the ratio of observed co-occurrences
    to the number expected if the products were bought independently.
    """
    if min_orders < 1:
        raise ValueError(f"min_orders must be at least 1: {min_orders}")
    # Materialise so that adaptive query execution can split partitions skewed by best-selling products.
    orders_per_product_df = scratch_table(baskets.members.groupBy("product_id").count())
    n_orders = baskets.members.agg(F.count_distinct("order_id")).scalar()
    return (
        _count_shared_orders(baskets, min_orders)
        .join(orders_per_product_df.toDF("product_a", "n_a"), "product_a")
        .join(orders_per_product_df.toDF("product_b", "n_b"), "product_b")
        .select("product_a", "product_b", "n_both", "n_a", "n_b")
        .withColumn(
            "lift", F.expr("double(n_both)") * n_orders / F.expr("double(n_a) * n_b")
        )
    )


def _build_equivalence_classes(baskets: Baskets) -> DataFrame:
    """Return ``product_id, class_id, anchor, anchor_size`` for the products in large baskets.

    Products that appear in exactly the same large baskets form an equivalence class, identified by a
    128-bit digest of those baskets. The largest of those baskets is the class's anchor.
    """
    digest_sql = "concat(hex(bit_xor(xxhash64(1, order_id))), '-', hex(bit_xor(xxhash64(2, order_id))))"
    return (
        baskets.large_members()
        .groupBy("product_id")
        .agg(
            F.expr(f"{digest_sql} AS class_id"),
            F.expr("max(struct(size, order_id)) AS largest"),
        )
        .selectExpr(
            "product_id",
            "class_id",
            "largest.order_id AS anchor",
            "largest.size AS anchor_size",
        )
    )


def neighbour_counts(baskets: Baskets) -> DataFrame:
    """Return ``product_id, n_neighbours`` for products that share a basket with another product.

    The count sums three disjoint sets: the other products in the anchor basket, which is never expanded
    into pairs; whole equivalence classes from the product's other large baskets; and individual
    products from its small baskets.
    """
    classes_df = scratch_table(_build_equivalence_classes(baskets))
    basket_classes_df = scratch_table(
        baskets.large_members()
        .join(classes_df, "product_id")
        .groupBy("order_id", "size", "class_id", "anchor")
        .agg(F.count("*").alias("n_products"))
    )
    anchor_classes_df = basket_classes_df.selectExpr(
        "order_id AS anchor", "class_id AS partner_class"
    )
    class_pairs_df = scratch_table(
        _join_on_basket(
            basket_classes_df.filter("order_id <> anchor").drop("n_products"),
            basket_classes_df.selectExpr(
                "order_id", "size", "class_id AS partner_class", "n_products"
            ),
        )
        .distinct()
        .join(anchor_classes_df, anchor_classes_df.columns, "left_anti")
    )
    non_anchor_counts_df = class_pairs_df.groupBy("class_id").agg(
        F.sum("n_products").alias("n_beyond")
    )
    large_counts_df = salted_join(
        classes_df, non_anchor_counts_df, "class_id", "left"
    ).selectExpr("product_id", "anchor_size - 1 + coalesce(n_beyond, 0) AS n")

    small_members_df = baskets.sized_members().filter("size IS NULL")
    small_counts_df = (
        _join_on_basket(
            small_members_df,
            small_members_df.withColumnRenamed("product_id", "partner_id"),
        )
        .filter("product_id < partner_id")
        .distinct()
        .join(classes_df, "product_id", "left")
        .join(
            classes_df.selectExpr(
                "product_id AS partner_id", "class_id AS partner_class"
            ),
            "partner_id",
            "left",
        )
        .join(anchor_classes_df, anchor_classes_df.columns, "left_anti")
        .join(class_pairs_df, ["class_id", "partner_class"], "left_anti")
        .selectExpr("explode(array(product_id, partner_id))", "1L AS n")
    )
    return (
        large_counts_df.union(small_counts_df)
        .groupBy("product_id")
        .agg(F.sum("n").alias("n_neighbours"))
    )
