"""Community detection by label propagation on a bipartite graph, such as buyers and products.

Based on Barber and Clark, "Detecting network communities by propagating labels under constraints" (2009). Updates
alternate between the two node sets, and each node joins the community where its edge weight most exceeds the expected
weight. Each step makes one pass over all edges, and the number of communities is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.sources.scratch import checkpoint


def aggregate_edge_weights(
    edges_df: DataFrame, communities_df: DataFrame, node_col: str
) -> DataFrame:
    """Sum each node's edge weights by neighbor community, returning ``<node_col>, group, weight, share``.

    ``edges_df`` has both endpoints, a ``weight`` and the node's total weight as ``<node_col>_weight``.
    ``communities_df`` has the neighbor (its first column, used as the join key) and the neighbor's ``group``.
    """
    return checkpoint(
        edges_df.join(communities_df, communities_df.columns[0])
        .groupBy(node_col, "group")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr(f"sum(weight) / max({node_col}_weight) AS share"),
        )
    )


def assign_communities(edge_weights_df: DataFrame, node_col: str) -> DataFrame:
    """Assign each node the ``group`` whose share of the node's edge weight most exceeds its global share."""
    total_weight = edge_weights_df.agg(F.sum("weight")).scalar()
    community_weights_df = checkpoint(
        edge_weights_df.groupBy("group").agg(F.sum("weight").alias("group_weight"))
    )
    shortfall = (F.col("group_weight") / total_weight - F.col("share")).alias(
        "shortfall"
    )
    return checkpoint(
        edge_weights_df.join(community_weights_df, "group")
        .select(node_col, F.struct(shortfall, "group").alias("choice"))
        .groupBy(node_col)
        .agg(F.min("choice")["group"].alias("group"))
    )
