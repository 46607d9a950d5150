"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
merges every node into the member of its neighbourhood with the lowest hash and drops the resulting
self-loops. The hash is reseeded each iteration, so the graph shrinks by a constant factor regardless of
topology: a chain of a million edges takes about twenty iterations, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.frames import run_with_row_count
from marketloom.sources.scratch import checkpoint, scratch_table


def _normalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.selectExpr(
        f"least({src_col}, {dst_col}) AS one",
        f"greatest({src_col}, {dst_col}) AS other",
    )
    return canonical_edges.filter("one <> other").distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    neighbourhoods = edges.selectExpr(
        "stack(4, one, one, one, other, other, one, other, other) AS (node, member)"
    )
    return neighbourhoods.groupBy("node").agg(
        F.expr(f"min(struct(xxhash64({seed}, member), member)).member AS leader")
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, component`` for every non-isolated node. Each component is identified by one of its nodes."""
    remaining_edges, n_edges = run_with_row_count(
        _normalise_edges(edges, src_col, dst_col), checkpoint
    )
    leader_mappings = []
    while n_edges:
        leaders = scratch_table(
            _select_leaders(remaining_edges, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        contracted = remaining_edges.join(
            leaders.toDF("one", "one_leader"), "one"
        ).join(leaders.toDF("other", "other_leader"), "other")
        remaining_edges, n_edges = run_with_row_count(
            _normalise_edges(contracted, "one_leader", "other_leader"), checkpoint
        )

    # Propagate component IDs from the last iteration to the first, so that the small tables are joined first.
    components = remaining_edges.toDF("node", "component").limit(0)
    for leaders in reversed(leader_mappings):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return components
