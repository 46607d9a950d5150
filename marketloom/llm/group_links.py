"""Build edges that connect matching members within groups, without enumerating all pairs.

A group that fits in one block is compared in a single task, which emits a spanning forest. A larger group is split
into blocks, and a small sample of pivot members is replicated to each. All members connected to the hub, the
highest-degree pivot, are in the same component and need no further comparison with each other. Only the remaining
members, flagged as ``stray``, are then compared against every block. A huge group of duplicates therefore takes
linear time, and connectivity is preserved.

When most members are strays, as with pages that only share a template, a vertex cover can be compared instead: a
set that includes at least one member of every matching pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import rebatch_by_group
from marketloom.llm.corpus import materialize_lookup_table
from marketloom.sources.scratch import scratch_table

# Takes payloads and a count n, and returns a boolean match matrix of the first n payloads against all payloads.
MatchFunction = Callable[[pa.Array, int], np.ndarray]
# Filters a DataFrame of nodes to a vertex cover, keeping at least one node of every matching pair.
CandidateFilter = Callable[[DataFrame], DataFrame]

PANELS_PER_BLOCK = 8
# Up to this many blocks of strays are compared directly, without searching for a smaller vertex cover.
FEW_STRAY_BLOCKS = 4
TILE = ["group", "block", "stray_block"]


def _find_component_roots(matches: np.ndarray) -> np.ndarray:
    """Return the lowest index in each member's connected component."""
    n_compared, size = matches.shape
    adjacency = np.zeros((size, size), bool)
    adjacency[:n_compared] = matches
    adjacency[:, :n_compared] = matches.T
    roots = np.arange(size)
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _link_tiles(
    batches: Iterable[pa.RecordBatch], relation: MatchFunction, all_pairs: bool
) -> Iterator[pa.RecordBatch]:
    """Link each tile's members to their component roots. Leading rows are pivots if ``all_pairs``, otherwise strays."""
    for members, tile_offsets in rebatch_by_group(batches, TILE):
        payloads = members["payload"]
        nodes = members["node"].to_numpy()
        is_leading = members["leading"].to_numpy(zero_copy_only=False)
        roots = np.empty_like(nodes)
        is_stray = (members["n_blocks"].to_numpy() > 1) & all_pairs
        for start, end in pairwise(tile_offsets.tolist()):
            n_leading = np.count_nonzero(is_leading[start:end])
            matches = relation(
                payloads.slice(start, end - start),
                end - start if all_pairs else n_leading,
            )
            roots[start:end] = nodes[start + _find_component_roots(matches)]
            if all_pairs and n_leading:
                hub = start + matches[:n_leading, :n_leading].sum(axis=1).argmax()
                is_stray[start:end] = roots[start:end] != roots[hub]
        result = members.select(["group", "node", "load", "n_blocks"]).append_column(
            "root", pa.array(roots)
        )
        yield result.append_column("stray", pa.array(is_stray)).filter(
            is_stray | (roots != nodes)
        )


def _strays_or_cover(
    members: DataFrame, strays: DataFrame, cover: CandidateFilter
) -> DataFrame:
    """Return each group's strays or its vertex cover, whichever is cheaper to compare against all its blocks."""

    def sum_load_by_group(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("group").agg(F.sum("load").alias(alias))

    expensive_groups = sum_load_by_group(strays, "stray_load").filter(
        F.col("stray_load") > FEW_STRAY_BLOCKS
    )
    if expensive_groups.isEmpty():
        return strays
    candidates = members.join(
        materialize_lookup_table(expensive_groups), "group", "left_semi"
    )
    cover_members = scratch_table(
        candidates.join(
            cover(candidates.select("node").distinct()), "node", "left_semi"
        )
    )
    group_loads = expensive_groups.join(
        sum_load_by_group(cover_members, "cover_load"), "group", "left"
    )
    cover_groups = materialize_lookup_table(
        group_loads.filter("coalesce(cover_load, 0) < stray_load")
    )
    return strays.join(cover_groups, "group", "left_anti").unionByName(
        cover_members.join(cover_groups, "group", "left_semi")
    )


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    relation: MatchFunction,
    cover: CandidateFilter | None = None,
) -> DataFrame:
    """Return edges ``one, other`` with the same connected components as all matching pairs within groups.

    ``members`` has columns ``group, node, load, n_blocks``: ``load`` is the fraction of a block the member occupies,
    and ``n_blocks`` is its group's total load, rounded up. ``payloads`` has columns ``node, payload``. Both are read
    twice if there are strays. ``relation`` must be symmetric.
    """

    def compute_links(tiles: DataFrame, all_pairs: bool) -> DataFrame:
        return (
            tiles.join(payloads, "node")
            .repartition(*TILE)
            .sortWithinPartitions(*TILE, F.desc("leading"), "node")
            .mapInArrow(
                partial(_link_tiles, relation=relation, all_pairs=all_pairs),
                "group long, node long, load double, n_blocks long, root long, stray boolean",
            )
        )

    block_expr = "pmod(xxhash64(node), n_blocks)"
    all_blocks_expr = "sequence(0, n_blocks - 1)"
    is_pivot = F.expr(
        f"n_blocks > 1 AND pmod(xxhash64(node, 1), n_blocks * {PANELS_PER_BLOCK}) = 0"
    )
    blocks = members.withColumn("leading", is_pivot).selectExpr(
        "*",
        f"explode(if(leading, {all_blocks_expr}, array({block_expr}))) AS block",
        "0 AS stray_block",
    )
    links = scratch_table(compute_links(blocks, all_pairs=True))

    strays = links.filter("stray").drop("root", "stray")
    if not strays.isEmpty():
        strays = scratch_table(strays.distinct())
        strays = _strays_or_cover(members, strays, cover) if cover else strays
        stray_block_counts = materialize_lookup_table(
            strays.groupBy("group").agg(F.expr("ceil(sum(load)) AS n_stray_blocks"))
        )
        stray_block_expr = "pmod(hash(node), n_stray_blocks)"
        replicated_strays = strays.join(stray_block_counts, "group").selectExpr(
            "*",
            "true AS leading",
            f"explode({all_blocks_expr}) AS block",
            f"{stray_block_expr} AS stray_block",
        )
        replicated_members = members.join(stray_block_counts, "group").selectExpr(
            "*",
            "false AS leading",
            f"{block_expr} AS block",
            "explode(sequence(0, n_stray_blocks - 1)) AS stray_block",
        )
        links = links.unionByName(
            compute_links(
                replicated_strays.unionByName(replicated_members), all_pairs=False
            )
        )
    return links.filter("node <> root").selectExpr("node AS one", "root AS other")
