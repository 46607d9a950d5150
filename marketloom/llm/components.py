"""Connected components of a graph of integer ids, each labelled with its smallest node id."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.corpus import materialize_lookup_table
from marketloom.scaling.components import connected_components
from marketloom.sources.scratch import scratch_table

LINKS_PER_TASK = 1_000_000


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    edge_arrays = [
        np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in the edge list ``one, other``.

    Edges are split into partitions of bounded size and contracted locally. Components that span partitions are
    then merged by distributed contraction.
    """
    links = scratch_table(links.distinct())
    n_partitions = 1 + links.count() // LINKS_PER_TASK
    local_components = links.repartition(n_partitions).mapInArrow(
        _contract_to_stars, "node long, component long"
    )
    if n_partitions == 1:
        return local_components
    components = scratch_table(
        connected_components(local_components, "node", "component")
    )
    min_nodes = materialize_lookup_table(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return components.join(min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )
