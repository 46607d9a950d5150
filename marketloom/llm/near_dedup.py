"""Detect near-duplicates using MinHash signatures, a multi-index Hamming join and exact Jaccard verification.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Cluster representatives with similar signatures into candidate groups using the Hamming join.
3. Co-locate each candidate group's texts once, and link the pairs that meet the similarity threshold.
4. Compute the connected components of those links to get the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import mix64, sizes_to_offsets, segment_sums
from marketloom.llm.components import find_connected_components
from marketloom.llm.corpus import (
    as_doc_id,
    select_texts,
    materialize_lookup_table,
    exclude_ids,
)
from marketloom.llm.group_links import link_within_groups
from marketloom.llm.hamming_join import MultiIndex, hamming_links
from marketloom.llm.texts import Texts, iter_chunks
from marketloom.sources.scratch import scratch_table

BLOCK_TEXTS, BLOCK_BYTES = 512, 1 << 21
MATRIX_CELLS = 1 << 22
SET_HASH = ["high", "low"]


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts and the size of each set."""
    shingle_sets = Texts.of(texts).lower().words().shingle_sets(width)
    return np.concatenate(shingle_sets), np.array(
        [len(shingles) for shingles in shingle_sets]
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], width: int, index: MultiIndex
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, sizes = _shingle_sets(chunk["text"], width)
        offsets = sizes_to_offsets(sizes)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_shingles": sizes,
                "high": segment_sums(shingles, offsets).view(np.int64),
                "low": segment_sums(mix64(shingles), offsets).view(np.int64),
                "signature": index.sign(shingles, offsets),
            }
        )


def _check_jaccard_similarity(
    texts: pa.Array, n_compared: int, width: int, threshold: Fraction
) -> np.ndarray:
    """Test the first ``n_compared`` texts against all texts for an exact Jaccard similarity of at least ``threshold``.

    Intersection sizes are computed as products of the incidence matrix of shingles that occur in multiple texts.
    """
    shingles, sizes = _shingle_sets(texts, width)
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = np.cumsum(counts > 1)[shingle_ids[is_shared]] - 1
    n_columns = np.count_nonzero(counts > 1)
    chunk_size = 1 + MATRIX_CELLS // len(sizes)
    intersections = np.zeros((n_compared, len(sizes)), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence[:n_compared] @ incidence.T).astype(np.int64)
    return threshold.denominator * intersections >= threshold.numerator * (
        sizes[:n_compared, None] + sizes - intersections
    )


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, sizes = _shingle_sets(chunk["text"], width)
        yield pa.record_batch(
            {
                "id": np.repeat(chunk["id"].to_numpy(), sizes),
                "shingle": shingles.view(np.int64),
            }
        )


def _filter_by_shared_shingles(
    nodes: DataFrame,
    texts: DataFrame,
    sizes: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Filter out nodes with too many shingles that appear in no other input node.

    For two sets with Jaccard similarity t, at most a fraction (1 - t) / (1 + t) of the smaller set is unique to it,
    so the remaining nodes form a vertex cover of the similarity graph. IDs with multiple texts are always kept.
    """
    unshared_counts_df = (
        texts.join(materialize_lookup_table(nodes.toDF("id")), "id")
        .mapInArrow(partial(_explode_shingles, width=width), "id long, shingle long")
        .groupBy("shingle")
        .agg(F.count("*").alias("n_owners"), F.max("id").alias("id"))
        .filter("n_owners = 1")
        .groupBy("id")
        .agg(F.count("*").alias("n_private"))
    )
    max_unshared_ratio = (1 - threshold) / (1 + threshold)
    doc_sizes_df = sizes.groupBy("id").agg(
        F.count("*").alias("n_texts"), F.max("n_shingles").alias("size")
    )
    prune_condition = f"n_texts = 1 AND n_private * {max_unshared_ratio.denominator} > size * {max_unshared_ratio.numerator}"
    return nodes.join(
        unshared_counts_df.join(doc_sizes_df, "id")
        .filter(prune_condition)
        .selectExpr("id AS node"),
        "node",
        "left_anti",
    )


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    max_false_negative_rate: float = 2e-7,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row, marking the smallest ID per group as kept.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard similarity of
    their full shingle sets is at least ``threshold``, and each connected component is a group. There are no false
    positive links. The signature join misses a pair exactly at the threshold with probability at most
    ``max_false_negative_rate``, and misses more similar pairs far less often.

    A text shorter than a shingle counts as one shingle. Texts that are null or have no words never match. A null
    ID sorts before all others. Rows with the same ID are treated as one document with the links of all its texts,
    and each still gets an output row. Empty input returns no rows.
    """
    texts_df = select_texts(docs)
    index = MultiIndex.for_similarity(threshold, max_false_negative_rate)
    signatures_df = scratch_table(
        texts_df.mapInArrow(
            partial(_compute_signatures, width=shingle_words, index=index),
            "id long, n_shingles long, high long, low long, signature array<long>",
        )
    )
    representatives_df = scratch_table(
        signatures_df.filter("n_shingles > 0")
        .groupBy(*SET_HASH)
        .agg(
            F.min("id").alias("node"),
            F.first("signature").alias("signature"),
            F.count("*").alias("count"),
        )
    )
    duplicate_sets_df = materialize_lookup_table(
        representatives_df.filter("count > 1").select(*SET_HASH, "node")
    )
    exact_links_df = (
        signatures_df.join(duplicate_sets_df, SET_HASH)
        .filter("id <> node")
        .selectExpr("id AS one", "node AS other")
    )

    similarity_kwargs = {
        "width": shingle_words,
        "threshold": Fraction(threshold).limit_denominator(),
    }
    find_vertex_cover = partial(
        _filter_by_shared_shingles,
        texts=texts_df,
        sizes=signatures_df,
        **similarity_kwargs,
    )
    candidate_groups_df = find_connected_components(
        hamming_links(
            representatives_df.select("node", "signature"), index, find_vertex_cover
        )
    )
    candidates_df = scratch_table(
        texts_df.toDF("node", "payload")
        .join(
            materialize_lookup_table(candidate_groups_df.toDF("node", "group")), "node"
        )
        .withColumn(
            "load",
            F.expr(
                f"least(0.5, greatest(1 / {BLOCK_TEXTS}, octet_length(payload) / {BLOCK_BYTES}))"
            ),
        )
    )
    block_counts_df = materialize_lookup_table(
        candidates_df.groupBy("group").agg(F.expr("ceil(sum(load)) AS n_blocks"))
    )
    verified_links_df = link_within_groups(
        candidates_df.drop("payload").join(block_counts_df, "group"),
        candidates_df.select("node", "payload"),
        partial(_check_jaccard_similarity, **similarity_kwargs),
        find_vertex_cover,
    )
    components_df = materialize_lookup_table(
        find_connected_components(verified_links_df.unionByName(exact_links_df)).toDF(
            "id", "component"
        )
    )
    component = F.coalesce("component", "id")
    return signatures_df.join(components_df, "id", "left").select(
        as_doc_id("id"),
        "n_shingles",
        as_doc_id(component, "component_id"),
        (component == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Drop near-duplicate documents, returning the rows that ``near_duplicate_groups`` marks as kept."""
    return exclude_ids(
        docs, near_duplicate_groups(docs, threshold, shingle_words).filter("NOT kept")
    )
