"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item inside a long document has near-zero Jaccard similarity with it. Following Zhu, Nargesian, Pu and
Miller, "LSH Ensemble" (VLDB 2016), items are therefore partitioned by size, so that within a partition containment
implies a known MinHash collision probability. Partition bounds are shingle counts in powers of two. For the
partition with lower bound q, a document is split into windows of at most 4 q shingles, each with its own signature.

If a document contains a fraction t of an item's shingles, in any positions, then under one permutation the item's
minimum shingle is in the document with probability t, and is the minimum of its window with probability above 1/5.
This determines the number of permutations. Every candidate is verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketloom.frames import create_literal_df, union_all
from marketloom.llm.arrays import (
    HashIndex,
    segment_indices,
    min_hashes,
    sizes_to_offsets,
    segment_sums,
    find_run_starts,
)
from marketloom.llm.corpus import (
    as_doc_id,
    broadcast_model,
    select_utf8_texts,
    coalesce_text,
    exclude_ids,
)
from marketloom.llm.texts import iter_chunks, extract_normalized_words
from marketloom.scaling.joins import null_safe_join
from marketloom.sources.scratch import scratch_table

WINDOW_RATIO = 4
INDEX_BYTES = 1 << 27
BYTES_PER_MIN_HASH = 48
MATCH_SCHEMA = "id long, item_id long, containment double"


class _SizePartition:
    """Inverted index from MinHash value to items, for items of similar size."""

    def __init__(self, min_size: int, items: np.ndarray, signatures: np.ndarray):
        self.window = WINDOW_RATIO * min_size
        order = np.argsort(signatures, axis=None)
        values = signatures.ravel()[order]
        run_starts = find_run_starts(values)
        self._index = HashIndex(values[run_starts])
        self._offsets = np.append(run_starts, len(values))
        self._items = items[order % len(items)].astype(np.int32)

    def probe(
        self, signatures: np.ndarray, documents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (document, item) pairs that share a MinHash value. ``documents`` maps each column to its document."""
        positions = self._index.find(signatures.ravel())
        hits = np.flatnonzero(positions >= 0)
        n_values = len(self._offsets)
        matched_docs, values = np.divmod(
            np.unique(documents[hits % len(documents)] * n_values + positions[hits]),
            n_values,
        )
        hit_idx, posting_idx = segment_indices(
            self._offsets[values + 1] - self._offsets[values]
        )
        return (
            matched_docs[hit_idx],
            self._items[self._offsets[values][hit_idx] + posting_idx],
        )


class ItemIndex:
    """Index of benchmark items, storing their shingle sets and size-partitioned MinHash signatures."""

    def __init__(self, texts: pa.Array, width: int, n_permutations: int):
        shingle_sets = extract_normalized_words(texts).shingle_sets(width)
        self._width = width
        self._n_permutations = n_permutations
        self._shingles = np.concatenate(shingle_sets)
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._offsets = sizes_to_offsets(self._sizes)
        items = np.flatnonzero(self._sizes)
        signatures = min_hashes(self._shingles, self._offsets[items], n_permutations)
        size_classes = np.log2(self._sizes[items]).astype(int)
        self._partitions = [
            _SizePartition(
                1 << int(size_class),
                items[size_classes == size_class],
                signatures[:, size_classes == size_class],
            )
            for size_class in np.unique(size_classes)
        ]

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (document, item) candidate pairs, sorted by document.

        Signatures of wider windows are derived from those of narrower ones.
        """
        pairs, prev_starts = [np.empty(0, np.int64)], None
        for partition in self._partitions if len(shingles) else ():
            documents, window_idx = segment_indices(
                -(-np.diff(offsets) // partition.window)
            )
            starts = offsets[documents] + window_idx * partition.window
            if prev_starts is None:
                signatures = min_hashes(shingles, starts, self._n_permutations)
            else:
                signatures = np.minimum.reduceat(
                    signatures, np.searchsorted(prev_starts, starts), axis=1
                )
            matched_docs, items = partition.probe(signatures, documents)
            pairs.append(matched_docs * len(self._sizes) + items)
            prev_starts = starts
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._sizes))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's text index, item index, and exact fraction of the item's shingles in the text."""
        shingles, offsets = extract_normalized_words(texts).shingles(self._width)
        documents, items = self._candidates(shingles, offsets)
        overlap_counts = np.zeros(len(items), np.int64)
        for start, end in pairwise([*find_run_starts(documents), len(documents)]):
            doc_shingles = shingles[
                offsets[documents[start]] : offsets[documents[start] + 1]
            ]
            sizes = self._sizes[items[start:end]]
            item_idx, shingle_idx = segment_indices(sizes)
            present = np.isin(
                self._shingles[self._offsets[items[start:end]][item_idx] + shingle_idx],
                doc_shingles,
            )
            overlap_counts[start:end] = segment_sums(
                present.astype(np.int64), sizes_to_offsets(sizes)
            )
        return documents, items, overlap_counts / self._sizes[items]


def _match_batches(
    batches: Iterable[pa.RecordBatch], block: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    item_ids, index = block.value
    for chunk in iter_chunks(batches):
        documents, items, containment = index.search(chunk["text"])
        matches = {
            "id": chunk["id"].take(documents),
            "item_id": item_ids.take(items),
            "containment": containment,
        }
        yield pa.record_batch(matches).filter(containment >= threshold)


def _item_blocks(
    benchmark: DataFrame, n_permutations: int, index_bytes: int
) -> Iterator[list[Row]]:
    """Yield benchmark items in blocks whose index size is limited to roughly ``index_bytes``."""
    items = benchmark.select(
        benchmark["item_id"].cast("long"),
        F.make_valid_utf8(coalesce_text(benchmark)).alias("text"),
    )
    block, estimated_bytes = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        estimated_bytes += 4 * len(item.text) + BYTES_PER_MIN_HASH * n_permutations
        if estimated_bytes >= index_bytes:
            yield block
            block, estimated_bytes = [], 0
    if block:
        yield block


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 5,
    max_miss_probability: float = 1e-6,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id, item_id, containment`` for each pair with a containment of at least ``threshold``.

    Containment is the fraction of an item's distinct shingles that occur in the document. ``benchmark`` has an
    integer ``item_id`` and a ``text``. Case, whitespace and punctuation are ignored, and texts are never truncated.
    A pair exactly at the threshold is missed with probability at most ``max_miss_probability``. If the index would
    exceed ``index_bytes``, the benchmark is searched in blocks, with one scan of the documents per block.

    An item shorter than one shingle only matches a text consisting of exactly its words. Texts and items that are
    null or have no words never match. Rows of both tables are processed independently, even with null or duplicate
    ids. The result is empty if either table is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a share above 0")
    spark = docs.sparkSession
    texts = select_utf8_texts(docs)
    n_permutations = math.ceil(
        math.log(max_miss_probability) / math.log1p(-threshold / (1 + WINDOW_RATIO))
    )
    match_dfs = [create_literal_df(spark, [], MATCH_SCHEMA)]
    for items in _item_blocks(benchmark, n_permutations, index_bytes):
        item_ids, item_texts = zip(*items, strict=True)
        index = ItemIndex(pa.array(item_texts), shingle_words, n_permutations)
        block = broadcast_model(spark, (pa.array(item_ids, pa.int64()), index))
        match_dfs.append(
            scratch_table(
                texts.mapInArrow(
                    partial(_match_batches, block=block, threshold=threshold),
                    MATCH_SCHEMA,
                )
            )
        )
        block.unpersist()
    return union_all(match_dfs).select(as_doc_id("id"), "item_id", "containment")


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize ``find_leaks`` output as ``doc_id, contaminated, n_items, containment, item_id`` for every row.

    ``item_id`` is the item with the highest containment, with ties broken by smallest id. Clean documents have a
    null ``item_id`` and a containment of 0. Leaks are aggregated across rows that share an id.
    """
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.expr("min(struct(-containment AS lack, item_id)) AS worst"),
    )
    return null_safe_join(
        docs.select(docs["doc_id"].cast("long")), leak_stats, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(-worst.lack, 0) AS containment",
        "worst.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Drop all rows whose id is flagged by ``find_leaks``."""
    return exclude_ids(docs, find_leaks(docs, benchmark, threshold))
