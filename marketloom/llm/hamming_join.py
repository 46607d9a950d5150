"""Multi-index Hamming join of b-bit MinHash signatures.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012), and Li and
König, "b-Bit Minwise Hashing" (WWW 2010). The distance between two signatures is the number of b-bit symbols in
which they differ. By the pigeonhole principle, signatures split into m chunks and less than m (e + 1) apart have a
chunk with at most e mismatches. Each chunk is therefore indexed once for every way to mask e of its symbols, which
guarantees that every such pair shares a bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import min_hashes, mix64
from marketloom.llm.corpus import materialize_for_shuffle_join
from marketloom.llm.group_links import CandidateFilter, link_within_groups
from marketloom.sources.scratch import scratch_table

# A chunk is packed into one 64-bit integer.
SYMBOL_BITS, CHUNK_SYMBOLS = 16, 4
MAX_CHUNKS = 63
BLOCK_SIGNATURES = 1_024
SIGNATURES_PER_TASK = 10_000


@dataclass(frozen=True)
class MultiIndex:
    """Indexing scheme for signatures of ``n_chunks`` chunks, tolerating ``chunk_errors`` mismatches in a chunk."""

    n_chunks: int
    chunk_errors: int

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_probability: float
    ) -> MultiIndex:
        """Return the most selective index that stays within ``max_miss_probability`` at this similarity."""
        for chunk_errors in range(1, CHUNK_SYMBOLS):
            for n_chunks in range(1, MAX_CHUNKS + 1):
                if (index := cls(n_chunks, chunk_errors)).miss_chance(
                    similarity
                ) <= max_miss_probability:
                    return index
        raise ValueError(
            f"no signature is long enough for a similarity of {similarity}"
        )

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * CHUNK_SYMBOLS

    @property
    def max_distance(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures beyond ``max_distance``."""
        n_symbols = self.n_symbols
        return sum(
            math.comb(n_symbols, errors)
            * (1 - similarity) ** errors
            * similarity ** (n_symbols - errors)
            for errors in range(self.max_distance + 1, n_symbols + 1)
        )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute the signature of each set of hashes as a list of chunks. Empty sets get all zeros."""
        symbols = np.zeros((len(offsets) - 1, self.n_symbols), np.uint16)
        non_empty = np.diff(offsets) > 0
        symbols[non_empty] = mix64(
            min_hashes(shingles, offsets[:-1][non_empty], self.n_symbols)
        ).T.astype(np.uint16)
        return pa.ListArray.from_arrays(
            np.arange(len(offsets)) * self.n_chunks, symbols.view(np.int64).ravel()
        )

    def in_range(self, signatures: pa.Array, n_compared: int) -> np.ndarray:
        """Return a boolean matrix of the signatures within ``max_distance`` of each of the first ``n_compared``."""
        symbols = (
            signatures.flatten()
            .to_numpy()
            .view(np.uint16)
            .reshape(-1, self.n_symbols)
            .T.copy()
        )
        distances = np.empty((n_compared, len(signatures)), np.uint8)
        batch_size = 1 + 8_192 // len(signatures)
        for start in range(0, n_compared, batch_size):
            rows = slice(start, min(start + batch_size, n_compared))
            mismatches = symbols[:, rows, None] != symbols[:, None, :]
            distances[rows] = mismatches.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return distances <= self.max_distance


def _assign_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``group, node`` rows assigning each signature one bucket per chunk and combination of masked symbols."""
    symbol_masks = [
        ((1 << SYMBOL_BITS) - 1) << SYMBOL_BITS * position
        for position in range(CHUNK_SYMBOLS)
    ]
    chunk_masks = np.array(
        [sum(masks) for masks in combinations(symbol_masks, index.chunk_errors)],
        np.uint64,
    )
    return (
        signatures.select("node", F.posexplode("signature").alias("chunk_no", "chunk"))
        .withColumn("blank", F.explode(F.lit(chunk_masks.view(np.int64).tolist())))
        .select(
            F.xxhash64("chunk_no", "blank", F.expr("chunk | blank")).alias("group"),
            "node",
        )
    )


def hamming_links(
    signatures: DataFrame, index: MultiIndex, cover: CandidateFilter | None = None
) -> DataFrame:
    """Return edges ``one, other`` connecting all pairs of signatures within ``index.max_distance``.

    ``signatures`` is a materialized table of ``node, signature``. If ``cover`` supplies a vertex cover of the pairs
    the caller needs, uncovered pairs may be skipped in large buckets.
    """
    buckets = _assign_buckets(
        signatures.repartition(1 + signatures.count() // SIGNATURES_PER_TASK), index
    )
    # A similar pair yields dozens of buckets containing only that pair, so keep just one of them.
    candidate_buckets = (
        buckets.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.min("node").alias("least"),
            F.max("node").alias("greatest"),
        )
        .filter("size > 1")
        .groupBy("least", "greatest", F.expr("if(size > 2, group, NULL)"))
        .agg(
            F.min("group").alias("group"),
            F.ceil(F.max("size") / BLOCK_SIGNATURES).alias("n_blocks"),
        )
    )
    members = scratch_table(
        buckets.join(
            materialize_for_shuffle_join(candidate_buckets.select("group", "n_blocks")),
            "group",
        )
    )
    return link_within_groups(
        members.withColumn("load", F.lit(1 / BLOCK_SIGNATURES)),
        signatures.selectExpr("node", "signature AS payload"),
        index.in_range,
        cover,
    )
