"""Exact substring deduplication using per-block suffix arrays.

Shuffling one row per suffix would move tens of times the corpus size. Instead, each window of ``min_bytes`` is
keyed by its anchor (minimizer), the q-gram in it with the smallest hash. Adjacent windows usually share an anchor,
and identical windows always do.

1. A window whose anchor occurs nowhere else is unique and is kept.
2. Every other window is routed to its anchor's home, the first piece of text that contains the anchor. All windows
   of a duplicated passage have the same home, so the passage is shuffled once, as a single region.
3. The regions of each home are suffix-sorted by bucket-pointer refinement. In each final bucket, every window except
   the earliest is a duplicate.

A skewed home is split into blocks, with the home's own regions replicated to each. Windows left unmatched in such a
block get another pass, using whole windows as anchors. Hashes are only used for partitioning: every removal is based
on an exact byte match.
"""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.frames import union_all
from marketloom.llm.arrays import (
    segment_indices,
    mix64,
    sizes_to_offsets,
    find_run_starts,
    find_runs,
    rebatch_by_group,
)
from marketloom.llm.corpus import materialize_lookup_table, materialize_for_shuffle_join
from marketloom.llm.ranges import with_base_offsets, remove_ranges, merge_ranges
from marketloom.llm.suffix_array import refine_buckets
from marketloom.llm.texts import Texts, iter_chunks
from marketloom.sources.scratch import scratch_table

ANCHOR_BYTES = 32
PIECE_WINDOWS = 1 << 15
BLOCK_BYTES = 1 << 18
# Sized so that working arrays with one entry per text byte fit in a CPU core's cache.
WORKING_BYTES = 1 << 15

BLOCK_KEY_COLS = ["home_id", "home_piece", "block"]


def _gram_hashes(texts: Texts, gram: int, seed: int) -> np.ndarray:
    span = min(8, gram)
    hashes = mix64(texts.grams(span) + np.uint64(seed))
    while span < gram:
        step = min(span, gram - span)
        hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
        span = span + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _anchor_runs(
    texts: Texts, window: int, gram: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start and end of each run of consecutive windows that share an anchor.

    A run that contains its anchor more than once, as in periodic text, may duplicate itself, so it is emitted twice.
    """
    gram_hashes = _gram_hashes(texts, gram, seed)
    anchors = _sliding_minima(gram_hashes, window - gram + 1)
    in_bounds = np.ones(texts.size, bool)
    in_bounds[texts.offsets[1:, None] - np.arange(1, window)] = False
    starts, ends = find_runs(
        in_bounds,
        np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, texts.offsets),
    )
    anchor_exits = np.flatnonzero(gram_hashes[: len(anchors)] == anchors)
    is_periodic = np.searchsorted(anchor_exits, starts) < np.searchsorted(
        anchor_exits, ends - 1
    )
    starts = np.append(starts, starts[is_periodic])
    ends = np.append(ends, ends[is_periodic])
    return anchors[starts], starts, ends


def _find_anchors(
    batches: Iterable[pa.RecordBatch], window: int, gram: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for pieces in iter_chunks(batches, "data", 2 * WORKING_BYTES):
        texts = Texts.of(pieces["data"])
        anchors, starts, ends = _anchor_runs(texts, window, gram, seed)
        text_idx = texts.owners(starts)
        yield pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "id": pieces["id"].take(text_idx),
                "piece": pieces["piece"].take(text_idx),
                "start": (starts - texts.offsets[text_idx]).astype(np.int32),
                "end": (ends - texts.offsets[text_idx]).astype(np.int32),
            }
        )


def _classify_regions(regions: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of duplicate windows (null ``data``) and unresolved windows (with their bytes)."""
    regions = regions.sort_by([("id", "ascending"), ("start", "ascending")])
    regions = regions.take(
        find_run_starts(regions["id"].to_numpy(), regions["start"].to_numpy())
    )
    texts = Texts.of(regions["data"])
    n_windows = np.diff(texts.offsets) - window + 1
    region_idx, window_idx = segment_indices(n_windows)
    positions = texts.offsets[region_idx] + window_idx
    buckets = refine_buckets(texts, window)[1][positions]
    min_positions = np.full(texts.size, texts.size)
    np.minimum.at(min_positions, buckets, positions)
    is_duplicate = min_positions[buckets] < positions
    is_unresolved = (
        ~is_duplicate & regions["partial"].to_numpy(zero_copy_only=False)[region_idx]
    )
    for mask in (is_duplicate, is_unresolved):
        first, stop = find_runs(mask, sizes_to_offsets(n_windows))
        starts = regions["start"].to_numpy()[region_idx[first]] + window_idx[first]
        lengths = stop - first + window - 1
        if len(first):
            offsets = positions[first]
            data = (
                texts.slices(offsets, offsets + lengths)
                if mask is is_unresolved
                else pa.nulls(len(first), pa.binary())
            )
            yield pa.record_batch(
                {
                    "id": regions["id"].take(region_idx[first]),
                    "start": starts,
                    "end": starts + lengths,
                    "data": data,
                }
            )


def _classify_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Classify the regions of each block, combining small blocks into one suffix array.

    Combining is safe because an earlier identical window proves a duplicate regardless of its block.
    """
    for regions, block_offsets in rebatch_by_group(batches, BLOCK_KEY_COLS):
        byte_offsets = sizes_to_offsets(pc.binary_length(regions["data"]).to_numpy())[
            block_offsets[:-1]
        ]
        for start, end in pairwise(
            [
                *block_offsets[find_run_starts(byte_offsets // WORKING_BYTES)],
                regions.num_rows,
            ]
        ):
            yield from _classify_regions(regions.slice(start, end - start), window)


def _release_shuffles(spark: SparkSession) -> None:
    """Force garbage collection so Spark deletes finished shuffle files, which can otherwise take 30 minutes."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _find_shared_regions(anchors: DataFrame) -> DataFrame:
    """Return the maximal runs of windows in each piece whose anchors are non-unique and share a home."""
    anchor_homes = (
        anchors.groupBy("anchor")
        .agg(F.expr("min(struct(id, piece)) AS home"), F.expr("count(*) AS count"))
        .filter("count > 1")
        .selectExpr("anchor", "home.id AS home_id", "home.piece AS home_piece")
    )
    shared_anchors = anchors.join(materialize_for_shuffle_join(anchor_homes), "anchor")
    _release_shuffles(anchors.sparkSession)
    return materialize_for_shuffle_join(
        merge_ranges(shared_anchors, ["id", "piece", "home_id", "home_piece"])
    )


def _build_blocks(
    pieces: DataFrame, regions: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Join regions to their bytes, salt skewed homes into blocks, then partition and sort by block.

    A region is flagged ``partial`` if its block may not contain all of its candidate matches.
    """
    length_expr = f"end - start + {window - 1}"
    is_home_expr = "id = home_id AND piece = home_piece"
    skewed_homes = (
        regions.groupBy("home_id", "home_piece")
        .agg(F.expr(f"ceil(sum({length_expr}) / {block_bytes}) AS n_blocks"))
        .filter("n_blocks > 1")
    )
    blocks_expr = f"if({is_home_expr}, sequence(0, n_blocks - 1), array(pmod(xxhash64(id, piece, start), n_blocks)))"
    return (
        pieces.join(regions, ["id", "piece"])
        .withColumn("data", F.expr(f"substring(data, start + 1, {length_expr})"))
        .join(materialize_lookup_table(skewed_homes), ["home_id", "home_piece"], "left")
        .fillna({"n_blocks": 1})
        .selectExpr(
            "home_id",
            "home_piece",
            f"explode({blocks_expr}) AS block",
            "id",
            "piece + start AS start",
            "data",
            f"n_blocks > 1 AND NOT ({is_home_expr}) AS partial",
        )
        .repartition(*BLOCK_KEY_COLS)
        .sortWithinPartitions(*BLOCK_KEY_COLS)
    )


def _find_repeated_ranges(
    pieces: DataFrame, window: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield each pass's duplicate byte ranges as ``id, start, end``. Only a hash collision causes a third pass."""
    for seed in count():
        gram = window if seed else max(1, min(ANCHOR_BYTES, window // 3))
        anchors = pieces.mapInArrow(
            partial(_find_anchors, window=window, gram=gram, seed=seed),
            "anchor long, id long, piece long, start int, end int",
        )
        blocks = _build_blocks(
            pieces, _find_shared_regions(anchors), window, block_bytes
        )
        _release_shuffles(pieces.sparkSession)
        classified_ranges = scratch_table(
            blocks.mapInArrow(
                partial(_classify_blocks, window=window),
                "id long, start long, end long, data binary",
            )
        )
        yield classified_ranges.filter("data IS NULL").drop("data")
        pieces = classified_ranges.filter("data IS NOT NULL").selectExpr(
            "id", "start AS piece", "data"
        )
        if pieces.isEmpty():
            return


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, n_removed, removed, kept`` for every row.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` that also starts earlier, either
    under a smaller id or in the same text (overlaps included). Substrings are matched against the original input and
    never span texts. ``removed`` lists the maximal removed ranges. ``kept`` holds the remaining bytes, and is binary
    because a removal may split a character. ``block_bytes`` bounds a task's suffix array without affecting results.

    Texts are never truncated, and null text is treated as empty. Null ids sort first. Rows with the same id are
    ordered by text, so a duplicate row counts as a later occurrence. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = with_base_offsets(docs)
    pieces = (
        texts.filter(f"length(data) >= {min_bytes}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(data) - {min_bytes}, {PIECE_WINDOWS})) AS skip",
        )
        .selectExpr(
            "id",
            "base + skip AS piece",
            f"substring(data, skip + 1, {PIECE_WINDOWS + min_bytes - 1}) AS data",
        )
    )
    return remove_ranges(
        texts, union_all(_find_repeated_ranges(pieces, min_bytes, block_bytes))
    )
