"""Utilities for addressing, merging and removing byte ranges in documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.arrays import sizes_to_offsets, segment_sums
from marketloom.llm.corpus import (
    as_doc_id,
    select_texts,
    materialize_lookup_table,
    materialize_for_shuffle_join,
)
from marketloom.llm.texts import Texts, binary_column, iter_chunks
from marketloom.scaling.ranking import number_rows
from marketloom.sources.scratch import scratch_table

# Exceeds the maximum length of a Spark string.
ROW_STRIDE = 2**32


def _assign_base_offsets(df: DataFrame) -> DataFrame:
    """Assign successive base offsets within each id. A window would sort all rows of a hot key in one task."""
    with_tiebreaker = scratch_table(
        df.selectExpr("id", "data", "monotonically_increasing_id() AS tie")
    )
    numbered = number_rows(with_tiebreaker, ["id", "data", "tie"], "place")
    min_ranks = materialize_lookup_table(
        numbered.groupBy("id").agg(F.min("place").alias("first_place"))
    )
    return numbered.join(min_ranks, "id").selectExpr(
        "id", f"(place - first_place) * {ROW_STRIDE} AS base", "data"
    )


def with_base_offsets(docs: DataFrame) -> DataFrame:
    """Return ``id, base, data``, where ``(id, base + offset)`` uniquely identifies and orders every corpus byte.

    ``base`` is 0 unless rows share an id. Such rows get successive base offsets, ordered by text.
    """
    texts = select_texts(docs).selectExpr(
        "id", "0L AS base", "CAST(text AS binary) AS data"
    )
    duplicate_ids = texts.groupBy("id").count().filter("count > 1").select("id")
    if duplicate_ids.isEmpty():
        return texts
    duplicate_ids = materialize_lookup_table(duplicate_ids)
    with_offsets = _assign_base_offsets(texts.join(duplicate_ids, "id", "left_semi"))
    return texts.join(duplicate_ids, "id", "left_anti").unionByName(with_offsets)


def merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open ranges ``start, end`` that have the same ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start")
    max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn(
        "opening",
        F.when(F.coalesce(F.col("start") > max_end, F.lit(True)), F.col("start")),
    )
    with_group_start = marked.select(
        *keys, F.max("opening").over(window).alias("start"), "end"
    )
    return with_group_start.groupBy(*keys, "start").agg(F.max("end").alias("end"))


def _remove_batch_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "data"):
        texts, ranges = Texts.of(chunk["data"]), chunk["removed"].flatten()
        starts = ranges.field("start").to_numpy()
        ends = ranges.field("end").to_numpy()
        n_bytes = np.diff(texts.offsets)
        n_ranges = chunk["removed"].value_lengths().to_numpy()
        n_removed = segment_sums(ends - starts, sizes_to_offsets(n_ranges))
        shifts = np.repeat(texts.offsets[:-1], n_ranges)
        gaps = zip([0, *(ends + shifts)], [*(starts + shifts), texts.size], strict=True)
        retained = binary_column(
            b"".join(texts.data[start:end] for start, end in gaps), n_bytes - n_removed
        )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_bytes": n_bytes,
                "n_removed": n_removed,
                "removed": chunk["removed"],
                "kept": retained,
            }
        )


def remove_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove the byte ranges ``id, start, end`` from texts prepared by ``with_base_offsets``.

    Returns one row per text: ``doc_id, n_bytes, n_removed``, the merged ranges as ``removed``, and the remaining
    bytes as ``kept``.
    """
    relative_ranges = ranges.selectExpr(
        "id",
        f"start - start % {ROW_STRIDE} AS base",
        f"start % {ROW_STRIDE} AS start",
        f"end % {ROW_STRIDE} AS end",
    )
    ranges_by_text = (
        merge_ranges(relative_ranges, ["id", "base"])
        .groupBy("id", "base")
        .agg(F.expr("sort_array(collect_list(struct(start, end))) AS removed"))
    )
    joined = texts.join(
        materialize_for_shuffle_join(ranges_by_text), ["id", "base"], "left"
    )
    schema = "id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    result = joined.selectExpr(
        "id", "data", "coalesce(removed, array()) AS removed"
    ).mapInArrow(_remove_batch_ranges, schema)
    return result.select(as_doc_id("id"), *result.columns[1:])
