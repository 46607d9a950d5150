"""Exact deduplication using counting quotient filters, with byte-for-byte verification.

Each partition counts its fingerprints in one filter per shard of the fingerprint space, and each shard's
filters are merged on an executor. A text whose fingerprint occurs once is unique. Only the remaining texts
are shuffled and compared, so a fingerprint collision costs time but never merges two different texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.llm import quotient_filter
from marketloom.llm.arrays import find_run_starts
from marketloom.llm.corpus import (
    as_doc_id,
    coalesce_id,
    select_texts,
    materialize_lookup_table,
    coalesce_text,
)
from marketloom.llm.quotient_filter import CountingQuotientFilter
from marketloom.sources.scratch import scratch_table

BATCHES_PER_FILTER = 100
FINGERPRINTS_PER_SHARD = 1_000_000
COPIES_PER_SALT = 250


def _fingerprint(text: Column, bits: int) -> Column:
    return F.shiftleft(F.xxhash64(text), 64 - bits).alias("fingerprint")


def _build_filters(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, BATCHES_PER_FILTER):
        rows = pa.concat_batches(batch_group).sort_by("shard")
        shards, fingerprints = rows["shard"].to_numpy(), rows[
            "fingerprint"
        ].to_numpy().view(np.uint64)
        starts = find_run_starts(shards)
        filters = [
            {"shard": shard, **CountingQuotientFilter.of(shard_fingerprints)._asdict()}
            for shard, shard_fingerprints in zip(
                shards[starts], np.split(fingerprints, starts[1:]), strict=True
            )
        ]
        yield pa.RecordBatch.from_pylist(filters, schema)


def _merge_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicate fingerprints, merging pending filters once they exceed the merged filter's size."""
    get_fields = itemgetter(*CountingQuotientFilter._fields)
    for _, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    ):
        filters, pending_bytes = [], 0
        for row in rows:
            filters.append(CountingQuotientFilter(*get_fields(row)))
            pending_bytes += len(filters[-1].remainders)
            if pending_bytes > 2 * len(filters[0].remainders):
                filters = [CountingQuotientFilter.merge(filters)]
                pending_bytes = 0
        fingerprints, counts = CountingQuotientFilter.merge(filters).items()
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[counts > 1].view(np.int64),
                "count": counts[counts > 1],
            }
        )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return ``id, fingerprint, count`` for rows of the materialized input whose fingerprint occurs more than once."""
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, fingerprints.count() // FINGERPRINTS_PER_SHARD)
    schema = StructType.fromDDL(f"shard int, {quotient_filter.SCHEMA}")
    duplicate_counts = (
        fingerprints.selectExpr(
            f"pmod(hash(fingerprint), {n_shards}) AS shard", "fingerprint"
        )
        .mapInArrow(partial(_build_filters, schema=to_arrow_schema(schema)), schema)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_merge_filters, "fingerprint long, count long")
    )
    candidates = fingerprints.select("id", "fingerprint").join(
        materialize_lookup_table(duplicate_counts), "fingerprint"
    )
    # If the next step reused the join's partitioning, adaptive query execution could not split a skewed fingerprint.
    return materialize_lookup_table(candidates.repartition("id").distinct())


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact text, salting each fingerprint according to its count to mitigate skew."""
    partial_groups = scratch_table(
        candidates.withColumn(
            "n_salts", F.expr(f"ceil(least(count / {COPIES_PER_SALT}, sqrt(count)))")
        )
        .groupBy(
            "fingerprint",
            "n_salts",
            F.expr("pmod(xxhash64(id), n_salts) AS salt"),
            "text",
        )
        .agg(F.collect_list("id").alias("ids"))
    )
    max_id = F.array_max("ids")
    size = F.size("ids").cast("long")
    unsalted = partial_groups.where("n_salts = 1").withColumns(
        {"keep_id": max_id, "group_size": size}
    )
    salted = partial_groups.where("n_salts > 1")
    totals = (
        salted.groupBy("fingerprint", "n_salts", "text")
        .agg(F.max(max_id).alias("keep_id"), F.sum(size).alias("group_size"))
        .withColumn("salt", F.expr("explode(sequence(0, n_salts - 1))"))
    )
    return unsalted.unionByName(
        salted.join(totals, ["fingerprint", "n_salts", "salt", "text"])
    ).select(
        F.explode("ids").alias("id"),
        "keep_id",
        "group_size",
        F.sha2("text", 256).alias("text_sha256"),
    )


def duplicate_groups(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row, keeping the largest id per text.

    Texts of any length are compared byte for byte, and null equals the empty string. A null id sorts before
    all others. Identical rows each count toward ``group_size`` and get the same result. Empty input gives
    empty output. Lowering ``fingerprint_bits`` sends more texts to verification without changing the result.
    """
    texts = select_texts(docs).select(
        "*", _fingerprint(F.col("text"), fingerprint_bits)
    )
    digests = scratch_table(
        texts.select("id", "fingerprint", F.sha2("text", 256).alias("text_sha256"))
    )
    candidates = _find_duplicate_candidates(digests)
    join_keys = ["id", "fingerprint"]
    unique = digests.join(candidates, join_keys, "left_anti").selectExpr(
        "id", "id AS keep_id", "1L AS group_size", "text_sha256"
    )
    return unique.unionByName(
        _verify_candidates(texts.join(candidates, join_keys))
    ).select(
        as_doc_id("id"),
        as_doc_id("keep_id", "keep_id"),
        "group_size",
        F.expr("id = keep_id AS kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Keep one row per distinct text, chosen as in ``duplicate_groups``. Identical rows are also deduplicated."""
    rows = docs.select(
        coalesce_id(docs).alias("id"),
        _fingerprint(coalesce_text(docs), fingerprint_bits),
        F.struct(docs["*"]).alias("row"),
    )
    candidates = _find_duplicate_candidates(scratch_table(rows.drop("row")))
    join_keys = ["id", "fingerprint"]
    deduplicated = (
        rows.join(candidates, join_keys, "left_semi")
        .groupBy("fingerprint", coalesce_text(rows, "row.text"))
        .agg(F.max_by("row", "id").alias("row"))
    )
    return (
        rows.join(candidates, join_keys, "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
