"""Map-side token counting with a two-tier lookup.

Tokens never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens. The token counts of
frequent pre-tokens are broadcast as a compact hash table. The rest are encoded by the tokenizer's own library and
cached on each worker. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from marketloom.llm.arrays import HashIndex, segment_sums
from marketloom.llm.corpus import as_doc_id, broadcast_model, select_utf8_texts
from marketloom.llm.encoders import GPT2_SPLIT_PATTERN, load_encoder
from marketloom.llm.texts import Texts, iter_chunks

SAMPLE_TASKS = 4


@dataclass(frozen=True)
class LengthTable:
    """Token counts of frequent pre-tokens, keyed by 64-bit hash."""

    index: HashIndex
    lengths: np.ndarray

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 if it is not in the table."""
        return self.lengths[self.index.find(hashes)].astype(np.int64)


def _most_frequent(partial_counts: list[pa.Table], limit: int) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by(["hash", "length"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return (
        totals.rename_columns({"count_sum": "count"})
        .sort_by([("count", "descending")])
        .slice(0, limit)
    )


def _count_sample_pre_tokens(
    batches: Iterable[pa.RecordBatch], encoder: Broadcast, limit: int
) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for chunk in iter_chunks(batches):
        pre_tokens = encoder.value.pre_tokens(Texts.of(chunk["text"]))
        hashes, first_idx, counts = np.unique(
            pre_tokens.hashes(), return_index=True, return_counts=True
        )
        lengths = encoder.value.lengths(pre_tokens, first_idx, hashes)
        partial_counts.append(
            pa.table(
                {"hash": hashes.view(np.int64), "length": lengths, "count": counts}
            )
        )
        if sum(map(len, partial_counts)) > 2 * limit:
            partial_counts = [_most_frequent(partial_counts, limit)]
    if partial_counts:
        yield from _most_frequent(partial_counts, limit).to_batches()


def _build_length_table(
    texts: DataFrame, encoder: Broadcast, table_size: int, sample_docs: int
) -> LengthTable:
    """Build the lookup table from a sample. A fixed number of tasks each return at most ``table_size`` entries."""
    sample = texts.sample(
        min(1.0, sample_docs / max(1, texts.count())), seed=0
    ).repartition(SAMPLE_TASKS)
    count_partition = partial(
        _count_sample_pre_tokens, encoder=encoder, limit=table_size
    )
    partial_counts = sample.mapInArrow(
        count_partition, "hash long, length int, count long"
    )
    top_pre_tokens = _most_frequent(
        [partial_counts.filter("length < 256").toArrow()], table_size
    )
    lengths = np.append(top_pre_tokens["length"].to_numpy(), 0).astype(np.uint8)
    return LengthTable(
        HashIndex(top_pre_tokens["hash"].to_numpy().view(np.uint64)), lengths
    )


def _count_batch_tokens(
    batches: Iterable[pa.RecordBatch], encoder: Broadcast, table: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        pre_tokens = encoder.value.pre_tokens(texts)
        hashes = pre_tokens.hashes()
        lengths = table.value.get(hashes)
        miss_idx = np.flatnonzero(lengths == 0)
        lengths[miss_idx] = encoder.value.lengths(
            pre_tokens, miss_idx, hashes[miss_idx]
        )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_bytes": np.diff(texts.offsets),
                "n_tokens": segment_sums(lengths, pre_tokens.offsets),
            }
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 1 << 18,
    sample_docs: int = 10_000,
    split_pattern: str = GPT2_SPLIT_PATTERN,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, matching the tokenizer library's count for the full text.

    ``tokenizer_path`` points to a ``tokenizers`` (.json), ``sentencepiece`` (.model) or ``tiktoken`` (.tiktoken, used
    with ``split_pattern``) file. Executors do not need access to it. Tokenizers whose counts are not additive over
    words are rejected. No tokens are added, there is no padding or truncation, and a .json file's special token counts
    as one token when it appears in a text. The broadcast table holds the ``table_size`` most frequent pre-tokens from
    about ``sample_docs`` documents. Both parameters affect only performance, not the counts.

    Null or empty text has zero tokens. Rows are counted independently, even if their ids are null or duplicated.
    Empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_utf8_texts(docs)
    encoder = broadcast_model(spark, load_encoder(tokenizer_path, split_pattern))
    table = broadcast_model(
        spark, _build_length_table(texts, encoder, table_size, sample_docs)
    )
    counts = texts.mapInArrow(
        partial(_count_batch_tokens, encoder=encoder, table=table),
        "id long, n_bytes long, n_tokens long",
    )
    return counts.select(as_doc_id("id"), "n_bytes", "n_tokens")
