"""Passage deduplication using a sliding window of sentences.

Every span of consecutive sentences is hashed, the hashes are joined with their first occurrence in the
whole corpus, and the sentences in any later occurrence are removed. The three-sentence rule comes from Raffel
et al., "Exploring the Limits of Transfer Learning with a Unified Text-to-Text Transformer" (JMLR 2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import sequence_hashes
from marketloom.llm.corpus import materialize_for_shuffle_join
from marketloom.llm.ranges import with_base_offsets, remove_ranges
from marketloom.llm.texts import Texts, Words, iter_chunks

STOPS, CLOSERS = list(b".!?"), list(b"\"')]")
RUN_ON_PIECE_WORDS = 8
SPAN_HASH_COLS = ["high", "low"]


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds that a sentence span must meet to be deduplicated, to avoid coincidental matches.

    A span qualifies if it has at least ``sentences`` sentences and ``min_words`` words, which excludes initials
    and list numbers, or at least ``long_words`` words regardless of sentence count.

    Sentences longer than ``run_on_words`` words, common in lists and transcripts, are split into several.
    Split points are chosen by word hash (content-defined chunking), so duplicates split identically at any offset.
    """

    sentences: int = 3
    min_words: int = 12
    long_words: int = 20
    run_on_words: int = 30

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def shortest_ends(self, bounds: np.ndarray) -> np.ndarray:
        """Return the end of the shortest qualifying span starting at each sentence. Ends may be out of bounds."""
        min_ends, long_ends = (
            np.searchsorted(bounds, bounds[:-1] + n)
            for n in (self.min_words, self.long_words)
        )
        return np.minimum(
            np.maximum(np.arange(len(bounds) - 1) + self.sentences, min_ends), long_ends
        )

    def spans(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest qualifying spans that start or end at each sentence.

        Together they cover every longer span exactly.
        """
        n_sentences = len(bounds) - 1
        indices = np.arange(n_sentences)
        ends = self.shortest_ends(bounds)
        starts = n_sentences - self.shortest_ends(bounds[-1] - bounds[::-1])[::-1]
        is_new = (starts >= 0) & (ends[np.maximum(starts, 0)] != indices + 1)
        in_bounds = ends <= n_sentences
        return np.append(indices[in_bounds], starts[is_new]), np.append(
            ends[in_bounds], indices[is_new] + 1
        )


def _sentence_bounds(words: Words, hashes: np.ndarray, run_on_words: int) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    codes = words.texts.codes
    last_byte = codes[words.ends - 1]
    prev_byte = codes[np.maximum(words.ends - 2, words.starts)]
    is_boundary = np.append(
        True,
        np.isin(last_byte, STOPS)
        | np.isin(last_byte, CLOSERS) & np.isin(prev_byte, STOPS),
    )
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(codes == ord("\n")))] = (
        True
    )
    is_boundary[words.offsets] = True
    lengths = np.diff(np.flatnonzero(is_boundary))
    is_boundary[1:] |= np.repeat(lengths > run_on_words, lengths) & (
        hashes % RUN_ON_PIECE_WORDS == 0
    )
    return np.flatnonzero(is_boundary)


def _hash_spans(
    batches: Iterable[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "data"):
        texts = Texts.of(chunk["data"])
        words = texts.words()
        word_hashes = words.hashes()
        bounds = _sentence_bounds(words, word_hashes, rule.run_on_words)
        byte_offsets = np.append(words.starts, texts.size)[bounds]
        sentence_doc_idx = texts.owners(byte_offsets[:-1])
        starts, ends = rule.spans(bounds)
        in_same_doc = sentence_doc_idx[starts] == sentence_doc_idx[ends - 1]
        starts = starts[in_same_doc]
        ends = ends[in_same_doc]
        span_doc_idx = sentence_doc_idx[starts]
        shift = chunk["base"].to_numpy()[span_doc_idx] - texts.offsets[span_doc_idx]
        columns = {
            "id": chunk["id"].take(span_doc_idx),
            "start": byte_offsets[starts] + shift,
            "end": np.minimum(byte_offsets[ends], texts.offsets[span_doc_idx + 1])
            + shift,
        }
        for seed, hash_col in enumerate(SPAN_HASH_COLS):
            sentence_hashes = sequence_hashes(
                word_hashes, bounds[:-1], bounds[1:], seed
            )
            columns[hash_col] = sequence_hashes(
                sentence_hashes, starts, ends, seed
            ).view(np.int64)
        yield pa.record_batch(columns)


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id, n_bytes, n_removed, removed, text`` for every row.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?`` and an optional closing quote
    or bracket. It is removed, along with trailing whitespace, if it is in a span that satisfies ``rule`` and
    also occurs earlier: under a smaller id, or earlier in the same text. Spans are compared by a 128-bit hash
    of their words, so matching ignores spacing but is case-sensitive. ``removed`` lists the removed byte ranges.

    Texts are never truncated, and null text is treated as empty. Null ids sort first. Rows that share an id
    are ordered by text, so a duplicate row counts as a later occurrence. Empty input returns no rows.
    """
    texts = with_base_offsets(docs)
    spans = texts.mapInArrow(
        partial(_hash_spans, rule=rule),
        "id long, start long, end long, high long, low long",
    )
    position = F.struct("id", "start")
    first_occurrences = spans.groupBy(*SPAN_HASH_COLS).agg(
        F.min(position).alias("first"), F.count("*").alias("count")
    )
    duplicate_hashes = materialize_for_shuffle_join(
        first_occurrences.filter("count > 1").drop("count")
    )
    duplicate_spans = spans.join(duplicate_hashes, SPAN_HASH_COLS).filter(
        position > F.col("first")
    )
    return (
        remove_ranges(texts, duplicate_spans)
        .withColumn("text", F.col("kept").cast("string"))
        .drop("kept")
    )
