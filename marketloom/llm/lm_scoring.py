"""Compute text log-probabilities with a log-bilinear language model trained on the full corpus.

Every token is counted and used for training. Each partition trains its own model replica, and the replicas are
averaged on the executors. Frequent words are broadcast with the model. The counts of the remaining words grow
with the corpus, so they stay in a table and are looked up with a join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import HashIndex, segment_sums
from marketloom.llm.corpus import as_doc_id, broadcast_model, select_texts
from marketloom.llm.log_bilinear import LogBilinear, Scorer, Trainer
from marketloom.llm.texts import Texts, Words, iter_chunks, string_hashes
from marketloom.sources.scratch import scratch_table

BROADCAST_WORDS = 1 << 18
PARAMETER_BLOCKS = 256
# Average the replicas at these percentages of an epoch. The first sync is early to keep their embeddings aligned.
AVERAGING_POINTS = (0, 10, 100)


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into lowercase words and append an end-of-text token, represented by the empty string."""
    words = Texts.of(texts).lower().words()
    starts, ends = (
        np.insert(bounds, words.offsets[1:], words.texts.offsets[1:])
        for bounds in (words.starts, words.ends)
    )
    return Words(
        words.texts, starts, ends, words.offsets + np.arange(len(words.offsets))
    )


class _Vocabulary:
    """Frequent words indexed by rank. The top ``max_vectors`` get their own embeddings; all other words share one."""

    def __init__(self, word_counts: pa.Table, max_vectors: int, smoothed_total: int):
        word_counts = word_counts.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        self.index = HashIndex(string_hashes(word_counts["word"].combine_chunks()))
        counts = word_counts["count"].to_numpy()
        self.log10_counts = np.log10(np.append(counts, 0) + 1)
        smoothed_counts = counts[:max_vectors] + 1
        self.unigram = (
            np.append(smoothed_counts, smoothed_total - smoothed_counts.sum())
            / smoothed_total
        )

    def model_words(self, ranks: np.ndarray) -> np.ndarray:
        oov_id = len(self.unigram) - 1
        return np.where(ranks < 0, oov_id, np.minimum(ranks, oov_id))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, max_bytes=1 << 22):
        tokens = _tokenize(chunk["text"])
        _, word_ids, counts = np.unique(
            tokens.hashes(), return_inverse=True, return_counts=True
        )
        token_indices = np.empty(len(counts), np.int64)
        token_indices[word_ids] = np.arange(len(word_ids))
        yield pa.record_batch({"word": tokens.spelled(token_indices), "count": counts})


def _frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent words, using the lowest count cutoff that keeps at most ``limit`` words."""
    cutoff, n_words = 0, 0
    for count, n_with_count in (
        counts_df.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .head(limit + 1)
    ):
        n_words += n_with_count
        if n_words > limit:
            cutoff = count
            break
    return counts_df.filter(F.col("count") > cutoff).toArrow()


def _train_partition(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, seed: int
) -> Iterator[pa.RecordBatch]:
    """Train a model replica on one partition and yield its parameter deltas in blocks."""
    vocabulary, initial_model = shared.value
    model = LogBilinear(
        initial_model.n_words, initial_model.history, initial_model.parameters.copy()
    )
    trainer, n_tokens = (
        Trainer(
            model, vocabulary.unigram, (seed << 32) + TaskContext.get().partitionId()
        ),
        0,
    )
    for chunk in iter_chunks(batches):
        tokens = _tokenize(chunk["text"])
        n_tokens += len(tokens.starts)
        for batch in model.batches(
            vocabulary.model_words(vocabulary.index.find(tokens.hashes())),
            tokens.offsets,
        ):
            trainer.learn(batch)
    if n_tokens:
        deltas = np.array_split(
            (model.parameters - initial_model.parameters).astype(np.float16).ravel(),
            PARAMETER_BLOCKS,
        )
        yield pa.RecordBatch.from_pylist(
            [
                {"block": block, "n_tokens": n_tokens, "change": delta.tobytes()}
                for block, delta in enumerate(deltas)
            ]
        )


def _average_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sums = defaultdict(float)
    n_tokens = defaultdict(int)
    for row in (row for batch in batches for row in batch.to_pylist()):
        weighted_sums[row["block"]] += row["n_tokens"] * np.frombuffer(
            row["change"], np.float16
        ).astype(np.float64)
        n_tokens[row["block"]] += row["n_tokens"]
    if weighted_sums:
        deltas = [
            (total / n_tokens[block]).astype(np.float32).tobytes()
            for block, total in weighted_sums.items()
        ]
        yield pa.record_batch({"block": list(weighted_sums), "change": deltas})


def _train_round(
    model: LogBilinear, vocabulary: _Vocabulary, texts: DataFrame, seed: int
) -> LogBilinear:
    model_broadcast = broadcast_model(texts.sparkSession, (vocabulary, model))
    delta_blocks = (
        texts.mapInArrow(
            partial(_train_partition, shared=model_broadcast, seed=seed),
            "block long, n_tokens long, change binary",
        )
        .repartition("block")
        .mapInArrow(_average_updates, "block long, change binary")
        .collect()
    )
    model_broadcast.unpersist()
    if not delta_blocks:
        return model
    delta = np.frombuffer(
        b"".join(delta_bytes for _, delta_bytes in sorted(delta_blocks)), np.float32
    )
    return LogBilinear(
        model.n_words,
        model.history,
        model.parameters + delta.reshape(model.parameters.shape),
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    vocabulary, scorer = shared.value
    for chunk in iter_chunks(batches):
        tokens = _tokenize(chunk["text"])
        ranks = vocabulary.index.find(tokens.hashes())
        rare_indices = np.flatnonzero(ranks < 0)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_tokens": np.diff(tokens.offsets),
                "log_counts": segment_sums(
                    vocabulary.log10_counts[ranks], tokens.offsets
                ),
                "gain": segment_sums(
                    scorer.log10_gains(vocabulary.model_words(ranks), tokens.offsets),
                    tokens.offsets,
                ),
                "rare_words": pa.ListArray.from_arrays(
                    np.searchsorted(rare_indices, tokens.offsets),
                    tokens.spelled(rare_indices),
                ),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` has ``word, count`` for all ``n_distinct`` words of its ``n_tokens`` tokens."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    _shared: Broadcast

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row.

        Both scores are log10 probabilities of the whole text: ``base_score`` under a unigram model with add-one
        smoothing, and ``score`` under the log-bilinear model. Both treat all words unseen in training as a single
        out-of-vocabulary token.

        A null or empty text has only the end-of-text token. Rows are scored independently, including those with
        null or duplicate IDs. Empty input returns no rows.
        """
        scored_df = scratch_table(
            select_texts(docs)
            .mapInArrow(
                partial(_score_batches, shared=self._shared),
                "id long, n_tokens long, log_counts double, gain double, rare_words array<binary>",
            )
            .selectExpr(
                "*",
                "size(rare_words) AS n_rare",
                "monotonically_increasing_id() AS row",
            )
        )
        rare_counts_df = (
            scored_df.selectExpr("row", "explode(rare_words) AS word")
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                F.expr("count(*) AS n_rare_known"),
                F.expr("sum(log10(count + 1)) AS rare_log_counts"),
            )
        )
        log_normalizer = math.log10(self.n_tokens + self.n_distinct + 1)
        base_score = (
            F.expr("log_counts + coalesce(rare_log_counts, 0)")
            - F.col("n_tokens") * log_normalizer
        )
        score = base_score + F.col("gain")
        return scored_df.join(rare_counts_df, "row", "left").select(
            as_doc_id("id"),
            "n_tokens",
            F.expr("n_tokens - n_rare + coalesce(n_rare_known, 0) AS n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        )


def fit_language_model(
    docs: DataFrame,
    context_size: int = 5,
    embedding_dim: int = 16,
    max_vectors: int = 1 << 15,
    epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Count words and train a language model on every token of every row, including duplicate rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The model conditions
    on the previous ``context_size`` tokens, and at most ``max_vectors`` words get their own embeddings. Empty input
    produces a model with an empty vocabulary that scores every text 0.
    """
    texts_df = select_texts(docs)
    counts_df = scratch_table(
        texts_df.mapInArrow(_count, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    vocabulary = _Vocabulary(
        _frequent_words(counts_df, BROADCAST_WORDS),
        max_vectors,
        n_tokens + n_distinct + 1,
    )
    model = LogBilinear.untrained(
        len(vocabulary.unigram), context_size, embedding_dim, seed
    )
    hash_bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(100))
    for step, (start, end) in enumerate(epochs * list(pairwise(AVERAGING_POINTS))):
        model = _train_round(
            model,
            vocabulary,
            texts_df.filter(hash_bucket.between(start, end - 1)),
            seed + step,
        )
    scorer_broadcast = broadcast_model(
        docs.sparkSession, (vocabulary, Scorer(model, vocabulary.unigram, seed))
    )
    return LanguageModel(counts_df, n_tokens, n_distinct, scorer_broadcast)
