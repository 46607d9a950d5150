"""Learn a language-agnostic lexicon of abusive terms from document-level labels.

A word is learnt if it occurs in toxic texts more often than expected by chance. Each inflected or compound form of
an insult may be too rare to pass this test, so the remaining words are grouped by prefix and tested again. The
resulting stems are written as ``idiot*`` and match all longer words with that prefix.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.frames import create_literal_df
from marketloom.llm import toxicity_grammar as grammar
from marketloom.llm.arrays import segment_indices, min_hashes, find_run_starts
from marketloom.llm.corpus import materialize_lookup_table
from marketloom.llm.texts import iter_chunks, extract_normalized_words
from marketloom.sources.scratch import scratch_table

SEED_ABUSE = grammar.WORD_CLASSES[grammar.ABUSE].split()
MIN_PRECISION, MIN_DOCUMENTS = 0.75, 2
COPY_HASHES, COPY_SHINGLE_WORDS = 8, 4

ANY_ENDING = "*"
MIN_STEM_LETTERS, MAX_STEM_LETTERS = 3, 10
# Cap on stem votes per toxic text. A text with more distinct words splits this many votes among them.
VOTES_PER_TEXT = 200
# A false positive stem flags every word with that prefix, so stems need more support than words.
MIN_STEM_VOTES = 6


def _compute_dedup_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, offsets = extract_normalized_words(chunk["text"]).shingles(
            COPY_SHINGLE_WORDS
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = (
            min_hashes(shingles, offsets[non_empty], COPY_HASHES).ravel().view(np.int64)
        )
        yield pa.record_batch(
            {"id": chunk["id"].take(np.tile(non_empty, COPY_HASHES)), "key": keys}
        )


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Drop near-duplicate texts using MinHash, keeping the lowest id.

    Otherwise, duplicates of one toxic text would make all of its rare words look abusive.
    """
    keys = scratch_table(labelled.mapInArrow(_compute_dedup_keys, "id long, key long"))
    buckets = (
        keys.groupBy("key")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter("first < last")
    )
    duplicate_ids = (
        keys.join(materialize_lookup_table(buckets), "key")
        .filter("id > first")
        .select("id")
        .distinct()
    )
    return labelled.join(materialize_lookup_table(duplicate_ids), "id", "left_anti")


def _count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, max_bytes=1 << 21):
        words = extract_normalized_words(chunk["text"])
        _, first_idx, term_idx = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        term_doc_keys = np.sort(
            term_idx * chunk.num_rows + segment_indices(np.diff(words.offsets))[0]
        )
        term_idx, doc_idx = np.divmod(
            term_doc_keys[find_run_starts(term_doc_keys)], chunk.num_rows
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        vote_percents = np.minimum(
            100, 100 * VOTES_PER_TEXT // np.bincount(doc_idx)[doc_idx[is_toxic]]
        )
        min_toxic_ids = np.full(len(first_idx), np.iinfo(np.int64).max)
        np.minimum.at(
            min_toxic_ids, term_idx[is_toxic], chunk["id"].to_numpy()[doc_idx[is_toxic]]
        )
        yield pa.record_batch(
            {
                "term": words.spelled(first_idx).cast(pa.string()),
                "n_toxic": np.bincount(term_idx[is_toxic], minlength=len(first_idx)),
                "n_clean": np.bincount(term_idx[~is_toxic], minlength=len(first_idx)),
                "vote_percents": np.bincount(
                    term_idx[is_toxic], vote_percents, len(first_idx)
                ).astype(np.int64),
                "witness": min_toxic_ids,
            }
        )


def _count_words(docs: DataFrame) -> DataFrame:
    """Return each word's toxic and clean document counts, votes in hundredths, and lowest toxic document id."""
    schema = "term string, n_toxic long, n_clean long, vote_percents long, witness long"
    sums = (
        F.sum(column).alias(column)
        for column in ("n_toxic", "n_clean", "vote_percents")
    )
    min_toxic_id = F.expr("min(witness) FILTER (WHERE n_toxic > 0) AS witness")
    return (
        docs.mapInArrow(_count_documents, schema)
        .groupBy("term")
        .agg(*sums, min_toxic_id)
    )


def _count_stems(words: DataFrame) -> DataFrame:
    """Aggregate toxic votes and clean counts by prefix. Words already in the lexicon are flagged ``learnt``.

    A stem is eligible only if its toxic words diverge at the next character. It must also be precise on the words
    it would add, or evidence for "idiot" would flag "idiom". Finally, its evidence must span several documents,
    since a single text can contain many forms of one topic word.
    """
    prefix_lengths = (
        f"sequence({MIN_STEM_LETTERS}, least({MAX_STEM_LETTERS}, length(term) - 1))"
    )
    new_toxic = "sum(if(learnt, 0, n_toxic))"
    new_total = "sum(if(learnt, 0, n_toxic + n_clean))"
    adds_abuse = (
        f"{new_toxic} >= greatest({MIN_DOCUMENTS}, {MIN_PRECISION} * {new_total})"
    )
    return (
        words.filter(F.length("term") > MIN_STEM_LETTERS)
        .withColumn("size", F.explode(F.expr(prefix_lengths)))
        .withColumn(
            "next", F.expr("if(n_toxic > 0, ascii(substring(term, size + 1, 1)), NULL)")
        )
        .groupBy(F.concat(F.left("term", "size"), F.lit(ANY_ENDING)).alias("term"))
        .agg(
            F.expr("sum(vote_percents) DIV 100 AS n_toxic"),
            F.sum("n_clean").alias("n_clean"),
            F.expr(
                f"min(next) < max(next) AND min(witness) < max(witness) AND {adds_abuse} AS plausible"
            ),
        )
        .withColumn(
            "eligible", F.col("plausible") & (F.col("n_toxic") >= MIN_STEM_VOTES)
        )
    )


class _CandidateTerms:
    """The top candidates from ``term, n_toxic, n_clean, eligible`` rows, with baseline statistics for scoring them."""

    def __init__(self, terms: DataFrame, max_terms: int):
        is_seed = F.col("term").isin(SEED_ABUSE)
        counts = terms.selectExpr(
            "term", "n_toxic", "n_clean", "eligible", "n_toxic + n_clean AS n"
        )
        counts = scratch_table(counts.filter(is_seed | (F.col("n") >= MIN_DOCUMENTS)))
        histogram = (
            counts.groupBy("n")
            .agg(F.count("*").alias("n_terms"), F.sum("n_toxic").alias("n_toxic"))
            .collect()
        )
        self._n_terms = Counter({row.n: row.n_terms for row in histogram})
        n_occurrences = sum(row.n * row.n_terms for row in histogram)
        self._by_chance = (1 + sum(row.n_toxic for row in histogram)) / (
            2 + n_occurrences
        )
        is_candidate = F.expr(
            f"eligible AND n_toxic >= greatest({MIN_DOCUMENTS}, {MIN_PRECISION} * (n - 1))"
        )
        candidates = counts.filter(is_seed | is_candidate).orderBy(
            is_seed.desc(), F.desc("n_toxic"), "n_clean", "term"
        )
        self._terms = candidates.drop("n", "eligible").head(max_terms)
        self._n_alike = Counter(
            (n_toxic, n_clean) for _, n_toxic, n_clean in self._terms
        )

    def _weight(self, n_toxic: int, n_clean: int) -> float:
        """Return the smoothed toxic rate, discounted by the estimated false discovery rate for these counts."""
        n = n_toxic + n_clean
        if n_toxic < max(MIN_DOCUMENTS, MIN_PRECISION * n, self._by_chance * n):
            return 0.0
        log_binom_coeff = (
            math.lgamma(n + 1) - math.lgamma(n_toxic + 1) - math.lgamma(n_clean + 1)
        )
        log_prob = (
            log_binom_coeff
            + n_toxic * math.log(self._by_chance)
            + n_clean * math.log1p(-self._by_chance)
        )
        n_expected = max(1, self._n_terms[n]) * math.exp(log_prob)
        true_discovery_rate = 1 - (n_expected + math.sqrt(n_expected)) / max(
            1, self._n_alike[n_toxic, n_clean]
        )
        return max(0.0, true_discovery_rate) * n_toxic / (n + 1)

    def weights(
        self, held_out_toxic: int = 0, held_out_clean: int = 0
    ) -> dict[str, float]:
        """Return term weights. Seed words skip the significance test and use an optimistically smoothed toxic rate."""
        weights = {}
        for term, n_toxic, n_clean in self._terms:
            n_toxic = max(0, n_toxic - held_out_toxic)
            n_clean = max(0, n_clean - held_out_clean)
            if term in SEED_ABUSE:
                weights[term] = (n_toxic + 1) / (n_toxic + n_clean + 1)
            elif weight := self._weight(n_toxic, n_clean):
                weights[term] = weight
        return weights


def _shorter_stems(term: str) -> Iterator[str]:
    return (
        term[:size] + ANY_ENDING
        for size in range(MIN_STEM_LETTERS, len(term.removesuffix(ANY_ENDING)))
    )


class AbuseLexicon:
    """Up to ``max_terms`` abusive words and ``max_terms`` stems, learnt from materialized ``id, text, toxic`` rows."""

    def __init__(self, labelled: DataFrame, max_terms: int):
        words = scratch_table(_count_words(_deduplicate_texts(labelled)))
        self._words = _CandidateTerms(
            words.withColumn("eligible", F.lit(True)), max_terms
        )
        learnt = [(word, True) for word in self._words.weights()]
        learnt = F.broadcast(
            create_literal_df(
                labelled.sparkSession, learnt, "term string, learnt boolean"
            )
        )
        self._stems = _CandidateTerms(
            _count_stems(words.join(learnt, "term", "left")), max_terms
        )

    def weights(
        self, held_out_toxic: int = 0, held_out_clean: int = 0
    ) -> dict[str, float]:
        """Return word and stem weights after subtracting the held-out document counts from each term's counts.

        Lookups use the longest match, so a learnt term is omitted if a shorter stem has at least the same weight.
        """
        words, stems = (
            terms.weights(held_out_toxic, held_out_clean)
            for terms in (self._words, self._stems)
        )
        return dict.fromkeys(SEED_ABUSE, 1.0) | {
            term: weight
            for term, weight in (words | stems).items()
            if term in SEED_ABUSE
            or all(stems.get(prefix, 0) < weight for prefix in _shorter_stems(term))
        }
