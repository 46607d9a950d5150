"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The model learns two things from labels: a lexicon of abusive words in any language, and the weight of each grammar
pattern in the document score. Scoring and filtering then take a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.frames import union_all
from marketloom.llm import toxicity_grammar as grammar
from marketloom.llm.abuse_lexicon import ANY_ENDING, SEED_ABUSE, AbuseLexicon
from marketloom.llm.arrays import HashIndex, sigmoid
from marketloom.llm.corpus import (
    bounded_sample,
    broadcast_model,
    materialize_lookup_table,
    select_utf8_texts,
    coalesce_text,
)
from marketloom.llm.texts import (
    Words,
    iter_chunks,
    extract_normalized_words,
    string_hashes,
)
from marketloom.sources.scratch import scratch_table

# In log-odds: the intercept (text with no match), one coefficient per pattern, then one for match density.
PRIOR_COEFFICIENTS = (-3.0, 4.0, 8.0, 8.0, 0.5, 1.0, 0.0)
PRIOR_STRENGTH = 0.05

_NO_SYMBOL = 255


class _Matcher:
    """Matches clauses using the composed grammar and a lexicon that maps words to its input symbols."""

    def __init__(self, abuse_weights: Mapping[str, float]):
        entries = {
            word: (grammar.ABUSE, weight) for word, weight in abuse_weights.items()
        }
        for symbol, words in grammar.WORD_CLASSES.items():
            entries |= dict.fromkeys(
                words.split() if symbol != grammar.ABUSE else (), (symbol, 1.0)
            )
        symbols, weights = zip(*entries.values(), (grammar.WORD, 1.0), strict=True)
        # Key stems by the bitwise complement of their hash so they don't collide with identically spelled words.
        hashes = string_hashes(
            pa.array([term.removesuffix(ANY_ENDING) for term in entries])
        )
        self._lexicon = HashIndex(
            np.where([term.endswith(ANY_ENDING) for term in entries], ~hashes, hashes)
        )
        self._stem_sizes = sorted(
            {len(term.encode()) - 1 for term in entries if term.endswith(ANY_ENDING)}
        )
        self._symbols = np.array(symbols, np.uint8)
        self._weights = np.array(weights, np.float32)
        punctuation_symbols = {
            ord(char): symbol
            for symbol, chars in grammar.PUNCTUATION.items()
            for char in chars
        }
        self._marks = bytes(
            punctuation_symbols.get(byte, _NO_SYMBOL) for byte in range(256)
        )
        self._grammar = grammar.build_abuse_grammar()

    def _entries(self, words: Words) -> np.ndarray:
        """Return each word's lexicon index, falling back to its longest matching stem, or -1 if neither is found."""
        entry_idx = self._lexicon.find(words.hashes())
        for stem_size in reversed(self._stem_sizes):
            unmatched_idx = np.flatnonzero(
                (entry_idx < 0) & (words.ends - words.starts > stem_size)
            )
            starts = words.starts[unmatched_idx]
            entry_idx[unmatched_idx] = self._lexicon.find(
                ~words.texts.hashes(starts, starts + stem_size)
            )
        return entry_idx

    def clause_scores(self, words: Words) -> np.ndarray:
        """Return a score matrix with one row per text and one column per pattern.

        Texts with no abusive or violent words are skipped because no pattern can match them.
        """
        texts = words.texts
        entry_idx = self._entries(words)
        symbols = np.frombuffer(texts.data.translate(self._marks), np.uint8).copy()
        weights = np.ones(len(symbols), np.float32)
        symbols[words.starts], weights[words.starts] = (
            self._symbols[entry_idx],
            self._weights[entry_idx],
        )
        scores = np.zeros((len(texts.offsets) - 1, len(grammar.PATTERNS)))
        trigger_positions = np.flatnonzero(
            (symbols == grammar.ABUSE) | (symbols == grammar.VIOLENCE)
        )
        for text_idx in np.unique(texts.owners(trigger_positions)):
            span = slice(texts.offsets[text_idx], texts.offsets[text_idx + 1])
            mask = symbols[span] != _NO_SYMBOL
            scores[text_idx] = grammar.score_clauses(
                self._grammar, symbols[span][mask].tobytes(), weights[span][mask]
            )
        return scores


def _match_patterns(docs: DataFrame, abuse_weights: Mapping[str, float]) -> Column:
    """Return a struct column with each text's ``n_words`` and per-pattern clause scores."""
    matcher = broadcast_model(docs.sparkSession, _Matcher(abuse_weights))
    field_names = ["n_words", *grammar.PATTERNS]

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def match_clauses(texts: pa.Array) -> pa.Array:
        chunk_results = [np.empty((0, len(field_names)))]
        for chunk in iter_chunks([pa.record_batch({"text": texts})]):
            words = extract_normalized_words(chunk["text"])
            chunk_results.append(
                np.column_stack(
                    [np.diff(words.offsets), matcher.value.clause_scores(words)]
                )
            )
        return pa.StructArray.from_arrays(
            list(np.vstack(chunk_results).T.copy()), field_names
        )

    return match_clauses(F.make_valid_utf8(coalesce_text(docs)))


def _build_features(matches: Column) -> list[Column]:
    scores = [matches[pattern] for pattern in grammar.PATTERNS]
    return [
        F.lit(1.0),
        *map(F.log1p, scores),
        F.sqrt(sum(scores) / F.greatest(matches["n_words"], F.lit(1))),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Abusive words and stems with weights from 0 to 1, and logistic coefficients. The defaults need no labels."""

    abuse: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_ABUSE, 1.0)
    )
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def _chance(self, matches: Column) -> Column:
        log_odds = sum(
            feature * coef
            for feature, coef in zip(
                _build_features(matches), self.coefficients, strict=True
            )
        )
        return 1 / (1 + F.exp(-log_odds))

    def score_of(self, docs: DataFrame) -> Column:
        """Return each row's toxicity score as a column expression, for use in a projection or filter."""
        return self._chance(_match_patterns(docs, self.abuse))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and the underlying clause scores for every row.

        The score depends only on the text, which is never truncated. Null, empty or unmatched text gets the model's
        base rate. Rows are scored independently, even if their ids are null or duplicated. Empty input returns no rows.
        """
        matches = _match_patterns(docs, self.abuse)
        pattern_cols = (matches[pattern].alias(pattern) for pattern in grammar.PATTERNS)
        return docs.select(
            docs["doc_id"].cast("long"),
            self._chance(matches).alias("score"),
            *pattern_cols,
        )


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the prior, using Newton's method with step halving."""
    prior = np.array(PRIOR_COEFFICIENTS)

    def loss(coefficients: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients)).sum()
        return log_loss + PRIOR_STRENGTH / 2 * np.square(coefficients - prior).sum()

    estimate = prior
    for _ in range(100):
        probs = sigmoid(features @ estimate)
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (estimate - prior)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        while loss(estimate - step) > loss(estimate):
            step /= 2
        estimate = estimate - step
    return tuple(estimate.tolist())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled_rows`` of the documents in ``labels`` (``doc_id, toxic``).

    Labels with a null id, a null value or no matching document are ignored. An id with conflicting labels counts as
    toxic, and an id with multiple texts counts once. If there are no usable labels, the default model is returned.
    The model learns up to ``max_terms`` abusive words and as many stems, ranked by document frequency in toxic texts.
    """
    deduped_labels = (
        labels.select(
            labels["doc_id"].cast("long").alias("id"), labels["toxic"].cast("boolean")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = materialize_lookup_table(
        bounded_sample(deduped_labels, "id", max_labelled_rows)
    )
    labelled_texts = scratch_table(select_utf8_texts(docs).join(sampled_labels, "id"))
    lexicon = AbuseLexicon(labelled_texts, max_terms)

    def build_examples(label: int) -> DataFrame:
        """Build training examples for one class, using leave-one-out lexicon weights to avoid label leakage."""
        texts = labelled_texts.filter(F.col("toxic") == bool(label))
        features = F.array(
            _build_features(_match_patterns(texts, lexicon.weights(label, 1 - label)))
        ).alias("terms")
        return (
            texts.select("id", features)
            .groupBy("id")
            .agg(F.max("terms").alias("terms"), F.lit(label).alias("toxic"))
        )

    examples = union_all(map(build_examples, (0, 1))).toArrow().sort_by("id")
    feature_matrix = np.array(examples["terms"].to_pylist()).reshape(
        -1, len(PRIOR_COEFFICIENTS)
    )
    return ToxicityModel(
        lexicon.weights(),
        _fit_coefficients(feature_matrix, examples["toxic"].to_numpy()),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``. Each row is scored on its own text, regardless of its id."""
    return docs.filter(model.score_of(docs) < threshold)
