"""Tests for log-bilinear model normalisation, held-out improvement, and unigram scores against reference counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from marketloom.llm import lm_scoring
from marketloom.llm.lm_scoring import fit_language_model
from marketloom.llm.log_bilinear import LogBilinear, Scorer
from tests.llm.samples import (
    make_documents,
    id_order,
    make_edge_case_rows,
    random_text,
    split_lowercase_words,
)


def test_probabilities_sum_to_one_for_any_context():
    rng, vocab_size = np.random.default_rng(0), 700
    unigram = rng.dirichlet(np.ones(vocab_size))
    model = LogBilinear.untrained(vocab_size, 3, 8, seed=0)
    model.parameters[:] = rng.normal(0, 0.7, model.parameters.shape)
    scorer = Scorer(model, unigram, seed=0)
    for length in (0, 1, 6):
        texts = np.column_stack(
            [
                np.tile(rng.integers(vocab_size, size=length), (vocab_size, 1)),
                np.arange(vocab_size),
            ]
        )
        gains = scorer.log10_gains(
            texts.ravel(), np.arange(vocab_size + 1) * (length + 1)
        ).reshape(texts.shape)[:, -1]
        assert unigram @ 10**gains == pytest.approx(1, abs=1e-4)


def test_model_learns_word_order(spark):
    rng = random.Random(11)

    def generate_random_walk():
        steps = np.cumsum([rng.randrange(30), *rng.choices([1, 2], k=99)]) % 30
        return [f"w{step}" for step in steps]

    model = fit_language_model(
        make_documents(
            spark, [(i, " ".join(generate_random_walk())) for i in range(3_000)]
        )
    )
    words = generate_random_walk()
    held_out_df = make_documents(
        spark, [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    )
    ordered, shuffled = sorted(model.score(held_out_df).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score and ordered.perplexity < 4


@pytest.mark.parametrize("broadcast_words", [0, 20, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_size(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(lm_scoring, "BROADCAST_WORDS", broadcast_words)
    train_rows = make_edge_case_rows()
    rows = make_edge_case_rows() + [
        (50, f"never seen {random_text(random.Random(12), 50)}")
    ]
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    model = fit_language_model(make_documents(spark, train_rows))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    expected = sorted(
        (
            id_order(doc_id),
            len(freqs),
            np.count_nonzero(freqs),
            np.log10((freqs + 1) / smoothed_total).sum(),
        )
        for doc_id, text in rows
        for freqs in [
            np.array([counts[token] for token in [*split_lowercase_words(text), None]])
        ]
    )
    scores = model.score(make_documents(spark, rows)).collect()
    assert sorted((id_order(row.doc_id), *row[1:4]) for row in scores) == [
        pytest.approx(row) for row in expected
    ]
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_fitted_on_empty_table_scores_zero(spark):
    model = fit_language_model(make_documents(spark, []))
    assert model.score(make_documents(spark, [])).count() == 0
    assert tuple(model.score(make_documents(spark, [(1, "any words")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
