"""Tests for the toxicity clause grammar and supervised training. The abusive sentences are synthetic test data."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketloom.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from marketloom.llm.toxicity_grammar import (
    N_SYMBOLS,
    PATTERNS,
    PLAIN_WEIGHT,
    Transducer,
)
from tests.llm.samples import (
    SYLLABLES,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
SENTENCES = {
    "You are an idiot.": "aimed_insults",
    "Du bist ein Trottel": "aimed_insults",
    "I'm going to hurt you": "threats",
    "Te voy a matar": "threats",
    "That is not fair, you moron!": "aimed_insults",
    'She said "hello". You utter imbecile.': "aimed_insults",
    "You are not an idiot.": "negated",
    "I don’t want to hurt you.": "negated",
    "He said that you are an idiot.": "reported",
    "The note read “Go away. I will kill you” in red.": "reported",
    "What a stupid mistake": "insults",
    "Thank you. Stupid weather.": "insults",
    "This will kill the process. You can restart it.": None,
    "The fall could hurt you.": None,
    "Scunthorpe idiotypes": None,
}


@given(st.lists(st.integers(0, N_SYMBOLS - 1), max_size=30))
def test_transducer_composition_matches_sequential_application(symbols):
    def transduce(transducer, inputs):
        state = 0
        for symbol, weight in inputs:
            state, output, factor = transducer.arcs[state][symbol]
            yield output, weight * factor

    first = Transducer.of(
        0, lambda state, symbol: (symbol % 3, (symbol + state) % N_SYMBOLS, 1 + state)
    )
    second = Transducer.of(
        1, lambda state, symbol: ((state + symbol) % 2, symbol * state, 1 + symbol)
    )
    inputs = [(symbol, 1) for symbol in symbols]
    assert list(transduce(first.compose(second), inputs)) == list(
        transduce(second, transduce(first, inputs))
    )


def test_scores_clauses_rather_than_individual_words(spark):
    texts = list(SENTENCES)
    for row in (
        ToxicityModel().score(make_documents(spark, list(enumerate(texts)))).collect()
    ):
        expected = SENTENCES[texts[row.doc_id]]
        assert [pattern for pattern in PATTERNS if row[pattern]] == [expected] * bool(
            expected
        ), texts[row.doc_id]
        assert (row.score >= 0.5) == (expected in ("aimed_insults", "threats")), texts[
            row.doc_id
        ]


def test_learns_new_abusive_terms_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(10)
    abusive_terms = ["grombix", "snarflu", "blörtig", "quenzax"]

    def make_text(is_toxic):
        return " ".join(
            f"{random_text(rng, 25)[:-1]} {rng.choice(abusive_terms) * is_toxic}"
            for _ in range(3)
        )

    duplicated_text = make_text(True)
    rows = [(i, make_text(i % 9 == 0)) for i in range(900)]
    rows += [
        (900 + 9 * i, apply_random_edits(rng, duplicated_text, 2)) for i in range(200)
    ]
    labels = [(doc_id, int(doc_id % 9 == 0)) for doc_id, _ in rows[200:]] + [
        (None, 1),
        (5, None),
        (10**6, 1),
        (207, 0),
    ]
    docs = make_documents(spark, rows + make_edge_case_rows()[:3])
    model = fit_toxicity(docs, make_documents(spark, labels, LABEL_SCHEMA))
    assert model.abuse.keys() - ToxicityModel().abuse.keys() == set(abusive_terms)
    held_out_df = drop_toxic(make_documents(spark, rows[:200]), model)
    assert held_out_df.columns == docs.columns
    assert sorted(row.doc_id for row in held_out_df.collect()) == [
        i for i in range(200) if i % 9
    ]


def test_detects_unseen_insult_variants_by_stem(spark):
    rng = random.Random(16)
    suffixes = rng.sample(
        [first + second for first in SYLLABLES for second in SYLLABLES], 60
    )
    rows = [(i, random_text(rng, 40)) for i in range(600)]
    rows += [
        (600 + i, f"{random_text(rng, 40)} Grömbix{suffix}!")
        for i, suffix in enumerate(suffixes)
    ]
    labels = [(doc_id, int(doc_id >= 600)) for doc_id, _ in rows if doc_id % 2]
    model = fit_toxicity(
        docs := make_documents(spark, rows), make_documents(spark, labels, LABEL_SCHEMA)
    )
    assert model.abuse.keys() - ToxicityModel().abuse.keys() == {"grömbix*"}
    assert sorted(row.doc_id for row in drop_toxic(docs, model).collect()) == list(
        range(600)
    )


def test_does_not_learn_stems_from_known_insults_or_single_document_topics(spark):
    rng = random.Random(17)
    topic = " ".join(f"photo{suffix}" for suffix in SYLLABLES)
    cases = (
        [("", 0)] * 400
        + [("snarflu", 1), ("snarfix", 1)] * 20
        + [("snarfen", 0), (f"snarflu {topic}", 1)]
    )
    docs = make_documents(
        spark,
        [(i, f"{random_text(rng, 40)} {words}") for i, (words, _) in enumerate(cases)],
    )
    labels_df = make_documents(
        spark, [(i, toxic) for i, (_, toxic) in enumerate(cases)], LABEL_SCHEMA
    )
    assert fit_toxicity(
        docs, labels_df
    ).abuse.keys() - ToxicityModel().abuse.keys() == {"snarflu", "snarfix"}


def test_prefers_exact_match_then_longest_stem(spark):
    model = ToxicityModel({"gro*": 0.25, "gromb*": 0.5, "grombix": 1.0})
    weights = {
        "gro": 0,
        "grot": 0.25,
        "gromb": 0.25,
        "grombo": 0.5,
        "grombix": 1,
        "agrombix": 0,
    }
    scores = sorted(
        model.score(make_documents(spark, list(enumerate(weights)))).collect()
    )
    assert [row.insults / PLAIN_WEIGHT for row in scores] == pytest.approx(
        list(weights.values())
    )


def test_drop_toxic_evaluates_udf_once_without_shuffle(spark):
    rows = make_edge_case_rows() + [(6, "you idiot"), (None, "you idiot")]
    filtered_df = drop_toxic(make_documents(spark, rows), ToxicityModel())
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("match_clauses") == 1
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        make_edge_case_rows()
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    rows = make_edge_case_rows() + [(50, "calm " * 200_000 + "you idiot")]
    scores = ToxicityModel().score(make_documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 < row.score < 1 and (row.score >= 0.5) == (row.doc_id == 50) for row in scores
    )


@pytest.mark.parametrize("rows, labels", [([], [(1, 1)]), ([(1, "some text")], [])])
def test_fit_returns_default_model_without_labelled_documents(spark, rows, labels):
    model = fit_toxicity(
        make_documents(spark, rows), make_documents(spark, labels, LABEL_SCHEMA)
    )
    assert model == ToxicityModel() and model.score(
        make_documents(spark, rows)
    ).count() == len(rows)
