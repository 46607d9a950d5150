"""Tests for source mixing: target allocation, min-cost max-flow against brute force, and document sampling."""

import itertools
import random
from collections import Counter

import pytest

from marketloom.llm import mixing
from marketloom.llm.mixing import cycling_weights, plan_mix
from marketloom.llm.quota_flow import (
    STEPS_PER_PASS,
    allocate_capped_targets,
    route_quotas,
)
from tests.llm.samples import (
    make_documents,
    make_edge_case_rows,
    random_text,
    split_lowercase_words,
)

SCHEMA = "doc_id long, text string, source string"


def test_excess_is_redistributed_until_all_targets_are_within_cap():
    targets = allocate_capped_targets(
        {"a": 10, "b": 100, "c": 890, "d": 0},
        {"a": 5, "b": 2, "c": 1, "d": 5},
        1_000,
        3,
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0}


@pytest.mark.parametrize("seed", range(25))
def test_route_quotas_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = [("a",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")]
    sizes = {pattern: rng.randint(1, 3) for pattern in rng.sample(patterns, 3)}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), words in flows.items():
            outflow[pattern] += words
            inflow[source] += words
        is_feasible = all(outflow[p] <= 2 * sizes[p] for p in sizes) and all(
            inflow[s] <= quotas[s] for s in quotas
        )
        cost = sum(
            -(-word * STEPS_PER_PASS // sizes[p])
            for p in sizes
            for word in range(1, outflow[p] + 1)
        )
        return is_feasible, outflow.total(), -cost

    all_flows = itertools.product(*(range(quotas[source] + 1) for _, source in arcs))
    assert score_flow(route_quotas(sizes, quotas, 2)) == max(
        score_flow(dict(zip(arcs, words))) for words in all_flows
    )


def test_sources_approximate_targets_regardless_of_row_order(spark):
    rng = random.Random(6)
    sources = rng.choices(
        ["hot", "Zeta", "é", "tiny", None], [60, 15, 15, 1, 9], k=2_000
    )
    rows = [
        (i, random_text(rng, rng.randint(1, 40)), source)
        for i, source in enumerate(sources)
    ]
    weights = cycling_weights(5, 2, 1)
    mix = plan_mix(make_documents(spark, rows, SCHEMA), weights)
    selection = mix.selection().collect()
    sampled_words = Counter()
    for row in selection:
        assert 0 <= row.copies <= 3 and row.taken == row.copies * len(
            split_lowercase_words(rows[row.doc_id][1])
        )
        sampled_words[row.source] += row.taken
    source_weights = {"Zeta": 5, "hot": 2, "tiny": 1, "é": 5, None: 2}
    assert mix.targets == allocate_capped_targets(
        mix.source_sizes, source_weights, sum(row.size for row in selection), 3
    )
    assert all(
        abs(sampled_words[source] - target) <= 20
        for source, target in mix.targets.items()
    )
    assert set(
        plan_mix(make_documents(spark, rows[::-1], SCHEMA), weights)
        .selection()
        .collect()
    ) == set(selection)
    assert set(
        plan_mix(make_documents(spark, rows, SCHEMA), weights, seed=1)
        .selection()
        .collect()
    ) != set(selection)


def test_multi_source_documents_are_assigned_to_avoid_oversampling(spark):
    memberships = (
        [["web"]] * 300
        + [["web", "books"]] * 100
        + [["books", "web", "web"]] * 100
        + [["books"]] * 100
    )
    rows = [
        (i, "two words", sources) for i, sources in enumerate([*memberships, [], None])
    ]
    docs = make_documents(spark, rows, "doc_id long, text string, source array<string>")
    mix = plan_mix(docs, {"web": 1, "books": 1}, total_words=1_200)
    assert mix.flows == {
        (("web",), "web"): 600,
        (("books", "web"), "books"): 400,
        (("books",), "books"): 200,
    }
    assert Counter(row.copies for row in mix.selection().collect()) == {1: 600, 0: 2}


def test_edge_case_rows_match_planned_copy_counts(spark):
    rows = [
        (*row, source)
        for row, source in zip(
            make_edge_case_rows(), itertools.cycle(["a", None, "", "a", "a"])
        )
    ]
    docs = make_documents(spark, rows, SCHEMA)
    mix = plan_mix(docs, cycling_weights(5, 2, 1))
    selection = mix.selection().collect()
    mixed_df = mix.take(docs)
    assert Counter((row.doc_id, row.size) for row in selection) == Counter(
        (i, len(split_lowercase_words(t))) for i, t, _ in rows
    )
    assert mixed_df.columns == docs.columns
    assert Counter(
        map(tuple, mixed_df.select("doc_id", "copy_no").collect())
    ) == Counter(
        (row.doc_id, copy_index + 1)
        for row in selection
        for copy_index in range(row.copies)
    )


def test_empty_table_returns_empty_mix(spark):
    docs = make_documents(spark, [], SCHEMA)
    mix = plan_mix(docs, cycling_weights(1))
    assert (mix.targets, mix.selection().count(), mix.take(docs).count()) == ({}, 0, 0)


def test_too_many_source_combinations_raise_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)
    with pytest.raises(ValueError, match="combinations"):
        plan_mix(
            make_documents(spark, [(1, "x", "a"), (2, "y", "b")], SCHEMA), {"a": 1}
        )
