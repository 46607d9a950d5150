"""Tests for the Hamming join and near-duplicate grouping against an all-pairs reference implementation."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from marketloom.frames import create_literal_df
from marketloom.llm import components, corpus, group_links, hamming_join, near_dedup
from marketloom.llm.components import find_connected_components
from marketloom.llm.hamming_join import CHUNK_SYMBOLS, MultiIndex, hamming_links
from marketloom.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.samples import (
    make_documents,
    apply_random_edits,
    id_order,
    make_edge_case_rows,
    random_text,
    split_lowercase_words,
)


def expected_component_min_ids(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group, key=id_order) for node, group in groups.items()}


def expected_groups(rows):
    def get_shingles(words):
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(1, len(words))))
        }

    shingle_sets = [
        (doc_id, get_shingles(split_lowercase_words(text))) for doc_id, text in rows
    ]
    edges = (
        (i, j)
        for (i, a), (j, b) in itertools.combinations(shingle_sets, 2)
        if 4 * len(a & b) >= 3 * len(a | b) > 0
    )
    min_ids = expected_component_min_ids([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (doc_id, len(shingles), min_ids[doc_id], min_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


@pytest.mark.parametrize("index", [MultiIndex(6, 1), MultiIndex(3, 2)])
def test_hamming_join_finds_pairs_with_evenly_spread_mismatches(spark, index):
    rng, rows = np.random.default_rng(0), []
    for i in range(60):
        left = rng.integers(0, 2**16, (index.n_chunks, CHUNK_SYMBOLS), np.uint16)
        mismatch_mask = (
            np.arange(left.size).reshape(CHUNK_SYMBOLS, -1).T
            < index.max_distance + i % 2
        )
        right = left ^ rng.permutation(rng.permuted(mismatch_mask, axis=1))
        rows += [
            (2 * i + side, signature.ravel().view(np.int64).tolist())
            for side, signature in enumerate((left, right))
        ]
    edges_df = hamming_links(
        create_literal_df(spark, rows, "node long, signature array<long>"), index
    )
    assert set(map(tuple, edges_df.collect())) == {
        (2 * i + 1, 2 * i) for i in range(0, 60, 2)
    }


def test_signature_size_meets_false_negative_bound():
    assert MultiIndex.for_similarity(0.75, 2e-7) == MultiIndex(
        n_chunks=24, chunk_errors=1
    )
    assert MultiIndex.for_similarity(0.5, 1e-6).miss_chance(0.5) <= 1e-6


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_connected_components_label_long_chains_with_min_id(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(7).sample(range(-500, 500), 400)
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((nodes[300], node) for node in nodes[301:]),
    ]
    components_df = find_connected_components(
        create_literal_df(spark, edges, "one long, other long")
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        expected_component_min_ids(nodes, edges).items()
    )


def test_handles_edge_case_rows_and_pairs_at_jaccard_threshold(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = make_edge_case_rows() + [
        (20, make_text("a", 100)),
        (21, make_text("a", 75)),
        (22, make_text("b", 100)),
    ]
    rows += [
        (23, make_text("b", 74)),
        (24, "Two  words"),
        (25, "two\tWORDS"),
        (26, "two words more"),
    ]
    rows += [(27, "É"), (28, "é")]
    groups = near_duplicate_groups(make_documents(spark, rows)).collect()
    assert Counter(map(tuple, groups)) == expected_groups(rows)
    assert {row.doc_id for row in groups if not row.kept} & set(range(20, 29)) == {
        21,
        25,
    }


def test_splitting_large_groups_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(hamming_join, "BLOCK_SIGNATURES", 24)
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 24)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(8)
    original = random_text(rng, 100)
    passage = random_text(rng, 40)
    texts = [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(150)]
    texts += [apply_random_edits(rng, rng.choice(texts), 2) for _ in range(60)] + [
        f"{passage} {random_text(rng, 20)}" for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    assert Counter(
        map(tuple, near_duplicate_groups(make_documents(spark, rows)).collect())
    ) == expected_groups(rows)


@pytest.mark.parametrize("own_words", [14, 60])
def test_shared_template_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, own_words
):
    monkeypatch.setattr(hamming_join, "BLOCK_SIGNATURES", 8)
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 8)
    select_candidates = group_links._strays_or_cover
    sizes = []

    def record_group_sizes(members, unmatched, cover):
        candidates = select_candidates(members, unmatched, cover)
        sizes.append(
            [
                df.groupBy("group").count().groupBy().max("count").first()[0]
                for df in (unmatched, candidates)
            ]
        )
        return candidates

    monkeypatch.setattr(group_links, "_strays_or_cover", record_group_sizes)
    rng = random.Random(15)
    template = random_text(rng, 60)
    texts = [f"{template} {random_text(rng, own_words)}" for _ in range(500)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:6]] + [
        f"{text} {random_text(rng, 20)}" for text in texts[6:12]
    ]
    rows = list(enumerate(texts))
    assert Counter(
        map(tuple, near_duplicate_groups(make_documents(spark, rows)).collect())
    ) == expected_groups(rows)
    max_unmatched, max_candidates = np.max(sizes, axis=0)
    assert max_candidates <= 8 * group_links.FEW_STRAY_BLOCKS < max_unmatched / 4


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
