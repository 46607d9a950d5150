"""Tests for bucket-pointer refinement against a naive sort, and byte removal against a sliding-window reference."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketloom.llm import corpus
from marketloom.llm.suffix_array import refine_buckets
from marketloom.llm.suffix_dedup import remove_repeated_bytes
from marketloom.llm.texts import Texts
from tests.llm.samples import (
    make_documents,
    apply_random_edits,
    sort_in_corpus_order,
    make_edge_case_rows,
    random_text,
)


@given(st.text("ab", max_size=80) | st.text("abcé", max_size=80))
def test_full_refinement_returns_suffix_array(text):
    data = text.encode()
    suffixes, _ = refine_buckets(Texts.of(pa.array([text])), len(data) + 1)
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


@given(st.text("a\x00", max_size=120), st.integers(1, 40))
def test_suffixes_share_bucket_iff_prefixes_match(text, depth):
    _, pointers = refine_buckets(Texts.of(pa.array([text])), depth)
    pairs = {
        (text[start : start + depth], pointers[start])
        for start in range(len(text) - depth + 1)
    }
    assert (
        len(pairs)
        == len({prefix for prefix, _ in pairs})
        == len({pointer for _, pointer in pairs})
    )


def expected_removals(rows, length):
    seen, result = set(), Counter()
    for doc_id, data in sort_in_corpus_order(rows):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removal_mask))
        result[
            doc_id,
            len(data),
            sum(removal_mask),
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        ] += 1
    return result


def collect_removals(df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    rng = random.Random(2)
    below_limit, at_limit = ("".join(rng.choices("ACGT", k=size)) for size in (99, 100))
    rows = make_edge_case_rows() + [
        (20, f"<{below_limit}>"),
        (21, f"[{below_limit}]"),
        (22, f"<{at_limit}>"),
        (23, f"[{at_limit}]"),
    ]
    rows += [(24, at_limit[:50]), (25, at_limit[50:])]
    assert collect_removals(
        remove_repeated_bytes(make_documents(spark, rows))
    ) == expected_removals(rows, 100)


@pytest.mark.parametrize("length, max_broadcast", [(100, 10_000), (11, 0)])
def test_splitting_skewed_groups_preserves_result(
    spark, monkeypatch, length, max_broadcast
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(3)
    original = random_text(rng, 120)
    passage = random_text(rng, 25)
    variants = [apply_random_edits(rng, original, 3) for _ in range(40)]
    texts = rng.choices(variants, k=120) + [
        f"{random_text(rng, 3)} {passage} {random_text(rng, 3)}" for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    cleaned_df = remove_repeated_bytes(
        make_documents(spark, rows), length, block_bytes=2_000
    )
    assert collect_removals(cleaned_df) == expected_removals(rows, length)


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).count() == 0
