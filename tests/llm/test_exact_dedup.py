"""Test counting quotient filters, and check exact deduplication against a dictionary-based reference."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketloom.llm import corpus
from marketloom.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from marketloom.llm.quotient_filter import CountingQuotientFilter
from tests.llm.samples import make_documents, id_order, make_edge_case_rows, random_text

FINGERPRINTS = st.lists(
    st.integers(0, 2**64 - 1) | st.sampled_from([0, 1, 2**63, 2**64 - 1]), min_size=1
)


@given(st.lists(FINGERPRINTS, min_size=1, max_size=5))
def test_merging_filters_of_any_size_is_lossless(parts):
    merged = CountingQuotientFilter.merge(
        CountingQuotientFilter.of(np.array(part, np.uint64)) for part in parts
    )
    fingerprints, counts = merged.items()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(parts, [])).items()
    )


def test_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    assert (
        sum(map(len, CountingQuotientFilter.of(fingerprints)[1:]))
        < 0.8 * fingerprints.nbytes
    )


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return Counter(
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for keep_id in [max(ids, key=id_order)]
        for doc_id in ids
    )


def make_rows_with_duplicates():
    rng = random.Random(1)
    texts = [random_text(rng, 5) for _ in range(400)]
    return make_edge_case_rows() + [
        (100 + i, texts[0] if i % 2 else rng.choice(texts)) for i in range(1_500)
    ]


@pytest.mark.parametrize("bits, max_broadcast", [(64, 10_000), (4, 0)])
def test_groups_are_exact_even_when_fingerprints_collide(
    spark, monkeypatch, bits, max_broadcast
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", max_broadcast)
    rows = make_rows_with_duplicates()
    assert Counter(
        map(tuple, duplicate_groups(make_documents(spark, rows), bits).collect())
    ) == expected_groups(rows)


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    rows = make_rows_with_duplicates() + [(5_000, "sent twice")] * 2
    docs = make_documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs, fingerprint_bits=10)
    keep_id_by_digest = {
        digest: keep_id for _, keep_id, _, _, digest in expected_groups(rows)
    }
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(
        row.doc_id for row in deduped_df.select("doc_id").collect()
    ) == Counter(keep_id_by_digest.values())


def test_empty_input_returns_no_rows(spark):
    assert (
        duplicate_groups(make_documents(spark, [])).count()
        == drop_exact_duplicates(make_documents(spark, [])).count()
        == 0
    )
