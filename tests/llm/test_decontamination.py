"""Test leak detection against the exact containment of every benchmark item in every document."""

import random
import re
from collections import Counter

import pytest

from marketloom.llm.decontamination import (
    INDEX_BYTES,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.samples import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(1, len(words))))
    }


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 150_000])
def test_finds_all_contained_items_regardless_of_length(spark, index_bytes):
    rng = random.Random(9)
    items = [
        (item_id, random_text(rng, rng.choice([5, 6, 9, 14, 30, 70, 300])))
        for item_id in range(50)
    ]
    joined_items = " and ".join(text for _, text in items[:9])
    rows = make_edge_case_rows() + [
        (99, f"{random_text(rng, 30_000)} {joined_items} {random_text(rng, 9_000)}")
    ]
    for i in range(200):
        leaked = apply_random_edits(rng, rng.choice(items)[1], rng.randint(0, 3))
        rows.append(
            (
                100 + i,
                f"{random_text(rng, 80)} “{leaked.title()}” {random_text(rng, 40)}".replace(
                    "Ss", "ß"
                ),
            )
        )
    items += [(50, None), (51, "..."), (52, "One!"), (None, items[0][1]), items[1]]
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    expected = Counter(
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for item_id, item_shingles in shingled_items
        if 2 * len(item_shingles & doc_shingles) >= len(item_shingles) > 0
    )
    leaks = find_leaks(
        make_documents(spark, rows),
        make_documents(spark, items, ITEM_SCHEMA),
        index_bytes=index_bytes,
    )
    assert Counter(map(tuple, leaks.collect())) == expected
    assert expected.total() > 100


def test_flags_and_drops_only_contaminated_documents(spark):
    question = "Which river runs through the old capital of the northern province?"
    rows = [
        (1, f"Quiz: {question.upper()} Think."),
        (2, "Which river runs through the"),
        (3, None),
        (None, question),
    ]
    docs = make_documents(spark, rows)
    benchmark = make_documents(spark, [(8, question), (7, question)], ITEM_SCHEMA)
    assert set(
        map(tuple, contamination_report(docs, find_leaks(docs, benchmark)).collect())
    ) == {
        (1, True, 2, 1.0, 7),
        (2, False, 0, 0.0, None),
        (3, False, 0, 0.0, None),
        (None, True, 2, 1.0, 7),
    }
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, "a b")], [(1, None)])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, rows, items):
    assert (
        find_leaks(
            make_documents(spark, rows), make_documents(spark, items, ITEM_SCHEMA)
        ).count()
        == 0
    )
