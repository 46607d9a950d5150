"""Tests for sentence deduplication against a brute-force search over sentence spans."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from marketloom.llm.sentence_dedup import (
    RUN_ON_PIECE_WORDS,
    SpanRule,
    remove_repeated_sentences,
)
from marketloom.llm.texts import string_hashes
from tests.llm.samples import (
    make_documents,
    sort_in_corpus_order,
    make_edge_case_rows,
    random_text,
    random_word,
)

SENTENCE_END_PATTERN = rb"""[.!?]["')\]]?\Z"""


def split_after(words, is_boundary):
    parts = [[]]
    for raw_word in words:
        parts[-1].append(raw_word)
        if is_boundary(raw_word.strip()):
            parts.append([])
    return [part for part in parts if part]


def split_into_sentences(data, rule):
    """Return each sentence as a tuple of its words and its raw bytes, including trailing whitespace."""

    def split_long_sentence(words):
        if len(words) <= rule.run_on_words:
            return [words]
        return split_after(
            words,
            lambda word: string_hashes(pa.array([word]))[0] % RUN_ON_PIECE_WORDS == 0,
        )

    sentences = []
    for line in re.findall(rb"\S[^\n]*\s*", data):
        for words in split_after(
            re.findall(rb"\S+\s*", line),
            lambda word: re.search(SENTENCE_END_PATTERN, word[-2:]),
        ):
            sentences += [
                (tuple(map(bytes.strip, chunk)), b"".join(chunk))
                for chunk in split_long_sentence(words)
            ]
    return sentences


def expected_texts(rows, rule):
    seen, result = set(), Counter()
    for doc_id, data in sort_in_corpus_order(rows):
        sentences, removed_indices = split_into_sentences(data, rule), set()
        for start in range(len(sentences)):
            for stop in range(
                start + 1,
                min(len(sentences), start + rule.sentences + rule.min_words + 2) + 1,
            ):
                span = tuple(words for words, _ in sentences[start:stop])
                n_words = sum(map(len, span))
                if n_words >= rule.long_words or (
                    len(span) >= rule.sentences and n_words >= rule.min_words
                ):
                    removed_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        cleaned = b"".join(
            raw_bytes
            for i, (_, raw_bytes) in enumerate(sentences)
            if i not in removed_indices
        )
        cleaned = data[: len(data) - len(data.lstrip())] + cleaned
        result[doc_id, len(data) - len(cleaned), cleaned.decode()] += 1
    return result


def collect_texts(df):
    return Counter(map(tuple, df.select("doc_id", "n_removed", "text").collect()))


def test_removes_only_later_occurrences_of_three_sentence_spans(spark):
    passage = (
        'The tide came in early. "Nobody saw the boats leave!" Was the harbour empty?'
    )
    partial_match = 'The tide came in early. "Nobody saw the boats leave!" It rained.'
    rows = [
        (2, f"Before. {passage.replace(' ', '  ')}\nAfter."),
        (1, passage),
        (3, partial_match),
        (4, "A. B. C."),
        (5, "A. B. C."),
    ]
    cleaned = dict(
        remove_repeated_sentences(make_documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert cleaned == {
        1: passage,
        2: "Before. After.",
        3: partial_match,
        4: "A. B. C.",
        5: "A. B. C.",
    }


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(sentences=2, min_words=1, long_words=10**9)]
)
def test_shared_passages_and_edge_case_rows_match_reference(spark, rule):
    rng = random.Random(4)
    passages = [random_text(rng, rng.randint(2, 70)) for _ in range(25)] + [
        "Ja. " * 20,
        "word " * 55 + "\n",
    ]
    parts = (
        [
            rng.choice([rng.choice(passages), random_text(rng, 12)[:-1]])
            for _ in range(4)
        ]
        for _ in range(150)
    )
    rows = make_edge_case_rows() + [
        (100 + i, rng.choice(" \n").join(texts)) for i, texts in enumerate(parts)
    ]
    assert collect_texts(
        remove_repeated_sentences(make_documents(spark, rows), rule)
    ) == expected_texts(rows, rule)


@pytest.mark.parametrize("punctuated", [True, False])
def test_detects_duplicates_starting_mid_sentence_and_keeps_first_occurrence(
    spark, punctuated
):
    rng = random.Random(14)
    passages = [
        (
            random_text(rng, 70)
            if punctuated
            else " ".join(random_word(rng) for _ in range(90))
        )
        for _ in range(100)
    ]
    rows = [
        (i, f"{random_text(rng, 30)[:-1]} {text} {random_text(rng, 30)}")
        for i, text in enumerate(passages * 2)
    ]
    modified_df = remove_repeated_sentences(make_documents(spark, rows)).filter(
        "n_removed > 0"
    )
    assert sorted(row.doc_id for row in modified_df.collect()) == list(range(100, 200))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_words(spark, rows):
    assert collect_texts(
        remove_repeated_sentences(make_documents(spark, rows))
    ) == expected_texts(rows, SpanRule())
