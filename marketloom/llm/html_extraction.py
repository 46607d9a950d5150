"""Extract the main text of web pages with a recurrent sequence labeller over HTML blocks.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (WWW 2020). Each
leaf block is encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM processes the whole
sequence, so each block is classified using both its own features and the surrounding context.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import segment_indices, sizes_to_offsets
from marketloom.llm.bilstm import BiLstm
from marketloom.llm.corpus import bounded_sample, broadcast_model, coalesce_text
from marketloom.llm.html_blocks import (
    BOILERPLATE_MASK,
    TRAIT_FLAGS,
    Block,
    extract_leaf_blocks,
    build_trait_mask,
)
from marketloom.llm.page_layouts import PHRASES, generate_labelled_page
from marketloom.llm.texts import iter_chunks, extract_normalized_words

WORD_BUCKETS = 32
N_NUMERIC_FEATURES = 8
N_FEATURES = 2 * len(TRAIT_FLAGS) + N_NUMERIC_FEATURES + WORD_BUCKETS
MAX_SAMPLE_PAGE_BYTES = 1 << 17

_ARTICLE = build_trait_mask("article")
_HEADER = build_trait_mask("header", ".header")


def _compute_numeric_features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's length, link density, end punctuation, DOM depth changes and container text ratios."""
    total_chars = 1 + sum(len(block.text) * (1 - block.link_share) for block in blocks)
    for block in blocks:
        parent = block.element.parent or block.element
        yield (
            min(math.log1p(len(block.text)), 7) / 2 - 2,
            2 * block.link_share,
            block.text.endswith((".", "!", "?")),
            min(block.closed, 5) / 2,
            min(block.opened, 5) / 2,
            block.element.n_chars / total_chars,
            parent.n_chars / total_chars,
            (parent.parent or parent).n_chars / total_chars,
        )


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the row offsets of the pages.

    Each row holds the trait flags of the tag path and its last element, numeric features and a hashed bag of words.
    """
    blocks = [block for page in pages for block in page]
    traits = np.array(
        [(block.element.path_traits, block.element.traits) for block in blocks], "<u8"
    )
    flags = np.unpackbits(
        traits.reshape(-1, 1).view(np.uint8),
        axis=1,
        count=len(TRAIT_FLAGS),
        bitorder="little",
    )
    numeric = np.array(
        [row for page in pages for row in _compute_numeric_features(page)], np.float32
    )
    words = extract_normalized_words(
        pa.array([block.text for block in blocks], pa.large_string())
    )
    n_words = np.diff(words.offsets)
    bins = segment_indices(n_words)[0] * WORD_BUCKETS + (
        words.hashes().view(np.int64) & (WORD_BUCKETS - 1)
    )
    bow = np.bincount(bins, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    ) / (n_words[:, None] + 3)
    features = np.hstack(
        [
            flags.reshape(-1, 2 * len(TRAIT_FLAGS)),
            numeric.reshape(-1, N_NUMERIC_FEATURES),
            bow,
        ],
        dtype=np.float32,
    )
    return features, sizes_to_offsets(np.array([len(page) for page in pages]))


def _infer_weak_labels(blocks: Sequence[Block]) -> list[float]:
    """Infer a weak label for each block from the markup: 1 for article text, 0 for boilerplate, NaN if unknown."""

    def infer_label(block: Block) -> float:
        path_traits = block.element.path_traits
        if path_traits & BOILERPLATE_MASK or (
            path_traits & _HEADER and not path_traits & _ARTICLE
        ):
            return 0.0
        in_article = (block.element.parent or block.element).traits & _ARTICLE
        return (
            1.0
            if in_article and block.element.tag != "div" and block.link_share < 0.5
            else math.nan
        )

    return [infer_label(block) for block in blocks]


def fit_block_labeller(
    pages: DataFrame,
    max_sample_pages: int = 200,
    n_layouts: int = 3_000,
    epochs: int = 5,
    seed: int = 0,
) -> BiLstm:
    """Train a weakly supervised block labeller on at most ``max_sample_pages`` pages plus synthetic layouts.

    A sampled page is used only if its markup identifies an article, and only its unambiguous blocks are labelled.
    The ``n_layouts`` synthetic layouts are filled with words from the sample. Pages larger than
    ``MAX_SAMPLE_PAGE_BYTES`` are skipped. If the input is empty, training uses only the synthetic layouts.
    """
    sample_df = bounded_sample(
        pages.select("page_id", coalesce_text(pages, "html").alias("html")),
        "page_id",
        max_sample_pages,
    )
    sample_df = sample_df.filter(
        F.octet_length("html") <= MAX_SAMPLE_PAGE_BYTES
    ).select(F.make_valid_utf8("html"))
    sampled_pages = [extract_leaf_blocks(html) for html, in sample_df.collect()]
    words = " ".join(block.text for blocks in sampled_pages for block in blocks).split()
    words += (
        30
        * " ".join(phrase for phrases in PHRASES.values() for phrase in phrases).split()
    )

    def iter_labelled_pages() -> Iterator[tuple[list[Block], list]]:
        rng = random.Random(seed)
        yield from ((blocks, _infer_weak_labels(blocks)) for blocks in sampled_pages)
        yield from (generate_labelled_page(rng, words) for _ in range(n_layouts))

    labeller = BiLstm(N_FEATURES, seed=seed)
    examples = [
        (vectorize_blocks([blocks])[0], np.array(labels, "f4"))
        for blocks, labels in iter_labelled_pages()
        if 1 in labels
    ]
    labeller.fit(examples, epochs)
    return labeller


def predict_main_texts(labeller: BiLstm, htmls: Iterable[str]) -> list[str]:
    """Return, for each page, the blocks classified as main text, joined by spaces."""
    pages = [extract_leaf_blocks(html) for html in htmls]
    features, offsets = vectorize_blocks(pages)
    content_masks = np.split(labeller.chances(features, offsets) >= 0.5, offsets[1:-1])
    return [
        " ".join(block.text for block in compress(page, mask))
        for page, mask in zip(pages, content_masks)
    ]


def _extract_batches(
    batches: Iterable[pa.RecordBatch], labeller: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, max_bytes=1 << 21):
        texts = pa.array(
            predict_main_texts(labeller.value, chunk["text"].to_pylist()),
            chunk["text"].type,
        )
        yield chunk.drop_columns("text").append_column("text", texts)


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each ``page_id, url, html`` row, in one pass without a shuffle.

    Pages are parsed in full regardless of length or malformed markup. A page that is null, empty or has no main
    text yields an empty string. IDs and URLs pass through unchanged, including nulls and duplicates, and other
    columns are ignored. Empty input returns no rows.
    """
    html_df = pages.select(
        "page_id", "url", F.make_valid_utf8(coalesce_text(pages, "html")).alias("text")
    )
    extracted_df = html_df.mapInArrow(
        partial(
            _extract_batches, labeller=broadcast_model(pages.sparkSession, labeller)
        ),
        html_df.schema,
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
