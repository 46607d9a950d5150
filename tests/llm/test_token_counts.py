"""Tests for token counts against the reference tokenizer's encoding of the full text."""

import base64
import os
import random
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from marketloom.llm.arrays import segment_sums
from marketloom.llm.encoders import (
    BLANK_MARK,
    GPT2_SPLIT_PATTERN,
    ByteLevelEncoder,
    load_encoder,
)
from marketloom.llm.queries import TOKENIZER_FILE
from marketloom.llm.texts import Texts
from marketloom.llm.token_counts import count_tokens
from tests.llm.samples import make_documents, make_edge_case_rows, random_text

EDGE_CASE_CHARS = [
    *" \n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}'!1²aé中\N{COMBINING ACUTE ACCENT}\x00"
]
EDGE_CASE_CHARS += [
    "  ",
    "'s",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|endo",
    "ftext|>",
    " a",
    "a ",
    "Σ",
    BLANK_MARK,
    "<s>",
]
OTHER_TOKENIZER_FILES = [
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
    "byte_bpe_multi_50k.tiktoken",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, *OTHER_TOKENIZER_FILES])
def path(request):
    return f"{os.environ['TOKENIZER_DIR']}/{request.param}"


@pytest.fixture(scope="module")
def n_tokens(path):
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    elif path.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encode = Encoding(
            "whole",
            pat_str=GPT2_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary
    else:
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    return lambda text: len(encode(text or ""))


@pytest.fixture(scope="module")
def encoder(path):
    return load_encoder(path)


@settings(max_examples=1_000, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_pre_token_lengths_sum_to_full_text_token_count(encoder, n_tokens, texts):
    pre_tokens = encoder.pre_tokens(Texts.of(pa.array(texts, pa.string())))
    lengths = encoder.lengths(
        pre_tokens, np.arange(len(pre_tokens.starts)), pre_tokens.hashes()
    )
    assert segment_sums(lengths, pre_tokens.offsets).tolist() == list(
        map(n_tokens, texts)
    )


@pytest.mark.parametrize("table_size", [0, 50, 100_000])
def test_counts_are_independent_of_lookup_table_size(spark, path, n_tokens, table_size):
    rng = random.Random(5)
    rows = make_edge_case_rows() + [
        (100 + i, random_text(rng, 20) + "".join(rng.choices(EDGE_CASE_CHARS, k=30)))
        for i in range(300)
    ]
    expected = Counter(
        (doc_id, len((text or "").encode()), n_tokens(text)) for doc_id, text in rows
    )
    assert (
        Counter(
            map(
                tuple,
                count_tokens(make_documents(spark, rows), path, table_size).collect(),
            )
        )
        == expected
    )


def test_count_tokens_does_not_shuffle(spark, path):
    counts_df = count_tokens(make_documents(spark, [(1, "a few words")]), path)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_table_returns_no_rows(spark, path):
    assert count_tokens(make_documents(spark, []), path).count() == 0


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder('{"normalizer": {"type": "Lowercase"}}')


def test_rejects_tokenizer_whose_tokens_cross_word_boundaries(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"f ", b"f t"]
    vocab_path = tmp_path / "phrases.tiktoken"
    vocab_path.write_bytes(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(ValueError, match="each word by itself"):
        load_encoder(str(vocab_path), split_pattern=r"(?s).+")
