"""Adapters for three tokenizer libraries that split texts into pre-tokens with additive token counts."""

from __future__ import annotations

import base64
import copy
import json
import re
import sys
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from marketloom.llm.texts import Texts, Words

CACHE_SLOTS = 1 << 21
# GPT-2's pre-tokenization regex. A ranks file does not record which split pattern it needs.
GPT2_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SentencePiece's marker for a space.
BLANK_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

UNSEEN, LETTER, NUMBER, SYMBOL, SPACE = range(5)

_SPACING = [
    ord(BLANK_MARK),
    *(code for code in range(ord("\N{IDEOGRAPHIC SPACE}") + 1) if chr(code).isspace()),
]
_PROBE_TEXT = (
    " It's one of the 12 000 (or so) words,  to be cut\n in Zürich - 中 文 ! ? "
)


def _decode_texts(texts: Texts) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text, its code points, their byte offsets, and each text's code point offset."""
    text = texts.data[: texts.size].decode()
    byte_offsets = np.append(np.flatnonzero(texts.codes & 0xC0 != 0x80), texts.size)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return text, code_points, byte_offsets, np.searchsorted(byte_offsets, texts.offsets)


class Encoder(ABC):
    """Tokenizer with a per-worker cache. The backend is loaded lazily, so an unused encoder can be pickled."""

    # Whether a word is encoded with its leading space. Otherwise the backend drops the space or adds it back itself.
    _keeps_blanks = False

    @cached_property
    def _cache(self) -> tuple[np.ndarray, np.ndarray]:
        """Direct-mapped cache of pre-token hashes and token counts. A new entry evicts the one in its slot."""
        return np.zeros(CACHE_SLOTS, np.uint64), np.zeros(CACHE_SLOTS, np.int32)

    @abstractmethod
    def n_tokens(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the backend's token count for each pre-token."""

    def pre_tokens(self, texts: Texts) -> Words:
        """Split texts wherever two words are separated by exactly one space."""
        _, code_points, byte_offsets, offsets = _decode_texts(texts)
        non_space = ~np.isin(code_points, _SPACING)
        spaces = (
            np.flatnonzero(
                non_space[:-2] & (code_points[1:-1] == ord(" ")) & non_space[2:]
            )
            + 1
        )
        spaces = byte_offsets[spaces[~np.isin(spaces, np.append(offsets, offsets - 1))]]
        starts = np.sort(
            np.append(texts.offsets[:-1], spaces if self._keeps_blanks else spaces + 1)
        )
        ends = np.sort(np.append(texts.offsets[1:], spaces))
        return Words(
            texts,
            starts,
            ends,
            np.searchsorted(spaces, texts.offsets) + np.arange(len(offsets)),
        )

    def lengths(
        self, pre_tokens: Words, indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return token counts for the pre-tokens at ``indices``, given their hashes. Only cache misses are encoded."""
        cached_hashes, cached_lengths = self._cache
        slots = hashes.view(np.int64) & (CACHE_SLOTS - 1)
        lengths = np.where(cached_hashes[slots] == hashes, cached_lengths[slots], 0)
        misses = np.flatnonzero(lengths == 0)
        if len(misses):
            _, unique_idx, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            strings = (
                pre_tokens.spelled(indices[misses[unique_idx]])
                .cast(pa.string())
                .to_pylist()
            )
            lengths[misses] = self.n_tokens(strings)[inverse]
            to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
            cached_hashes[slots[to_cache]], cached_lengths[slots[to_cache]] = (
                hashes[to_cache],
                lengths[to_cache],
            )
        return lengths


class WordEncoder(Encoder):
    """A tokenizer that encodes each word by itself, given as the text of its ``tokenizers`` file."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def drops_blanks(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pieces = (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str("a b")]
            if pre_tokenizer
            else []
        )
        return pieces == ["a", "b"] and not any(
            " " in token.content for token in added_tokens
        )

    def n_tokens(self, pre_tokens: list[str]) -> np.ndarray:
        encoded = self._tokenizer.encode(
            pre_tokens, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(pre_tokens)
        )


class ByteLevelEncoder(WordEncoder):
    """Byte-level BPE tokenizer from the ``tokenizers`` library that does not modify the input text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        if (
            config.get("normalizer")
            or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            != ("ByteLevel", False)
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[option]
                for token in added_tokens
                for option in ("lstrip", "rstrip", "single_word")
            )
        ):
            raise ValueError(
                "a tokenizer that keeps blanks must be byte-level and must not alter the text"
            )
        self._specials = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, UNSEEN, np.uint8)

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the backend's pre-tokenizer, since Unicode versions differ."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        char_classes = self._known_kinds.take(code_points)
        unseen = np.unique(code_points[char_classes == UNSEEN])
        for code in unseen:
            probes = ((LETTER, "a"), (NUMBER, "1"), (SYMBOL, "!"))
            self._known_kinds[code] = next(
                (
                    kind
                    for kind, prefix in probes
                    if len(split(prefix + chr(code))) == 1
                ),
                SPACE,
            )
        return self._known_kinds.take(code_points) if len(unseen) else char_classes

    def _special_ranges(self, text: str, offsets: np.ndarray) -> np.ndarray:
        ranges = []
        if any(special in text for special in self._specials):
            pattern = re.compile("|".join(map(re.escape, self._specials)))
            ranges = [
                match.span()
                for bounds in zip(offsets, offsets[1:])
                for match in pattern.finditer(text, *bounds)
            ]
        return np.array(ranges, np.int64).reshape(-1, 2)

    def pre_tokens(self, texts: Texts) -> Words:
        """Split texts at the backend's pre-token boundaries.

        Letters stay attached to a preceding apostrophe; the backend splits those itself.
        """
        text, code_points, byte_offsets, offsets = _decode_texts(texts)
        special_ranges = self._special_ranges(text, offsets)
        forced_splits = np.zeros(len(code_points) + 1, bool)
        forced_splits[offsets] = forced_splits[special_ranges] = True

        char_classes = self._kinds(code_points)
        splits = np.zeros_like(forced_splits)
        splits[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
            (code_points[:-1] != ord("'")) | (char_classes[1:] != LETTER)
        )
        # The last whitespace character before a word is split from its run, and attaches to the word if it is a space.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~forced_splits[1:-1]
        )
        splits[last_spaces] = True
        splits[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        for start, end in special_ranges:
            splits[start:end] = False
        boundaries = byte_offsets[np.flatnonzero(splits | forced_splits)]
        return Words(
            texts,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, texts.offsets),
        )


class TiktokenEncoder(Encoder):
    """Byte-level BPE tokenizer built from a ``tiktoken`` ranks file. It has no special tokens."""

    _keeps_blanks = True

    def __init__(self, definition: bytes, split_pattern: str):
        self._definition = definition
        self._split_pattern = split_pattern

    @cached_property
    def _encoding(self) -> Encoding:
        lines = filter(None, map(bytes.split, self._definition.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return Encoding(
            "ranks",
            pat_str=self._split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def n_tokens(self, pre_tokens: list[str]) -> np.ndarray:
        return np.array(
            [len(self._encoding.encode_ordinary(pre_token)) for pre_token in pre_tokens]
        )


class SentencePieceEncoder(Encoder):
    """SentencePiece model that prepends a space to every text and has no pieces spanning multiple words."""

    def __init__(self, definition: bytes):
        model = SentencePieceProcessor(model_proto=definition)
        multiword_re = re.compile(f"[^{BLANK_MARK}][ {BLANK_MARK}]")
        if any(map(multiword_re.search, model.id_to_piece(list(range(len(model)))))):
            raise ValueError("the tokenizer has pieces that span several words")
        self._definition = definition

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def n_tokens(self, pre_tokens: list[str]) -> np.ndarray:
        return np.array(
            [len(tokens) for tokens in self._model.encode(pre_tokens, num_threads=1)]
        )


def _validate_additive_counts(encoder: Encoder) -> Encoder:
    """Return the encoder, or raise ``ValueError`` if splitting a probe text at spaces changes its token count."""
    encoder_copy = copy.copy(encoder)
    pieces = encoder_copy.pre_tokens(Texts.of(pa.array([_PROBE_TEXT])))
    if (
        encoder_copy.lengths(
            pieces, np.arange(len(pieces.starts)), pieces.hashes()
        ).sum()
        != encoder_copy.n_tokens([_PROBE_TEXT])[0]
    ):
        raise ValueError("the tokenizer does not encode each word by itself")
    return encoder


def load_encoder(path: str, split_pattern: str = GPT2_SPLIT_PATTERN) -> Encoder:
    """Load a tokenizer from a ``.json``, ``.model`` or ``.tiktoken`` file. Only the last uses ``split_pattern``."""
    file = Path(path)
    if file.suffix == ".json":
        definition = file.read_text("utf-8")
        drops_spaces = WordEncoder(definition).drops_blanks()
        return (
            _validate_additive_counts(WordEncoder(definition))
            if drops_spaces
            else ByteLevelEncoder(definition)
        )
    if file.suffix == ".model":
        return _validate_additive_counts(SentencePieceEncoder(file.read_bytes()))
    if file.suffix == ".tiktoken":
        return _validate_additive_counts(
            TiktokenEncoder(file.read_bytes(), split_pattern)
        )
    raise ValueError(f"{path} is not a .json, .model or .tiktoken file")
