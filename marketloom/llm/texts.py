"""Vectorized word tokenization and shingling over UTF-8 bytes, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketloom.llm.arrays import (
    segment_indices,
    mix64,
    odd_constants,
    sizes_to_offsets,
    segment_sums,
    find_run_starts,
    find_runs,
)

CHUNK_BYTES = 1 << 19
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables that flag which byte values can be part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_PADDING = bytes(8)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``max_bytes`` of text to bound working array sizes."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // max_bytes), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def binary_column(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from concatenated bytes and the length of each value."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous buffer, padded to allow an 8-byte read at any position."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            b"".join([data[offsets[0] : offsets[-1]], _PADDING]), offsets - offsets[0]
        )

    @property
    def size(self) -> int:
        return int(self.offsets[-1])

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8, self.size)

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def _eight_grams(self) -> np.ndarray:
        return np.ndarray(self.size + 1, "<u8", self.data, strides=(1,))

    def grams(self, length: int) -> np.ndarray:
        """Return the n-gram of ``length`` bytes (at most 8) at each position, packed into an integer."""
        return self._eight_grams()[:-1] & _PREFIX_BYTE_MASKS[length]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        grams = self._eight_grams()
        lengths = ends - starts
        hashes = mix64(grams[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_grams = (lengths[long_idx] - 1) >> 3
        segment_idx, gram_idx = segment_indices(n_tail_grams)
        range_idx = long_idx[segment_idx]
        offsets = 8 * gram_idx + 8
        tail_grams = (
            grams[starts[range_idx] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[range_idx] - offsets, 8)]
        )
        tail_grams += odd_constants(n_tail_grams.max(initial=0), seed=1)[gram_idx]
        hashes[long_idx] += segment_sums(
            mix64(tail_grams), sizes_to_offsets(n_tail_grams)
        )
        return hashes + lengths.astype(np.uint64)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the byte ranges as a binary column."""
        offsets = sizes_to_offsets(ends - starts)
        data = self.codes[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        ]
        return binary_column(data, ends - starts)

    def words(self, word_bytes: bytes = NOT_SPACE) -> Words:
        """Tokenize into words, the maximal runs of bytes flagged in ``word_bytes``."""
        starts, ends = find_runs(
            np.frombuffer(self.data.translate(word_bytes), bool, self.size),
            self.offsets,
        )
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges of words. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def spelled(self, selection: np.ndarray) -> pa.Array:
        """Return the selected words as a binary column."""
        return self.texts.slices(self.starts[selection], self.ends[selection])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and their per-text offsets.

        A text with fewer words produces a single shingle of all its words. A text with no words produces none.
        """
        hashes = self.hashes()
        n_words = np.diff(self.offsets)
        n_remaining = np.repeat(self.offsets[1:], n_words) - np.arange(len(hashes))
        combined = np.zeros(len(hashes), np.uint64)
        for shift, factor in enumerate(odd_constants(width, seed=2)):
            shifted = hashes[shift:] * factor
            shifted[n_remaining[: len(shifted)] <= shift] = 0
            combined[: len(shifted)] += shifted
        is_shingle_start = n_remaining >= width
        is_shingle_start[self.offsets[:-1][n_words > 0]] = True
        return mix64(combined[is_shingle_start]), sizes_to_offsets(
            np.maximum(n_words - width + 1, n_words > 0)
        )

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        hashes, offsets = self.shingles(width)
        sorted_shingles = (
            np.sort(hashes[start:end]) for start, end in pairwise(offsets)
        )
        return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string as a single word, consistently with ``Words.hashes``."""
    texts = Texts.of(strings)
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


def extract_normalized_words(column: pa.Array) -> Words:
    """Tokenize into lowercase words, dropping punctuation, including typographic quotes and dashes."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    # Pad each replacement to the byte length of the original character so the offsets stay valid.
    for chars, replacement in (
        ("“”„«»", b'"'),
        ("‘’‚–—\xa0\u202f¿¡", b" "),
        ("…", b"."),
    ):
        for char_bytes in map(str.encode, chars):
            if char_bytes[:1] in data:
                data = data.replace(char_bytes, replacement.ljust(len(char_bytes)))
    return Texts(data, texts.offsets).words(LETTER_OR_DIGIT)
