"""Suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

from __future__ import annotations

import numpy as np

from marketloom.llm.texts import Texts

INITIAL_GRAM = 8


def refine_buckets(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``texts``, sorted by each suffix's first ``depth`` bytes, and its bucket pointers.

    A suffix's pointer is the array index where its bucket starts, so two suffixes of at least ``depth``
    bytes have the same pointer if and only if those bytes are equal.

    Suffixes start in buckets of equal q-grams. A bucket whose members share an n-byte prefix is refined
    by sorting it on the pointers of the suffixes n bytes later. The refined pointers are the sort keys of the
    next iteration, so n doubles each time. Singleton buckets are skipped in later iterations.
    """
    size = texts.size
    prefix_len = min(INITIAL_GRAM, depth)
    suffixes = np.arange(size)
    pointers = np.full(size + depth, -1)
    positions = active_suffixes = np.arange(size)
    keys = texts.grams(prefix_len).byteswap()
    order = np.argsort(keys)
    while True:
        active_suffixes = active_suffixes[order]
        keys = keys[order]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        bucket_starts = np.maximum.accumulate(positions * is_boundary[:-1])
        suffixes[positions], pointers[active_suffixes] = active_suffixes, bucket_starts
        tied_indices = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if prefix_len == depth or not len(tied_indices):
            return suffixes, pointers[:size]
        offset = min(prefix_len, depth - prefix_len)
        positions = positions[tied_indices]
        active_suffixes = active_suffixes[tied_indices]
        keys = (
            bucket_starts[tied_indices] * (size + 1)
            + pointers[active_suffixes + offset]
        )
        # The keys are already sorted across buckets, which a merge-based sort takes advantage of.
        order = np.argsort(keys, kind="stable")
        prefix_len += offset
