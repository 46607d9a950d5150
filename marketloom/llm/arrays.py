"""Hashing and grouping of numpy arrays, for the work that is done inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def odd_constants(count: int, seed: int) -> np.ndarray:
    """Repeatable random odd numbers. Multiplying by one permutes the 64-bit integers."""
    return mix64(np.arange(count) + (seed << 32)) | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of these parts starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of parts laid end to end: its part, and its place in that part."""
    part = np.repeat(np.arange(len(sizes)), sizes)
    return part, np.arange(len(part)) - sizes_to_offsets(sizes)[part]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each part; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def find_runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of true values that cross none of the offsets."""
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    return (
        np.flatnonzero(inside & ~joined[:-1]),
        np.flatnonzero(inside & ~joined[1:]) + 1,
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them, the first one included."""
    differs = np.arange(len(columns[0])) == 0
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """One hash for each stretch of hashes, which depends on their order."""
    sizes = ends - starts
    part, place = segment_indices(sizes)
    terms = mix64(
        hashes[starts[part] + place] + odd_constants(sizes.max(initial=0), seed)[place]
    )
    return segment_sums(terms, sizes_to_offsets(sizes))


def min_hashes(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """The least hash of each non-empty part, under each of ``count`` permutations: one row per permutation."""
    minima = np.empty((count, len(starts)), np.uint64)
    permuted = np.empty_like(hashes)
    for row, factor in zip(minima, odd_constants(count, seed=3), strict=True):
        np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts, out=row)
    return minima


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class HashIndex:
    """An open-addressing table from distinct 64-bit hashes to their positions, probed an array at a time."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, np.uint64(0))
        self._slots = np.full(
            4 << max(len(keys) - 1, 1 << 12).bit_length(), -1, np.int32
        )
        waiting = np.arange(len(keys))
        slot = self._home(keys)
        while len(waiting):
            free = self._slots[slot] < 0
            self._slots[slot[free]] = waiting[free]
            displaced = self._slots[slot] != waiting
            waiting = waiting[displaced]
            slot = self._home(slot[displaced] + 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._slots) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = self._home(keys)
        found = self._slots[slot]
        waiting = np.flatnonzero(found >= 0)
        while len(waiting := waiting[self._keys[found[waiting]] != keys[waiting]]):
            slot[waiting] = self._home(slot[waiting] + 1)
            found[waiting] = self._slots[slot[waiting]]
            waiting = waiting[found[waiting] >= 0]
        return found


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by ``keys`` so that no group is split. Gives the groups' offsets too.

    Unlike ``applyInArrow``, this does not pay for an exchange with the JVM per group.
    """
    unfinished = None
    for batch in batches:
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        if rows.num_rows:
            starts = find_run_starts(*(rows[key].to_numpy() for key in keys))
            if len(starts) > 1:
                yield rows.slice(0, starts[-1]), starts
            unfinished = rows.slice(starts[-1])
    if unfinished is not None:
        yield unfinished, np.array([0, unfinished.num_rows])
