"""A counting quotient filter over 64-bit fingerprints.

Based on Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter" (SIGMOD 2017). The leading
bits of a fingerprint, its quotient, are implied by two bitmaps; only the remainder is stored. A filter is
built in bulk and is immutable, so its runs are contiguous, with no empty slots.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from marketloom.llm.arrays import find_run_starts

SCHEMA = "quotient_bits int, occupied binary, run_ends binary, remainders binary, counted binary, counters binary"


def _pack(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def _unpack(packed: bytes, count: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)


class CountingQuotientFilter(NamedTuple):
    """A filter with one slot per distinct fingerprint. Slots that share a quotient form a run, sorted by remainder.

    ``occupied`` marks the quotients that have a run, and ``run_ends`` the last slot of each run.
    ``counted`` marks the slots with a count above one; only those have an entry in ``counters``.
    """

    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counted: bytes
    counters: bytes

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray | None = None
    ) -> CountingQuotientFilter:
        """Build a filter from one or more unsigned fingerprints, with about one quotient per distinct fingerprint."""
        order = np.argsort(fingerprints, kind="stable")
        starts = find_run_starts(fingerprints[order])
        totals = (
            np.diff(starts, append=len(order))
            if counts is None
            else np.add.reduceat(counts[order], starts)
        )
        distinct = fingerprints[order[starts]]
        quotient_bits = len(distinct).bit_length()
        quotients = distinct >> np.uint64(64 - quotient_bits)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        bits = _unpack(distinct.astype(">u8").tobytes()).reshape(-1, 64)
        run_ends = np.append(quotients[1:] != quotients[:-1], True)
        bitmaps = map(_pack, (occupied, run_ends, bits[:, quotient_bits:], totals > 1))
        return cls(quotient_bits, *bitmaps, totals[totals > 1].astype("<i8").tobytes())

    @classmethod
    def merge(cls, filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge filters of any size losslessly by combining their sorted fingerprints and summing the counts."""
        fingerprints, counts = zip(*(cqf.items() for cqf in filters), strict=True)
        return cls.of(np.concatenate(fingerprints), np.concatenate(counts))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprints in ascending order and their counts. The n-th occupied quotient maps to the n-th run."""
        run_lengths = np.diff(np.flatnonzero(_unpack(self.run_ends)), prepend=-1)
        quotients = np.repeat(
            np.flatnonzero(_unpack(self.occupied)), run_lengths
        ).astype(np.uint64)
        n_slots = len(quotients)
        remainder_bits = 64 - self.quotient_bits
        bits = np.zeros((n_slots, 64), bool)
        bits[:, self.quotient_bits :] = _unpack(
            self.remainders, n_slots * remainder_bits
        ).reshape(n_slots, -1)
        counts = np.ones(n_slots, np.int64)
        counts[_unpack(self.counted, n_slots)] = np.frombuffer(self.counters, "<i8")
        return (
            quotients << np.uint64(remainder_bits) | np.packbits(bits).view(">u8"),
            counts,
        )
