"""Row hashing expressions."""

from __future__ import annotations

from collections.abc import Sequence


def row_hash(columns: Sequence[str], seed: int = 0) -> str:
    """Return SQL for a 64-bit hash of the columns. Includes null indicators because Spark's hash skips nulls."""
    return f"xxhash64({seed}, {', '.join(f'{column} IS NULL, {column}' for column in columns)})"
