"""Deterministic train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids are hexadecimal, so these suffixes hold out about 25% of rows.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2", "3")


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the holdout set. Rows with the same id get the same split on every run."""
    return F.substring(id_column, -1, 1).isin(list(HOLDOUT_ID_SUFFIXES))
