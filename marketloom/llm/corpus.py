"""Shared helpers for reading documents and joining narrow result tables back to them."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.sources.scratch import scratch_table

# Internal sentinel for a null doc_id, so that it works as a join key and sorts before all other ids.
NO_ID = -(2**63)
MAX_BROADCAST_ROWS = 500_000


def coalesce_id(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))


def coalesce_text(docs: DataFrame, column: str = "text") -> Column:
    return F.coalesce(docs[column].cast("string"), F.lit(""))


def as_doc_id(column: str | Column, name: str = "doc_id") -> Column:
    """Convert an internal id back to a doc_id, mapping ``NO_ID`` to null."""
    return F.nullif(column, F.lit(NO_ID)).alias(name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``id, text``, replacing null ids with ``NO_ID`` and null texts with an empty string."""
    return docs.select(coalesce_id(docs).alias("id"), coalesce_text(docs).alias("text"))


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``id, text`` with nulls filled and invalid UTF-8 bytes replaced by U+FFFD."""
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a narrow numeric table for a join. It is broadcast if small enough, and shuffled otherwise.

    Reading it directly from storage also lets adaptive query execution split skewed keys on the other side.
    """
    table = scratch_table(rows)
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def materialize_for_shuffle_join(rows: DataFrame) -> DataFrame:
    """Materialize rows for a sort-merge join. They hold several entries per document, so are never broadcast."""
    return scratch_table(rows).hint("merge")


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose doc_id is not in ``excluded``, using a null-safe anti join."""
    ids = materialize_lookup_table(excluded.select(coalesce_id(excluded).alias("id")))
    return docs.join(ids, coalesce_id(docs) == ids["id"], "left_anti")


class _PickleByValue:
    """A wrapper that unpickles to the wrapped value, even where the value's class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size to every Python worker, where it is cached across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows for classifier training, by the hash of ``key``."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(2**40))
    fraction = 2 * max_rows / max(1, rows.count())
    return (
        rows.filter(key_hash < fraction * 2**40)
        .orderBy(key_hash, *rows.columns)
        .limit(max_rows)
    )
