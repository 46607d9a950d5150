"""Hand-made tables and CSV records, passing settings and planned crashes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from marketloom.frames import create_literal_df
from marketloom.model import Table
from marketloom.sources.csv_records import ARCHIVE_SCHEMA
from marketloom.sources.tables import Tables
from tests.by_hand import parse_record


def make_tables(
    spark: SparkSession, lines_by_table: dict[Table, Sequence[str]]
) -> Tables:
    """Build tables from CSV lines. Missing trailing fields are null, and reviews get sequential ids."""

    def load_table(table: Table) -> DataFrame:
        rows = []
        for row_number, line in enumerate(lines_by_table.get(table, ()), start=1):
            row, error = parse_record(
                line + "," * (len(table.csv_fields) - 1 - line.count(",")), table
            )
            assert not error, line
            rows.append(tuple(row.get(column, row_number) for column in table.columns))
        return create_literal_df(spark, rows, table.schema)

    return Tables(spark, load_table)


def make_records(spark: SparkSession, *drops: dict[Table, Sequence[str]]) -> DataFrame:
    """Build data records for the given drops. Drop numbers and record ids count up from 1."""
    records = [
        (drop_no, table.name, f"{table.name}.csv", record_no, text)
        for drop_no, drop in enumerate(drops, start=1)
        for table, texts in drop.items()
        for record_no, text in enumerate(texts, start=1)
    ]
    return create_literal_df(
        spark,
        [(record_id, *record) for record_id, record in enumerate(records, start=1)],
        ARCHIVE_SCHEMA,
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session config within the block and restore it on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in reversed(previous.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crashing(
    owner: type, method: str, at_call: int, after: bool = False
) -> Iterator[None]:
    """Inject a crash before (or ``after``) call number ``at_call`` of a method, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) != at_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("planned crash")

    with patch.object(owner, method, call_or_crash), pytest.raises(
        Exception, match="planned crash"
    ):
        yield
